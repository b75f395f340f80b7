"""DuckDB SQL reference implementations of :mod:`ledgerhound.queries.casework`."""

from ledgerhound.queries.shared_sql import (
    NEW_ARRIVALS,
    HAS_PROMINENT_ROLE,
    RISKY_ACCOUNTS,
    sum_sql,
)

CASE_CANDIDATES = f"SELECT * FROM stored_scores WHERE account IN {RISKY_ACCOUNTS}"

CASE_STATISTICS = f"""
SELECT account, count(txn_id) AS total_txn, {sum_sql()} AS total_amount,
    min(ts)::DATE AS date_from, max(ts)::DATE AS date_to,
    string_agg(DISTINCT currency, ',' ORDER BY currency) AS currencies,
    string_agg(DISTINCT country, ',' ORDER BY country) AS countries,
    string_agg(DISTINCT channel, ',' ORDER BY channel) AS channels
FROM {RISKY_ACCOUNTS} LEFT JOIN transfers ON account_from = account GROUP BY account"""

CASE_TOP_TRANSFERS = f"""
SELECT account,
    (row_number() OVER (PARTITION BY account ORDER BY amount DESC NULLS LAST, txn_id))::INT
        AS position,
    txn_id, ts, amount, currency, country, channel
FROM {RISKY_ACCOUNTS} JOIN transfers ON account_from = account QUALIFY position <= 5"""

CASE_MANIFEST = f"""
SELECT account, score, level,
    'SAR-DRAFT-' || replace(left(account, 10), ' ', '') || '-20250401' AS reference,
    'SAR_DRAFT_' || replace(left(account, 20), ' ', '_') || '.txt' AS filename
FROM ({CASE_CANDIDATES})"""

_LOOKUP_RESULTS = r"""(
    SELECT request_id, account_id, ifnull(account_id = '', true) AS no_id,
        ifnull(s.score, 0) AS score, ifnull(s.level, 'UNKNOWN') AS level,
        ifnull(s.signals, 'No data for this account') AS signals,
        round_even(pagerank, 6) AS pagerank, round_even(betweenness, 4) AS betweenness,
        in_degree, out_degree, community_id, network_role
    FROM (
        SELECT DISTINCT request_id, account_id,
            regexp_replace(account_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS account
        FROM lookup_requests)
    LEFT JOIN stored_scores s USING (account) LEFT JOIN stored_metrics USING (account)
)"""

RISK_LOOKUPS = f"""
SELECT request_id, account_id, score AS risk_score, level AS risk_level, signals
FROM {_LOOKUP_RESULTS} WHERE NOT no_id
UNION ALL BY NAME
SELECT request_id, account_id, 'account_id required' AS error FROM {_LOOKUP_RESULTS} WHERE no_id"""

NETWORK_LOOKUPS = f"""
SELECT * EXCLUDE (no_id, score, level, signals),
    CASE WHEN network_role IS NULL THEN 'Account ' || account_id || ' not found in graph' END
        AS error
FROM {_LOOKUP_RESULTS} WHERE NOT no_id
UNION ALL BY NAME
SELECT request_id, account_id, 'account_id required' AS error FROM {_LOOKUP_RESULTS} WHERE no_id"""

ACCOUNT_SUMMARIES = f"""
SELECT * EXCLUDE (no_id), ifnull(level IN ('LOW', 'UNKNOWN') AND {HAS_PROMINENT_ROLE}, false) AS blind_spot,
    level || ' risk account, ' || ifnull('network role: ' || network_role, 'no network data')
        || if(blind_spot, ' — BLIND SPOT: escalation recommended', '') AS summary
FROM {_LOOKUP_RESULTS}"""

HANDOVER_STATEMENTS = f"""
WITH named AS (
    SELECT account, 'SAR_DRAFT_' || regexp_replace(left(account, 20), '[^A-Za-z0-9]', '_', 'g') AS stem
    FROM {RISKY_ACCOUNTS}
), lines AS (
    SELECT account, stem || coalesce('-' || nullif(number, 1), '') || '.txt' AS draft_file, t.*,
        CASE WHEN account_from = account_to THEN 'SELF' WHEN account_from = account THEN 'OUT'
            WHEN account_to = account THEN 'IN' END AS direction
    FROM (SELECT *, row_number() OVER (PARTITION BY lower(stem) ORDER BY account) AS number FROM named)
    LEFT JOIN (SELECT *, unnest(list_distinct([account_from, account_to])) AS party FROM transfers) t
        ON party = account)
SELECT account, draft_file,
    nullif(count(txn_id) OVER (PARTITION BY account ORDER BY ts NULLS LAST, txn_id), 0) AS position,
    txn_id, ts, direction, if(direction = 'IN', account_from, account_to) AS counterparty,
    amount, currency,
    (sum(coalesce(amount, 0) * CASE direction WHEN 'IN' THEN 1 WHEN 'OUT' THEN -1 WHEN 'SELF' THEN 0 END)
        OVER (PARTITION BY account, currency ORDER BY ts NULLS LAST, txn_id)
    )::DECIMAL(28, 2) AS running_net
FROM lines"""

ACCOUNT_DOSSIERS = f"""
WITH known AS (
    SELECT account_from AS account FROM transfers UNION SELECT account_to FROM transfers
    UNION SELECT account FROM stored_scores UNION SELECT account FROM stored_metrics
    UNION SELECT account FROM case_decisions
), sent AS (
    SELECT account_from AS account, count(*) AS n, sum(amount) AS total, max(ts) AS last
    FROM transfers GROUP BY ALL
), received AS (
    SELECT account_to AS account, count(*) AS n, sum(amount) AS total, max(ts) AS last
    FROM transfers GROUP BY ALL
), decided AS (
    SELECT * FROM case_decisions WHERE decided_at IS NOT NULL AND decision IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY decided_at DESC, decision_id DESC) = 1)
SELECT account, coalesce(score, 0) AS score, coalesce(level, 'UNKNOWN') AS level,
    coalesce(signals, 'No data for this account') AS signals, network_role,
    CASE WHEN level = 'HIGH' THEN 'SAR submission'
        WHEN level = 'MEDIUM' THEN 'Enhanced Due Diligence'
        WHEN coalesce(level, 'UNKNOWN') IN ('LOW', 'UNKNOWN') AND {HAS_PROMINENT_ROLE} THEN 'Escalation'
        ELSE 'Standard monitoring' END AS action,
    coalesce(sent.n, 0) AS sent_txn, coalesce(received.n, 0) AS received_txn,
    coalesce(sent.total, 0)::DECIMAL(28, 2) AS sent_amount,
    coalesce(received.total, 0)::DECIMAL(28, 2) AS received_amount,
    greatest(sent.last, received.last) AS last_activity, decision AS last_decision, decided_at
FROM known
LEFT JOIN stored_scores USING (account) LEFT JOIN stored_metrics USING (account)
LEFT JOIN sent USING (account) LEFT JOIN received USING (account) LEFT JOIN decided USING (account)
WHERE account IS NOT NULL"""

THRESHOLD_FILINGS = f"""
WITH days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS filing_no
    FROM (SELECT DISTINCT received_at::DATE AS day FROM pending_transfers)
), due AS (
    SELECT *, 0 AS filing_no FROM transfers
    UNION ALL BY NAME SELECT * FROM {NEW_ARRIVALS} JOIN days ON day = received_at::DATE)
SELECT txn_id, filing_no::INT AS filing_no,
    row_number() OVER (PARTITION BY filing_no ORDER BY ts NULLS LAST, txn_id) AS line_no,
    ts, account_from, account_to, amount
FROM due WHERE currency = 'PLN' AND amount >= 15000"""
