"""Brute-force DuckDB reference SQL for :mod:`ledgerhound.queries.patterns`."""

from ledgerhound.queries.risk_sql import DAILY_VELOCITY_BREACHES
from ledgerhound.queries.shared_sql import NON_SELF_TRANSFERS, TRANSFERS_WITH_SENDER

SMURFING_COLLECTORS = f"""
SELECT account_to, count(DISTINCT account_from) AS sender_count, count(*) AS txn_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    min(ts)::DATE AS first_date, max(ts)::DATE AS last_date
FROM {NON_SELF_TRANSFERS} WHERE currency = 'PLN' AND amount >= 10000 AND amount <= 14999
GROUP BY ALL HAVING sender_count >= 3"""

ROLLING_VELOCITY_ALERTS = f"""
SELECT *, account_from NOT IN (SELECT account_from FROM ({DAILY_VELOCITY_BREACHES})) AS missed_by_daily_rule
FROM (
    SELECT account_from, count(*) OVER day AS peak_count, ts AS window_end,
        (sum(amount) OVER day)::DECIMAL(28, 2) AS window_amount
    FROM {TRANSFERS_WITH_SENDER} WHERE ts IS NOT NULL
    WINDOW day AS (PARTITION BY account_from ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING))
WHERE peak_count > 4
QUALIFY row_number() OVER (PARTITION BY account_from ORDER BY peak_count DESC, window_end) = 1"""

PASS_THROUGH_TRANSFERS = f"""
WITH usable AS (SELECT * FROM {NON_SELF_TRANSFERS} WHERE amount > 0)
SELECT o.txn_id AS out_txn_id, i.txn_id AS in_txn_id, o.account_from AS account,
    i.amount AS in_amount, o.amount AS out_amount, i.ts AS in_ts, o.ts AS out_ts
FROM usable o JOIN usable i ON i.account_to = o.account_from AND i.currency = o.currency
    AND i.ts < o.ts AND o.ts <= i.ts + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY o.txn_id ORDER BY i.ts DESC, i.txn_id DESC) = 1
    AND o.amount BETWEEN i.amount::DECIMAL(28, 2) * 0.97 AND i.amount"""

ROUND_TRIPS = """
WITH RECURSIVE trips AS (
    SELECT txn_id AS txn_path, [account_from] AS senders, account_to AS holder, currency,
        ts AS start_ts, ts AS end_ts, amount AS amount_out, amount AS amount_back
    FROM transfers WHERE amount >= 50000
    UNION ALL
    SELECT txn_path || '>' || t.txn_id, list_append(senders, t.account_from), t.account_to,
        t.currency, start_ts, t.ts, amount_out, t.amount
    FROM trips JOIN transfers t ON t.account_from = holder AND t.currency = trips.currency
    WHERE len(senders) < 4 AND NOT list_contains(senders, holder)
        AND t.ts > end_ts AND t.ts <= end_ts + INTERVAL 24 HOURS
        AND t.amount BETWEEN amount_out::DECIMAL(28, 2) * 0.97 AND amount_out)
SELECT txn_path, holder AS origin, len(senders)::INT AS legs, start_ts, end_ts,
    amount_out, amount_back
FROM trips WHERE len(senders) > 1 AND holder = senders[1]"""

SIMILAR_ACCOUNTS = f"""
WITH payees AS (
    SELECT *, count(*) OVER (PARTITION BY account_from) AS size
    FROM (SELECT DISTINCT account_from, account_to FROM {NON_SELF_TRANSFERS}) QUALIFY size >= 5)
SELECT a.account_from AS account_a, b.account_from AS account_b, count(*) AS shared_payees,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM payees a JOIN payees b ON a.account_to = b.account_to AND a.account_from < b.account_from
GROUP BY account_a, account_b, a.size, b.size HAVING 8 * count(*) >= 3 * (a.size + b.size)"""
