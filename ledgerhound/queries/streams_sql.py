"""DuckDB reference SQL for each streaming job's output once its feed is fully consumed."""

from ledgerhound.queries.activity_sql import DAILY_TREND
from ledgerhound.queries.ledger_sql import VALIDATED_LINES
from ledgerhound.queries.network_sql import build_edges_sql
from ledgerhound.queries.shared_sql import (
    DEDUPLICATED_ARRIVALS,
    LEDGER_WITH_NEW_ARRIVALS,
    IN_STRUCTURING_BAND,
    LEDGER_COLUMNS,
    IS_HIGH_RISK_COUNTRY,
    HAS_PROMINENT_ROLE,
    RISKY_ACCOUNTS,
    TRANSFERS_WITH_SENDER,
    sum_sql,
)

LEDGER_WITH_LINES = f"""
SELECT * FROM transfers
UNION ALL
SELECT {LEDGER_COLUMNS} FROM {VALIDATED_LINES} ANTI JOIN transfers USING (txn_id)
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at, line_id) = 1"""

SCREENING_HITS = f"""
SELECT txn_id, received_at, account_from, account_to, amount, concat_ws(',',
    CASE WHEN account_from IN {RISKY_ACCOUNTS} THEN 'risky_sender' END,
    CASE WHEN account_to IN {RISKY_ACCOUNTS} THEN 'risky_receiver' END,
    CASE WHEN account_from IN (
        SELECT account FROM stored_metrics WHERE {HAS_PROMINENT_ROLE}
        EXCEPT SELECT account FROM stored_scores WHERE level <> 'LOW') THEN 'blind_spot_sender' END,
    CASE WHEN {IS_HIGH_RISK_COUNTRY} THEN 'listed_country' END) AS reasons
FROM {DEDUPLICATED_ARRIVALS} WHERE reasons <> ''"""

RAISED_STRUCTURING_ALERTS = f"""
SELECT account_from, count(*) AS txn_count, {sum_sql()} AS total_amount,
    list(ts ORDER BY ts NULLS LAST)[3] AS third_ts
FROM {TRANSFERS_WITH_SENDER} WHERE {IN_STRUCTURING_BAND} GROUP BY ALL HAVING txn_count >= 3"""

FEED_EXPOSURE = f"""
SELECT account_from, country, currency, count(*) AS txn_count, {sum_sql()} AS total_amount
FROM {DEDUPLICATED_ARRIVALS} WHERE account_from IS NOT NULL AND {IS_HIGH_RISK_COUNTRY} GROUP BY ALL"""

ACTIVITY_BURSTS = f"""
WITH timely AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY account_from ORDER BY ts) + INTERVAL 3 HOURS AS opens
    FROM {DEDUPLICATED_ARRIVALS} WHERE account_from IS NOT NULL AND received_at <= ts + INTERVAL 24 HOURS
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_from ORDER BY ts) AS burst
    FROM timely)
SELECT account_from, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS txn_count,
    {sum_sql()} AS total_amount
FROM numbered GROUP BY account_from, burst HAVING txn_count > 4"""

DAILY_REPORT = (
    f"SELECT * EXCLUDE (prev_day_amount, day_over_day_change) FROM ({DAILY_TREND})"
)
EDGES_WITH_FEED = build_edges_sql(LEDGER_WITH_NEW_ARRIVALS)
