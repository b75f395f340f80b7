"""DuckDB SQL reference implementations of :mod:`ledgerhound.queries.activity`."""

from ledgerhound.queries.shared_sql import (
    IS_HIGH_RISK_COUNTRY,
    MEAN_AMOUNT,
    NON_SELF_TRANSFERS,
    RISKY_ACCOUNTS,
    TRANSFERS_WITH_SENDER,
    ratio_sql,
    sum_sql,
)

_SENDER_ACTIVITY = f"""(
    SELECT account_from, count(*) AS total_txn, {sum_sql()} AS total_amount,
        {MEAN_AMOUNT} AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount,
        list_unique(list(currency))::BIGINT AS currency_count,
        list_unique(list(country))::BIGINT AS country_count,
        list_unique(list(channel))::BIGINT AS channel_count,
        min(ts)::DATE AS first_txn_date, max(ts)::DATE AS last_txn_date,
        (epoch_us(max(ts)) - epoch_us(min(ts)))::HUGEINT AS span,
        count(*) FILTER ({IS_HIGH_RISK_COUNTRY}) AS listed
    FROM {TRANSFERS_WITH_SENDER} GROUP BY account_from
)"""

ACCOUNT_PROFILES = f"""
SELECT * EXCLUDE (span, listed), span / 86400e6 AS active_days,
    coalesce({ratio_sql("total_txn::HUGEINT * 86400000000", "span")}, total_txn) AS avg_txn_per_day,
    if(total_amount > 100000, 'HIGH VALUE', if(total_amount > 50000, 'MEDIUM VALUE', 'STANDARD'))
        AS value_segment
FROM {_SENDER_ACTIVITY}"""

ACCOUNT_RISK_VIEW = f"""
SELECT account_from, total_txn, total_amount, country_count AS countries_used,
    currency_count AS currencies_used, listed AS high_risk_txn_count,
    ifnull(score, 0) AS risk_score, ifnull(level, 'NO ALERT') AS risk_level,
    ifnull(signals, '-') AS signals
FROM {_SENDER_ACTIVITY} LEFT JOIN stored_scores ON account = account_from"""

ACCOUNT_RANKING = f"""
SELECT account_from, total_txn AS txn_count, total_amount, amount_rank,
    {ratio_sql("100 * total_amount", "grand")}::DOUBLE::VARCHAR || '%' AS share,
    {ratio_sql("100 * running", "grand")}::DOUBLE::VARCHAR || '%' AS cumulative_share
FROM (
    SELECT *, rank() OVER (ORDER BY total_amount DESC NULLS LAST) AS amount_rank,
        sum(total_amount) OVER (ORDER BY total_amount DESC NULLS LAST, account_from) AS running,
        sum(total_amount) OVER () AS grand
    FROM {_SENDER_ACTIVITY})"""

DAILY_VOLUME = f"""
SELECT ts::DATE AS txn_date, count(*) AS daily_txn, {sum_sql()} AS daily_amount
FROM transfers WHERE ts IS NOT NULL GROUP BY ALL"""

_MOVING_AVERAGE = ratio_sql(
    "sum(daily_amount) OVER week", "count(daily_amount) OVER week"
)

DAILY_TREND = f"""
SELECT *, if(daily_amount > moving_avg_7d * 2, 'ANOMALY', 'NORMAL') AS day_status
FROM (
    SELECT *, lag(daily_amount) OVER week AS prev_day_amount,
        (daily_amount - prev_day_amount)::DECIMAL(28, 2) AS day_over_day_change,
        {_MOVING_AVERAGE} AS moving_avg_7d
    FROM ({DAILY_VOLUME}) WINDOW week AS (ORDER BY txn_date ROWS 6 PRECEDING))"""

ACCOUNT_DAILY_ANOMALIES = f"""
SELECT *, {_MOVING_AVERAGE} AS moving_avg
FROM (
    SELECT account_from, ts::DATE AS txn_date, count(*) AS daily_txn, {sum_sql()} AS daily_amount
    FROM {TRANSFERS_WITH_SENDER} WHERE ts IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
WINDOW week AS (PARTITION BY account_from ORDER BY txn_date ROWS 6 PRECEDING)
QUALIFY daily_amount > greatest(0, 2 * moving_avg)"""

_CORRIDOR_COLUMNS = ("month_start", "country", "currency", "channel")

CORRIDOR_ROLLUP = " UNION ALL BY NAME ".join(f"""
SELECT {depth} AS depth, {"".join(f"{column}, " for column in _CORRIDOR_COLUMNS[:depth])}
    count(*) AS txn_count, {sum_sql()} AS total_amount, count(DISTINCT account_from) AS senders,
    count(*) FILTER (account_from IN {RISKY_ACCOUNTS}) AS risky_txn_count
FROM (SELECT *, date_trunc('month', ts)::DATE AS month_start FROM transfers)
GROUP BY ALL HAVING txn_count > 0""" for depth in (4, 3, 2, 1, 0))

FLOW_MATRIX = f"""
SELECT account_from, account_to, count(*) AS txn_count, {sum_sql()} AS total_flow,
    {MEAN_AMOUNT} AS avg_flow, min(ts)::DATE AS first_flow, max(ts)::DATE AS last_flow
FROM {NON_SELF_TRANSFERS} GROUP BY ALL"""

TOP_FLOWS = f"""
SELECT rank() OVER (ORDER BY total_flow DESC NULLS LAST) AS flow_rank, *
FROM ({FLOW_MATRIX}) QUALIFY flow_rank <= 10"""

LARGEST_FLOWS = f"""
SELECT * EXCLUDE (first_flow, last_flow) FROM ({TOP_FLOWS})
ORDER BY flow_rank, account_from, account_to LIMIT 10"""

REPORT_CONTROLS = " UNION ALL ".join(
    f"""
SELECT '{report_name}' AS report, count(*) AS row_count, ifnull(sum({count_col}), 0)::BIGINT AS txn_count,
    {sum_sql(amount_col)} AS total_amount
FROM ({report_sql})"""
    for report_name, report_sql, count_col, amount_col in (
        ("account_profiles", ACCOUNT_PROFILES, "total_txn", "total_amount"),
        ("account_ranking", ACCOUNT_RANKING, "txn_count", "total_amount"),
        ("daily_trend", DAILY_TREND, "daily_txn", "daily_amount"),
        ("top_flows", LARGEST_FLOWS, "txn_count", "total_flow"),
        ("account_risk_view", ACCOUNT_RISK_VIEW, "total_txn", "total_amount"),
    )
)

_COUNTERPARTY_TRANSFERS = f"""(
    SELECT account_from AS account, account_to AS other, true AS paying,
        ifnull(amount, 0) AS sent, 0 AS received
    FROM {NON_SELF_TRANSFERS}
    UNION ALL
    SELECT account_to, account_from, false, 0, ifnull(amount, 0) FROM {NON_SELF_TRANSFERS}
)"""

MUTUAL_FLOWS = f"""
SELECT account AS account_a, other AS account_b, count(*) AS txn_count, {sum_sql("sent")} AS a_to_b,
    {sum_sql("received")} AS b_to_a, {sum_sql("sent - received")} AS net_flow,
    count(DISTINCT paying) = 2 AS two_way
FROM {_COUNTERPARTY_TRANSFERS} WHERE account < other GROUP BY ALL"""

COUNTERPARTY_RISK_EXPOSURE = f"""
SELECT account, ifnull(level, 'NO ALERT') AS own_level, count(DISTINCT other) AS counterparties,
    count(DISTINCT other) FILTER (risky) AS risky_counterparties,
    {sum_sql("if(risky, sent, 0)")} AS sent_to_risky,
    {sum_sql("if(risky, received, 0)")} AS received_from_risky
FROM (SELECT *, other IN {RISKY_ACCOUNTS} AS risky FROM {_COUNTERPARTY_TRANSFERS})
LEFT JOIN stored_scores USING (account)
GROUP BY ALL HAVING bool_or(risky)"""
