"""DuckDB reference SQL for :mod:`ledgerhound.queries.risk`."""

from ledgerhound.queries.shared_sql import (
    LEDGER_WITH_NEW_ARRIVALS,
    IN_STRUCTURING_BAND,
    IS_HIGH_RISK_COUNTRY,
    RISKY_ACCOUNTS,
    TRANSFERS_WITH_SENDER,
    sum_sql,
)


def build_points_sql(signals_sql: str) -> str:
    """Build a subquery that adds points, score and level to rows with at least one signal."""
    return f"""(
    SELECT *,
        least(40, 5 * coalesce(in_band_count, 0))::INT AS structuring_points,
        least(40, (coalesce(exposure, 0) * 100)::HUGEINT // 500000)::INT AS country_points,
        least(20, 3 * coalesce(max_daily, 0))::INT AS velocity_points,
        structuring_points + country_points + velocity_points AS score,
        CASE WHEN score >= 70 THEN 'HIGH' WHEN score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS level
    FROM ({signals_sql})
    WHERE in_band_count IS NOT NULL OR exposure IS NOT NULL OR max_daily IS NOT NULL
)"""


def build_signals_sql(
    ledger: str, band_low: int = 10000, min_count: int = 3, max_per_day: int = 4
) -> str:
    """Build SQL that computes each sender's structuring, jurisdiction and velocity signals."""
    in_band_count = (
        f"count(*) FILTER (currency = 'PLN' AND amount BETWEEN {band_low} AND 14999)"
    )
    return f"""
    SELECT account_from AS account,
        CASE WHEN {in_band_count} >= {min_count} THEN {in_band_count} END AS in_band_count,
        {sum_sql(f"CASE WHEN {IS_HIGH_RISK_COUNTRY} THEN amount END")} AS exposure,
        max(that_day) FILTER (that_day > {max_per_day}) AS max_daily
    FROM (SELECT *, count(ts) OVER (PARTITION BY account_from, ts::DATE) AS that_day FROM {ledger})
    WHERE account_from IS NOT NULL
    GROUP BY account_from"""


def build_scores_sql(ledger: str) -> str:
    """Build SQL that computes the score table for a ledger."""
    return f"""
SELECT account, score, level, concat_ws(' | ',
    'structuring (' || in_band_count || ' txn, +' || structuring_points || ')',
    'high-risk country (' || format('{{:,}}', round_even(exposure, 0)::BIGINT)
        || ', +' || country_points || ')',
    'velocity (' || max_daily || ' txn/day, +' || velocity_points || ')') AS signals
FROM {build_points_sql(build_signals_sql(ledger))}"""


_POINTS = build_points_sql(build_signals_sql("transfers"))

STRUCTURING_ALERTS = f"""
SELECT account_from, count(*) AS txn_count, {sum_sql()} AS total_amount,
    min(amount) AS min_amount, max(amount) AS max_amount,
    min(ts)::DATE AS first_date, max(ts)::DATE AS last_date
FROM {TRANSFERS_WITH_SENDER} WHERE {IN_STRUCTURING_BAND} GROUP BY ALL HAVING txn_count >= 3"""

JURISDICTION_ALERTS = f"""
SELECT account_from, country, currency, count(*) AS txn_count, {sum_sql()} AS total_amount
FROM {TRANSFERS_WITH_SENDER} WHERE {IS_HIGH_RISK_COUNTRY} GROUP BY ALL"""

DAILY_VELOCITY_BREACHES = f"""
SELECT account_from, ts::DATE AS txn_date, count(*) AS txn_count, {sum_sql()} AS total_amount,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM {TRANSFERS_WITH_SENDER} WHERE ts IS NOT NULL GROUP BY ALL HAVING txn_count > 4"""

VELOCITY_ALERTS = f"""
SELECT * EXCLUDE (txn_date) FROM ({DAILY_VELOCITY_BREACHES})
ORDER BY txn_count DESC, account_from, first_ts LIMIT 10"""

ALERT_QUEUE = f"""
SELECT 'jurisdiction' AS typology, account_from AS account, country, currency,
    NULL::DATE AS txn_date, txn_count, total_amount
FROM ({JURISDICTION_ALERTS})
UNION ALL
SELECT 'structuring', account_from, NULL, 'PLN', NULL, txn_count, total_amount
FROM ({STRUCTURING_ALERTS})
UNION ALL
SELECT 'velocity', account_from, NULL, NULL, first_ts::DATE, txn_count, total_amount
FROM ({VELOCITY_ALERTS})"""

ACCOUNT_SIGNALS = f"SELECT * EXCLUDE (level) FROM {_POINTS}"
STRUCTURING_SIGNAL = (
    f"SELECT account_from AS account, txn_count FROM ({STRUCTURING_ALERTS})"
)
JURISDICTION_SIGNAL = (
    f"SELECT account, exposure FROM {_POINTS} WHERE exposure IS NOT NULL"
)
VELOCITY_SIGNAL = (
    f"SELECT account, max_daily FROM {_POINTS} WHERE max_daily IS NOT NULL"
)
RISK_SCORES = build_scores_sql("transfers")

REFRESHED_SCORES = f"""
WITH fresh AS ({RISK_SCORES})
SELECT * FROM fresh UNION ALL SELECT * FROM stored_scores ANTI JOIN fresh USING (account)"""

RESCORED_AFTER_DELIVERY = f"""
SELECT *, account IN (
    SELECT account_from FROM {LEDGER_WITH_NEW_ARRIVALS} ANTI JOIN transfers USING (txn_id)
    WHERE account_from IS NOT NULL) AS touched
FROM ({build_scores_sql(LEDGER_WITH_NEW_ARRIVALS)})"""

SCORE_CHANGES = f"""
SELECT account, o.score AS old_score, o.level AS old_level,
    n.score AS new_score, n.level AS new_level,
    CASE WHEN o.score IS NULL THEN 'NEW' WHEN n.score IS NULL THEN 'STALE'
        ELSE ['LOWERED', 'SAME', 'RAISED'][2 + sign(n.score - o.score)] END AS movement,
    coalesce(n.score >= 40, false) AND account NOT IN {RISKY_ACCOUNTS} AS needs_new_draft
FROM stored_scores o FULL JOIN {_POINTS} n USING (account)"""

_SIGNALS_BY_DAY = f"""
    WITH days AS (
        SELECT account_from AS account, ts::DATE AS day, count(*) AS n,
            count(*) FILTER ({IN_STRUCTURING_BAND}) AS banded, sum(amount) FILTER ({IS_HIGH_RISK_COUNTRY}) AS exposed
        FROM {TRANSFERS_WITH_SENDER} WHERE ts IS NOT NULL GROUP BY ALL)
    SELECT d.account, d.day AS as_of_date,
        CASE WHEN sum(e.banded) >= 3 THEN sum(e.banded) END AS in_band_count,
        sum(e.exposed)::DECIMAL(28, 2) AS exposure, max(e.n) FILTER (e.n > 4) AS max_daily
    FROM days d JOIN days e ON e.account = d.account AND e.day <= d.day GROUP BY ALL"""

SCORE_HISTORY = f"""
SELECT account, as_of_date, score, level,
    lag(score) OVER (PARTITION BY account ORDER BY as_of_date) AS previous_score
FROM {build_points_sql(_SIGNALS_BY_DAY)}
QUALIFY score IS DISTINCT FROM previous_score"""

ALERT_EVIDENCE = f"""
WITH sent AS (
    SELECT *, account_from AS account,
        count(ts) OVER (PARTITION BY account_from, ts::DATE) AS that_day
    FROM {TRANSFERS_WITH_SENDER})
SELECT 'structuring' AS typology, txn_id, account, ts, amount FROM sent WHERE {IN_STRUCTURING_BAND}
QUALIFY count(*) OVER (PARTITION BY account) >= 3
UNION ALL
SELECT 'jurisdiction', txn_id, account, ts, amount FROM sent WHERE {IS_HIGH_RISK_COUNTRY} AND amount IS NOT NULL
UNION ALL
SELECT 'velocity', txn_id, account, ts, amount FROM sent WHERE that_day > 4
QUALIFY rank() OVER (PARTITION BY account ORDER BY that_day DESC, ts::DATE) = 1"""

THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""
SELECT {band_low} AS band_low, {min_count} AS min_count, {max_per_day} AS max_per_day, count(*) AS alerted,
    count(*) FILTER (level = 'HIGH') AS high_count,
    count(*) FILTER (level = 'MEDIUM') AS medium_count,
    count(*) FILTER (level = 'LOW') AS low_count
FROM {build_points_sql(build_signals_sql("transfers", band_low, min_count, max_per_day))}"""
    for band_low in (8000, 10000, 12000)
    for min_count in (2, 3, 5)
    for max_per_day in (3, 4, 6)
)

CASE_OUTCOMES = """
SELECT account, decided_at, decision IN ('SUBMIT_SAR', 'RESTRICT') AS confirmed
FROM case_decisions
WHERE account IS NOT NULL AND decided_at IS NOT NULL AND decision IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account ORDER BY decided_at DESC, decision_id DESC) = 1"""

RULE_EFFECTIVENESS = f"""
WITH outcomes AS ({CASE_OUTCOMES}), members AS (
    SELECT confirmed AS hit, unnest([
        CASE WHEN in_band_count IS NOT NULL THEN 'structuring' END,
        CASE WHEN exposure IS NOT NULL THEN 'jurisdiction' END,
        CASE WHEN max_daily IS NOT NULL THEN 'velocity' END,
        coalesce(level, 'NO ALERT')]) AS segment
    FROM outcomes LEFT JOIN {_POINTS} USING (account))
SELECT segment, count(hit) AS reviewed, count(*) FILTER (hit) AS confirmed,
    count(*) FILTER (hit) / nullif(count(hit), 0) AS hit_rate,
    count(*) FILTER (hit) / (SELECT nullif(count(*), 0) FROM outcomes o WHERE o.confirmed)
        AS coverage
FROM unnest(['structuring', 'jurisdiction', 'velocity', 'HIGH', 'MEDIUM', 'LOW', 'NO ALERT'])
    AS segments(segment)
LEFT JOIN members USING (segment)
GROUP BY segment"""

_NORMALIZE_ACCOUNT_TEMPLATE = r"""translate(regexp_replace({}, '[\pZ\t-\r\x85]', '', 'g'),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""
_NORMALIZED_TRANSFERS = f"(SELECT * REPLACE ({_NORMALIZE_ACCOUNT_TEMPLATE.format('account_from')} AS account_from) FROM transfers)"

ACCOUNT_ALIASES = f"""
WITH spellings AS (
    SELECT account, {_NORMALIZE_ACCOUNT_TEMPLATE.format("account")} AS canonical, count(*) AS txn_count
    FROM (SELECT txn_id, account_from AS account FROM transfers
          UNION SELECT txn_id, account_to FROM transfers)
    GROUP BY ALL)
SELECT s.account, canonical, count(*) OVER (PARTITION BY canonical) AS spellings, txn_count,
    coalesce(own.score, 0) AS own_score, coalesce(own.level, 'NO ALERT') AS own_level,
    coalesce(merged.score, 0) AS merged_score, coalesce(merged.level, 'NO ALERT') AS merged_level
FROM spellings s
LEFT JOIN ({RISK_SCORES}) own ON own.account = s.account
LEFT JOIN ({build_scores_sql(_NORMALIZED_TRANSFERS)}) merged ON merged.account = canonical
WHERE canonical <> ''
QUALIFY count(*) OVER (PARTITION BY canonical) > 1"""
