"""DuckDB SQL reference implementations of :mod:`ledgerhound.queries.ledger`."""

from ledgerhound.queries.shared_sql import LEDGER_COLUMNS, NEW_ARRIVALS, sum_sql

_TIMESTAMP_PATTERN = (
    r"'^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|\+(\d\d:\d\d)|-(\d\d:\d\d))?$'"
)


def _build_validation_sql(records_sql: str) -> str:
    """Build a subquery that adds typed columns and ``reject_reason`` from each JSON ``doc``."""
    return f"""(
    SELECT *, doc ->> 'txn_id' AS txn_id,
        regexp_extract(doc ->> 'timestamp', {_TIMESTAMP_PATTERN}, ['clock', 'east', 'west']) AS parts,
        try_cast(parts['clock'] AS TIMESTAMP)
            - ifnull(try_cast(parts['east'] AS INTERVAL), INTERVAL 0 HOURS)
            + ifnull(try_cast(parts['west'] AS INTERVAL), INTERVAL 0 HOURS) AS ts,
        doc ->> 'account_from' AS account_from, doc ->> 'account_to' AS account_to,
        try_cast(doc ->> 'amount' AS DECIMAL(18, 2)) AS amount,
        doc ->> 'currency' AS currency, doc ->> 'country' AS country, doc ->> 'channel' AS channel,
        try_cast((doc -> 'flagged')::VARCHAR AS BOOLEAN) AS flagged,
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN NOT list_has_all(json_keys(doc), ['txn_id', 'timestamp', 'account_from',
                'account_to', 'amount', 'currency', 'country', 'channel', 'flagged'])
                THEN 'missing_key'
            WHEN txn_id IS NULL THEN 'null_id'
            WHEN ts IS NULL AND (doc ->> 'timestamp') IS NOT NULL THEN 'bad_timestamp'
            WHEN amount IS NULL AND (doc ->> 'amount') IS NOT NULL THEN 'bad_amount'
            WHEN flagged IS NULL THEN 'bad_flag'
        END AS reject_reason
    FROM ({records_sql})
)"""


VALIDATED_LINES = _build_validation_sql(
    "SELECT DISTINCT line_id, received_at, try_cast(payload AS JSON) AS doc FROM feed_lines"
)

CONFORMED_LINES = f"""
WITH lines AS {VALIDATED_LINES}
SELECT line_id, reject_reason, {LEDGER_COLUMNS} FROM lines WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, reject_reason FROM lines WHERE reject_reason IS NOT NULL"""

_RECORDS = """
    SELECT file_id, received_at, unnest(docs) AS doc, generate_subscripts(docs, 1) AS place
    FROM arrays"""

_FILE_LOAD_CTES = f"""
WITH arrays AS (
    SELECT file_id, received_at, json_extract(parsed, '$[*]') AS docs
    FROM (SELECT *, try_cast(body AS JSON) AS parsed FROM feed_files)
    WHERE json_type(parsed) = 'ARRAY'
), records AS {_build_validation_sql(_RECORDS)}, added AS (
    SELECT * FROM records ANTI JOIN transfers USING (txn_id)
    WHERE file_id NOT IN (SELECT file_id FROM records WHERE reject_reason IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at, file_id, place) = 1)"""

LOADED_LEDGER = f"{_FILE_LOAD_CTES} SELECT * FROM transfers UNION ALL SELECT {LEDGER_COLUMNS} FROM added"

FEED_FILE_AUDIT = f"""{_FILE_LOAD_CTES}, counted AS (
    SELECT f.file_id, f.received_at, len(docs) AS record_count,
        CASE WHEN docs IS NOT NULL
            THEN (SELECT count(reject_reason) FROM records r WHERE r.file_id = f.file_id)
        END AS invalid_count,
        (SELECT count(*) FROM added a WHERE a.file_id = f.file_id) AS inserted_count
    FROM feed_files f LEFT JOIN arrays USING (file_id))
SELECT file_id,
    CASE sign(invalid_count) WHEN 0 THEN 'loaded' WHEN 1 THEN 'invalid' ELSE 'unreadable' END
        AS status,
    record_count, invalid_count, inserted_count,
    if(invalid_count = 0, record_count - inserted_count, 0) AS ignored_count,
    (SELECT count(*) FROM transfers)
        + (sum(inserted_count) OVER (ORDER BY received_at, file_id))::BIGINT AS ledger_count
FROM counted"""

FULL_LEDGER = "SELECT * FROM transfers"
LEDGER_COUNT = "SELECT count(*) AS n FROM transfers"
NEW_TRANSFERS = f"SELECT {LEDGER_COLUMNS} FROM {NEW_ARRIVALS}"

LOAD_LOG = f"""
SELECT p.received_at::DATE AS load_date, count(*) AS received_count,
    count(n.txn_id) AS inserted_count, received_count - inserted_count AS ignored_count,
    (SELECT count(*) FROM transfers)
        + (sum(inserted_count) OVER (ORDER BY load_date))::BIGINT AS ledger_count
FROM (SELECT DISTINCT * FROM pending_transfers) p LEFT JOIN {NEW_ARRIVALS} n USING (arrival_id)
GROUP BY load_date"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN p.{column} IS DISTINCT FROM k.{column} THEN '{column}' END"
    for column in LEDGER_COLUMNS.split(", ")
)

RESEND_CONFLICTS = f"""
SELECT DISTINCT arrival_id, txn_id, kept_in, concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields,
    (p.amount::DECIMAL(28, 2) - k.amount)::DECIMAL(28, 2) AS amount_change
FROM pending_transfers p JOIN (
    SELECT *, 'ledger' AS kept_in FROM transfers
    UNION ALL SELECT *, 'feed' FROM ({NEW_TRANSFERS})) k USING (txn_id)
WHERE changed_fields <> ''"""

LATE_DAY_RESTATEMENT = f"""
WITH everything AS (
    SELECT *, true AS old FROM transfers UNION ALL SELECT *, false FROM ({NEW_TRANSFERS})
), marked AS (
    SELECT *, count(*) FILTER (old) OVER day <= 4 AND count(*) OVER day > 4 AS tipped
    FROM everything WINDOW day AS (PARTITION BY account_from, ts::DATE))
SELECT ts::DATE AS txn_date, count(*) FILTER (old) AS old_txn,
    {sum_sql("CASE WHEN old THEN amount END")} AS old_amount, count(*) AS new_txn,
    {sum_sql()} AS new_amount, count(DISTINCT account_from) FILTER (tipped) AS new_velocity_alerts
FROM marked WHERE ts::DATE <= (SELECT max(ts)::DATE FROM transfers)
GROUP BY ALL HAVING new_txn > old_txn"""

_IBAN_PATTERN = "'[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}'"

LEDGER_QUALITY = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, count(*) AS row_count,
    count(*) FILTER ({column} IS NULL) AS null_count, count(*) FILTER (NOT ({rule})) AS invalid_count
FROM transfers"""
    for column, rule in {
        "ts": "true",
        "account_from": f"account_from SIMILAR TO {_IBAN_PATTERN}",
        "account_to": f"account_to SIMILAR TO {_IBAN_PATTERN}",
        "amount": "amount > 0",
        "currency": "currency SIMILAR TO 'PLN|USD|EUR|CHF'",
        "country": "country SIMILAR TO '[A-Z][A-Z]'",
        "channel": "channel SIMILAR TO 'ONLINE|BRANCH|ATM|WIRE'",
    }.items()
)

DOUBLE_POSTINGS = """
SELECT a.txn_id, min(b.txn_id) AS original_txn_id, account_from, amount, count(*) AS postings
FROM transfers a JOIN transfers b USING (ts, account_from, account_to, amount, currency)
GROUP BY ALL HAVING original_txn_id < a.txn_id"""
