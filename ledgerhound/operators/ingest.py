"""Parse, validate and deduplicate incoming feeds into new ledger rows.

Existing ledger rows are never overwritten; for a new ``txn_id``, the earliest arrival is kept.
File feeds have the columns ``file_id, received_at, body`` and line feeds have
``line_id, received_at, payload``. Their ids may be of any sortable type.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    min_by,
    posexplode_outer,
    raise_error,
    struct,
    to_json,
    when,
)

from ledgerhound.distributed.joins import (
    anti_join_history,
    anti_join,
    split_duplicate_candidates,
)
from ledgerhound.distributed.ordering import first_per_key, with_running_totals
from ledgerhound.functions import records
from ledgerhound.functions.text import format_template
from ledgerhound.schemas import AMOUNT, TRANSFER_COLUMNS

# Sort keys that define arrival order for each feed type.
FILE_ORDER = ("received_at", "file_id", "record_index")
LINE_ORDER = ("received_at", "line_id")
ARRIVAL_ORDER = ("received_at", "arrival_id")


def _validate_records(parsed: DataFrame) -> DataFrame:
    """Replace the ``record`` column with ``reject_reason`` and the ledger columns."""
    record = col("record")
    transfer = col("transfer")
    reason = col("reject_reason")
    validation_result = struct(
        records.reject_reason(record, transfer).alias("reject_reason"), transfer
    )
    passthrough_cols = [name for name in parsed.columns if name != "record"]
    # inline() blocks predicate pushdown, so downstream filters do not re-evaluate the parsing.
    return (
        parsed.withColumn("transfer", records.typed_transfer(record))
        .select(*passthrough_cols, inline(array(validation_result)))
        .withColumn("transfer", when(reason.isNull(), transfer))
        .select(*passthrough_cols, reason, "transfer.*")
    )


def conform_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed transfer columns; invalid lines get nulls and a ``reject_reason``."""
    records.allow_repeated_keys(lines.sparkSession)
    return _validate_records(
        lines.withColumn("record", records.parse_record(col("payload")))
    )


def conform_files(files: DataFrame, packed: bool = True) -> DataFrame:
    """Explode each file into one validated row per record, numbered by ``record_index``.

    A file with no records still yields one row with a null index; ``readable`` indicates whether
    it parsed as a JSON array. Files ``packed`` into a table are rebalanced before parsing; other
    files are parsed by the task that reads them.
    """
    records.allow_repeated_keys(files.sparkSession)
    # Archived JSON is highly compressed, so its input splits are too coarse to parallelize parsing.
    balanced_files = files.hint("rebalance") if packed else files
    parsed = balanced_files.withColumn(
        "records", records.parse_record_array(col("body"))
    ).select(
        "file_id",
        "received_at",
        "records",
        col("records").isNotNull().alias("readable"),
    )
    exploded_records = posexplode_outer("records").alias("record_index", "record")
    return _validate_records(
        parsed.select("file_id", "received_at", "readable", exploded_records)
    )


def conform_legacy_ledger(legacy_ledger: DataFrame) -> DataFrame:
    """Cast a legacy ledger (string timestamps, float amounts, integer flags) to the current schema.

    Amounts are rounded from their shortest decimal representation, so 1.005 becomes 1.01. Rows that
    cannot be converted get a ``reject_reason`` and their original values as JSON in ``content``.
    """
    ts = records.parse_timestamp(col("timestamp"))
    amount = col("amount").try_cast(AMOUNT)
    reason = (
        when(col("txn_id").isNull(), "null_id")
        .when(col("timestamp").isNotNull() & ts.isNull(), "bad_timestamp")
        .when(col("amount").isNotNull() & amount.isNull(), "bad_amount")
        .when(expr("(flagged IN (0, 1)) IS NOT TRUE"), "bad_flag")
    )
    content = to_json(struct(*legacy_ledger.columns), {"ignoreNullFields": "false"})
    typed_cols = {"ts": ts, "amount": amount, "flagged": col("flagged") == 1}
    reject_cols = {
        "reject_reason": reason,
        "content": when(reason.isNotNull(), content),
    }
    return legacy_ledger.withColumns(typed_cols | reject_cols).select(
        *TRANSFER_COLUMNS, *reject_cols
    )


def require_valid(conformed: DataFrame) -> DataFrame:
    """Return the transfer columns of conformed lines, failing the job if any line was rejected."""
    reason = col("reject_reason")
    error = raise_error(format_template("Invalid feed record: {reason}", reason=reason))
    validated = conformed.filter(when(reason.isNull(), True).otherwise(error))
    return validated.select(*TRANSFER_COLUMNS)


def summarize_file_validation(conformed: DataFrame) -> DataFrame:
    """Summarize :func:`conform_files` output into a status, record counts and reject reason per file."""
    index = col("record_index")
    invalid_index = when(col("reject_reason").isNotNull(), index)
    is_readable = col("readable")
    status = (
        when(~is_readable, "unreadable")
        .when(count(invalid_index) > 0, "invalid")
        .otherwise("loaded")
    )
    first_error = min_by(
        format_template(
            "{reason} in record {number}", reason=col("reject_reason"), number=index + 1
        ),
        invalid_index,
    )
    return (
        conformed.groupBy("file_id", "received_at", "readable")
        .agg(
            status.alias("status"),
            when(is_readable, count(index)).alias("record_count"),
            when(is_readable, count(invalid_index)).alias("invalid_count"),
            when(is_readable, first_error)
            .otherwise("not a complete JSON array")
            .alias("reason"),
        )
        .drop("readable")
    )


def filter_loadable_records(conformed: DataFrame) -> DataFrame:
    """Filter :func:`conform_files` output to rows from files with no invalid records."""
    is_rejected = col("reject_reason").isNotNull()
    return anti_join(
        conformed.filter(~is_rejected), conformed.filter(is_rejected), "file_id"
    )


def select_new_transfers(
    ledger: DataFrame, batch: DataFrame, order: Sequence[str], rescan: bool = False
) -> DataFrame:
    """Deduplicate a batch to the first row per ``txn_id`` and drop ids already in the ledger.

    Set ``rescan`` if the batch is cheap to read again, so that only rows with potentially
    duplicate ids are shuffled and sorted.
    """
    if rescan:
        unique_rows, duplicate_candidates = split_duplicate_candidates(batch, "txn_id")
        deduplicated = unique_rows.unionByName(
            first_per_key(duplicate_candidates, ["txn_id"], order)
        )
    else:
        deduplicated = first_per_key(batch, ["txn_id"], order)
    return anti_join_history(deduplicated, ledger, "txn_id")


def ledger_count(ledger: DataFrame) -> DataFrame:
    """Return the ledger's row count in a column named ``n``."""
    return ledger.agg(count("*").alias("n"))


def audit_feed_files(conformed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report per-file results for a dry run of loading :func:`conform_files` output in arrival order."""
    inserted_counts = (
        select_new_transfers(
            ledger,
            filter_loadable_records(conformed).select("txn_id", *FILE_ORDER),
            FILE_ORDER,
        )
        .groupBy("file_id")
        .agg(count("*").alias("inserted_count"))
    )
    file_stats = (
        summarize_file_validation(conformed)
        .drop("reason")
        .join(inserted_counts, "file_id", "left")
    )
    running_totals = with_running_totals(
        file_stats.fillna({"inserted_count": 0}),
        ["received_at", "file_id"],
        {"added": col("inserted_count")},
    )
    ignored_count = when(
        col("status") == "loaded", expr("record_count - inserted_count")
    )
    return running_totals.select(
        "file_id",
        "status",
        "record_count",
        "invalid_count",
        "inserted_count",
        ignored_count.otherwise(0).alias("ignored_count"),
        (ledger_count(ledger).scalar() + col("added")).alias("ledger_count"),
    )
