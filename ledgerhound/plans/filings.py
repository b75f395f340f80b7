"""Regulatory filings for transfers at or above the reporting threshold.

Filing 0 covers the ledger, and each delivery day gets the next number. Filings are immutable and
committed atomically with their log entry, so an interrupted run resumes at the first missing one.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, lit, size

from ledgerhound import schemas
from ledgerhound.distributed.ordering import with_running_total_per_key
from ledgerhound.functions.times import to_calendar_day
from ledgerhound.operators.ingest import ARRIVAL_ORDER, select_new_transfers
from ledgerhound.sources.tables import Table, read_table

REPORTING_CURRENCY = "PLN"
REPORTING_THRESHOLD = 15_000

_FILING_LOG_SCHEMA = (
    f"filing_no int, received_on string, txn_count bigint, total_amount {schemas.TOTAL}"
)


@dataclass(frozen=True)
class FilingReport:
    """Line items of all filings, and a log with one row per filing, including empty filings."""

    lines: DataFrame
    log: DataFrame


def _assign_filing_days(
    transfers: DataFrame, deliveries: DataFrame, filing_days: dict[int, str | None]
) -> DataFrame:
    """Assign each new transfer to the earliest filing dated on or after its arrival.

    Ledger transfers are assigned to filing 0 if it is in ``filing_days``.
    """
    dated_filings = {filing_no: day for filing_no, day in filing_days.items() if day}
    filing_dates = array(*map(lit, dated_filings.values())).cast("array<date>")
    filing_offset = size(
        F.filter(filing_dates, lambda day: day < to_calendar_day("received_at"))
    )
    new_transfers = select_new_transfers(transfers, deliveries, ARRIVAL_ORDER)
    assigned = new_transfers.withColumn(
        "filing_no", min(dated_filings, default=0) + filing_offset
    ).select(*transfers.columns, "filing_no")
    return (
        assigned.union(transfers.withColumn("filing_no", lit(0)))
        if 0 in filing_days
        else assigned
    )


def _publish_filings(
    table: Table, reportable: DataFrame, filing_days: dict[int, str | None]
) -> None:
    """Number and stage the missing filings' lines in one pass, then commit each filing in order."""
    manifest = table.manifest()
    staging_dir = table.new_folder()
    unfiled = reportable.join(
        table.read_folders(manifest.folders), "txn_id", "left_anti"
    )
    sort_keys = [asc_nulls_last("ts"), "txn_id"]
    lines = with_running_total_per_key(
        unfiled, ["filing_no"], sort_keys, lit(1), "line_no"
    )
    lines = lines.selectExpr(
        *schemas.build_cast_exprs(table.schema), "filing_no AS filing"
    )
    lines.write.partitionBy("filing").parquet(staging_dir)

    totals_df = (
        table.read_folders([staging_dir])
        .groupBy("filing_no")
        .agg(F.count("*"), F.sum("amount"))
    )
    totals_by_filing = {
        filing_no: (count, total) for filing_no, count, total in totals_df.collect()
    }
    for filing_no, day in filing_days.items():
        count, total = totals_by_filing.get(filing_no, (0, 0))
        filing_log = [
            *manifest.notes.get("log", []),
            [filing_no, day, count, str(total)],
        ]
        new_partitions = [f"{staging_dir}/filing={filing_no}"] if count else []
        manifest = table.publish(
            manifest, [*manifest.folders, *new_partitions], {"log": filing_log}
        )


def file_large_transfers(
    spark: SparkSession,
    ledger: str,
    pending: str,
    output: str,
    threshold: Decimal = Decimal(REPORTING_THRESHOLD),
    until: date | None = None,
) -> FilingReport:
    """File each PLN transfer at or above ``threshold`` exactly once, through the day ``until``.

    Deliveries are deduplicated by keeping each transfer's first arrival. A late transfer whose
    day has already been filed goes into the next filing. The ledger is snapshotted on the first
    run, so deliveries loaded into it afterwards are still filed.
    """
    filings_table = Table(spark, output, schemas.FILINGS)
    ledger_snapshot = (
        Table(spark, f"{filings_table.location}/_ledger", schemas.TRANSFERS)
        .start_from(ledger)
        .read()
    )
    deliveries = read_table(spark, pending, schemas.PENDING_TRANSFERS)
    if until:
        deliveries = deliveries.filter(to_calendar_day("received_at") <= until)

    filing_log = filings_table.manifest().notes.get("log", [])
    last_filed_day = max((day for _, day, _, _ in filing_log if day), default="")
    delivery_days = sorted(
        str(day)
        for day, in deliveries.select(to_calendar_day("received_at"))
        .distinct()
        .collect()
    )
    unfiled_days = ([] if filing_log else [None]) + [
        day for day in delivery_days if day > last_filed_day
    ]
    if unfiled_days:
        filing_days = dict(enumerate(unfiled_days, len(filing_log)))
        is_reportable = (col("currency") == REPORTING_CURRENCY) & (
            col("amount") >= lit(threshold)
        )
        _publish_filings(
            filings_table,
            _assign_filing_days(ledger_snapshot, deliveries, filing_days).filter(
                is_reportable
            ),
            filing_days,
        )

    log_rows = [
        (*entry, Decimal(total))
        for *entry, total in filings_table.manifest().notes["log"]
    ]
    return FilingReport(
        filings_table.read(), spark.createDataFrame(log_rows, _FILING_LOG_SCHEMA)
    )
