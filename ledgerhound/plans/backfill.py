"""Backfill missed daily loads of the typed feed."""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, explode, from_json, lit

from ledgerhound import schemas
from ledgerhound.functions.times import to_calendar_day
from ledgerhound.operators.ingest import ARRIVAL_ORDER, select_new_transfers
from ledgerhound.sources.tables import Table, read_table


def _append_daily_batches(
    ledger: Table, deliveries: DataFrame, received_counts: dict[str, int]
) -> None:
    """Commit each day's new transfers atomically with its load log entry, oldest day first.

    All days are deduplicated against the ledger in one pass, since each transfer is assigned
    to the day of its first arrival.
    """
    manifest = ledger.manifest()
    staging_dir = ledger.new_folder()
    existing_transfers = ledger.read_folders(manifest.folders)
    new_transfers = select_new_transfers(
        existing_transfers,
        deliveries.filter(col("day").isin(*received_counts)),
        ARRIVAL_ORDER,
    )
    new_transfers.select("day", *ledger.columns).write.partitionBy("day").parquet(
        staging_dir
    )
    staged_transfers = ledger.spark.read.schema(f"{ledger.schema}, day string").parquet(
        staging_dir
    )
    inserted_counts = dict(staged_transfers.groupBy("day").count().collect())

    ledger_count = existing_transfers.count()
    for day in sorted(received_counts):
        load_log = manifest.notes.get("load_log", {})
        ledger_count += inserted_counts.get(day, 0)
        entry = {
            "received": received_counts[day],
            "inserted": inserted_counts.get(day, 0)
            + load_log.get(day, {}).get("inserted", 0),
            "ledger": ledger_count,
        }
        new_partitions = [f"{staging_dir}/day={day}"] if day in inserted_counts else []
        manifest = ledger.publish(
            manifest,
            [*manifest.folders, *new_partitions],
            {"load_log": {**load_log, day: entry}},
        )


def _build_load_log(spark: SparkSession, log: dict[str, dict[str, int]]) -> DataFrame:
    log_schema = (
        "map<string, struct<received: bigint, inserted: bigint, ledger: bigint>>"
    )
    exploded_entries = explode(from_json(lit(json.dumps(log)), log_schema)).alias(
        "load_date", "entry"
    )
    return (
        spark.range(0, 1, numPartitions=1)
        .select(exploded_entries)
        .selectExpr(
            "load_date",
            "entry.received AS received_count",
            "entry.inserted AS inserted_count",
            "entry.received - entry.inserted AS ignored_count",
            "entry.ledger AS ledger_count",
        )
    )


def backfill_daily_loads(
    spark: SparkSession, pending: str, ledger: str, log: str, until: date | None = None
) -> DataFrame:
    """Idempotently append each day's deliveries to the ledger and return the load log.

    Days already logged with all their deliveries are skipped, so an interrupted run resumes
    at the first incomplete day. ``until`` is the last day to load, inclusive.
    """
    ledger_table = Table(spark, ledger, schemas.TRANSFERS)
    deliveries = read_table(spark, pending, schemas.PENDING_TRANSFERS)
    if until:
        deliveries = deliveries.filter(to_calendar_day("received_at") <= until)
    deliveries = deliveries.withColumn(
        "day", to_calendar_day("received_at").cast("string")
    )

    load_log = ledger_table.manifest().notes.get("load_log", {})
    daily_counts = deliveries.groupBy("day").agg(count_distinct("arrival_id")).collect()
    incomplete_days = {
        day: count
        for day, count in daily_counts
        if load_log.get(day, {}).get("received", 0) < count
    }
    if incomplete_days:
        _append_daily_batches(ledger_table, deliveries, incomplete_days)

    log_table = Table(spark, log, schemas.LOAD_LOG)
    log_table.replace(
        _build_load_log(spark, ledger_table.manifest().notes.get("load_log", {}))
    )
    return log_table.read()
