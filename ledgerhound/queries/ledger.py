"""Queries for ledger ingestion, export and data quality checks."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerhound import schemas
from ledgerhound.distributed.scratch import checkpointed, new_scratch_path
from ledgerhound.operators import ingest, quality
from ledgerhound.plans import backfill, loading
from ledgerhound.plans.store import Store
from ledgerhound.sources.dataset import load, get_table_path, create_working_copy
from ledgerhound.sources.feeds import read_payloads
from ledgerhound.sources.tables import Table

logger = logging.getLogger(__name__)


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed file atomically and return the resulting ledger."""
    ledger = create_working_copy(spark, data_dir, "transfers")
    feed_path = get_table_path(data_dir, "feed_files")
    quarantine_path = new_scratch_path(spark, "quarantine")
    report = loading.load_ledger(
        spark, feed_path, ledger.location, quarantine_path, layout="archive"
    )
    logger.info("%s", report)
    return ledger.read()


def export_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as JSON, then read it back and return the validated rows."""
    ledger_path = get_table_path(data_dir, "transfers")
    export_path = loading.export_ledger(
        spark, ledger_path, new_scratch_path(spark, "export")
    )
    return ingest.require_valid(ingest.conform_lines(read_payloads(spark, export_path)))


def restore_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as JSON array files and return a new ledger loaded from them."""
    ledger_path = get_table_path(data_dir, "transfers")
    store = Store(new_scratch_path(spark, "store"))
    export_path = loading.export_ledger(
        spark, ledger_path, new_scratch_path(spark, "export"), "arrays"
    )
    logger.info(
        "%s", loading.load_ledger(spark, export_path, store.ledger, store.quarantine)
    )
    return Table(spark, store.ledger, schemas.TRANSFERS).read()


def conform_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON feed line with its typed transfer or the reason it was quarantined."""
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"), schemas.QUARANTINE)
    conformed, _ = loading.screen_lines(load(spark, data_dir, "feed_lines"), quarantine)
    return conformed.drop("received_at")


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed file's load status, inserted row count and resulting ledger row count."""
    conformed = ingest.conform_files(load(spark, data_dir, "feed_files"))
    validation_results = conformed.select(
        *ingest.FILE_ORDER, "readable", "reject_reason", "txn_id"
    )
    return ingest.audit_feed_files(
        checkpointed(validation_results), load(spark, data_dir, "transfers")
    )


def daily_load_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ledger from the typed feed in daily batches and return the load log."""
    ledger = create_working_copy(spark, data_dir, "transfers")
    pending_path = get_table_path(data_dir, "pending_transfers")
    log_path = new_scratch_path(spark, "load-log")
    return backfill.backfill_daily_loads(spark, pending_path, ledger.location, log_path)


def new_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers that loading the typed feed would append."""
    ledger = load(spark, data_dir, "transfers")
    pending = load(spark, data_dir, "pending_transfers")
    new_rows = ingest.select_new_transfers(ledger, pending, ingest.ARRIVAL_ORDER)
    return new_rows.select(*schemas.TRANSFER_COLUMNS)


def ledger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers in the ledger."""
    return ingest.ledger_count(load(spark, data_dir, "transfers"))


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resent transfers whose values differ from the version retained in the ledger."""
    pending = load(spark, data_dir, "pending_transfers")
    return quality.find_resend_conflicts(pending, load(spark, data_dir, "transfers"))


def late_day_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate previously reported days to include late-arriving transfers."""
    pending = load(spark, data_dir, "pending_transfers")
    return quality.compute_late_day_restatement(
        pending, load(spark, data_dir, "transfers")
    )


def ledger_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid values per ledger column."""
    return quality.profile_ledger_quality(load(spark, data_dir, "transfers"))


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments posted under different transaction IDs."""
    return quality.find_duplicate_postings(load(spark, data_dir, "transfers"))
