"""Queries that run each streaming job to completion on a replay of its archived feed."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.distributed.scratch import new_scratch_path
from ledgerhound.operators.ingest import ARRIVAL_ORDER, LINE_ORDER
from ledgerhound.sources.dataset import load, get_table_path, create_working_copy
from ledgerhound.streaming import alerts, intake, reports
from ledgerhound.streaming.replay import replay


def stream_ledger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON Lines feed into a copy of the ledger and return it."""
    ledger = create_working_copy(spark, data_dir, "transfers")
    job = intake.LedgerStream(spark, new_scratch_path(spark, "stream"), ledger.location)
    return replay(job, load(spark, data_dir, "feed_lines"), LINE_ORDER)


def stream_transfer_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen incoming transfers for risky accounts, blind-spot senders and high-risk countries."""
    scores_path = get_table_path(data_dir, "stored_scores")
    metrics_path = get_table_path(data_dir, "stored_metrics")
    job = intake.ScreeningStream(
        spark, new_scratch_path(spark, "stream"), scores_path, metrics_path
    )
    return replay(job, load(spark, data_dir, "pending_transfers"), ARRIVAL_ORDER)


def stream_structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return structuring alerts, each with the timestamp of the transfer that triggered it."""
    job = alerts.StructuringStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, load(spark, data_dir, "transfers"))


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per sender and date that exceeds the daily transfer limit."""
    job = alerts.VelocityStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, load(spark, data_dir, "transfers"))


def stream_jurisdiction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure to high-risk countries over the deduplicated pending transfers."""
    job = alerts.JurisdictionStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, load(spark, data_dir, "pending_transfers"), ARRIVAL_ORDER)


def stream_activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the pending transfers by sender to detect bursts of activity."""
    job = alerts.BurstStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, load(spark, data_dir, "pending_transfers"), ARRIVAL_ORDER)


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the score table incrementally, starting from an empty table."""
    job = reports.ScoreStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, load(spark, data_dir, "transfers"))


def stream_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily report incrementally as transfers arrive."""
    job = reports.DailyTrendStream(spark, new_scratch_path(spark, "stream"))
    return replay(job, load(spark, data_dir, "transfers"))


def stream_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending transfers into the ledger's graph edges and return the result."""
    ledger_path = get_table_path(data_dir, "transfers")
    job = reports.EdgeStream(spark, new_scratch_path(spark, "stream"), ledger_path)
    return replay(job, load(spark, data_dir, "pending_transfers"), ARRIVAL_ORDER)
