"""Create a streaming job by name and run it on a folder of incoming Parquet files."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.plans.store import Store
from ledgerhound.rules import DEFAULT_RULES, Rules
from ledgerhound.streaming import alerts, intake, reports
from ledgerhound.streaming.job import StreamJob

type JobName = Literal[
    "ledger",
    "screening",
    "structuring",
    "jurisdiction",
    "velocity",
    "bursts",
    "scores",
    "trend",
    "edges",
]


def create_stream_job(
    spark: SparkSession, job: JobName, store: str, rules: Rules = DEFAULT_RULES
) -> StreamJob:
    """Create the named job, with its tables under the store's ``streams`` folder."""
    paths = Store(store)
    location = f"{paths.streams}/{job}"
    match job:
        case "ledger":
            return intake.LedgerStream(spark, location, paths.ledger)
        case "screening":
            return intake.ScreeningStream(
                spark, location, paths.scores, paths.metrics, rules
            )
        case "edges":
            return reports.EdgeStream(spark, location, paths.ledger)
    standalone_job_classes = {
        "structuring": alerts.StructuringStream,
        "jurisdiction": alerts.JurisdictionStream,
        "velocity": alerts.VelocityStream,
        "bursts": alerts.BurstStream,
        "scores": reports.ScoreStream,
        "trend": reports.DailyTrendStream,
    }
    return standalone_job_classes[job](spark, location, rules)


def run_stream(
    spark: SparkSession,
    job: JobName,
    inbox: str,
    store: str,
    keep_running: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run a streaming job on a folder's new files, once or continuously, and return its output."""
    stream_job = create_stream_job(spark, job, store, rules)
    if keep_running:
        stream_job.watch(inbox).awaitTermination()
    else:
        stream_job.catch_up(inbox)
    return stream_job.result()
