"""Base classes for streaming jobs.

No job uses a watermark, so Spark never drops late transfers. Jobs keep their state in Spark's
state store and use their tables only as sinks. The sinks are idempotent, so a micro-batch that
Spark retries after a restart takes effect exactly once.
"""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerhound import schemas
from ledgerhound.distributed.scratch import scratch_scope, stored
from ledgerhound.operators.ingest import ARRIVAL_ORDER
from ledgerhound.rules import DEFAULT_RULES, Rules
from ledgerhound.streaming.state import deduplicate_stream
from ledgerhound.streaming.tables import BatchLog, UpsertTable


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under one location."""

    input_schema: str
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.rules = rules

    def live_table(self, name: str, schema: str, *keys: str) -> UpsertTable:
        """Return an upsert table under the job's location, keyed by ``keys``."""
        return UpsertTable(self.spark, f"{self.location}/{name}", schema, keys)

    def batch_log(self, name: str, schema: str) -> BatchLog:
        """Return an append-only table under the job's location."""
        return BatchLog(self.spark, f"{self.location}/{name}", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(self, stream: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start or resume the query on a stream matching ``input_schema``, with an optional trigger."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(self._receive)
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def watch(
        self, input_dir: str, files_per_batch: int = 1000, **trigger_options: Any
    ) -> StreamingQuery:
        """Start or resume the query on Parquet files arriving in ``input_dir``, oldest first."""
        reader = self.spark.readStream.schema(self.input_schema)
        reader = reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        return self.start(reader.parquet(input_dir), **trigger_options)

    def catch_up(self, input_dir: str, files_per_batch: int = 1000) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.watch(input_dir, files_per_batch, availableNow=True).awaitTermination()

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits Spark's state exactly once, even if the sinks skip it.
        # Reading it back in the job's own session enables adaptive query execution.
        with scratch_scope():
            self.process(stored(batch_df, self.spark), batch_id)


class TypedFeedJob(StreamJob):
    """A streaming job that consumes the typed feed, which has at-least-once delivery."""

    input_schema = schemas.PENDING_TRANSFERS

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate by ``txn_id``, keeping the first row to arrive."""
        return deduplicate_stream(stream, "txn_id", ARRIVAL_ORDER)
