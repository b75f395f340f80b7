"""Streaming jobs that ingest and screen incoming transfers."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound import schemas
from ledgerhound.operators.screening import screen_transfers
from ledgerhound.plans.loading import load_lines
from ledgerhound.rules import DEFAULT_RULES, Rules
from ledgerhound.sources.tables import Table, open_existing_table
from ledgerhound.streaming.job import StreamJob, TypedFeedJob
from ledgerhound.streaming.tables import compact_small_folders


class LedgerStream(StreamJob):
    """Loads a stream of JSON lines into the ledger, skipping duplicates and quarantining invalid lines.

    Retrying a batch is idempotent: transfers and rejected lines already stored are skipped. Other
    jobs append to the same ledger, so every batch is deduplicated against the ledger's own IDs.
    """

    input_schema = schemas.FEED_LINES

    def __init__(self, spark: SparkSession, location: str, ledger: str):
        super().__init__(spark, location)
        self.ledger = Table(spark, ledger, schemas.TRANSFERS)
        self.quarantine = Table(
            spark, f"{self.location}/quarantine", schemas.QUARANTINE
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        load_lines(batch_df, self.ledger, self.quarantine)
        compact_small_folders(self.ledger)
        compact_small_folders(self.quarantine)

    def result(self) -> DataFrame:
        return self.ledger.read()


class ScreeningStream(TypedFeedJob):
    """Screens the typed feed and records each matching transfer for review exactly once.

    Every batch is screened against the latest snapshots of the score and network metrics tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        scores: str,
        metrics: str,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, location, rules)
        schema = (
            "txn_id string, received_at timestamp_ntz, account_from string, account_to string, "
            f"amount {schemas.AMOUNT}, reasons string"
        )
        self._scores = open_existing_table(spark, scores, schemas.SCORES)
        self._metrics = open_existing_table(spark, metrics, schemas.METRICS)
        self._hits = self.batch_log("hits", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        hits_df = screen_transfers(
            batch_df, self._scores.read(), self._metrics.read(), self.rules
        )
        self._hits.add(hits_df, batch_id)

    def result(self) -> DataFrame:
        return self._hits.read()
