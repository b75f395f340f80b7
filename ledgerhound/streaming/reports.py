"""Streaming jobs that incrementally update the scores, the daily report and the flow graph."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from ledgerhound import schemas
from ledgerhound.functions.conditions import (
    has_sender,
    is_in_structuring_band,
    is_to_high_risk_country,
)
from ledgerhound.graph.build import attach_risk, build_edges, build_vertices
from ledgerhound.operators.ingest import ARRIVAL_ORDER
from ledgerhound.operators.scoring import compute_scores_from_totals
from ledgerhound.operators.trends import compute_daily_trend, aggregate_daily_volume
from ledgerhound.schemas import TOTAL
from ledgerhound.sources.bundles import save_graph
from ledgerhound.sources.tables import Table, read_table
from ledgerhound.streaming.job import StreamJob, TypedFeedJob
from ledgerhound.streaming.tables import UpsertTable

# approx_top_k counts are exact up to this many distinct days (over 2,000 years).
_MAX_TRACKED_DAYS = 1_000_000
_EDGE_INPUT_SCHEMA = (
    "txn_id string, ts timestamp_ntz, account_from string, account_to string, "
    f"amount {schemas.AMOUNT}"
)


class ScoreStream(StreamJob):
    """Maintains the score table from a deduplicated stream of transfers, which may be out of order.

    The state holds each sender's in-band count, high-risk exposure and daily transfer counts.
    """

    input_schema = schemas.TRANSFERS
    output_mode = "update"

    @cached_property
    def _scores(self) -> UpsertTable:
        return self.live_table("scores", schemas.SCORES, "account")

    def prepare(self, stream: DataFrame) -> DataFrame:
        busiest_day_sql = f"approx_top_k(date(ts), 1, {_MAX_TRACKED_DAYS}) FILTER (WHERE ts IS NOT NULL)"
        high_risk_amount = when(is_to_high_risk_country(self.rules), col("amount"))
        totals_df = (
            stream.filter(has_sender())
            .groupBy(col("account_from").alias("account"))
            .agg(
                count_if(is_in_structuring_band(self.rules)).alias("in_band_count"),
                F.sum(high_risk_amount).cast(TOTAL).alias("exposure"),
                expr(f"get({busiest_day_sql}, 0).count AS max_daily"),
            )
        )
        return compute_scores_from_totals(totals_df, self.rules)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scores.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._scores.read()


class DailyTrendStream(StreamJob):
    """Maintains the daily report from a deduplicated stream of transfers, which may be out of order.

    A late transfer also changes the moving averages of the following days, so the report, which
    has one row per day, is overwritten after every batch.
    """

    input_schema = schemas.TRANSFERS
    output_mode = "complete"

    @cached_property
    def _report(self) -> Table:
        schema = (
            f"txn_date date, daily_txn bigint, daily_amount {TOTAL}, moving_avg_7d {TOTAL}, "
            "day_status string"
        )
        return Table(self.spark, f"{self.location}/report", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate_daily_volume(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._report.replace(compute_daily_trend(batch_df))

    def result(self) -> DataFrame:
        return self._report.read()


class EdgeStream(TypedFeedJob):
    """Maintains the graph's edges, bootstrapped from the ledger and updated from the typed feed.

    The ledger is snapshotted when the job is first created and processed in the first batch,
    ahead of the feed. Transfers are deduplicated across the snapshot and the feed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str, ledger: str):
        super().__init__(spark, location)
        self._history = Table(spark, f"{self.location}/history", _EDGE_INPUT_SCHEMA)
        if not self._history.manifest().folders:
            self._history.replace(read_table(spark, ledger, schemas.TRANSFERS))
        self._edges = self.live_table("edges", schemas.EDGES, "src", "dst")

    def prepare(self, stream: DataFrame) -> DataFrame:
        history_df = self.spark.readStream.schema(_EDGE_INPUT_SCHEMA).parquet(
            self._history.current_folder()
        )
        feed_df = stream.select(*history_df.columns, *ARRIVAL_ORDER)
        return build_edges(
            super().prepare(feed_df.unionByName(history_df, allowMissingColumns=True))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._edges.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._edges.read()

    def save(self, scores_df: DataFrame, graph_location: str) -> None:
        """Save the current edges and their risk-enriched vertices as the graph for the network jobs."""
        edges_df = self.result()
        save_graph(
            attach_risk(build_vertices(edges_df), scores_df), edges_df, graph_location
        )
