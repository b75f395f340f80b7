"""Streaming jobs that raise and update alerts as transfers arrive."""

import sys
from datetime import timedelta
from functools import cached_property, partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nullif, when

from ledgerhound import schemas
from ledgerhound.functions.conditions import has_sender, is_in_structuring_band
from ledgerhound.functions.times import (
    epoch_micros,
    from_epoch_micros,
    to_interval,
    to_micros,
)
from ledgerhound.operators.alerts import (
    detect_daily_velocity_breaches,
    detect_jurisdiction_exposure,
)
from ledgerhound.streaming.job import StreamJob, TypedFeedJob
from ledgerhound.streaming.state import aggregate_with_state
from ledgerhound.streaming.tables import BatchLog, UpsertTable

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOLUME_FIELDS = f"txn_count bigint, total_amount {schemas.TOTAL}"
_NEVER_SENTINEL = 2**62


def _to_single_transfer_runs(transfers_df: DataFrame) -> DataFrame:
    """Convert each transfer to a run of length one. Cents are strings, as sums may overflow 64 bits."""
    ts_micros = coalesce(epoch_micros("ts"), lit(_NEVER_SENTINEL))
    return transfers_df.select(
        "account_from",
        ts_micros.alias("first"),
        ts_micros.alias("last"),
        expr("1L AS txn_count"),
        expr("bigint(amount IS NOT NULL) AS amounts"),
        expr("string(bigint(nvl(amount, 0) * 100)) AS cents"),
    )


def _merge_two_runs(run: tuple, later: tuple) -> tuple:
    start, end, txn_count, amount_count, cents = run
    _, later_end, later_txn_count, later_amount_count, later_cents = later
    total_cents = str(int(cents) + int(later_cents))
    return (
        start,
        max(end, later_end),
        txn_count + later_txn_count,
        amount_count + later_amount_count,
        total_cents,
    )


def _merge_runs_within_gap(gap: int, runs: list[tuple]) -> list[tuple]:
    merged = []
    for run in sorted(runs):
        is_within_gap = merged and run[0] <= merged[-1][1] + gap
        merged.append(_merge_two_runs(merged.pop(), run) if is_within_gap else run)
    return merged


def _merge_runs_from(number: int, runs: list[tuple]) -> list[tuple]:
    """Keep the earliest ``number - 1`` runs separate and merge the rest into a single run."""
    runs = sorted(runs, key=lambda run: (run[0], run[2]))
    earliest = runs[: number - 1]
    rest = runs[number - 1 :]
    return [*earliest, reduce(_merge_two_runs, rest)] if rest else earliest


def _total_amount() -> Column:
    return expr("IF(amounts > 0, CAST(cents AS DECIMAL(28, 0)) * 0.01, NULL)")


class StructuringStream(StreamJob):
    """Detects structuring in a deduplicated stream of transfers, which may be out of order.

    ``third_ts`` is the time at which a sender's in-band transfer count reached ``min_band_count``.
    The state holds at most that many runs per sender.
    """

    input_schema = schemas.TRANSFERS
    output_mode = "update"

    @cached_property
    def _senders(self) -> UpsertTable:
        schema = f"account_from string, {_VOLUME_FIELDS}, third_ts timestamp_ntz"
        return self.live_table("senders", schema, "account_from")

    def prepare(self, stream: DataFrame) -> DataFrame:
        in_band_df = stream.filter(has_sender() & is_in_structuring_band(self.rules))
        return aggregate_with_state(
            _to_single_transfer_runs(in_band_df),
            partial(_merge_runs_from, self.rules.min_band_count),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sender_totals_df = batch_df.groupBy("account_from").agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum(_total_amount()).alias("total_amount"),
            from_epoch_micros(nullif(F.max("first"), lit(_NEVER_SENTINEL))).alias(
                "third_ts"
            ),
        )
        self._senders.add(
            sender_totals_df.filter(col("txn_count") >= self.rules.min_band_count),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._senders.read()


class VelocityStream(StreamJob):
    """Detects daily velocity breaches in a deduplicated stream of transfers, which may be out of order.

    Alerts are emitted without waiting for the day to end, and late-arriving transfers update them.
    """

    input_schema = schemas.TRANSFERS
    output_mode = "update"

    @cached_property
    def _alerts(self) -> UpsertTable:
        schema = (
            f"account_from string, txn_date date, {_VOLUME_FIELDS}, "
            "first_ts timestamp_ntz, last_ts timestamp_ntz"
        )
        return self.live_table("alerts", schema, "account_from", "txn_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return detect_daily_velocity_breaches(stream, self.rules)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


class JurisdictionStream(TypedFeedJob):
    """Tracks running exposure to high-risk countries from the typed feed, which may contain duplicates."""

    output_mode = "update"

    @cached_property
    def _exposure(self) -> UpsertTable:
        schema = (
            f"account_from string, country string, currency string, {_VOLUME_FIELDS}"
        )
        return self.live_table(
            "exposure", schema, "account_from", "country", "currency"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return detect_jurisdiction_exposure(super().prepare(stream), self.rules)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._exposure.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._exposure.read()


class BurstStream(TypedFeedJob):
    """Sessionizes each sender's transfers into runs and flags runs with too many transfers.

    Runs may span calendar days. Transfers with no sender or timestamp, or that arrive more than
    ``max_delay`` late, are excluded and recorded in ``set_aside``. Runs below the threshold stay
    in the state, because a later transfer may merge two of them.
    """

    output_mode = "update"
    max_gap = timedelta(hours=3)
    max_delay = timedelta(hours=24)

    @cached_property
    def _runs(self) -> UpsertTable:
        schema = f"account_from string, first_ts timestamp_ntz, last_ts timestamp_ntz, {_VOLUME_FIELDS}"
        return self.live_table("runs", schema, "account_from")

    @cached_property
    def set_aside(self) -> BatchLog:
        """The table of excluded transfers, each with its exclusion ``reason``."""
        schema = f"{self.input_schema}, reason string"
        return self.batch_log("set_aside", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        exclusion_reason = (
            when(~has_sender(), "no_sender")
            .when(col("ts").isNull(), "no_time")
            .when(col("received_at") > col("ts") + to_interval(self.max_delay), "late")
        )
        validated_df = super().prepare(stream).withColumn("reason", exclusion_reason)
        single_runs_df = _to_single_transfer_runs(validated_df.filter("reason IS NULL"))
        merged_runs_df = aggregate_with_state(
            single_runs_df, partial(_merge_runs_within_gap, to_micros(self.max_gap))
        )
        bursts_df = merged_runs_df.filter(
            col("txn_count") > self.rules.max_per_day
        ).select(
            "account_from",
            from_epoch_micros(col("first")).alias("first_ts"),
            from_epoch_micros(col("last")).alias("last_ts"),
            "txn_count",
            _total_amount().alias("total_amount"),
        )
        return bursts_df.unionByName(
            validated_df.dropna(subset="reason"), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside.add(batch_df.dropna(subset="reason"), batch_id)
        self._runs.add(batch_df.filter("reason IS NULL"), batch_id)

    def result(self) -> DataFrame:
        return self._runs.read()
