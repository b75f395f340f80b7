"""Sessionize events into episodes, in which consecutive events are at most ``gap`` apart.

Events are pre-aggregated into fragments using time buckets of width ``gap``, so a fragment never
spans an episode boundary. Only fragments are sorted, which reduces a high-volume account to a few
rows per day. Episodes are also valid fragments and can be merged incrementally as events arrive.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from ledgerhound.functions.times import epoch_micros, to_interval, to_micros


def time_bucket(gap: timedelta) -> Column:
    """Return the start of the time bucket containing ``ts``, in epoch microseconds."""
    ts_micros = epoch_micros("ts")
    return ts_micros - pmod(ts_micros, lit(to_micros(gap)))


def aggregate_fragments(
    events: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events per key and ``bucket`` into ``first_ts``, ``last_ts`` and the given measures."""
    return events.groupBy(*keys, time_bucket(gap).alias("bucket")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *[measure.alias(name) for name, measure in measures.items()],
    )


def assign_episodes(
    fragments: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add an ``episode`` column with the start time of each fragment's episode. Fragments may overlap."""
    time_window = Window.partitionBy(*keys).orderBy("first_ts")
    preceding_rows = time_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = col("first_ts") <= F.max("last_ts").over(
        preceding_rows
    ) + to_interval(gap)
    episode_start = when(is_continuation, None).otherwise(col("first_ts"))
    with_starts = fragments.withColumn("episode", episode_start)
    return with_starts.withColumn("episode", F.max("episode").over(time_window))
