"""Order-dependent calculations that never process a whole table or group in one task.

An unpartitioned window runs in a single task, as does each hot key of a partitioned window. The
scans here instead range-partition the rows into balanced slices, compute within each slice, and
propagate one summary row per slice to later slices. There are at most as many slices as shuffle
partitions, which bounds the size of the broadcast summaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from ledgerhound.distributed.partitions import get_shuffle_partitions
from ledgerhound.distributed.scratch import checkpointed

type Order = Sequence[Column | str]


def _assign_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``_slice`` (the range partition ID) and ``_place`` (consecutive within each slice)."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range bounds are sampled, so checkpoint to keep the slices stable across both reads.
    return checkpointed(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )


def _cumulative_window(*keys: str) -> WindowSpec:
    window = Window.partitionBy(*keys, "_slice").orderBy("_place")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_slices_window() -> WindowSpec:
    return Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)


def _with_tie_offsets(summaries: DataFrame) -> DataFrame:
    """Add the previous slice's last value and the number of rows ranked ahead of that value."""
    tie_offset = (
        "min(_rows_before + _last._place - _first) OVER (PARTITION BY _last.value)"
    )
    return (
        summaries.selectExpr(
            "*", "sum(_size) OVER (ORDER BY _slice) - _size AS _rows_before"
        )
        .selectExpr("*", f"{tie_offset} AS _ahead")
        .selectExpr(
            "*", "lag(struct(_last.value, _ahead)) OVER (ORDER BY _slice) AS _tie"
        )
    )


def with_running_totals(
    df: DataFrame,
    order_by: Order,
    values: Mapping[str, Column],
    rank_by: str | None = None,
) -> DataFrame:
    """Add running totals over all rows in the given order, treating nulls as 0.

    Each name in ``values`` produces two columns: ``name``, the sum up to and including the row,
    and ``name_overall``, the grand total. If the first sort column is descending with nulls last,
    passing its name as ``rank_by`` also adds a ``rank`` column, with gaps after ties.
    """
    zero = lit(0)
    sliced_df = _assign_slices(df, order_by).withColumns(
        {n: coalesce(v, zero) for n, v in values.items()}
    )
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = _preceding_slices_window()
    running_window = _cumulative_window()
    grand_totals = {
        f"{name}_overall": F.sum(name).over(global_window) for name in values
    }
    offsets = struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in values]
    )
    summaries = sliced_df.groupBy("_slice").agg(
        *[F.sum(name).alias(name) for name in values],
        expr("count(*) AS _size"),
        expr("min(_place) AS _first"),
        expr(f"min(struct({rank_by or 0} AS value, _place)) AS _last"),
    )
    summaries = summaries.withColumns({"_before": offsets, **grand_totals}).drop(
        *values
    )
    new_columns = {
        n: F.sum(n).over(running_window) + coalesce(f"_before.{n}", zero)
        for n in values
    }
    if rank_by:
        summaries = _with_tie_offsets(summaries)
        new_columns["rank"] = expr(
            f"""coalesce(IF(_tie.value <=> {rank_by}, _tie._ahead + 1, NULL),
                _rows_before + rank() OVER (PARTITION BY _slice ORDER BY {rank_by} DESC))"""
        )
    joined_df = sliced_df.join(broadcast(summaries), "_slice")
    return joined_df.withColumns(new_columns).select(
        *df.columns, *new_columns, *grand_totals
    )


def with_running_total_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add a running total per key, treating nulls as 0."""
    sliced_df = _assign_slices(df, [*keys, *order_by]).withColumn(
        output_col, coalesce(value, lit(0))
    )
    key = struct(*keys)
    summaries = (
        sliced_df.groupBy("_slice", *keys)
        .agg(F.sum(output_col).alias("_sum"), F.max("_place").alias("_end"))
        .groupBy("_slice")
        .agg(max_by(key, "_end").alias("key"), max_by("_sum", "_end").alias("_sum"))
        .selectExpr("*", "sum(_sum) OVER (PARTITION BY key ORDER BY _slice) AS total")
        .selectExpr(
            "_slice", "lag(struct(key, total)) OVER (ORDER BY _slice) AS _before"
        )
    )
    offset = when(col("_before.key") == key, col("_before.total")).otherwise(0)
    return (
        sliced_df.withColumn(
            output_col, F.sum(output_col).over(_cumulative_window(*keys))
        )
        .join(broadcast(summaries), "_slice")
        .select(*df.columns, (col(output_col) + offset).alias(output_col))
    )


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order, beginning at ``start``."""
    sliced_df = _assign_slices(df, order_by)
    offsets = (
        sliced_df.groupBy("_slice")
        .agg(expr("count(*) AS size"), expr("max(_place) + 1 AS end"))
        .selectExpr("_slice", "sum(size) OVER (ORDER BY _slice) - end AS _shift")
    )
    joined_df = sliced_df.join(broadcast(offsets), "_slice")
    return joined_df.select(
        *df.columns, expr(f"_place + _shift + {start}").alias(output_col)
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the last non-null value per key, up to and including each row."""
    sliced_df = _assign_slices(df, [*keys, *order_by]).withColumn(output_col, value)
    key = struct(*keys)
    non_null_position = when(col(output_col).isNotNull(), col("_place"))
    summaries = (
        sliced_df.groupBy("_slice")
        .agg(
            max_by(struct(key.alias("key"), output_col), non_null_position).alias(
                "_last"
            )
        )
        .select(
            "_slice",
            last("_last", True).over(_preceding_slices_window()).alias("_before"),
        )
    )
    previous_value = when(col("_before.key") == key, col(f"_before.{output_col}"))
    return (
        sliced_df.withColumn(
            output_col, last(output_col, True).over(_cumulative_window(*keys))
        )
        .join(broadcast(summaries), "_slice")
        .select(*df.columns, coalesce(output_col, previous_value).alias(output_col))
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``position`` column.

    For small ``n``, Spark applies the limit in each task before the shuffle, so skew is harmless.
    For larger ``n``, a first pass over salted keys has the same effect.
    """

    def take_top_n(candidates_df: DataFrame, partition_by: Order) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates_df.withColumn("position", position).filter(
            col("position") <= n
        )

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_n(
            df, [*keys, pmod(xxhash64(*df.columns), get_shuffle_partitions(spark))]
        )
    return take_top_n(df, keys)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def sort_by_measures_desc(df: DataFrame, *measures: str) -> DataFrame:
    """Sort a report by its measures (descending, nulls last), then by its first column."""
    return df.orderBy(*map(desc, measures), df.columns[0])
