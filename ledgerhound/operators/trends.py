"""Transfer volume trends. Daily series exclude null timestamps and are not gap-filled.

All windows run over daily aggregates, so their size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    posexplode,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from ledgerhound.distributed.joins import skew_join
from ledgerhound.functions.conditions import is_risky
from ledgerhound.functions.money import rounded_mean
from ledgerhound.functions.times import to_calendar_day
from ledgerhound.schemas import TOTAL

CORRIDOR_COLUMNS = ("month_start", "country", "currency", "channel")

# An HLL sketch with 2**14 buckets estimates distinct counts with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def aggregate_daily_volume(transfers: DataFrame, *group_columns: str) -> DataFrame:
    """Count and sum transfers by day and ``group_columns``. Supports streaming DataFrames."""
    return (
        transfers.filter(col("ts").isNotNull())
        .groupBy(*group_columns, to_calendar_day("ts").alias("txn_date"))
        .agg(count("*").alias("daily_txn"), F.sum("amount").alias("daily_amount"))
    )


def _rolling_sum_and_count(
    date_window: WindowSpec, window_size: int
) -> tuple[Column, Column]:
    frame = date_window.rowsBetween(1 - window_size, Window.currentRow)
    return F.sum("daily_amount").over(frame).cast(TOTAL), count("daily_amount").over(
        frame
    )


def compute_daily_trend(
    daily_volume: DataFrame,
    window_size: int = 7,
    factor: int = 2,
    round_baseline: bool = True,
) -> DataFrame:
    """Compare each day of :func:`aggregate_daily_volume` with the prior day and a moving average.

    The average covers the last ``window_size`` days with transfers, including the current one.
    A day is an ANOMALY if it exceeds ``factor`` times that average. The comparison uses the
    average rounded to the cent, or the unrounded average if ``round_baseline`` is false.
    """
    date_window = Window.orderBy("txn_date")
    rolling_sum, rolling_count = _rolling_sum_and_count(date_window, window_size)
    amount = col("daily_amount")
    previous_amount = lag("daily_amount").over(date_window)
    moving_avg = rounded_mean(rolling_sum, rolling_count, TOTAL)
    is_anomaly = (
        amount > moving_avg * factor
        if round_baseline
        else amount * rolling_count > rolling_sum * factor
    )
    return daily_volume.select(
        "txn_date",
        "daily_txn",
        "daily_amount",
        previous_amount.alias("prev_day_amount"),
        (amount - previous_amount).cast(TOTAL).alias("day_over_day_change"),
        moving_avg.alias("moving_avg_7d"),
        when(is_anomaly, "ANOMALY").otherwise("NORMAL").alias("day_status"),
    )


def detect_account_daily_anomalies(
    transfers: DataFrame, window_size: int = 7, factor: int = 2
) -> DataFrame:
    """Return the days on which a sender's outflow exceeds ``factor`` times its moving average."""
    valid_transfers = transfers.filter(
        "account_from IS NOT NULL AND amount IS NOT NULL"
    )
    rolling_sum, rolling_count = _rolling_sum_and_count(
        Window.partitionBy("account_from").orderBy("txn_date"), window_size
    )
    amount = col("daily_amount")
    return (
        aggregate_daily_volume(valid_transfers, "account_from")
        .withColumn("moving_avg", rounded_mean(rolling_sum, rolling_count, TOTAL))
        .filter((amount > 0) & (amount > col("moving_avg") * factor))
    )


def estimate_active_accounts(transfers: DataFrame) -> DataFrame:
    """Estimate the distinct accounts that sent or received, per day and over the trailing 30 days.

    Builds one HyperLogLog sketch per day and merges the sketches over the trailing window.
    """
    transfer_legs = transfers.filter(col("ts").isNotNull()).select(
        to_calendar_day("ts").alias("txn_date"),
        posexplode(array("account_from", "account_to")).alias("side", "account"),
    )
    # Hash the account first, because the sketch ignores empty strings.
    account_hash = when(col("account").isNotNull(), xxhash64("account"))
    daily_sketches = transfer_legs.groupBy("txn_date").agg(
        count_if(col("side") == 0).alias("txn_count"),
        hll_sketch_agg(account_hash, _HLL_LG_CONFIG_K).alias("sketch"),
    )
    trailing_window = Window.orderBy(unix_date("txn_date")).rangeBetween(
        -29, Window.currentRow
    )
    return daily_sketches.select(
        "txn_date",
        "txn_count",
        hll_sketch_estimate("sketch").alias("active_accounts"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "active_30d"
        ),
    )


def build_corridor_rollup(transfers: DataFrame, scores: DataFrame) -> DataFrame:
    """Roll up volume, senders and risky senders' transfers by month, country, currency and channel.

    ``depth`` is the number of grouping columns in a row, which distinguishes a subtotal from a
    group with null keys. Transfers are pre-aggregated per sender before the rollup.
    """
    sender_totals = (
        transfers.withColumn("month_start", trunc(to_calendar_day("ts"), "month"))
        .groupBy(*CORRIDOR_COLUMNS, col("account_from").alias("account"))
        .agg(count("*").alias("sent"), F.sum("amount").alias("amount"))
    )
    risky_accounts = scores.filter(is_risky()).select(
        "account", lit(True).alias("risky")
    )
    return (
        skew_join(sender_totals, risky_accounts, "account", "left")
        .rollup(*CORRIDOR_COLUMNS)
        .agg(
            (len(CORRIDOR_COLUMNS) - bit_count(grouping_id())).alias("depth"),
            F.sum("sent").alias("txn_count"),
            F.sum("amount").cast(TOTAL).alias("total_amount"),
            count_distinct("account").alias("senders"),
            F.sum(when(col("risky"), col("sent")).otherwise(0)).alias(
                "risky_txn_count"
            ),
        )
        .select(
            "depth",
            *CORRIDOR_COLUMNS,
            "txn_count",
            "total_amount",
            "senders",
            "risky_txn_count"
        )
    )
