"""Per-sender reports. Transfer counts include self-transfers and rows with a null amount."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    lit,
    size,
    when,
)

from ledgerhound.distributed.ordering import with_running_totals
from ledgerhound.functions.conditions import has_sender, is_to_high_risk_country
from ledgerhound.functions.money import rounded_mean, format_percent, rounded_ratio
from ledgerhound.functions.times import to_calendar_day, epoch_micros, to_micros
from ledgerhound.rules import DEFAULT_RULES, NO_ALERT, Rules
from ledgerhound.schemas import TOTAL

_MICROS_PER_DAY = to_micros(timedelta(days=1))


def aggregate_sender_activity(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the per-sender statistics used by the reports in this module.

    Currency, country and channel have low cardinality, so their distinct counts use
    ``collect_set`` and the aggregation needs only one shuffle.
    """
    return (
        transfers.filter(has_sender())
        .groupBy("account_from")
        .agg(
            count("*").alias("total_txn"),
            count("amount").alias("amount_count"),
            count_if(is_to_high_risk_country(rules)).alias("high_risk_txn_count"),
            F.sum("amount").cast(TOTAL).alias("total_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *[
                size(collect_set(col_name)).cast("bigint").alias(f"{col_name}_count")
                for col_name in ("currency", "country", "channel")
            ],
        )
    )


def build_account_profiles(
    activity: DataFrame,
    high_value_threshold: int = 100_000,
    medium_value_threshold: int = 50_000,
) -> DataFrame:
    """Build each sender's profile and value segment from :func:`aggregate_sender_activity`.

    ``active_days`` is the time between the first and last transfer in fractional days. If it
    is zero or null, the daily rate treats all of the sender's transfers as made in one day.
    """
    span_micros = epoch_micros("last_ts") - epoch_micros("first_ts")
    total_txn = col("total_txn").cast("decimal(19,0)")
    total_amount = col("total_amount")
    segment = (
        when(total_amount > high_value_threshold, "HIGH VALUE")
        .when(total_amount > medium_value_threshold, "MEDIUM VALUE")
        .otherwise("STANDARD")
    )
    daily_rate = coalesce(
        rounded_ratio(total_txn * _MICROS_PER_DAY, col("span")), total_txn
    )
    return activity.withColumn("span", span_micros).select(
        "account_from",
        "total_txn",
        "total_amount",
        rounded_mean(total_amount, col("amount_count")).alias("avg_amount"),
        "min_amount",
        "max_amount",
        "currency_count",
        "country_count",
        "channel_count",
        to_calendar_day("first_ts").alias("first_txn_date"),
        to_calendar_day("last_ts").alias("last_txn_date"),
        (col("span") / _MICROS_PER_DAY).alias("active_days"),
        daily_rate.alias("avg_txn_per_day"),
        segment.alias("value_segment"),
    )


def build_account_risk_view(activity: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join the output of :func:`aggregate_sender_activity` to the stored risk scores."""
    sender_scores = scores.withColumnRenamed("account", "account_from")
    return activity.join(sender_scores, "account_from", "left").select(
        "account_from",
        "total_txn",
        "total_amount",
        col("country_count").alias("countries_used"),
        col("currency_count").alias("currencies_used"),
        "high_risk_txn_count",
        coalesce("score", lit(0)).alias("risk_score"),
        coalesce("level", lit(NO_ALERT)).alias("risk_level"),
        coalesce("signals", lit("-")).alias("signals"),
    )


def aggregate_sender_turnover(transfers: DataFrame) -> DataFrame:
    """Compute the subset of :func:`aggregate_sender_activity` used for ranking, in one shuffle."""
    return (
        transfers.filter(has_sender())
        .groupBy("account_from")
        .agg(count("*").alias("total_txn"), F.sum("amount").alias("total_amount"))
    )


def rank_accounts(turnover: DataFrame) -> DataFrame:
    """Rank senders by turnover, with their share and cumulative share of the grand total.

    Ties share a rank and leave a gap, as in SQL ``RANK``. The cumulative share breaks ties
    by account.
    """
    ranked = with_running_totals(
        turnover.select("account_from", "total_txn", "total_amount"),
        [desc_nulls_last("total_amount"), "account_from"],
        {"running": col("total_amount")},
        rank_by="total_amount",
    )
    grand_total = col("running_overall")
    return ranked.select(
        "account_from",
        col("total_txn").alias("txn_count"),
        "total_amount",
        col("rank").alias("amount_rank"),
        format_percent(col("total_amount"), grand_total).alias("share"),
        format_percent(col("running"), grand_total).alias("cumulative_share"),
    )
