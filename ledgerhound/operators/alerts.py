"""Structuring, jurisdiction and velocity detectors. Each groups by sender and includes self-transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from ledgerhound.functions.conditions import (
    has_sender,
    is_in_structuring_band,
    is_to_high_risk_country,
)
from ledgerhound.functions.times import to_calendar_day
from ledgerhound.rules import DEFAULT_RULES, Rules


def detect_structuring(transfers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find senders with repeated transfers just under the reporting threshold, over all history."""
    return (
        transfers.filter(has_sender() & is_in_structuring_band(rules))
        .groupBy("account_from")
        .agg(
            count("*").alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            to_calendar_day(F.min("ts")).alias("first_date"),
            to_calendar_day(F.max("ts")).alias("last_date"),
        )
        .filter(col("txn_count") >= rules.min_band_count)
    )


def detect_jurisdiction_exposure(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each sender's exposure to each high-risk country, by currency, however small."""
    return (
        transfers.filter(has_sender() & is_to_high_risk_country(rules))
        .groupBy("account_from", "country", "currency")
        .agg(count("*").alias("txn_count"), F.sum("amount").alias("total_amount"))
    )


def detect_daily_velocity_breaches(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the calendar days on which a sender exceeded ``max_per_day``. Supports streaming input."""
    return (
        transfers.filter(has_sender() & col("ts").isNotNull())
        .groupBy("account_from", to_calendar_day("ts").alias("txn_date"))
        .agg(
            count("*").alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(col("txn_count") > rules.max_per_day)
    )


def get_top_velocity_alerts(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES, limit: int = 10
) -> DataFrame:
    """Return the top velocity breaches by transfer count, breaking ties by lowest account, then earliest day."""
    return (
        detect_daily_velocity_breaches(transfers, rules)
        .drop("txn_date")
        .orderBy(desc("txn_count"), "account_from", "first_ts")
        .limit(limit)
    )


def combine_alerts(
    structuring: DataFrame,
    jurisdiction: DataFrame,
    velocity: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Union the three alert types into one queue. Columns that do not apply to a typology are null."""
    structuring = structuring.withColumns(
        {"typology": lit("structuring"), "currency": lit(rules.band_currency)}
    )
    jurisdiction = jurisdiction.withColumn("typology", lit("jurisdiction"))
    velocity = velocity.withColumns(
        {"typology": lit("velocity"), "txn_date": to_calendar_day("first_ts")}
    )
    return (
        structuring.unionByName(jurisdiction, allowMissingColumns=True)
        .unionByName(velocity, allowMissingColumns=True)
        .select(
            "typology",
            col("account_from").alias("account"),
            "country",
            "currency",
            "txn_date",
            "txn_count",
            "total_amount",
        )
    )
