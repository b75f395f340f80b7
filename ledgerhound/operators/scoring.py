"""Explainable risk scores: three signals per sender, their points, a level and an audit trail.

All signals come from one scan of the ledger, aggregated by sender and day and then by sender.
Both steps use partial aggregation, so a skewed account shuffles only one row per day per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    format_number,
    greatest,
    least,
    lit,
    when,
)

from ledgerhound.distributed.joins import semi_join
from ledgerhound.functions.conditions import (
    has_sender,
    is_in_structuring_band,
    is_to_high_risk_country,
)
from ledgerhound.functions.text import format_template
from ledgerhound.functions.times import to_calendar_day
from ledgerhound.rules import DEFAULT_RULES, HIGH, LOW, MEDIUM, Rules
from ledgerhound.schemas import TOTAL

# Audit trail entry templates, in concatenation order.
STRUCTURING_ENTRY_TEMPLATE = "structuring ({value} txn, +{points})"
COUNTRY_ENTRY_TEMPLATE = "high-risk country ({value}, +{points})"
VELOCITY_ENTRY_TEMPLATE = "velocity ({value} txn/day, +{points})"
ENTRY_SEPARATOR = " | "

_INT32_MIN = -(2**31)


def aggregate_sender_days(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the rule metrics per sender and day. A null timestamp gives a null ``txn_date``.

    The metrics are additive across any partitioning of the ledger.
    """
    return (
        transfers.filter(has_sender())
        .groupBy(
            col("account_from").alias("account"),
            to_calendar_day("ts").alias("txn_date"),
        )
        .agg(
            count("ts").alias("dated_count"),
            count_if(is_in_structuring_band(rules)).alias("in_band_count"),
            F.sum(when(is_to_high_risk_country(rules), col("amount"))).alias(
                "exposure"
            ),
        )
    )


def aggregate_sender_totals(sender_days: DataFrame) -> DataFrame:
    """Aggregate each sender's in-band count, exposure and maximum daily count, before thresholds."""
    return sender_days.groupBy("account").agg(
        F.sum("in_band_count").alias("in_band_count"),
        F.sum("exposure").cast(TOTAL).alias("exposure"),
        F.max("dated_count").alias("max_daily"),
    )


def apply_thresholds(
    totals: DataFrame, min_band_count: int | Column, max_per_day: int | Column
) -> DataFrame:
    """Convert totals to signals by nulling the values that do not trigger their rule.

    Any non-null exposure is a signal, even if it is zero or negative.
    """
    in_band_count = col("in_band_count")
    max_daily = col("max_daily")
    return totals.withColumns(
        {
            "in_band_count": when(in_band_count >= min_band_count, in_band_count),
            "max_daily": when(max_daily > max_per_day, max_daily),
        }
    )


def has_signal() -> Column:
    """Return a predicate that is true if any rule fired, whether or not it earns points."""
    return coalesce("in_band_count", "exposure", "max_daily").isNotNull()


def filter_alerted_totals(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply the thresholds to sender totals and keep the rows with at least one signal."""
    return apply_thresholds(totals, rules.min_band_count, rules.max_per_day).filter(
        has_signal()
    )


def find_alerted_accounts(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the senders with at least one signal. Signals that did not fire are null."""
    return filter_alerted_totals(
        aggregate_sender_totals(aggregate_sender_days(transfers, rules)), rules
    )


def compute_structuring_signal(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the structuring-band transfer count of each sender that reaches ``min_band_count``."""
    signals = find_alerted_accounts(
        transfers.filter(is_in_structuring_band(rules)), rules
    )
    return signals.select("account", col("in_band_count").alias("txn_count")).dropna()


def compute_jurisdiction_signal(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the total amount each sender sent to high-risk countries, across currencies."""
    signals = find_alerted_accounts(
        transfers.filter(is_to_high_risk_country(rules)), rules
    )
    return signals.select("account", "exposure").dropna()


def compute_velocity_signal(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the maximum daily transfer count of each sender that exceeded the daily limit."""
    totals = aggregate_sender_totals(aggregate_sender_days(transfers, rules))
    return totals.select("account", "max_daily").filter(
        col("max_daily") > rules.max_per_day
    )


def _country_points(rules: Rules) -> Column:
    """Return the exact capped points for ``exposure``, with no lower bound for negative values."""
    exposure = coalesce("exposure", lit(0))
    uncapped_points = (
        exposure - exposure % rules.exposure_per_point
    ) / rules.exposure_per_point
    return least(uncapped_points.cast("decimal(28,0)"), lit(rules.country_cap))


def with_points(signals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each signal's capped points and their sum, ``score``. A null signal earns 0.

    The columns are 32-bit integers to match the score table. Refunds of over ten trillion would
    underflow them, so points are clamped to the int32 minimum; :func:`audit_trail` stays exact.
    """

    def clamp_points(points: Column, cap: int) -> Column:
        capped_points = least(coalesce(points, lit(0)), lit(cap))
        return greatest(capped_points, lit(_INT32_MIN)).cast("int")

    structuring_points = col("in_band_count") * rules.points_per_band_transfer
    velocity_points = col("max_daily") * rules.points_per_daily_transfer
    total_points = expr("structuring_points + country_points + velocity_points")
    return signals.withColumns(
        {
            "structuring_points": clamp_points(
                structuring_points, rules.structuring_cap
            ),
            "country_points": clamp_points(_country_points(rules), rules.country_cap),
            "velocity_points": clamp_points(velocity_points, rules.velocity_cap),
        }
    ).withColumn("score", least(total_points, lit(rules.max_score)))


def risk_level(rules: Rules = DEFAULT_RULES) -> Column:
    """Map the ``score`` column to a risk level."""
    score = col("score")
    return (
        when(score >= rules.high_from, HIGH)
        .when(score >= rules.medium_from, MEDIUM)
        .otherwise(LOW)
    )


def audit_trail(rules: Rules = DEFAULT_RULES) -> Column:
    """Build the audit trail string, listing the value and points of each non-null signal."""
    formatted_exposure = format_number(bround("exposure", 0), 0)
    return concat_ws(
        ENTRY_SEPARATOR,
        format_template(
            STRUCTURING_ENTRY_TEMPLATE,
            value=col("in_band_count"),
            points=col("structuring_points"),
        ),
        format_template(
            COUNTRY_ENTRY_TEMPLATE,
            value=formatted_exposure,
            points=_country_points(rules),
        ),
        format_template(
            VELOCITY_ENTRY_TEMPLATE,
            value=col("max_daily"),
            points=col("velocity_points"),
        ),
    )


def compute_account_signals(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each alerted sender's signals, points and score as numeric columns."""
    return with_points(find_alerted_accounts(transfers, rules), rules)


def compute_scores_from_totals(
    totals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the score table from the output of :func:`aggregate_sender_totals`."""
    return with_points(filter_alerted_totals(totals, rules), rules).select(
        "account",
        "score",
        risk_level(rules).alias("level"),
        audit_trail(rules).alias("signals"),
    )


def compute_scores_from_days(
    sender_days: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the score table from the output of :func:`aggregate_sender_days`."""
    return compute_scores_from_totals(aggregate_sender_totals(sender_days), rules)


def compute_risk_scores(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score each alerted sender, returning ``account, score, level, signals``."""
    return compute_scores_from_days(aggregate_sender_days(transfers, rules), rules)


def compute_scores_for_accounts(
    transfers: DataFrame, accounts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run :func:`compute_risk_scores` for ``accounts``, filtering out other senders at the scan."""
    senders = accounts.select(col("account").alias("account_from"))
    return compute_risk_scores(semi_join(transfers, senders, "account_from"), rules)
