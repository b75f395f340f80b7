"""Risk score auditing: supporting transfers, score history and score table comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, min_by, struct, when

from ledgerhound.distributed.joins import skew_join
from ledgerhound.functions.conditions import (
    is_in_structuring_band,
    is_risky,
    is_to_high_risk_country,
)
from ledgerhound.functions.text import matching_condition_names
from ledgerhound.functions.times import to_calendar_day
from ledgerhound.operators.scoring import (
    filter_alerted_totals,
    risk_level,
    aggregate_sender_days,
    with_points,
)
from ledgerhound.rules import DEFAULT_RULES, Rules


def collect_alert_evidence(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per signal and supporting transfer.

    Velocity evidence comes from the sender's highest-count day, with ties broken by earliest date.
    """
    peak_day_sort_key = struct(-col("dated_count"), "txn_date")
    totals = (
        aggregate_sender_days(transfers, rules)
        .groupBy("account")
        .agg(
            F.sum("in_band_count").alias("in_band_count"),
            F.sum("exposure").alias("exposure"),
            F.max("dated_count").alias("max_daily"),
            min_by("txn_date", peak_day_sort_key).alias("busiest_day"),
        )
    )
    candidates = transfers.select(
        "txn_id",
        col("account_from").alias("account"),
        "ts",
        "amount",
        is_in_structuring_band(rules).alias("in_band"),
        is_to_high_risk_country(rules).alias("listed"),
    )
    typologies = matching_condition_names(
        {
            "structuring": col("in_band") & col("in_band_count").isNotNull(),
            "jurisdiction": col("listed") & col("amount").isNotNull(),
            "velocity": (to_calendar_day("ts") == col("busiest_day"))
            & col("max_daily").isNotNull(),
        }
    )
    return skew_join(
        candidates, filter_alerted_totals(totals, rules), "account"
    ).select(explode(typologies).alias("typology"), "txn_id", "account", "ts", "amount")


def build_score_history(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row for each day on which an account was first scored or its score changed.

    Scores are computed as of the end of each day, excluding transfers with a null timestamp.
    The windows run over daily totals, so even a skewed account has only one row per day.
    """
    date_window = Window.partitionBy("account").orderBy("txn_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = aggregate_sender_days(
        transfers.filter(col("ts").isNotNull()), rules
    ).select(
        "account",
        "txn_date",
        F.sum("in_band_count").over(cumulative_window).alias("in_band_count"),
        F.sum("exposure").over(cumulative_window).alias("exposure"),
        F.max("dated_count").over(cumulative_window).alias("max_daily"),
    )
    return (
        with_points(filter_alerted_totals(running_totals, rules), rules)
        .select(
            "account",
            col("txn_date").alias("as_of_date"),
            "score",
            risk_level(rules).alias("level"),
            lag("score").over(date_window).alias("previous_score"),
        )
        .filter("score IS DISTINCT FROM previous_score")
    )


def compare_scores(stored_scores: DataFrame, recomputed_scores: DataFrame) -> DataFrame:
    """Compare two score tables. STALE marks stored-only rows, which an upsert would not remove."""
    old_df = stored_scores.selectExpr(
        "account", "score AS old_score", "level AS old_level"
    )
    new_df = recomputed_scores.selectExpr(
        "account", "score AS new_score", "level AS new_level"
    )
    old_score = col("old_score")
    new_score = col("new_score")
    change_type = (
        when(old_score.isNull(), "NEW")
        .when(new_score.isNull(), "STALE")
        .when(new_score > old_score, "RAISED")
        .when(new_score < old_score, "LOWERED")
        .otherwise("SAME")
    )
    needs_draft = when(is_risky("old_level"), False).when(is_risky("new_level"), True)
    return old_df.join(new_df, "account", "full").withColumns(
        {"movement": change_type, "needs_new_draft": needs_draft.otherwise(False)}
    )
