"""Predict which senders are likely to be confirmed as suspicious, using analyst decisions as labels."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    log1p,
    when,
    zeroifnull,
    zip_with,
)

from ledgerhound.distributed.scratch import checkpointed
from ledgerhound.functions.conditions import (
    has_sender,
    is_in_structuring_band,
    is_to_high_risk_country,
)
from ledgerhound.functions.times import to_calendar_day
from ledgerhound.models.classifier import (
    Predictions,
    fit_probability_expression,
    evaluate_predictions,
)
from ledgerhound.operators.calibration import get_latest_case_outcomes
from ledgerhound.rules import DEFAULT_RULES, Rules


def build_sender_features(
    transfers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each sender's ``features`` array from its log-transformed totals and daily maxima."""
    abs_amount = F.abs("amount").cast("double")
    metrics = {
        "transfers": count("*"),
        "volume": F.sum(abs_amount),
        "in_band": count_if(is_in_structuring_band(rules)),
        "above_band": count_if(abs_amount > rules.band_high),
        "exposure": F.sum(when(is_to_high_risk_country(rules), abs_amount)),
        "flags": count_if("flagged"),
    }
    daily_metrics = (
        transfers.filter(has_sender())
        .groupBy(col("account_from").alias("account"), to_calendar_day("ts"))
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    totals_and_peaks = [
        aggregate(name) for name in metrics for aggregate in (F.sum, F.max)
    ]
    feature_cols = [log1p(zeroifnull(value)) for value in totals_and_peaks]
    return daily_metrics.groupBy("account").agg(array(*feature_cols).alias("features"))


def _dot_product(coefficients: Column) -> Column:
    products = zip_with("features", coefficients, lambda value, weight: value * weight)
    return F.aggregate(products, lit(0.0), lambda acc, x: acc + x)


def predict_case_outcomes(
    transfers: DataFrame,
    decisions: DataFrame,
    test_from: date,
    rules: Rules = DEFAULT_RULES,
) -> Predictions:
    """Return ``account, subset, probability`` for every sender, to prioritise the review queue.

    The model is fitted only on the ``train`` subset: outcomes decided before ``test_from``.
    Later outcomes are ``test``, and all other senders are ``unreviewed``.
    """
    subset = (
        when(col("decided_at").isNull(), "unreviewed")
        .when(to_calendar_day("decided_at") < test_from, "train")
        .otherwise("test")
    )
    senders = checkpointed(
        build_sender_features(transfers, rules)
        .join(get_latest_case_outcomes(decisions), "account", "left")
        .select(
            "account",
            "features",
            subset.alias("subset"),
            expr("int(confirmed) AS label"),
        )
    )
    train_df = senders.filter("subset = 'train'").sortWithinPartitions("account")
    train_df = train_df.withColumn("weight", lit(1))
    estimator = LogisticRegression(regParam=0.05, tol=1e-4)
    scored_df = senders.withColumn(
        "probability", fit_probability_expression(train_df, estimator, _dot_product)
    )
    test_metrics = evaluate_predictions(scored_df.filter("subset = 'test'"))
    return Predictions(
        scored_df.select("account", "subset", "probability"), test_metrics
    )
