"""Predict which transfers are likely to be flagged, using historical flags as labels."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    floor,
    get,
    lit,
    log10,
    pmod,
)

from ledgerhound.distributed.scratch import checkpointed
from ledgerhound.functions.conditions import (
    is_in_structuring_band,
    is_to_high_risk_country,
)
from ledgerhound.models.classifier import (
    Predictions,
    fit_probability_expression,
    evaluate_predictions,
)
from ledgerhound.rules import DEFAULT_RULES, Rules

NUM_HASH_FEATURES = 1024


def _categorical_features(rules: Rules) -> dict[str, Column]:
    """Return a transfer's categorical features. Feature hashing handles nulls and unseen codes."""
    magnitude = floor(log10("amount") * 2).cast("string")
    is_high_risk = is_to_high_risk_country(rules)
    return {
        "magnitude": magnitude,
        "in_band": is_in_structuring_band(rules),
        "listed": is_high_risk,
        "currency": col("currency"),
        "country": col("country"),
        "channel": col("channel"),
        "route": concat_ws("/", magnitude, "channel", "currency"),
        "exposure": concat_ws("/", magnitude, is_high_risk),
    }


def predict_transfer_flags(
    transfers: DataFrame, scored_from: date, rules: Rules = DEFAULT_RULES
) -> Predictions:
    """Train on transfers before ``scored_from`` and return ``txn_id, probability`` from that day on.

    Transfers with identical features are pre-aggregated, so training runs on thousands of weighted
    rows regardless of ledger size. Flags in the scoring period are used only for evaluation.
    """
    bucket_cols = {
        f"{name}_slot": pmod(F.hash(lit(name), feature), lit(NUM_HASH_FEATURES))
        for name, feature in _categorical_features(rules).items()
    }
    hashed_df = transfers.withColumns(
        {**bucket_cols, "label": col("flagged").cast("int")}
    )
    is_train = col("ts") < lit(scored_from.isoformat()).cast("timestamp_ntz")

    bucket_count_sql = " + ".join(
        f"int({bucket_col} = i)" for bucket_col in bucket_cols
    )
    weighted_df = (
        hashed_df.filter(is_train)
        .groupBy("label", *bucket_cols)
        .agg(count("*").alias("weight"))
    )
    features = expr(
        f"transform(sequence(0, {NUM_HASH_FEATURES - 1}), i -> double({bucket_count_sql}))"
    )
    train_df = weighted_df.sortWithinPartitions("label", *bucket_cols).withColumn(
        "features", features
    )
    probability = fit_probability_expression(
        checkpointed(train_df),
        LogisticRegression(regParam=1e-5, standardization=False, tol=1e-4),
        lambda coefficients: sum(
            get(coefficients, bucket_col) for bucket_col in bucket_cols
        ),
    )
    scored_df = hashed_df.filter(~is_train).withColumn("probability", probability)
    return Predictions(
        scored_df.select("txn_id", "probability"), evaluate_predictions(scored_df)
    )
