"""The logistic regression behind both supervised models, and its evaluation."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

from ledgerhound.models.convergence import MOST_ITERATIONS, require_convergence


@dataclass(frozen=True)
class EvaluationMetrics:
    """How well held-out rows were ranked. The area is ``None`` unless both classes occur."""

    positives: int
    negatives: int
    area_under_roc: float | None


@dataclass(frozen=True)
class Predictions:
    """Rows with a ``probability``, and its quality on those that the model has not seen."""

    rows: DataFrame
    quality: EvaluationMetrics


def _count_classes(rows: DataFrame, weight: str) -> tuple[int, int]:
    sizes = rows.selectExpr(
        f"sum(label * {weight})", f"sum((1 - label) * {weight})"
    ).first()
    return sizes[0] or 0, sizes[1] or 0


def fit_probability_expression(
    training: DataFrame,
    learner: LogisticRegression,
    weighted_sum: Callable[[Column], Column],
) -> Column:
    """Learn from a ``features`` array, a 0 or 1 ``label`` and a ``weight``.

    The model is returned as a plain expression, so scoring stays in generated code.
    ``weighted_sum`` applies an array of coefficients to the row being scored. If the training
    rows lack a class, the probability is their positive share.
    """
    positives, negatives = _count_classes(training, "weight")
    if not (positives and negatives):
        return lit(1.0 if positives else 0.0)
    vectors = training.withColumn("features", array_to_vector("features"))
    model = learner.setWeightCol("weight").setMaxIter(MOST_ITERATIONS).fit(vectors)
    require_convergence("Logistic regression", model.summary.totalIterations)
    log_odds = weighted_sum(lit(model.coefficients.toArray())) + model.intercept
    return 1 / (1 + exp(-log_odds))


def evaluate_predictions(held_out: DataFrame) -> EvaluationMetrics:
    """Compare each row's ``probability`` with its 0 or 1 ``label``."""
    positives, negatives = _count_classes(held_out, "1")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    area = evaluator.evaluate(held_out) if positives and negatives else None
    return EvaluationMetrics(positives, negatives, area)
