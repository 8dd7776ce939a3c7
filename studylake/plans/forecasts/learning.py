"""Train, save and evaluate a binary classifier for an outcome within a fixed horizon.

Training features are computed as of one horizon before the cutoff. Their labels are fully observed
by the cutoff, so no later data leaks into the model or its scores.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from typing import Protocol

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from studylake.sources.files import Files
from studylake.sources.reports import Reports
from studylake.workspace import checkpoint

log = logging.getLogger(__name__)

HORIZON = timedelta(days=21)

_CONSTANT_PROBABILITY = "constant_probability"
_REGULARIZATION = 0.01
# Round probabilities to hide floating-point noise caused by the order of the training rows.
_DECIMALS = 6


class PredictionTask(Protocol):
    """Defines the population, features and label of a prediction problem."""

    def features(self, cutoff: date) -> DataFrame:
        """Return ``student_id`` and numeric features computed from rows before the cutoff."""

    def with_outcome(self, students: DataFrame, cutoff: date) -> DataFrame:
        """Add a binary ``label`` (1.0 or 0.0) for the horizon starting at the cutoff."""


@dataclass(frozen=True)
class ForecastMetrics:
    """Forecast evaluation metrics. ROC AUC is only defined when both classes are present."""

    students: int
    outcome_share: float | None
    mean_probability: float | None
    mean_squared_error: float | None
    area_under_roc: float | None


def forecast(task: PredictionTask, cutoff: date, model_path: str) -> DataFrame:
    """Fit and save a logistic regression, then reload it to predict each student's ``probability``.
    Falls back to the smoothed positive rate unless the training data contains both classes.
    """
    train_cutoff = cutoff - HORIZON
    train_df = checkpoint(task.with_outcome(task.features(train_cutoff), train_cutoff))
    students = task.features(cutoff)
    total, positives = train_df.agg(count(lit(1)), count_if(col("label") == 1)).first()
    if positives in (0, total):
        log.warning(
            "%d of %d past examples are positive; the model is a constant",
            positives,
            total,
        )
        smoothed_rate = (positives + 1) / (total + 2)
        Files(students.sparkSession).write_note(
            f"{model_path}/{_CONSTANT_PROBABILITY}", repr(smoothed_rate)
        )
        return score(students, model_path)

    feature_cols = [name for name in students.columns if name != "student_id"]
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=_REGULARIZATION),
    ]
    Pipeline(stages=stages).fit(train_df).save(model_path)
    return score(students, model_path)


def score(students: DataFrame, model_path: str) -> DataFrame:
    """Predict each student's ``probability`` using a saved model."""
    if constant := Files(students.sparkSession).read_note(
        f"{model_path}/{_CONSTANT_PROBABILITY}"
    ):
        return students.select("student_id", lit(float(constant)).alias("probability"))
    probability = F.round(vector_to_array("probability")[1], _DECIMALS)
    scored_df = PipelineModel.load(model_path).transform(students)
    return scored_df.select("student_id", probability.alias("probability"))


def evaluate_forecast(
    task: PredictionTask, scores: DataFrame, cutoff: date, reports: Reports
) -> ForecastMetrics:
    """Evaluate a forecast against the outcomes observed after the cutoff and save the metrics."""
    labeled_df = checkpoint(task.with_outcome(scores, cutoff))
    error = col("probability") - col("label")
    student_count, positive_rate, mean_probability, mse = labeled_df.agg(
        count(lit(1)), avg("label"), avg("probability"), avg(error * error)
    ).first()
    auc = None
    if positive_rate not in (None, 0, 1):
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labeled_df
        )
    metrics = ForecastMetrics(student_count, positive_rate, mean_probability, mse, auc)
    reports.add("forecast_quality", cutoff=cutoff, **asdict(metrics))
    return metrics
