"""Queries that backtest the forecasts at a historical cutoff on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studylake.plans.forecasts.learning import (
    HORIZON,
    PredictionTask,
    forecast,
    evaluate_forecast,
)
from studylake.plans.forecasts.questions import FirstPaymentTask, InactivityTask
from studylake.sources.reports import Reports
from studylake.sources.tables import (
    STORED_RUN_DATE,
    read_sessions,
    read_table,
    read_tables,
)
from studylake.workspace import checkpoint, materialize, new_temp_path

BACKTEST_CUTOFF = STORED_RUN_DATE - HORIZON


def predict_first_payment(
    spark: SparkSession, sf_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict the probability that a student who has never paid does so within three weeks."""
    tables = read_tables(spark, sf_dir, "students", "subscriptions", "page_events")
    return _backtest(spark, FirstPaymentTask(*tables), cutoff)


def predict_inactive_students(
    spark: SparkSession, sf_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict the probability that a recently active student has no session for three weeks."""
    sessions = materialize(read_sessions(spark, sf_dir))
    task = InactivityTask(sessions, read_table(spark, sf_dir, "page_events"))
    return _backtest(spark, task, cutoff)


def _backtest(spark: SparkSession, task: PredictionTask, cutoff: date) -> DataFrame:
    model_path = new_temp_path(spark, "model")
    scores = checkpoint(forecast(task, cutoff, model_path))
    evaluate_forecast(task, scores, cutoff, Reports(spark, model_path))
    return scores
