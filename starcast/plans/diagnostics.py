"""Evaluation and error analysis jobs for the four-effect model at its default lambda."""

from pyspark.sql import DataFrame, SparkSession

from starcast.models import backtests, diagnostics
from starcast.models.evaluation import summarize_errors
from starcast.models.fitting import fit_additive
from starcast.operators.splits import union_splits
from starcast.plans.inputs import load_factor_rows, build_model_splits
from starcast.sources.tables import RATING_COLUMNS
from starcast.storage.scratch import frees_scratch


@frees_scratch
def predict_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train set and predict every test rating, falling back to the mean if an effect is missing."""
    return _predict_test_set(spark, data_dir).select(
        *RATING_COLUMNS, "prediction", "fallback"
    )


@frees_scratch
def regularized_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's training error with its test error."""
    train, test, _ = build_model_splits(spark, data_dir)
    train_and_test = union_splits({"train": train, "test": test}).drop("ts")
    return summarize_errors(fit_additive(train).predict(train_and_test), "split")


@frees_scratch
def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error and bias by genres, movie age, year, month and hour."""
    return diagnostics.compute_errors_by_segment(_predict_test_set(spark, data_dir))


@frees_scratch
def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings for each half-star bin of the test predictions."""
    return diagnostics.compute_calibration(_predict_test_set(spark, data_dir))


@frees_scratch
def fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which missing effects make test predictions fall back to the mean, and the resulting error."""
    return diagnostics.summarize_fallback_causes(_predict_test_set(spark, data_dir))


@frees_scratch
def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the absolute test error for each rating value."""
    return diagnostics.estimate_error_quantiles(_predict_test_set(spark, data_dir))


@frees_scratch
def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error when training on 10% to 100% of the train set, in steps of 10%."""
    train, test, _ = build_model_splits(spark, data_dir)
    return backtests.compute_learning_curve(train, test)


@frees_scratch
def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, evaluating each year with a model fitted on all earlier years."""
    return backtests.backtest_by_year(load_factor_rows(spark, data_dir))


def _predict_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, _ = build_model_splits(spark, data_dir)
    return fit_additive(train).predict(test)
