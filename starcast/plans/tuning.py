"""Jobs that tune the regularization of the four-effect model and evaluate it on the validation set."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.statistics import zero_small_values
from starcast.models import tuning
from starcast.models.additive import FACTORS
from starcast.models.block_fitting import build_blocks_from_splits
from starcast.models.fitting import fit_additive
from starcast.operators.splits import covered_holdout
from starcast.plans.inputs import load_factor_rows, build_model_splits
from starcast.sources.tables import RATING_COLUMNS
from starcast.storage.scratch import frees_scratch, materialize

_EFFECT_COLUMN_RENAMES = {
    "movie_id_effect": "movie_effect",
    "user_id_effect": "user_effect",
    "genres_effect": "genres_effect",
    "movie_age_effect": "age_effect",
}


@frees_scratch
def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE for 41 lambdas from 0 to 10, and flag the best."""
    train, test, _ = build_model_splits(spark, data_dir)
    return materialize(tuning.lambda_sweep(train, test))


@frees_scratch
def per_factor_lambda_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a separate lambda for each of the four effects by coordinate descent, until convergence."""
    train, test, _ = build_model_splits(spark, data_dir)
    return tuning.lambda_per_factor(train, test)


@frees_scratch
def cross_validate_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each lambda's RMSE over five folds of the development set."""
    return tuning.cross_validate(
        covered_holdout(load_factor_rows(spark, data_dir)).development
    )


@frees_scratch
def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select lambda on the test set, refit, and report the RMSE on the held-out validation set."""
    splits = build_model_splits(spark, data_dir)
    return materialize(
        tuning.validation_report(tuning.tuned_model(splits), splits.validation)
    )


@frees_scratch
def explain_validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each prediction of ``final_validation`` into the global mean and its four effects."""
    splits = build_model_splits(spark, data_dir)
    predictions = (
        tuning.tuned_model(splits)
        .predict(splits.validation)
        .withColumnsRenamed(_EFFECT_COLUMN_RENAMES)
    )
    value_columns = ["mu", *_EFFECT_COLUMN_RENAMES.values(), "prediction"]
    return zero_small_values(
        predictions.select(*RATING_COLUMNS, *value_columns), *value_columns
    )


@frees_scratch
def refit_on_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``final_validation``, but refit the effects on the combined train and test sets."""
    splits = build_model_splits(spark, data_dir)
    with build_blocks_from_splits(FACTORS, splits.train, splits.test) as blocks:
        lam = tuning.best_lambda(
            tuning.lambda_sweep(splits.train, splits.test, blocks=blocks)
        )
        model = fit_additive(splits.development, lam, blocks=blocks)
    return tuning.validation_report(model, splits.validation)
