"""Jobs that fit the additive model and report its effects."""

from pyspark.sql import DataFrame, SparkSession

from starcast.models.backfitting import backfit
from starcast.models.diagnostics import build_shrinkage_report
from starcast.models.fitting import fit_additive
from starcast.models.selection import count_effects
from starcast.plans.inputs import materialize_model_rows, build_model_splits
from starcast.storage.scratch import frees_scratch


@frees_scratch
def fit_plain_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unregularized movie, user, genres and age effects, fitted sequentially on the train set."""
    return fit_additive(build_model_splits(spark, data_dir).train, lam=0).listing()


@frees_scratch
def fit_count_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effects of user and movie rating counts on the residuals of the four main effects."""
    return count_effects(build_model_splits(spark, data_dir).train)


@frees_scratch
def backfit_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four effects after ten backfitting iterations over all ratings."""
    return backfit(materialize_model_rows(spark, data_dir)).listing()


@frees_scratch
def shrinkage_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much regularization shrinks the effects of movies, users, genres and ages with few ratings."""
    return build_shrinkage_report(materialize_model_rows(spark, data_dir))
