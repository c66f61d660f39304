"""Input loading and preparation shared across jobs."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.models.additive import FACTORS, AdditiveModel
from starcast.models.fitting import fit_additive
from starcast.models.store import ModelStore
from starcast.operators.features import with_explored_features, with_movie_features
from starcast.operators.partitions import repartition_if_small
from starcast.operators.splits import Splits, three_way_split
from starcast.session import run_in_parallel
from starcast.sources.tables import read_table, filter_rated
from starcast.storage.scratch import materialize, resolve_output_dir


def load_ratings_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the ``ratings`` and ``movies`` tables."""
    return read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")


def load_non_null_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the non-null ratings, repartitioning small inputs to parallelize work that costs far more than the scan."""
    return repartition_if_small(filter_rated(read_table(spark, data_dir, "ratings")))


def load_factor_rows(
    spark: SparkSession, data_dir: str, keep_ts: bool = True
) -> DataFrame:
    """Load the non-null ratings and add the remaining model factors, ``genres`` and ``movie_age``."""
    return with_movie_features(
        load_non_null_ratings(spark, data_dir),
        read_table(spark, data_dir, "movies"),
        keep_ts,
    )


def materialize_model_rows(
    spark: SparkSession, data_dir: str, keep_ts: bool = True
) -> DataFrame:
    """Materialize the output of ``load_factor_rows`` for fitting, which scans it repeatedly and does not need ``ts``."""
    return materialize(load_factor_rows(spark, data_dir, keep_ts))


def build_model_splits(spark: SparkSession, data_dir: str) -> Splits:
    """Split the output of ``load_factor_rows`` into train, test and validation sets."""
    return three_way_split(load_factor_rows(spark, data_dir))


def build_feature_splits(spark: SparkSession, data_dir: str) -> Splits:
    """Build the model splits and add month, hour and activity counts to the train and test sets."""
    return with_exploration_features(build_model_splits(spark, data_dir))


def build_train_features(
    spark: SparkSession, data_dir: str, without: Sequence[str] = ()
) -> DataFrame:
    """Build only the train set of ``build_feature_splits``, excluding the columns in ``without``."""
    return with_explored_features(
        build_model_splits(spark, data_dir).train, without=without
    )


def with_exploration_features(splits: Splits, zone: str = "UTC") -> Splits:
    """Add the exploration features to the train and test sets, with counts per split and the hour in ``zone``."""
    add_features = partial(with_explored_features, zone=zone)
    train_df, test_df = run_in_parallel(
        splits.train.sparkSession, add_features, (splits.train, splits.test)
    )
    return splits._replace(train=train_df, test=test_df)


def load_or_publish_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> AdditiveModel:
    """Load the four-effect model from ``model_dir``, first fitting and publishing one on all ratings if none exists.

    The model's ``catalogue`` falls back to the ``movies`` table if it was published without one.
    """
    store = ModelStore(spark, resolve_output_dir(spark, model_dir))
    if store.is_empty():
        store.publish(
            fit_additive(materialize_model_rows(spark, data_dir, keep_ts=False))
        )
    model = store.load()
    if tuple(model.factors) != FACTORS:
        raise ValueError(
            f"the model in {model_dir} has the factors {model.factors}, but this job needs {FACTORS}"
        )
    return replace(
        model, catalogue=model.catalogue or read_table(spark, data_dir, "movies")
    )
