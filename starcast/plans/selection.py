"""Jobs that select the model's factors. All fit on the train set and evaluate on the test set."""

from pyspark.sql import DataFrame, SparkSession

from starcast.models import selection
from starcast.operators.features import with_activity_counts
from starcast.plans.inputs import build_feature_splits, build_model_splits
from starcast.session import run_in_parallel
from starcast.storage.scratch import frees_scratch, materialize


@frees_scratch
def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one unregularized effect at a time and report whether each lowers the test error."""
    train_df, test_df = _build_comparison_sets(spark, data_dir)
    return materialize(selection.compare_ladder(train_df, test_df))


@frees_scratch
def model_gain_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each added factor's gain is statistically significant, using a paired comparison of test rows."""
    train_df, test_df = _build_comparison_sets(spark, data_dir)
    return selection.ladder_significance(train_df, test_df)


@frees_scratch
def count_models_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate the two activity count factors using train-set counts for the test rows, for a fair comparison."""
    train_df, test_df = _build_comparison_sets(spark, data_dir)
    return selection.compare_count_sources(train_df, test_df)


@frees_scratch
def factor_subset_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all 15 non-empty subsets of the four factors."""
    train_df, test_df, _ = build_model_splits(spark, data_dir)
    return selection.subset_errors(train_df, test_df)


@frees_scratch
def factor_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all 24 orders in which the four effects can be fitted."""
    train_df, test_df, _ = build_model_splits(spark, data_dir)
    return selection.order_errors(train_df, test_df)


@frees_scratch
def forward_factor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run greedy forward selection over eight candidate factors until none lowers the test error."""
    train_df, test_df = _materialize_features(spark, data_dir)
    return selection.forward_selection(train_df, test_df)


def _build_comparison_sets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the train set and the materialized test set with its own activity counts.

    The train set's activity counts are computed as a by-product of fitting.
    """
    train_df, test_df, _ = build_model_splits(spark, data_dir)
    return train_df, materialize(with_activity_counts(test_df.drop("ts")))


def _materialize_features(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize the train and test features to avoid rejoining the counts on every pass."""
    train_df, test_df, _ = build_feature_splits(spark, data_dir)
    return run_in_parallel(
        spark, materialize, (train_df.drop("ts"), test_df.drop("ts"))
    )
