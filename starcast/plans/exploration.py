"""Exploratory analysis jobs that profile the ratings and identify features worth modelling."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import profiles, trends
from starcast.operators.features import (
    NUMERIC_FEATURES,
    with_all_features,
    with_catalogue,
)
from starcast.operators.sampling import sample_with_features
from starcast.operators.splits import covered_holdout
from starcast.plans.inputs import (
    build_model_splits,
    load_non_null_ratings,
    load_ratings_and_movies,
)
from starcast.sources.tables import RATING_COLUMNS, read_table
from starcast.storage.scratch import frees_scratch, materialize
from starcast.storage.versions import publish


@frees_scratch
def development_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the development set's shape, mean rating and number of genre combinations."""
    development_df = covered_holdout(load_non_null_ratings(spark, data_dir)).development
    return profiles.overview(
        with_catalogue(development_df, read_table(spark, data_dir, "movies"))
    )


@frees_scratch
def development_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six rows of the development set in a deterministic order."""
    preview_df = materialize(
        profiles.preview(
            covered_holdout(load_non_null_ratings(spark, data_dir)).development
        )
    )
    return with_catalogue(preview_df, read_table(spark, data_dir, "movies"))


@frees_scratch
def grouped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 10% sample of each movie's train rows, with features computed on the full train set."""
    return sample_with_features(build_model_splits(spark, data_dir).train)


@frees_scratch
def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample's mean rating for each value of the five numeric features."""
    return profiles.feature_profile(grouped_sample(spark, data_dir))


@frees_scratch
def group_mean_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sampled rating with its group's mean rating for each of the five numeric features."""
    with_means_df = profiles.with_group_means(
        materialize(grouped_sample(spark, data_dir))
    )
    return with_means_df.select(
        *RATING_COLUMNS, *(f"avg_by_{feature}" for feature in NUMERIC_FEATURES)
    )


@frees_scratch
def explore_feature_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sample's five rating profiles and return a least-squares trend line for each."""
    return trends.trend_lines(
        publish({"profiles": rating_profile(spark, data_dir)}, output_dir)["profiles"]
    )


@frees_scratch
def rating_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's trend line and 95% confidence band, evaluated at 80 points for plotting."""
    return trends.trend_bands(rating_profile(spark, data_dir))


@frees_scratch
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the five numeric features and the rating, over all ratings."""
    return profiles.correlations(
        with_all_features(*load_ratings_and_movies(spark, data_dir))
    )


@frees_scratch
def genre_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings per individual genre label, to show whether genre combinations are worth splitting."""
    return profiles.label_profile(*load_ratings_and_movies(spark, data_dir))
