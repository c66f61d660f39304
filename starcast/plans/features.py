"""Jobs that add catalogue, calendar and activity columns to the ratings."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.catalogue import release_year
from starcast.operators import features
from starcast.operators.splits import union_splits
from starcast.plans.inputs import build_feature_splits, load_ratings_and_movies
from starcast.sources.tables import read_table
from starcast.storage.scratch import frees_scratch
from starcast.storage.versions import publish


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join movie titles and genres onto the ratings, keeping ratings of unknown movies."""
    return features.with_catalogue(*load_ratings_and_movies(spark, data_dir))


def rating_calendar(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Athens"
) -> DataFrame:
    """Derive the UTC timestamp, date, year, month and hour, plus the local hour, from each rating's Unix time."""
    return features.with_calendar_features(read_table(spark, data_dir, "ratings"), zone)


def movie_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each movie's release year from the end of its title."""
    movies_df = read_table(spark, data_dir, "movies")
    return movies_df.select(
        "movie_id", "title", release_year("title").alias("release_year")
    )


@frees_scratch
def unsplit_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add genres, movie age, month, hour, and user and movie rating counts to every non-null rating."""
    return features.with_all_features(*load_ratings_and_movies(spark, data_dir))


@frees_scratch
def rating_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a feature table per split; validation gets only genres and movie age, which is all the model needs."""
    split_dfs = publish(build_feature_splits(spark, data_dir)._asdict(), output_dir)
    return union_splits(split_dfs).select("split", *split_dfs["train"].columns)
