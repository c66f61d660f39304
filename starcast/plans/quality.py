"""Jobs that profile data quality, scale and graph connectivity before modelling."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import audits, graph, sketches, titles
from starcast.operators.features import with_catalogue
from starcast.plans.inputs import load_ratings_and_movies
from starcast.sources.tables import read_table
from starcast.storage.scratch import frees_scratch


@frees_scratch
def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates, unknown movies and invalid release years, all of which silently affect a model."""
    return audits.audit_rating_quality(*load_ratings_and_movies(spark, data_dir))


@frees_scratch
def repeated_title_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with near-duplicate titles, since a movie with several ids has its ratings split across them."""
    return titles.find_near_duplicate_titles(read_table(spark, data_dir, "movies"))


@frees_scratch
def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ratings to the 5-core of the user-movie graph, where every node has at least five neighbours."""
    return graph.filter_to_k_core(read_table(spark, data_dir, "ratings"))


@frees_scratch
def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph; effects are comparable only within a component."""
    return graph.find_connected_components(read_table(spark, data_dir, "ratings"))


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, movies and genre combinations per year and overall."""
    return sketches.estimate_distinct_per_year(
        with_catalogue(*load_ratings_and_movies(spark, data_dir))
    )


@frees_scratch
def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of ratings per user, ratings per movie, movie age and the rating itself."""
    return sketches.estimate_activity_quantiles(
        *load_ratings_and_movies(spark, data_dir)
    )


@frees_scratch
def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that account for at least 0.5% of all ratings, with approximate counts."""
    return sketches.find_most_rated_movies(read_table(spark, data_dir, "ratings"))
