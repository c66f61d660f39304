"""Data quality checks on the inputs and splits, for issues that silently affect a model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, stddev

from starcast.functions.calendar import utc_year
from starcast.functions.sql import literal
from starcast.operators.features import extract_movie_attributes
from starcast.operators.partitions import union_all
from starcast.operators.splits import Splits, union_splits
from starcast.sources.tables import RATING_COLUMNS
from starcast.storage.scratch import materialize

QUALITY_COUNTS = (
    "n_rows",
    "null_ratings",
    "extra_copies",
    "repeated_pairs",
    "unknown_movie_rows",
    "no_genres_rows",
    "no_year_rows",
    "negative_age_rows",
    "unrated_movies",
)
BALANCE_MEASURES = (
    "n_rows",
    "n_users",
    "n_movies",
    "avg_rating",
    "sd_rating",
    "unseen_user_rows",
    "unseen_movie_rows",
    "seen_pair_rows",
)


def audit_rating_quality(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row of ``QUALITY_COUNTS`` over all ratings. A rating may contribute to several counts."""
    counts = union_all(
        [_count_duplicates_per_pair(ratings), _count_issues_per_movie(ratings, movies)]
    )
    return counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in QUALITY_COUNTS)
    )


def compute_split_balance(splits: Splits) -> DataFrame:
    """Return ``BALANCE_MEASURES`` per non-empty split.

    The last three count the rows whose user or movie is missing from the train set, and the rows whose
    (user, movie) pair also appears in it, which is data leakage that affects the score.
    """
    splits_df = materialize(
        union_splits(splits._asdict()).select("split", "user_id", "movie_id", "rating")
    )
    rating_stats = splits_df.groupBy("split").agg(
        count("*").alias("n_rows"),
        avg("rating").alias("avg_rating"),
        stddev("rating").alias("sd_rating"),
    )
    user_stats = _compute_train_overlap(splits_df, "user_id").selectExpr(
        "split", "n_keys AS n_users", "unseen AS unseen_user_rows"
    )
    movie_stats = _compute_train_overlap(splits_df, "movie_id").selectExpr(
        "split", "n_keys AS n_movies", "unseen AS unseen_movie_rows"
    )
    pair_stats = _compute_train_overlap(splits_df, "user_id", "movie_id").selectExpr(
        "split", "seen AS seen_pair_rows"
    )
    per_split = union_all([rating_stats, user_stats, movie_stats, pair_stats]).groupBy(
        "split"
    )
    return per_split.agg(*(F.max(name).alias(name) for name in BALANCE_MEASURES))


def _count_duplicates_per_pair(ratings: DataFrame) -> DataFrame:
    distinct_df = ratings.groupBy(*RATING_COLUMNS).agg(count("*").alias("copies"))
    return distinct_df.groupBy("user_id", "movie_id").agg(
        expr("sum(copies - 1) AS extra_copies"),
        expr("int(count(*) > 1) AS repeated_pairs"),
    )


def _count_issues_per_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count quality issues per movie, pre-aggregating by movie and year to avoid skew in the catalogue join."""
    per_year = ratings.groupBy("movie_id", utc_year("ts").alias("rating_year")).agg(
        count("*").alias("n"), count("rating").alias("n_rated")
    )
    joined = per_year.join(
        extract_movie_attributes(movies).withColumn("listed", lit(True)),
        "movie_id",
        "full",
    )
    return joined.groupBy("movie_id").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(n - n_rated) AS null_ratings"),
        expr("sum(n) FILTER (WHERE listed IS NULL) AS unknown_movie_rows"),
        expr(
            "sum(n) FILTER (WHERE listed AND coalesce(genres, '') = '') AS no_genres_rows"
        ),
        expr("sum(n) FILTER (WHERE listed AND release_year IS NULL) AS no_year_rows"),
        expr("sum(n) FILTER (WHERE release_year > rating_year) AS negative_age_rows"),
        expr(
            "int(bool_or(listed) AND coalesce(sum(n_rated), 0) = 0) AS unrated_movies"
        ),
    )


def _compute_train_overlap(df: DataFrame, *keys: str) -> DataFrame:
    """Count, per split, the distinct ``keys`` and the rows whose key is seen or unseen in the train set."""
    per_key = df.groupBy(*keys).agg(
        *(expr(f"count_if(split = {literal(s)}) AS {s}") for s in Splits._fields)
    )
    return (
        per_key.withColumn("in_train", expr("train > 0"))
        .unpivot("in_train", list(Splits._fields), "split", "n")
        .filter("n > 0")
        .groupBy("split")
        .agg(
            count("*").alias("n_keys"),
            expr("sum(if(in_train, n, 0)) AS seen"),
            expr("sum(if(in_train, 0, n)) AS unseen"),
        )
    )
