"""Approximate aggregates from fixed-size sketches, for sizing tables and choosing bins before a large run."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starcast.functions.calendar import utc_year
from starcast.functions.sql import create_literal_df
from starcast.operators.features import with_movie_features
from starcast.operators.partitions import union_all
from starcast.sources.tables import filter_rated

# 2^14 registers give a standard error of 0.8%, and near-exact counts at low cardinality.
HLL_LG_CONFIG_K = 14
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# The error of an estimated count is less than 3.5 / MAX_TRACKED_MOVIES of the total row count.
MAX_TRACKED_MOVIES = 10_000


def estimate_distinct_per_year(df: DataFrame) -> DataFrame:
    """Estimate distinct users, movies and genre strings per UTC year, and for the period ``all``.

    One HyperLogLog sketch is built per year and column, and the yearly sketches are merged for the overall estimate.
    """
    # Sketches skip nulls and empty strings, so hash genres first to count each as a distinct value.
    sketch_inputs = {
        "n_users": "user_id",
        "n_movies": "movie_id",
        "genre_combinations": "xxhash64(genres)",
    }
    sketches = (
        expr(f"hll_sketch_agg({sql}, {HLL_LG_CONFIG_K}) AS {name}")
        for name, sql in sketch_inputs.items()
    )
    yearly = (
        filter_rated(df)
        .groupBy(utc_year("ts").alias("year"))
        .agg(count("*").alias("n_rows"), *sketches)
    )
    periods = yearly.withColumn("period", expr("explode(array(string(year), 'all'))"))
    default_total_row = create_literal_df(
        df.sparkSession, [{"period": "all", "n_rows": 0}]
    )
    estimates = (
        expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in sketch_inputs
    )
    return (
        union_all([periods, default_total_row])
        .groupBy("period")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, value_expr: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and percentile ``pct``, with its ``estimate`` and the exact non-null count ``n_values``."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    grouped = df.filter(f"({value_expr}) IS NOT NULL").groupBy(group_col)
    aggregated = grouped.agg(
        count("*").alias("n_values"),
        expr(
            f"percentile_approx({value_expr}, array({fractions_sql}), {QUANTILE_ACCURACY}) AS estimates"
        ),
    )
    explode_sql = f"explode(map_from_arrays(array({', '.join(map(str, percentiles))}), estimates)) AS (pct, estimate)"
    return aggregated.selectExpr(group_col, "n_values", explode_sql).select(
        group_col, "pct", "n_values", "estimate"
    )


def estimate_activity_quantiles(
    ratings: DataFrame,
    movies: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the rating counts per user and per movie, and of each row's movie age and rating."""
    rated = filter_rated(ratings)
    counts = (
        rated.groupBy(f"{entity}_id")
        .count()
        .selectExpr(f"'{entity}_count' AS measure", "double(count) AS value")
        for entity in ("user", "movie")
    )
    row_measures = with_movie_features(rated, movies).unpivot(
        [], ["rating", "movie_age"], "measure", "value"
    )
    return estimate_quantiles(
        union_all([*counts, row_measures]), "measure", "value", percentiles
    )


def find_most_rated_movies(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every movie with at least ``min_share`` of all ratings; may include false positives just below it.

    A frequent-items sketch finds them in one pass, without shuffling a row per movie.
    """
    lower_bound = min_share - 3.5 / MAX_TRACKED_MOVIES
    if lower_bound < 1 / MAX_TRACKED_MOVIES:
        raise ValueError(
            f"a share of {min_share} is too small for a sketch of {MAX_TRACKED_MOVIES} movies"
        )
    frequent_items = filter_rated(ratings).selectExpr(
        f"approx_top_k(movie_id, {math.ceil(1 / lower_bound)}, {MAX_TRACKED_MOVIES}) AS frequent",
        "count(*) AS total_rows",
    )
    movies = frequent_items.selectExpr(
        "inline(frequent) AS (movie_id, estimated_rows)", "total_rows"
    )
    return movies.filter(f"estimated_rows >= {lower_bound}D * total_rows")
