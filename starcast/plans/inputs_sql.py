"""DuckDB SQL for the prepared inputs and the additive model, shared by the other ``*_sql`` modules.

These queries favour clear correctness over performance: they rank entire strata and fit with
window functions, which the Spark jobs avoid.
"""

from collections.abc import Sequence

FACTORS = ("movie_id", "user_id", "genres", "movie_age")
FEATURES = ("user_count", "movie_count", "movie_age", "rating_month", "rating_hour")

RATED_AT = "make_timestamp(ts * 1000000)"
RELEASE_YEAR = "try_cast(regexp_extract(title, '(?s)([0-9]{4}).$', 1) AS INTEGER)"
MOVIE_AGE = f"(year({RATED_AT}) - {RELEASE_YEAR})::INTEGER"
MONTH_AND_HOUR = f"month({RATED_AT})::INTEGER AS rating_month, hour({RATED_AT})::INTEGER AS rating_hour"
RMSE = "sqrt(avg((rating - prediction) ^ 2))"
FALLBACK_ROWS = "count(*) FILTER (fallback)"


def snap_to_zero_sql(expr: str) -> str:
    """Return an expression that replaces ``expr`` with zero when its magnitude is below 1e-9."""
    return f"if(abs({expr}) < 1e-9, 0, {expr})::DOUBLE"


def rating_hash_sql(seed: int) -> str:
    """Return an expression for a rating's seeded MD5 hash."""
    return f"md5(concat_ws('|', {seed}, user_id, movie_id, ts))"


def hash_bucket_sql(seed: int, num_buckets: int) -> str:
    """Return an expression for a rating's bucket: the first eight hex digits of its hash modulo ``num_buckets``."""
    return f"('0x' || left({rating_hash_sql(seed)}, 8))::BIGINT % {num_buckets}"


def stratified_sample_sql(table: str, seed: int) -> str:
    """Return a query that adds ``stratum`` to ``table`` and flags 10% of each quartile bin as ``held_out``."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY {rating_hash_sql(seed)}, rating, title, genres)
              <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS held_out
    FROM (SELECT {table}.*, len([cut FOR cut IN cuts IF lowest < cut AND cut < rating])::INTEGER AS stratum
          FROM {table}, (SELECT list_distinct(quantile_cont(rating, [0.25, 0.5, 0.75])) AS cuts,
                                min(rating) AS lowest FROM {table}))"""


def additive_model_sql(
    input_query: str, factors: Sequence[str] = FACTORS, mean_of: str = "is_train"
) -> str:
    """Return a subquery that fits one model per ``variant`` of ``input_query`` and scores every row.

    ``input_query`` must provide ``variant``, ``lam`` and ``is_train``; ``mean_of`` filters the rows used to compute mu.
    """
    query = f"SELECT *, avg(rating) FILTER ({mean_of}) OVER (PARTITION BY variant) AS mu FROM ({input_query})"
    full_expr = partial_expr = "mu"
    for factor in factors:
        query = f"""
        SELECT *, sum(if(is_train, rating - ({full_expr}), NULL)) OVER same_value
                  / (count(if(is_train, 1, NULL)) OVER same_value + lam) AS {factor}_effect
        FROM ({query}) WINDOW same_value AS (PARTITION BY variant, {factor})"""
        full_expr = f"{full_expr} + {factor}_effect"
        partial_expr = f"{partial_expr} + coalesce({factor}_effect, 0)"
    return f"""(SELECT *, coalesce({full_expr}, mu) AS prediction, {full_expr} IS NULL AS fallback,
                       {partial_expr} AS partial_prediction FROM ({query}))"""


def train_test_rows_sql(lam: float = 4.75, table: str = "features") -> str:
    """Return an input query for ``additive_model_sql`` that trains on the train split."""
    return f"SELECT *, 0 AS variant, {lam}::DOUBLE AS lam, split = 'train' AS is_train FROM {table}"


def history_and_scoring_rows_sql(scoring_query: str) -> str:
    """Return an input query for ``additive_model_sql`` that trains on all ratings and also scores ``scoring_query``."""
    return f"""
    SELECT *, 0 AS variant, 4.75::DOUBLE AS lam
    FROM (SELECT *, true AS is_train FROM rated UNION ALL BY NAME SELECT *, false AS is_train FROM ({scoring_query}))"""


def effect_listing_sql(table: str, factors: Sequence[str] = FACTORS) -> str:
    """Return a query that unpivots the ``<factor>_effect`` columns of ``table`` into one row per factor and value."""
    return " UNION ALL ".join(
        f"""SELECT '{factor}' AS factor, {factor}::VARCHAR AS factor_value, count(*) AS n_rows,
                   {snap_to_zero_sql(f"min({factor}_effect)")} AS effect
            FROM {table} GROUP BY {factor}"""
        for factor in factors
    )


RATED_CTE = f"""
rated AS (
    SELECT *, {MOVIE_AGE} AS movie_age, {MONTH_AND_HOUR}
    FROM ratings LEFT JOIN movies USING (movie_id) WHERE rating IS NOT NULL)"""

SPLIT_CTES = f"""{RATED_CTE},
first_draw AS MATERIALIZED ({stratified_sample_sql("rated", 1)}),
holdout AS MATERIALIZED (
    SELECT *, bool_and(held_out) OVER (PARTITION BY user_id) AS unseen_user,
              bool_and(held_out) OVER (PARTITION BY movie_id) AS unseen_movie,
              held_out AND NOT unseen_user AND NOT unseen_movie AS is_validation
    FROM first_draw),
development AS (SELECT * EXCLUDE (stratum, held_out) FROM holdout WHERE NOT is_validation),
splits AS MATERIALIZED (
    SELECT *, if(held_out, 'test', 'train') AS split FROM ({stratified_sample_sql("development", 2)})
    UNION ALL BY NAME
    SELECT *, 'validation' AS split FROM holdout WHERE is_validation),
features AS MATERIALIZED (
    SELECT split, user_id, movie_id, rating, ts, genres, movie_age, rating_month, rating_hour,
           count(*) OVER (PARTITION BY split, user_id) AS user_count,
           count(*) OVER (PARTITION BY split, movie_id) AS movie_count
    FROM splits WHERE split <> 'validation')"""

EVENT_CTES = f"""
feed AS (
    SELECT *, {MOVIE_AGE} AS movie_age, {MONTH_AND_HOUR}
    FROM (SELECT DISTINCT * FROM rating_feed) LEFT JOIN movies USING (movie_id)),
rated_feed AS (SELECT * FROM feed WHERE rating IS NOT NULL)"""
