"""DuckDB reference queries for the jobs in ``features``."""

from starcast.plans.inputs_sql import (
    MONTH_AND_HOUR,
    RATED_CTE,
    RATED_AT,
    RELEASE_YEAR,
    SPLIT_CTES,
)

ENRICHED_RATINGS = "SELECT user_id, movie_id, rating, ts, title, genres FROM ratings LEFT JOIN movies USING (movie_id)"

RATING_CALENDAR = f"""
SELECT *, {RATED_AT} AS rated_at, rated_at::DATE AS rating_date, year(rated_at)::INTEGER AS rating_year,
       {MONTH_AND_HOUR}, hour(timezone('Europe/Athens', timezone('UTC', rated_at)))::INTEGER AS local_hour
FROM ratings"""

MOVIE_RELEASE_YEARS = (
    f"SELECT movie_id, title, {RELEASE_YEAR} AS release_year FROM movies"
)

UNSPLIT_RATING_FEATURES = f"""
WITH {RATED_CTE}
SELECT user_id, movie_id, rating, ts, genres, movie_age, rating_month, rating_hour,
       count(*) OVER (PARTITION BY user_id) AS user_count, count(*) OVER (PARTITION BY movie_id) AS movie_count
FROM rated"""

RATING_FEATURES = f"""
WITH {SPLIT_CTES}
SELECT * FROM features
UNION ALL BY NAME
SELECT split, user_id, movie_id, rating, ts, genres, movie_age FROM splits WHERE split = 'validation'"""
