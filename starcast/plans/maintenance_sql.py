"""DuckDB reference queries for the jobs in ``maintenance``."""

CURRENT_RATINGS = """
SELECT user_id, movie_id, rating, ts, event_id
FROM (FROM ratings UNION ALL BY NAME FROM rating_feed)
WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY ts DESC, event_id DESC NULLS LAST, rating DESC) = 1"""

CURRENT_CATALOGUE = """
WITH winners AS (
    SELECT * FROM (FROM movies UNION ALL BY NAME FROM movie_updates)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)
SELECT winners.movie_id, winners.title, winners.genres, update_id,
       CASE WHEN movies.movie_id IS NULL THEN 'inserted'
            WHEN winners.title IS DISTINCT FROM movies.title OR winners.genres IS DISTINCT FROM movies.genres
                THEN 'updated'
            ELSE 'unchanged' END AS status
FROM winners LEFT JOIN movies ON winners.movie_id = movies.movie_id"""
