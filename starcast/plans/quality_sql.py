"""DuckDB reference queries for the exact, non-iterative jobs in ``quality``."""

from starcast.plans.inputs_sql import MOVIE_AGE, RELEASE_YEAR

RATING_QUALITY_AUDIT = f"""
WITH distinct_rows AS (SELECT DISTINCT * FROM ratings)
SELECT count(*) AS n_rows,
       count(*) FILTER (rating IS NULL) AS null_ratings,
       count(*) - (SELECT count(*) FROM distinct_rows) AS extra_copies,
       (SELECT count(*) FROM (SELECT 1 FROM distinct_rows GROUP BY user_id, movie_id HAVING count(*) > 1))
           AS repeated_pairs,
       count(*) FILTER (listed IS NULL) AS unknown_movie_rows,
       count(*) FILTER (listed AND coalesce(genres, '') = '') AS no_genres_rows,
       count(*) FILTER (listed AND {RELEASE_YEAR} IS NULL) AS no_year_rows,
       count(*) FILTER ({MOVIE_AGE} < 0) AS negative_age_rows,
       (SELECT count(*) FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE rating IS NOT NULL))
           AS unrated_movies
FROM ratings LEFT JOIN (SELECT *, true AS listed FROM movies) USING (movie_id)"""

REPEATED_TITLES = """
WITH named AS (
    SELECT movie_id,
           trim(regexp_replace(translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                               ' +', ' ', 'g'), ' ') AS name
    FROM movies),
pieces AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT DISTINCT movie_id, substring(name, unnest(range(1, length(name) - 1)), 3) AS piece FROM named)),
matches AS (
    SELECT one.movie_id, other.movie_id AS other_id, count(*) / (one.size + other.size - count(*)) AS share
    FROM pieces AS one JOIN pieces AS other ON one.piece = other.piece AND one.movie_id != other.movie_id
    GROUP BY one.movie_id, other.movie_id, one.size, other.size
    HAVING 5 * count(*) >= 3 * (one.size + other.size - count(*)))
SELECT movie_id, count(other_id) AS n_matches, first(other_id ORDER BY share DESC, other_id) AS match_id,
       max(share) AS similarity
FROM movies LEFT JOIN matches USING (movie_id) GROUP BY movie_id"""
