"""DuckDB reference queries for the jobs in ``history``."""

CATALOGUE_HISTORY = """
WITH edits AS (
    FROM movie_updates QUALIFY row_number() OVER (PARTITION BY movie_id, changed_at ORDER BY update_id DESC) = 1)
SELECT movie_id, title, genres, update_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY movie_id ORDER BY changed_at NULLS FIRST) AS valid_to
FROM (FROM movies UNION ALL BY NAME FROM edits)"""

EVENTS_WITH_VERSIONS = f"""
SELECT event_id, event.movie_id, version.movie_id IS NOT NULL AS listed, title, genres, update_id, valid_from, valid_to
FROM (SELECT DISTINCT event_id, movie_id, received_at FROM rating_feed) AS event
LEFT JOIN ({CATALOGUE_HISTORY}) AS version
    ON event.movie_id = version.movie_id
    AND coalesce(valid_from <= received_at, true) AND coalesce(received_at < valid_to, true)"""

TRAILING_MEANS = """
SELECT user_id, movie_id, rating, ts, count(*) OVER recent AS trailing_count, avg(rating) OVER recent AS trailing_mean,
       max(ts) OVER earlier AS previous_ts
FROM ratings WHERE rating IS NOT NULL
WINDOW recent AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN 7776000 PRECEDING AND 1 PRECEDING),
       earlier AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

# The sketch estimates match these exact counts as long as no year has more users than a sketch retains hashes.
EXACT_USER_RETENTION = """
WITH active AS (
    SELECT DISTINCT user_id, year(make_timestamp(ts * 1000000))::INTEGER AS year FROM ratings WHERE rating IS NOT NULL),
years AS (SELECT year, count(*) AS n_users FROM active GROUP BY year),
kept AS (
    SELECT one.year AS first_year, other.year AS second_year, count(*) AS n_users
    FROM active AS one JOIN active AS other USING (user_id) GROUP BY ALL)
SELECT early.year AS from_year, late.year AS to_year, coalesce(kept.n_users, 0) AS kept_users,
       late.n_users - kept_users AS gained_users, early.n_users - kept_users AS lost_users
FROM years AS early JOIN years AS late ON early.year < late.year
LEFT JOIN kept ON first_year = early.year AND second_year = late.year"""
