"""DuckDB SQL reference queries for the jobs in ``serving``."""

from starcast.plans.inputs_sql import (
    EVENT_CTES,
    FACTORS,
    FALLBACK_ROWS,
    MOVIE_AGE,
    RATED_CTE,
    RATED_AT,
    RELEASE_YEAR,
    RMSE,
    additive_model_sql,
    effect_listing_sql,
    history_and_scoring_rows_sql,
    snap_to_zero_sql,
)
from starcast.plans.maintenance_sql import CURRENT_CATALOGUE

PUBLISHED_MODEL = f"""
WITH {RATED_CTE}, fitted AS MATERIALIZED (FROM {additive_model_sql(history_and_scoring_rows_sql("FROM rated WHERE false"))})
{effect_listing_sql("fitted")}
UNION ALL SELECT 'mu', NULL, count(*), avg(rating) FROM rated"""

_REQUESTS = f"SELECT *, {MOVIE_AGE} AS movie_age FROM score_requests LEFT JOIN movies USING (movie_id)"

SCORED_REQUESTS = f"""
WITH {RATED_CTE}
SELECT request_id, user_id, movie_id, prediction, fallback
FROM {additive_model_sql(history_and_scoring_rows_sql(_REQUESTS))} WHERE NOT is_train"""

NEW_USER_EFFECTS = f"""
WITH {RATED_CTE}, {EVENT_CTES}
SELECT user_id, count(*) AS n_rows, {snap_to_zero_sql("sum(rating - mu - movie_id_effect) / (count(*) + 4.75)")} AS effect
FROM {additive_model_sql(history_and_scoring_rows_sql("FROM rated_feed"), ["movie_id"])}
WHERE user_id NOT IN (SELECT user_id FROM rated) AND NOT fallback
GROUP BY user_id"""

PROMOTION_TRIAL = f"""
WITH events AS (
    SELECT *, row_number() OVER (ORDER BY received_at DESC, event_id DESC) > (count(*) OVER () + 9) // 10 AS is_train
    FROM (SELECT DISTINCT * FROM rating_feed WHERE rating IS NOT NULL)),
history AS (SELECT *, true AS is_train FROM ratings WHERE rating IS NOT NULL),
merged AS (
    FROM (FROM history UNION ALL BY NAME FROM events WHERE is_train)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY ts DESC, event_id DESC NULLS LAST, rating DESC) = 1),
contest AS (
    SELECT *, 'current' AS variant
    FROM (FROM history UNION ALL BY NAME FROM events WHERE NOT is_train) LEFT JOIN movies USING (movie_id)
    UNION ALL BY NAME
    SELECT *, 'candidate' AS variant
    FROM (FROM merged UNION ALL BY NAME FROM events WHERE NOT is_train)
         LEFT JOIN ({CURRENT_CATALOGUE}) USING (movie_id)),
scored AS MATERIALIZED (FROM {additive_model_sql(f"SELECT *, {MOVIE_AGE} AS movie_age, 4.75::DOUBLE AS lam FROM contest")}),
scores AS (
    SELECT variant AS model, count(*) AS trial_rows, {FALLBACK_ROWS} AS fallback_rows, {RMSE} AS rmse
    FROM scored WHERE NOT is_train GROUP BY variant)
SELECT model, (SELECT count(*) FROM scored WHERE is_train AND variant = model) AS fitted_rows,
       trial_rows, fallback_rows, rmse, row_number() OVER (ORDER BY round(rmse, 9), model DESC) = 1 AS in_use
FROM scores"""

_MODEL_VERSION_ROWS = """
SELECT *, 4.75::DOUBLE AS lam, variant = 'new' OR event_id IS NULL AS is_train
FROM (FROM rated UNION ALL BY NAME FROM rated_feed), (VALUES ('old'), ('new')) AS fits(variant)"""
_EFFECT_VERSIONS = " UNION ALL ".join(
    f"""SELECT '{factor}' AS factor, min({factor}_effect) FILTER (variant = 'old') AS old_effect,
               min({factor}_effect) FILTER (variant = 'new') AS new_effect, abs(new_effect - old_effect) AS shift
        FROM fitted GROUP BY {factor}"""
    for factor in FACTORS
)

REFIT_EFFECT_DRIFT = f"""
WITH {RATED_CTE}, {EVENT_CTES}, fitted AS MATERIALIZED (FROM {additive_model_sql(_MODEL_VERSION_ROWS)})
SELECT factor, count(shift) AS kept_values, count(*) - count(old_effect) AS added_values,
       count(*) - count(new_effect) AS dropped_values,
       {snap_to_zero_sql("avg(shift)")} AS mean_shift, {snap_to_zero_sql("max(shift)")} AS max_shift
FROM ({_EFFECT_VERSIONS}) GROUP BY factor"""

_MOVIES_WITH_CURRENT_AGE = f"SELECT *, (SELECT max(year({RATED_AT})) FROM rated) - {RELEASE_YEAR} AS movie_age FROM movies"

RECOMMENDED_MOVIES = f"""
WITH {RATED_CTE},
fitted AS MATERIALIZED (FROM {additive_model_sql(history_and_scoring_rows_sql(_MOVIES_WITH_CURRENT_AGE))}),
users AS (SELECT user_id, min(mu + user_id_effect) AS user_mean FROM fitted WHERE is_train GROUP BY user_id),
candidates AS (
    SELECT movie_id, movie_id_effect + genres_effect + movie_age_effect AS score
    FROM fitted WHERE NOT is_train AND score IS NOT NULL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS place,
       movie_id, user_mean + score AS prediction
FROM (FROM users, candidates) ANTI JOIN rated USING (user_id, movie_id)
QUALIFY place <= 10"""

TOP_MOVIES_PER_GENRES = """
WITH scores AS (
    SELECT movie_id, count(*) AS n_rows, avg(rating) AS avg_rating, mu + sum(rating - mu) / (n_rows + 4.75) AS score
    FROM ratings, (SELECT avg(rating) AS mu FROM ratings) WHERE rating IS NOT NULL GROUP BY movie_id, mu)
SELECT movie_id, genres,
       row_number() OVER (PARTITION BY genres ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS place,
       title, n_rows, avg_rating, score
FROM movies JOIN scores USING (movie_id) QUALIFY place <= 10"""

SIMILAR_MOVIES = """
WITH centred AS MATERIALIZED (
    SELECT user_id, movie_id, avg(rating) - avg(avg(rating)) OVER (PARTITION BY user_id) AS value
    FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id),
pairs AS (
    SELECT x.movie_id, y.movie_id AS neighbour_id, count(*) AS common_users,
           sum(x.value * y.value) / sqrt(sum(x.value ^ 2) * sum(y.value ^ 2)) AS similarity
    FROM centred AS x JOIN centred AS y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id
    GROUP BY x.movie_id, y.movie_id
    HAVING common_users >= 5 AND sum(x.value ^ 2) >= 1e-9 AND sum(y.value ^ 2) >= 1e-9)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS place,
       neighbour_id, common_users, similarity
FROM pairs WHERE round(similarity, 9) > 0 QUALIFY place <= 10"""
