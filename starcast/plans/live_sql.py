"""DuckDB reference queries for the output of the jobs in ``live`` after they process the entire feed."""

from starcast.plans.inputs_sql import (
    EVENT_CTES,
    FACTORS,
    FALLBACK_ROWS,
    RATED_CTE,
    RATED_AT,
    RMSE,
    additive_model_sql,
    history_and_scoring_rows_sql,
    snap_to_zero_sql,
)

FEED_FEATURES = f"""
WITH {EVENT_CTES}
SELECT event_id, user_id, movie_id, rating, ts, genres, movie_age, rating_month, rating_hour FROM feed"""

USER_ACTIVITY = f"""
WITH {EVENT_CTES}
SELECT user_id, count(*) OVER same_user AS user_count, avg(rating) OVER same_user AS avg_rating,
       ts AS last_ts, movie_id AS last_movie_id, rating AS last_rating
FROM rated_feed WINDOW same_user AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1"""

MOVIE_EFFECTS = f"""
WITH {RATED_CTE}, {EVENT_CTES},
counted AS (SELECT movie_id, rating FROM rated UNION ALL SELECT movie_id, rating FROM rated_feed)
SELECT movie_id, count(*) AS movie_count, mu, {snap_to_zero_sql("sum(rating - mu) / (count(*) + 4.75)")} AS effect
FROM counted, (SELECT avg(rating) AS mu FROM counted) GROUP BY movie_id, mu"""

FEED_PROFILE = f"WITH {EVENT_CTES} " + " UNION ALL ".join(
    f"""SELECT '{feature}' AS feature, {feature} AS feature_value, count(*) AS n_rows, avg(rating) AS avg_rating
        FROM rated_feed GROUP BY {feature}"""
    for feature in ("movie_age", "rating_month", "rating_hour")
)

_RATED_EVENTS = "(SELECT DISTINCT * FROM rating_feed WHERE rating IS NOT NULL)"
_IS_LATE = "epoch_us(received_at) > (ts + 86400) * 1000000"

LATE_EVENTS = f"FROM {_RATED_EVENTS} WHERE {_IS_LATE}"

SLIDING_POPULARITY = f"""
SELECT (floor(ts / 21600)::BIGINT - back) * 21600 AS window_start, movie_id,
       count(*) FILTER (NOT {_IS_LATE}) AS n_rows, avg(rating) FILTER (NOT {_IS_LATE}) AS avg_rating,
       count(*) FILTER ({_IS_LATE}) AS late_rows
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM {_RATED_EVENTS}) GROUP BY window_start, movie_id"""

RATING_SESSIONS = f"""
WITH marked AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800 AS is_new FROM {_RATED_EVENTS}),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows, avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, session"""

_STATIC_MODEL = additive_model_sql(history_and_scoring_rows_sql("FROM rated_feed"))

DAILY_ERRORS = f"""
WITH {RATED_CTE}, {EVENT_CTES}
SELECT {RATED_AT}::DATE AS rating_date, count(*) AS n_rows, {FALLBACK_ROWS} AS fallback_rows,
       {snap_to_zero_sql("avg(prediction - rating)")} AS bias, {snap_to_zero_sql(RMSE)} AS rmse
FROM {_STATIC_MODEL} WHERE NOT is_train GROUP BY rating_date"""

# Historical ratings are assigned the earliest period (-1), so they sort before all feed events.
_ONLINE_UPDATE_CTES = ", ".join(
    f"""learned_{step + 1} AS (
        SELECT * REPLACE (residual - sum(residual) OVER so_far / (count(*) OVER so_far + 4.75) AS residual,
                          total + sum(residual) OVER earlier / (count(*) OVER earlier + 4.75) AS total)
        FROM learned_{step}
        WINDOW so_far AS (PARTITION BY {factor} ORDER BY period),
               earlier AS (PARTITION BY {factor} ORDER BY period RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""
    for step, factor in enumerate(FACTORS)
)

ONLINE_PREDICTIONS = f"""
WITH {RATED_CTE}, {EVENT_CTES},
learned_0 AS (
    SELECT *, rating - mu AS residual, mu AS total, if(is_train, -1, epoch_ms(received_at) // 3600000) AS period
    FROM {_STATIC_MODEL}),
{_ONLINE_UPDATE_CTES}
SELECT event_id, user_id, movie_id, rating, ts, coalesce(total, mu) AS prediction, total IS NULL AS fallback,
       learned_4.prediction AS frozen_prediction
FROM learned_4 WHERE NOT is_train"""
