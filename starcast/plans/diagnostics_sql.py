"""DuckDB reference queries for the exact jobs in ``diagnostics``."""

from starcast.plans.inputs_sql import (
    FACTORS,
    FALLBACK_ROWS,
    RATED_CTE,
    RATED_AT,
    RMSE,
    SPLIT_CTES,
    additive_model_sql,
    hash_bucket_sql,
    train_test_rows_sql,
    snap_to_zero_sql,
)

_SCORED_CTES = f"""{SPLIT_CTES},
scored AS MATERIALIZED (SELECT *, year({RATED_AT}) AS rating_year FROM {additive_model_sql(train_test_rows_sql())}),
tested AS (FROM scored WHERE NOT is_train)"""

TEST_PREDICTIONS = f"WITH {_SCORED_CTES} SELECT user_id, movie_id, rating, ts, prediction, fallback FROM tested"

TRAIN_AND_TEST_ERRORS = f"""
WITH {_SCORED_CTES}
SELECT split, count(*) AS n_rows, {FALLBACK_ROWS} AS fallback_rows, {RMSE} AS rmse FROM scored GROUP BY split"""

ERROR_BY_SEGMENT = f"WITH {_SCORED_CTES} " + " UNION ALL ".join(
    f"""SELECT '{segment}' AS segment, {segment}::VARCHAR AS segment_value, count(*) AS n_rows,
               {snap_to_zero_sql("avg(prediction - rating)")} AS bias, {snap_to_zero_sql(RMSE)} AS rmse
        FROM tested GROUP BY {segment}"""
    for segment in ("genres", "movie_age", "rating_year", "rating_month", "rating_hour")
)

PREDICTION_CALIBRATION = f"""
WITH {_SCORED_CTES}
SELECT floor(round(prediction, 9) * 2) / 2 AS band, count(*) AS n_rows, {snap_to_zero_sql("avg(prediction)")} AS avg_prediction,
       avg(rating) AS avg_rating, {snap_to_zero_sql(RMSE)} AS rmse
FROM tested GROUP BY band"""

_MISSING_FACTOR_EXPRS = ", ".join(
    f"if({factor}_effect IS NULL, '{factor}', NULL)" for factor in FACTORS
)

FALLBACK_AUDIT = f"""
WITH {_SCORED_CTES}
SELECT coalesce(nullif(concat_ws('+', {_MISSING_FACTOR_EXPRS}), ''), 'none') AS missing_factors, count(*) AS n_rows,
       {RMSE} AS rmse, sqrt(avg((rating - partial_prediction) ^ 2)) AS partial_rmse
FROM tested GROUP BY missing_factors"""

_LEARNING_CURVE_ROWS = f"""
SELECT *, 4.75::DOUBLE AS lam, split = 'train' AND bucket < variant AS is_train
FROM (SELECT *, {hash_bucket_sql(5, 10)} AS bucket FROM features), range(1, 11) AS shares(variant)"""

LEARNING_CURVE = f"""
WITH {SPLIT_CTES}
SELECT variant::INTEGER AS tenths, count(*) FILTER (is_train) AS train_rows,
       count(*) FILTER (split = 'test' AND fallback) AS fallback_rows,
       sqrt(avg((rating - prediction) ^ 2) FILTER (split = 'test')) AS rmse
FROM {additive_model_sql(_LEARNING_CURVE_ROWS)} GROUP BY variant"""

_BACKTEST_ROWS = f"""
SELECT *, 4.75::DOUBLE AS lam, year({RATED_AT}) < variant AS is_train
FROM rated JOIN (SELECT DISTINCT year({RATED_AT}) AS variant FROM rated) ON year({RATED_AT}) <= variant"""

YEARLY_BACKTEST = f"""
WITH {RATED_CTE}
SELECT variant::INTEGER AS rating_year, count(*) FILTER (is_train) AS train_rows,
       count(*) FILTER (NOT is_train) AS test_rows, {FALLBACK_ROWS} AS fallback_rows,
       sqrt(avg((rating - prediction) ^ 2) FILTER (NOT is_train)) AS rmse,
       sqrt(avg((rating - mu) ^ 2) FILTER (NOT is_train)) AS baseline_rmse
FROM {additive_model_sql(_BACKTEST_ROWS)} GROUP BY variant HAVING train_rows > 0"""
