"""DuckDB SQL reference queries for the non-iterative jobs in ``tuning``."""

from starcast.plans.inputs_sql import (
    FALLBACK_ROWS,
    RMSE,
    SPLIT_CTES,
    additive_model_sql,
    hash_bucket_sql,
    snap_to_zero_sql,
)

_LAMBDA_GRID = "(SELECT step / 4 AS lam FROM range(41) AS steps(step))"
_MODEL_COLUMNS = "user_id, movie_id, rating, genres, movie_age"
_SWEEP_ROWS = f"SELECT {_MODEL_COLUMNS}, lam, lam AS variant, split = 'train' AS is_train FROM features, {_LAMBDA_GRID}"
_SPLITS_WITH_BEST_LAMBDA = "splits, (SELECT lam, 0 AS variant FROM sweep WHERE is_best)"
_FINAL_ROWS = f"SELECT *, split = 'train' AS is_train FROM {_SPLITS_WITH_BEST_LAMBDA}"
_REFIT_ROWS = (
    f"SELECT *, split <> 'validation' AS is_train FROM {_SPLITS_WITH_BEST_LAMBDA}"
)
_REPORT_COLUMNS = f"""
(SELECT lam FROM sweep WHERE is_best) AS lam, (SELECT avg(rating) FROM development) AS mu,
count(*) AS n_rows, {FALLBACK_ROWS} AS fallback_rows, {RMSE} AS rmse"""

TUNED_MODEL_CTES = f"""{SPLIT_CTES},
sweep AS MATERIALIZED (
    SELECT lam, {RMSE} AS rmse, row_number() OVER (ORDER BY round(rmse, 9), lam) = 1 AS is_best
    FROM {additive_model_sql(_SWEEP_ROWS)} WHERE NOT is_train GROUP BY lam),
validated AS (FROM {additive_model_sql(_FINAL_ROWS, mean_of="split <> 'validation'")} WHERE split = 'validation')"""

LAMBDA_SWEEP = f"WITH {TUNED_MODEL_CTES} SELECT * FROM sweep"

FINAL_VALIDATION = f"WITH {TUNED_MODEL_CTES} SELECT {_REPORT_COLUMNS} FROM validated"

EXPLAINED_VALIDATION_PREDICTIONS = f"""
WITH {TUNED_MODEL_CTES}
SELECT user_id, movie_id, rating, ts, mu,
       {snap_to_zero_sql("movie_id_effect")} AS movie_effect, {snap_to_zero_sql("user_id_effect")} AS user_effect,
       {snap_to_zero_sql("genres_effect")} AS genres_effect, {snap_to_zero_sql("movie_age_effect")} AS age_effect,
       {snap_to_zero_sql("prediction")} AS prediction
FROM validated"""

REFIT_ON_DEVELOPMENT = f"WITH {TUNED_MODEL_CTES} SELECT {_REPORT_COLUMNS} FROM {additive_model_sql(_REFIT_ROWS)} WHERE NOT is_train"

_FOLD_ERRORS = " UNION ALL ".join(f"""SELECT lam, {RMSE} AS rmse
        FROM {additive_model_sql(f"SELECT *, lam AS variant, fold <> {fold} AS is_train FROM folded, {_LAMBDA_GRID}")}
        WHERE NOT is_train GROUP BY lam""" for fold in range(5))

CROSS_VALIDATED_LAMBDAS = f"""
WITH {SPLIT_CTES}, folded AS MATERIALIZED (SELECT {_MODEL_COLUMNS}, {hash_bucket_sql(4, 5)} AS fold FROM development)
SELECT lam, count(rmse)::INTEGER AS folds, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse
FROM {_LAMBDA_GRID} LEFT JOIN ({_FOLD_ERRORS}) USING (lam) GROUP BY lam"""
