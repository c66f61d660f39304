"""DuckDB SQL reference queries for the non-iterative jobs in ``selection``."""

from itertools import combinations, permutations

from starcast.plans.inputs_sql import (
    FACTORS,
    FALLBACK_ROWS,
    RMSE,
    SPLIT_CTES,
    additive_model_sql,
    train_test_rows_sql,
    snap_to_zero_sql,
)

_COUNT_FACTORS = ("user_count", "movie_count")
_FACTOR_LISTS = [
    *(FACTORS[:length] for length in range(5)),
    *((*FACTORS, count_factor) for count_factor in _COUNT_FACTORS),
]
_NESTED_MODEL_SCORES = " UNION ALL ".join(
    f"""SELECT {["mean", *factors]}[-1] AS model, {["mean", *factors]}[-2] AS parent,
               row_no, rating, prediction, fallback
        FROM {additive_model_sql(train_test_rows_sql(lam=0, table="numbered"), factors)} WHERE NOT is_train"""
    for factors in _FACTOR_LISTS
)
_NESTED_MODEL_CTES = f"""{SPLIT_CTES},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM features),
ladder AS MATERIALIZED ({_NESTED_MODEL_SCORES})"""

MODEL_COMPARISON = f"""
WITH {_NESTED_MODEL_CTES},
errors AS (SELECT model, parent, {RMSE} AS rmse, {FALLBACK_ROWS} AS fallback_rows FROM ladder GROUP BY ALL)
SELECT child.*, {snap_to_zero_sql("child.rmse - earlier.rmse")} AS rmse_change, rmse_change < 0 AS improved
FROM errors AS child LEFT JOIN errors AS earlier ON child.parent = earlier.model"""

MODEL_GAIN_SIGNIFICANCE = f"""
WITH {_NESTED_MODEL_CTES},
gains AS (
    SELECT child.model, child.parent,
           (earlier.rating - earlier.prediction) ^ 2 - (child.rating - child.prediction) ^ 2 AS gain
    FROM ladder AS child JOIN ladder AS earlier ON child.parent = earlier.model AND child.row_no = earlier.row_no)
SELECT model, parent, count(*) AS n_rows, {snap_to_zero_sql("avg(gain)")} AS mean_gain,
       {snap_to_zero_sql("stddev_samp(gain) / sqrt(count(*))")} AS std_error, mean_gain / nullif(std_error, 0) AS z_score
FROM gains GROUP BY model, parent"""

COUNT_MODELS_FROM_TRAIN = f"""
WITH {SPLIT_CTES},
test_counts AS (FROM features),
train_counts AS (
    SELECT * REPLACE (count(*) FILTER (split = 'train') OVER (PARTITION BY user_id) AS user_count,
                      count(*) FILTER (split = 'train') OVER (PARTITION BY movie_id) AS movie_count)
    FROM features)
""" + " UNION ALL ".join(
    f"""SELECT '{count_factor}' AS model, '{source}' AS counts_from, {FALLBACK_ROWS} AS fallback_rows, {RMSE} AS rmse
        FROM {additive_model_sql(train_test_rows_sql(lam=0, table=f"{source}_counts"), (*FACTORS, count_factor))} WHERE NOT is_train"""
    for count_factor in _COUNT_FACTORS
    for source in ("test", "train")
)

FACTOR_SUBSET_ERRORS = f"WITH {SPLIT_CTES} " + " UNION ALL ".join(
    f"""SELECT '{"+".join(subset)}' AS factors, {FALLBACK_ROWS} AS fallback_rows, {RMSE} AS rmse
        FROM {additive_model_sql(train_test_rows_sql(), subset)} WHERE NOT is_train"""
    for size in range(1, 5)
    for subset in combinations(FACTORS, size)
)

FACTOR_ORDER_ERRORS = f"WITH {SPLIT_CTES} " + " UNION ALL ".join(
    f"""SELECT '{">".join(order)}' AS factor_order, {RMSE} AS rmse
        FROM {additive_model_sql(train_test_rows_sql(), order)} WHERE NOT is_train"""
    for order in permutations(FACTORS)
)
