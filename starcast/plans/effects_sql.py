"""DuckDB reference queries for the jobs in ``effects``."""

from starcast.plans.inputs_sql import (
    FACTORS,
    RATED_CTE,
    SPLIT_CTES,
    additive_model_sql,
    effect_listing_sql,
    train_test_rows_sql,
    snap_to_zero_sql,
)

_UNREGULARIZED_FIT_CTES = f"{SPLIT_CTES}, fitted AS MATERIALIZED (FROM {additive_model_sql(train_test_rows_sql(lam=0))} WHERE is_train)"

PLAIN_EFFECTS = f"WITH {_UNREGULARIZED_FIT_CTES} {effect_listing_sql('fitted')}"

COUNT_EFFECTS = f"WITH {_UNREGULARIZED_FIT_CTES} " + " UNION ALL ".join(
    f"""SELECT '{count_col}' AS factor, {count_col} AS factor_value, count(*) AS n_rows,
               {snap_to_zero_sql("avg(rating - prediction)")} AS effect
        FROM fitted GROUP BY {count_col}"""
    for count_col in ("user_count", "movie_count")
)

_BACKFIT_CTES = ", ".join(
    f"""refit_{step + 1} AS MATERIALIZED (
        SELECT * REPLACE (
            sum(centred - {" - ".join(f"{other}_effect" for other in FACTORS if other != factor)}) OVER same_value
            / (count(*) OVER same_value + 4.75) AS {factor}_effect)
        FROM refit_{step} WINDOW same_value AS (PARTITION BY {factor}))"""
    for step, factor in enumerate(FACTORS * 10)
)

BACKFITTED_EFFECTS = f"""
WITH {RATED_CTE},
refit_0 AS (
    SELECT rating - avg(rating) OVER () AS centred, {", ".join(f"{f}, 0::DOUBLE AS {f}_effect" for f in FACTORS)}
    FROM rated),
{_BACKFIT_CTES}
{effect_listing_sql("refit_40")}"""

_LAMBDA_VARIANT_ROWS = "SELECT *, lam AS variant, true AS is_train FROM rated, (VALUES (0::DOUBLE), (4.75)) AS both_fits(lam)"
_EFFECT_SIZES = " UNION ALL ".join(
    f"""SELECT '{factor}' AS factor, count(*) FILTER (lam = 0) AS n,
               abs(min({factor}_effect) FILTER (lam = 0)) AS plain,
               abs(min({factor}_effect) FILTER (lam > 0)) AS shrunken
        FROM fitted GROUP BY {factor}""" for factor in FACTORS
)

SHRINKAGE_BY_SUPPORT = f"""
WITH {RATED_CTE}, fitted AS MATERIALIZED (FROM {additive_model_sql(_LAMBDA_VARIANT_ROWS)})
SELECT factor, (2 ^ floor(log2(n)))::BIGINT AS support, count(*) AS n_values, sum(n)::BIGINT AS n_rows,
       {snap_to_zero_sql("avg(plain)")} AS avg_abs_plain, {snap_to_zero_sql("avg(shrunken)")} AS avg_abs_shrunken
FROM ({_EFFECT_SIZES}) GROUP BY factor, support"""
