"""DuckDB reference queries for the jobs in ``exploration``."""

from itertools import combinations

from starcast.plans.features_sql import UNSPLIT_RATING_FEATURES
from starcast.plans.inputs_sql import (
    FEATURES,
    RATED_CTE,
    SPLIT_CTES,
    rating_hash_sql,
    snap_to_zero_sql,
)

_SAMPLE_CTES = f"""{SPLIT_CTES},
sampled AS MATERIALIZED (
    SELECT * EXCLUDE (split) FROM features WHERE split = 'train'
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY {rating_hash_sql(3)}, rating)
            <= round_even(movie_count / 10, 0)),
points AS ({" UNION ALL ".join(f"SELECT '{f}' AS feature, {f}::BIGINT AS x, rating FROM sampled" for f in FEATURES)})"""

DEVELOPMENT_OVERVIEW = f"""
WITH {SPLIT_CTES}
SELECT count(*) AS n_rows, 6 AS n_columns, avg(rating) AS avg_rating, count(DISTINCT [genres]) AS genre_combinations
FROM development"""

DEVELOPMENT_PREVIEW = f"""
WITH {SPLIT_CTES}
SELECT row_number() OVER (ORDER BY user_id, movie_id, ts, rating)::INTEGER AS place,
       user_id, movie_id, rating, ts, title, genres
FROM development QUALIFY place <= 6"""

GROUPED_SAMPLE = f"WITH {_SAMPLE_CTES} SELECT * FROM sampled"

RATING_PROFILE = f"""
WITH {_SAMPLE_CTES}
SELECT feature, x AS feature_value, count(*) AS n_rows, avg(rating) AS avg_rating FROM points GROUP BY ALL"""

GROUP_MEAN_PER_ROW = f"""
WITH {_SAMPLE_CTES}
SELECT user_id, movie_id, rating, ts,
       {", ".join(f"avg(rating) OVER (PARTITION BY {feature}) AS avg_by_{feature}" for feature in FEATURES)}
FROM sampled"""

FEATURE_TRENDS = f"""
WITH {_SAMPLE_CTES}
SELECT feature, count(x) AS n_rows, count(DISTINCT x) AS n_values,
       if(n_values < 2, NULL, {snap_to_zero_sql("regr_slope(rating, x)")}) AS slope,
       if(n_values < 2, NULL, {snap_to_zero_sql("regr_intercept(rating, x)")}) AS intercept
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN points USING (feature)
GROUP BY feature"""

# SQL has no Student's t quantile function. This series approximation is accurate to nine digits for about 100+ rows.
RATING_TREND_BAND = f"""
WITH {_SAMPLE_CTES},
means AS (SELECT *, avg(rating) OVER (PARTITION BY feature, x) AS y FROM points WHERE x IS NOT NULL),
lines AS (
    SELECT feature, count(*) AS n, min(x) AS low, max(x) AS high, avg(x) AS mean_x, regr_sxx(y, x) AS sxx,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM means GROUP BY feature HAVING n >= 3 AND low < high),
scatter AS (
    SELECT feature, sum((y - intercept - slope * x) ^ 2) / (count(*) - 2) AS s2
    FROM means JOIN lines USING (feature) GROUP BY feature),
grid AS (
    SELECT *, low + (high - low) * point_no / 79 AS x, intercept + slope * x AS line,
           1.959963984540054::DOUBLE AS z,
           z + (z ^ 3 + z) / 4 / (n - 2) + (5 * z ^ 5 + 16 * z ^ 3 + 3 * z) / 96 / (n - 2) ^ 2
             + (3 * z ^ 7 + 19 * z ^ 5 + 17 * z ^ 3 - 15 * z) / 384 / (n - 2) ^ 3
             + (79 * z ^ 9 + 776 * z ^ 7 + 1482 * z ^ 5 - 1920 * z ^ 3 - 945 * z) / 92160 / (n - 2) ^ 4 AS t,
           t * sqrt(s2 * (1 / n + (x - mean_x) ^ 2 / sxx)) AS margin
    FROM lines JOIN scatter USING (feature), range(80) AS steps(point_no))
SELECT feature, point_no::INTEGER AS point_no, {snap_to_zero_sql("x")} AS x, {snap_to_zero_sql("line")} AS fit,
       {snap_to_zero_sql("line - margin")} AS band_low, {snap_to_zero_sql("line + margin")} AS band_high
FROM grid"""

FEATURE_CORRELATIONS = f"WITH unsplit AS MATERIALIZED ({UNSPLIT_RATING_FEATURES}) " + " UNION ALL ".join(
    f"""SELECT '{x}' AS x_name, '{y}' AS y_name, count(*) AS n_rows,
               if(min({x}) < max({x}) AND min({y}) < max({y}), {snap_to_zero_sql(f"corr({y}, {x})")}, NULL) AS correlation,
               if(min({x}) < max({x}), {snap_to_zero_sql(f"regr_slope({y}, {x})")}, NULL) AS slope
        FROM unsplit WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x, y in combinations((*FEATURES, "rating"), 2)
)

GENRE_LABEL_PROFILE = f"""
WITH {RATED_CTE},
listed AS (
    SELECT *, list_distinct([trim(piece, ' ') FOR piece IN string_split(genres, '|') IF trim(piece, ' ') <> ''])
              AS pieces
    FROM rated)
SELECT label, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
       avg(rating) AS avg_rating, stddev_samp(rating) AS sd_rating
FROM (SELECT *, unnest(if(len(pieces) > 0, pieces, [NULL])) AS label FROM listed)
GROUP BY label"""
