"""DuckDB SQL reference queries for the jobs in ``splitting``."""

from starcast.plans.inputs_sql import SPLIT_CTES

STRATIFIED_SPLIT = f"WITH {SPLIT_CTES} SELECT user_id, movie_id, rating, ts, stratum, held_out FROM first_draw"

COVERED_HOLDOUT = f"""
WITH {SPLIT_CTES}
SELECT user_id, movie_id, rating, ts, title, genres, if(is_validation, 'validation', 'development') AS split
FROM holdout"""

HOLDOUT_RETURNED_ROWS = f"""
WITH {SPLIT_CTES}
SELECT user_id, movie_id, rating, ts, unseen_user, unseen_movie FROM holdout WHERE unseen_user OR unseen_movie"""

THREE_WAY_SPLIT = (
    f"WITH {SPLIT_CTES} SELECT user_id, movie_id, rating, ts, split FROM splits"
)

SPLIT_BALANCE_REPORT = f"""
WITH {SPLIT_CTES}
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating, stddev_samp(rating) AS sd_rating,
       count(*) FILTER (NOT seen_user) AS unseen_user_rows,
       count(*) FILTER (NOT seen_movie) AS unseen_movie_rows,
       count(*) FILTER (seen_pair) AS seen_pair_rows
FROM (SELECT *, bool_or(split = 'train') OVER (PARTITION BY user_id) AS seen_user,
                bool_or(split = 'train') OVER (PARTITION BY movie_id) AS seen_movie,
                bool_or(split = 'train') OVER (PARTITION BY user_id, movie_id) AS seen_pair
      FROM splits)
GROUP BY split"""
