"""Exact top-k movie recommendations without a full user-movie cross join.

Candidates are ranked once and split into pages. Nearly every user needs only the first page.
For the few who have rated most of it or have unusual preferences, further pages are scanned
until their top k can no longer change.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
)

from starcast.functions.calendar import utc_year
from starcast.functions.sql import literal
from starcast.functions.statistics import DECIMALS, ZERO_TOLERANCE
from starcast.models.additive import DEFAULT_LAMBDA, AdditiveModel
from starcast.models.latent import LatentModel, dot_product
from starcast.operators.features import extract_movie_attributes
from starcast.operators.joins import lookup
from starcast.operators.partitions import union_all
from starcast.operators.ranking import top_k_per_group, with_running_total
from starcast.operators.rating_blocks import to_list_array
from starcast.sources.tables import filter_rated
from starcast.storage.scratch import materialize

PAGE_SIZE = 1024
USERS_PER_GROUP = 4096
GROUPS_PER_TASK = 8
# User vectors are scored against batches of pages. The batch size doubles each iteration, up to a limit.
INITIAL_CANDIDATE_PAGES = 16
MAX_CANDIDATE_PAGES = 256
# Score bounds are exact at user vector norm 0, at the maximum norm, and at this many successive halvings of it.
NORM_HALVINGS = 7

# Sentinel score for an unfilled top-k position. Already rated movies are masked with -inf, which is lower.
_EMPTY_SCORE = float(np.finfo(float).min)
_USER_STATE_SCHEMA = "user_id bigint, user_mean double, vector array<double>, movies array<bigint>, scores array<double>"


def rank_top_movies_per_genres(
    ratings: DataFrame, movies: DataFrame, k: int = 10, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Rank the top ``k`` movies per genre combination by ``score``, the mean rating shrunk towards mu."""
    per_movie = filter_rated(ratings).groupBy("movie_id")
    totals = materialize(
        per_movie.agg(count("*").alias("n_rows"), F.sum("rating").alias("stars"))
    )
    mu = literal(totals.selectExpr("sum(stars) / sum(n_rows)").collect()[0][0])
    scored = totals.join(movies, "movie_id").selectExpr(
        "*",
        "stars / n_rows AS avg_rating",
        f"{mu} + (stars - n_rows * {mu}) / (n_rows + {lam}D) AS score",
    )
    top_movies = top_k_per_group(
        scored, "genres", [F.round("score", DECIMALS).desc(), "movie_id"], k
    )
    return top_movies.select(
        "movie_id", "genres", "place", "title", "n_rows", "avg_rating", "score"
    )


def recommend_additive(
    model: AdditiveModel, ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``user_id``, ``place``, ``movie_id`` and ``prediction`` for each user's top ``k`` unrated movies.

    ``model`` must have been fitted on ``ratings``. It ranks movies identically for all users, so a user
    with n ratings needs only the first n + k candidates. Movies with a missing effect are excluded.
    """
    candidates = (
        _compute_movie_scores(model, ratings, movies)
        .filter("NOT fallback")
        .select("movie_id", "score")
    )
    pages = _paginate_candidates(
        candidates, [F.round("score", DECIMALS).desc(), "movie_id"]
    )
    last_page_sql = (
        f"least(n_rows + {k - 1}, {pages.count()}L) DIV {PAGE_SIZE} AS last_page"
    )
    users = model.effects["user_id"].selectExpr(
        "user_id", f"{literal(model.mu)} + effect AS user_mean", last_page_sql
    )

    first_slots_sql = f"sequence(0, least(size(rated) + {k}, {PAGE_SIZE}) - 1)"
    unrated_slots = F.expr(f"slice(array_except({first_slots_sql}, rated), 1, {k})")
    user_pages, required_pages = _build_user_pages(users, ratings, pages)
    user_candidates = user_pages.withColumn("unrated", unrated_slots).drop("rated")
    offset_sql = "sum(size(unrated)) OVER (PARTITION BY user_id ORDER BY page) - size(unrated) AS earlier"
    ranked = (
        top_k_per_group(
            user_candidates.filter("size(unrated) > 0"), "user_id", ["page"], k
        )
        .selectExpr("user_id", "user_mean", "page", "unrated", offset_sql)
        .selectExpr("*", "posexplode(unrated) AS (index, slot)")
        .selectExpr(
            "user_id",
            "user_mean",
            "int(earlier + index + 1) AS place",
            f"page * {PAGE_SIZE} + slot AS rank",
        )
    )
    top_k = lookup(
        ranked.filter(f"place <= {k}"),
        required_pages.select("rank", "movie_id", "score"),
    ).dropna(subset="movie_id")
    return top_k.selectExpr(
        "user_id", "place", "movie_id", "user_mean + score AS prediction"
    )


def recommend_latent(
    model: LatentModel, ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the same columns as ``recommend_additive``, ranking the catalogue movies that have a latent vector.

    A dot product is at most the product of the two norms (Cauchy-Schwarz), which bounds a user's scores
    on later pages. Those pages are scanned only if the bound reaches the user's current k-th best score.
    Each user's running top k is held in a single row, however many pages are scanned.
    """
    norm_sql = f"sqrt({dot_product('vector', 'vector', model.rank)})"
    n_active_users, max_norm = model.users.selectExpr(
        "count(*)", f"greatest(max({norm_sql}), {ZERO_TOLERANCE}D)"
    ).collect()[0]
    norm_grid = [
        0.0,
        *(max_norm / 2**halvings for halvings in range(NORM_HALVINGS, -1, -1)),
    ]
    bound_exprs = [f"(score + length * {literal(norm)})" for norm in norm_grid]

    scores = _compute_movie_scores(model.baseline, ratings, movies).select(
        "movie_id", "score"
    )
    candidates = materialize(
        scores.join(model.movies, "movie_id").withColumn("length", F.expr(norm_sql))
    )
    pages = _paginate_candidates(
        candidates, [_candidate_priority(candidates, bound_exprs).desc(), "movie_id"]
    )

    active_users = model.users.join(
        model.baseline.effects["user_id"], "user_id"
    ).selectExpr(
        "user_id",
        f"{literal(model.baseline.mu)} + effect AS user_mean",
        "vector",
        f"array_repeat(0L, {k:d}) AS movies",
        f"array_repeat({literal(_EMPTY_SCORE)}, {k:d}) AS scores",
    )
    finished = []
    first_page = 0
    n_pages = INITIAL_CANDIDATE_PAGES
    while n_active_users or not finished:
        batch = pages.filter(f"page >= {first_page} AND page < {first_page + n_pages}")
        user_state = materialize(
            _score_candidate_batch(
                active_users, n_active_users, ratings, batch, norm_grid
            )
        )
        first_page = first_page + n_pages
        n_pages = min(2 * n_pages, MAX_CANDIDATE_PAGES)
        remaining_bounds = (
            pages.filter(f"page >= {first_page}")
            .selectExpr(*(f"max{expr}" for expr in bound_exprs))
            .collect()[0]
        )
        can_improve = (
            "false"
            if remaining_bounds[0] is None
            else f"{_upper_bound_sql(norm_sql, norm_grid, remaining_bounds)} >= scores[{k - 1}]"
        )
        finished.append(user_state.filter(f"NOT ({can_improve})"))
        active_users = user_state.filter(can_improve)
        n_active_users = active_users.count()
    exploded = union_all(finished).selectExpr(
        "user_id", "user_mean", "movies", "posexplode(scores) AS (index, score)"
    )
    columns = (
        "user_id",
        "index + 1 AS place",
        "movies[index] AS movie_id",
        "user_mean + score AS prediction",
    )
    return exploded.filter(col("score") > _EMPTY_SCORE).selectExpr(*columns)


def _compute_movie_scores(
    model: AdditiveModel, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute each movie's ``score`` as the sum of its known effects, using its age in the latest rating year."""
    (latest_year,) = (
        filter_rated(ratings)
        .agg(F.max("ts").alias("ts"))
        .select(utc_year("ts"))
        .collect()[0]
    )
    movie_features = extract_movie_attributes(movies).withColumn(
        "movie_age", F.expr(f"{literal(latest_year)} - release_year")
    )
    movie_model = replace(
        model,
        mu=0.0,
        terms=tuple(term for term in model.terms if term.factor != "user_id"),
    )
    return movie_model.predict(movie_features).withColumnRenamed(
        "partial_prediction", "score"
    )


def _paginate_candidates(
    candidates: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Materialize the candidates with a zero-based ``rank``, a ``page`` and a ``slot`` (offset within the page)."""
    ranked = with_running_total(candidates, order_by, lit(1), "rank").withColumn(
        "rank", F.expr("rank - 1")
    )
    return materialize(
        ranked.selectExpr(
            "*", f"rank DIV {PAGE_SIZE} AS page", f"int(rank % {PAGE_SIZE}) AS slot"
        )
    )


def _build_user_pages(
    users: DataFrame, ratings: DataFrame, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one row per user and ``page`` up to their ``last_page``, with the slots they ``rated`` on it.

    Also returns the pages required by any user. These are usually small enough to broadcast, in which
    case ratings of all other movies are filtered out without a shuffle.
    """
    multi_page_users = materialize(
        users.filter("last_page > 0").select("user_id", "last_page")
    )
    (max_page,) = multi_page_users.selectExpr("coalesce(max(last_page), 0)").collect()[
        0
    ]
    required_pages = materialize(pages.filter(f"page <= {max_page}"))
    paged_ratings = lookup(
        filter_rated(ratings), required_pages.select("movie_id", "page", "slot")
    ).filter("page IS NOT NULL")
    relevant_ratings = lookup(paged_ratings, multi_page_users).filter(
        "page <= coalesce(last_page, 0)"
    )
    rated_slots = relevant_ratings.groupBy("user_id", "page").agg(
        collect_set("slot").alias("rated")
    )
    user_pages = users.withColumn("page", F.expr("explode(sequence(0L, last_page))"))
    return (
        user_pages.join(rated_slots, ["user_id", "page"], "left").withColumn(
            "rated", coalesce("rated", array())
        ),
        required_pages,
    )


def _candidate_priority(candidates: DataFrame, bound_exprs: Sequence[str]) -> Column:
    """Return each movie's highest percentile-normalized score bound. This order affects performance only, not results."""
    percentiles = candidates.selectExpr(
        *(f"percentile_approx({expr}, array(0.99, 0.999))" for expr in bound_exprs)
    ).collect()[0]
    normalized_bounds = (
        F.expr(f"({bound} - {literal(p99)}) / {literal(p999 - p99 + ZERO_TOLERANCE)}")
        for bound, (p99, p999) in zip(
            bound_exprs, (pair or (0.0, 0.0) for pair in percentiles)
        )
    )
    return greatest(*normalized_bounds)


def _upper_bound_sql(
    length: str, norm_grid: Sequence[float], bounds: Sequence[float]
) -> str:
    """Return SQL that linearly interpolates ``bounds`` over ``norm_grid``. The true bound is convex, so never exceeds it."""
    slopes = np.diff(bounds) / np.diff(norm_grid)
    segments = (
        f"{literal(bound + ZERO_TOLERANCE)} + ({length} - {literal(start)}) * {literal(slope)}"
        for start, bound, slope in zip(norm_grid, bounds, slopes)
    )
    return f"greatest({', '.join(segments)})"


def _score_candidate_batch(
    active_users: DataFrame,
    n_active_users: int,
    ratings: DataFrame,
    batch: DataFrame,
    norm_grid: Sequence[float],
) -> DataFrame:
    """Update each active user's top k with their unrated movies from a bounded-size batch of candidates."""

    def update_top_k(users: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(users):
            return users.drop_columns(["rated", "task"])
        vectors, movies, scores = (
            _lists_to_matrix(users[name]) for name in ("vector", "movies", "scores")
        )
        user_norms = np.linalg.norm(vectors, axis=1)
        rated = users["rated"].combine_chunks()
        rater_indices = rated.value_parent_indices().to_numpy()
        rated_ranks = rated.flatten().to_numpy()
        candidates = candidates.sort_by("rank")
        for page in (
            candidates.slice(start, page_size)
            for start in range(0, len(candidates), page_size)
        ):
            ids = page["movie_id"].to_numpy()
            base_scores = page["score"].to_numpy()
            page_vectors = _lists_to_matrix(page["vector"])
            bounds = (
                base_scores + np.outer(norm_grid, np.linalg.norm(page_vectors, axis=1))
            ).max(axis=1)
            users_to_score = np.flatnonzero(
                np.interp(user_norms, norm_grid, bounds) + ZERO_TOLERANCE
                >= scores[:, -1]
            )
            slots = rated_ranks - page["rank"][0].as_py()
            on_page = np.flatnonzero((slots >= 0) & (slots < len(page)))
            for group in np.split(
                users_to_score,
                range(USERS_PER_GROUP, len(users_to_score), USERS_PER_GROUP),
            ):
                candidate_scores = vectors[group] @ page_vectors.T
                candidate_scores += base_scores
                already_rated = on_page[np.isin(rater_indices[on_page], group)]
                candidate_scores[
                    np.searchsorted(group, rater_indices[already_rated]),
                    slots[already_rated],
                ] = -np.inf
                _merge_top_k(candidate_scores, ids, group, movies, scores)
        top_k_columns = {
            "movies": to_list_array(movies.T),
            "scores": to_list_array(scores.T),
        }
        return pa.table(
            {name: users[name] for name in ("user_id", "user_mean", "vector")}
            | top_k_columns
        )

    spark = active_users.sparkSession
    page_size = PAGE_SIZE
    n_groups = math.ceil(n_active_users / USERS_PER_GROUP)
    n_tasks = max(
        math.ceil(n_groups / GROUPS_PER_TASK),
        min(n_groups, spark.sparkContext.defaultParallelism),
        1,
    )
    batch_ratings = filter_rated(ratings).join(
        broadcast(batch.select("movie_id", "rank")), "movie_id"
    )
    users_with_rated = active_users.join(
        batch_ratings.groupBy("user_id").agg(collect_set("rank").alias("rated")),
        "user_id",
        "left",
    )
    bucketed_users = users_with_rated.withColumn(
        "task", F.expr(f"int(pmod(xxhash64(user_id), {n_tasks}))")
    )
    broadcast_batch = broadcast(batch.select("rank", "movie_id", "score", "vector"))
    replicated_batch = (
        spark.range(n_tasks).selectExpr("int(id) AS task").crossJoin(broadcast_batch)
    )
    left, right = (
        df.repartitionById(n_tasks, "task").groupBy("task")
        for df in (bucketed_users, replicated_batch)
    )
    return left.cogroup(right).applyInArrow(update_top_k, _USER_STATE_SCHEMA)


def _merge_top_k(
    candidate_scores: np.ndarray,
    ids: np.ndarray,
    user_indices: np.ndarray,
    movies: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge the scored candidate ``ids`` into the top k of each given user, in place. Ties go to the smaller movie ID."""
    k = scores.shape[1]
    qualifies = candidate_scores >= scores[user_indices, -1:]
    if np.count_nonzero(qualifies) > 2 * k * len(user_indices):
        qualifies &= candidate_scores >= np.partition(candidate_scores, -k)[:, -k, None]
    row, slot = np.divmod(np.flatnonzero(qualifies), len(ids))
    affected_users = np.unique(user_indices[row])
    all_users = np.concatenate([user_indices[row], affected_users.repeat(k)])
    all_movies = np.concatenate([ids[slot], movies[affected_users].ravel()])
    all_scores = np.concatenate(
        [candidate_scores[row, slot], scores[affected_users].ravel()]
    )
    order = np.lexsort((all_movies, -all_scores, all_users))
    top_indices = order[
        np.searchsorted(all_users[order], affected_users)[:, None] + np.arange(k)
    ]
    movies[affected_users], scores[affected_users] = (
        all_movies[top_indices],
        all_scores[top_indices],
    )


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1).copy()
