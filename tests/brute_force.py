"""Brute-force Python reference implementations for verifying the distributed versions."""

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def make_hash_sort_key(seed: int):
    def sort_key(row: tuple) -> tuple:
        user_id, movie_id, rating, ts, *rest = row
        return (
            hashlib.md5(f"{seed}|{user_id}|{movie_id}|{ts}".encode()).hexdigest(),
            rating,
            *rest,
        )

    return sort_key


def assign_stratified_holdout(
    rows: Sequence[tuple], seed: int, fraction: Fraction = Fraction(1, 10)
) -> list[tuple]:
    """Return the rows with a non-null rating, each with its stratum and a holdout flag appended."""
    rated = [row for row in rows if row[2] is not None]
    if not rated:
        return []
    ratings = [row[2] for row in rated]
    boundaries = {
        boundary
        for boundary in np.quantile(ratings, [0.25, 0.5, 0.75]).tolist()
        if boundary > min(ratings)
    }
    strata = defaultdict(list)
    for row in sorted(rated, key=make_hash_sort_key(seed)):
        strata[sum(boundary < row[2] for boundary in boundaries)].append(row)
    return [
        (*row, stratum, rank < math.ceil(len(stratum_rows) * fraction))
        for stratum, stratum_rows in strata.items()
        for rank, row in enumerate(stratum_rows)
    ]


def three_way_split(
    rows: Sequence[tuple], seed: int = 1, fraction: Fraction = Fraction(1, 10)
) -> tuple[Counter, ...]:
    first_split = assign_stratified_holdout(rows, seed, fraction)
    users, movies = (
        {row[column] for row in first_split if not row[-1]} for column in (0, 1)
    )
    validation = Counter(
        row[:-2]
        for row in first_split
        if row[-1] and row[0] in users and row[1] in movies
    )
    second_split = assign_stratified_holdout(
        list((Counter(row[:-2] for row in first_split) - validation).elements()),
        seed + 1,
        fraction,
    )
    train, test = (
        Counter(row[:-2] for row in second_split if row[-1] == is_holdout)
        for is_holdout in (False, True)
    )
    return train, test, validation


def sample_per_movie(rows: Sequence[tuple], seed: int = 3) -> list[tuple]:
    rows_by_movie = defaultdict(list)
    for row in sorted(rows, key=make_hash_sort_key(seed)):
        rows_by_movie[row[1]].append(row)
    return [
        row
        for movie_rows in rows_by_movie.values()
        for row in movie_rows[: round(len(movie_rows) / 10)]
    ]


def compute_additive_rmse(
    train: Sequence[dict], test: Sequence[dict], terms: Sequence[tuple[str, float]]
) -> float:
    mu = sum(row["rating"] for row in train) / len(train)
    residuals, effects = [row["rating"] - mu for row in train], {}
    for factor, reg_param in terms:
        groups = defaultdict(list)
        for row, residual in zip(train, residuals):
            groups[row[factor]].append(residual)
        effects[factor] = {
            value: sum(group) / (len(group) + reg_param)
            for value, group in groups.items()
        }
        residuals = [
            residual - effects[factor][row[factor]]
            for row, residual in zip(train, residuals)
        ]
    squared_error_sum = 0.0
    for row in test:
        row_effects = [table.get(row[factor]) for factor, table in effects.items()]
        squared_error_sum += (
            row["rating"] - mu - (0 if None in row_effects else sum(row_effects))
        ) ** 2
    return math.sqrt(squared_error_sum / len(test))


def compute_k_core(rows: Sequence[tuple], min_degree: int) -> list[tuple]:
    remaining = [row for row in rows if row[2] is not None]
    while True:
        edges = {row[:2] for row in remaining}
        user_degrees, movie_degrees = (
            Counter(edge[side] for edge in edges) for side in (0, 1)
        )
        filtered = [
            row
            for row in remaining
            if user_degrees[row[0]] >= min_degree
            and movie_degrees[row[1]] >= min_degree
        ]
        if len(filtered) == len(remaining):
            return remaining
        remaining = filtered


def components(rows: Sequence[tuple]) -> list[tuple]:
    remaining, component_stats = [row for row in rows if row[2] is not None], []
    while remaining:
        users, movies, n_rows = {remaining[0][0]}, set(), 0
        while connected := [
            row for row in remaining if row[0] in users or row[1] in movies
        ]:
            remaining = [
                row for row in remaining if row[0] not in users and row[1] not in movies
            ]
            users |= {row[0] for row in connected}
            movies |= {row[1] for row in connected}
            n_rows += len(connected)
        component_stats.append((min(users), len(users), len(movies), n_rows))
    return component_stats
