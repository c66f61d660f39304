"""Executor-side code for ``similarity``: a tile's sparse matrix product, chunked to bound memory use."""

from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starcast.functions.statistics import DECIMALS, ZERO_TOLERANCE

PRODUCTS_PER_STEP = 500_000
SUM_NAMES = ("n", "xy", "xx", "yy")
_SUM_COLUMNS = (*SUM_NAMES, *(f"active_{name}" for name in SUM_NAMES))
SUMS_SCHEMA = f"movie_id bigint, neighbour_id bigint, {', '.join(f'{name} double' for name in _SUM_COLUMNS)}"
NEIGHBOUR_SCHEMA = (
    "movie_id bigint, neighbour_id bigint, common_users bigint, similarity double"
)


def find_top_k_neighbours(
    ratings: pa.Table,
    low: int,
    high: int,
    active_user_ids: list[int],
    k: int,
    min_common: int,
) -> pa.Table:
    """Return the top ``k`` neighbours from the opposite block for each movie in blocks ``low`` and ``high``."""
    tile = _Tile(ratings, active_user_ids)
    block = ratings["block"].to_numpy()
    # The rows of candidates are movie index, neighbour index, common user count and similarity.
    candidates = np.empty((4, 0))
    thresholds = np.zeros(len(tile.movie_ids))
    left_mask = block == low
    right_mask = None if low == high else block == high
    for left_idx, right_idx, sparse_sums, active_sums in tile.pair_sums(
        left_mask, right_mask, min_common
    ):
        n, xy, xx, yy = sparse_sums + active_sums
        similarity = np.divide(
            xy,
            np.sqrt(xx * yy),
            out=np.zeros_like(xy),
            where=(xx >= ZERO_TOLERANCE) & (yy >= ZERO_TOLERANCE),
        )
        rounded = similarity.round(DECIMALS)
        for movie_idx, neighbour_idx in ((left_idx, right_idx), (right_idx, left_idx)):
            is_candidate = (rounded > 0) & (rounded >= thresholds[movie_idx])
            candidates = np.hstack(
                [
                    candidates,
                    [
                        column[is_candidate]
                        for column in (movie_idx, neighbour_idx, n, similarity)
                    ],
                ]
            )
        if candidates.shape[1] > 2 * k * len(thresholds):
            candidates = _keep_top_k(candidates, k, thresholds)
    candidates = _keep_top_k(candidates, k, thresholds)
    movie_idx, neighbour_idx, common_users = candidates[:3].astype(np.int64)
    column_names = ["movie_id", "neighbour_id", "common_users", "similarity"]
    return pa.table(
        [
            tile.movie_ids[movie_idx],
            tile.movie_ids[neighbour_idx],
            common_users,
            candidates[3],
        ],
        column_names,
    )


def compute_hot_movie_sums(
    ratings: pa.Table, active_user_ids: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums over one slice of users for each movie pair that includes a hot movie."""
    tile = _Tile(ratings, active_user_ids)
    is_hot = ratings["is_hot"].to_numpy()
    for left_idx, right_idx, sparse_sums, active_sums in chain(
        tile.pair_sums(is_hot, None, 1), tile.pair_sums(is_hot, ~is_hot, 1)
    ):
        columns = [
            tile.movie_ids[left_idx],
            tile.movie_ids[right_idx],
            *sparse_sums,
            *active_sums,
        ]
        yield pa.record_batch(
            columns, names=["movie_id", "neighbour_id", *_SUM_COLUMNS]
        )


def _keep_top_k(candidates: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Keep the top ``k`` candidates per movie, and update ``thresholds`` in place with each k-th similarity."""
    candidates = candidates[
        :, np.lexsort((candidates[1], -candidates[3].round(DECIMALS), candidates[0]))
    ]
    rank = np.arange(candidates.shape[1]) - np.searchsorted(
        candidates[0], candidates[0]
    )
    thresholds[candidates[0, rank == k - 1].astype(np.int64)] = candidates[
        3, rank == k - 1
    ].round(DECIMALS)
    return candidates[:, rank < k]


class _Entries(NamedTuple):
    """Parallel arrays with one element per rating; ``movie`` is an index into the tile's sorted movie ids."""

    movie: np.ndarray
    user: np.ndarray
    value: np.ndarray

    def take(self, selection: np.ndarray) -> "_Entries":
        return _Entries(*(column[selection] for column in self))


class _Tile:
    """A tile's ratings, stored as sparse entries plus one dense column per user in ``active_user_ids``."""

    def __init__(self, ratings: pa.Table, active_user_ids: list[int]):
        self.movie_ids, movie_idx = np.unique(
            ratings["movie_id"].to_numpy(), return_inverse=True
        )
        self._entries = _Entries(
            movie_idx, ratings["user_id"].to_numpy(), ratings["value"].to_numpy()
        )
        self._is_sparse = ~np.isin(self._entries.user, active_user_ids)
        dense = self._entries.take(~self._is_sparse)
        self._active = np.full((len(self.movie_ids), len(active_user_ids)), np.nan)
        self._active[
            dense.movie, np.searchsorted(sorted(active_user_ids), dense.user)
        ] = dense.value

    def pair_sums(
        self, left_mask: np.ndarray, right_mask: np.ndarray | None, min_common: int
    ) -> Iterator[tuple]:
        """Yield movie pairs with at least ``min_common`` users, and their ``SUM_NAMES`` sums for sparse and active users.

        The masks select the ratings on each side; if ``right_mask`` is None, the left side is self-joined.
        """
        sides = (
            self._entries.take(mask & self._is_sparse)
            for mask in (left_mask, left_mask if right_mask is None else right_mask)
        )
        has_active_rating = ~np.isnan(self._active)
        for x, y in _iter_co_ratings(*sides, same_block=right_mask is None):
            pair_keys, pair_idx, n = np.unique(
                x.movie * len(self.movie_ids) + y.movie,
                return_inverse=True,
                return_counts=True,
            )
            left_idx, right_idx = np.divmod(pair_keys, len(self.movie_ids))
            rated_both = has_active_rating[left_idx] & has_active_rating[right_idx]
            has_min_common = n + rated_both.sum(axis=1) >= min_common
            left_idx, right_idx, rated_both = (
                left_idx[has_min_common],
                right_idx[has_min_common],
                rated_both[has_min_common],
            )
            active_x, active_y = np.where(
                rated_both, self._active[left_idx], 0
            ), np.where(rated_both, self._active[right_idx], 0)
            sparse_sums = [
                n,
                *(
                    np.bincount(pair_idx, product)
                    for product in (x.value * y.value, x.value**2, y.value**2)
                ),
            ]
            active_sums = [
                product.sum(axis=1)
                for product in (
                    rated_both,
                    active_x * active_y,
                    active_x**2,
                    active_y**2,
                )
            ]
            yield left_idx, right_idx, np.array(
                [total[has_min_common] for total in sparse_sums], float
            ), np.array(active_sums, float)


def _iter_co_ratings(
    left: _Entries, right: _Entries, same_block: bool
) -> Iterator[tuple[_Entries, _Entries]]:
    """Join the entries on user and yield aligned chunks to bound memory, never splitting a ``left`` movie."""
    right = right.take(np.lexsort((right.movie, right.user)))
    if same_block:
        # In a self-join, pair each rating only with the same user's ratings of higher-indexed movies.
        movie_order = np.argsort(right.movie, kind="stable")
        left = right.take(movie_order)
        match_starts = movie_order + 1
    else:
        left = left.take(np.argsort(left.movie, kind="stable"))
        match_starts = np.searchsorted(right.user, left.user, side="left")
    match_counts = np.searchsorted(right.user, left.user, side="right") - match_starts
    output_offsets = np.cumsum(match_counts) - match_counts

    movie_starts = np.flatnonzero(np.diff(left.movie, prepend=-1))
    chunk_starts = movie_starts[
        np.diff(output_offsets[movie_starts] // PRODUCTS_PER_STEP, prepend=-1) > 0
    ]
    for start, end in pairwise([*chunk_starts, len(match_counts)]):
        left_idx = np.repeat(np.arange(start, end), match_counts[start:end])
        match_offsets = (
            np.arange(len(left_idx)) + output_offsets[start] - output_offsets[left_idx]
        )
        yield left.take(left_idx), right.take(match_starts[left_idx] + match_offsets)
