"""Exact cosine nearest-neighbour search, implemented as a block matrix join on int8-quantised vectors.

Products of int8 tiles estimate every cosine similarity, and the norms of the quantisation residuals bound
the error. A pair is pruned if its upper bound is below the query's k-th highest lower bound. The remaining
pairs are rescored in double precision and merged into a top-k heap per query, so recall is 1.

Vectors are quantised once, and only their codes are replicated to the tiles of the join. Each query is then
rescored only against blocks that hold an unpruned candidate: about k blocks, regardless of the total number.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, exists, explode, size

from starcast.llm.vector_blocks import Blocks, BlockSizes, to_list_array
from starcast.llm.vectors import (
    to_matrix,
    top_k_indices,
    merge_top_k,
    filter_valid_vectors,
)
from starcast.operators.ranking import top_k_per_group
from starcast.storage.scratch import discard, materialize

MAX_CODE = 127
# Queries and candidates per matrix product, sized so that the product fits in the CPU cache.
PRODUCT_SHAPE = (128, 4096)
ROUNDING_TOLERANCE = 1e-9

# Per query and candidate block (``visit``, the block's first id): the top k lower bounds and the maximum upper bound.
_BOUNDS_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "visit": pa.int64(),
        "lower": pa.list_(pa.float64()),
        "upper": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "score": pa.float64(), "vec_id": pa.int64()}
)


class Quantised(NamedTuple):
    """Unit vectors approximated as ``codes * scales``, with the L2 norm of each residual in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Normalise each row to unit length and quantise it to int8."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / MAX_CODE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    @classmethod
    def read(cls, block: pa.Table) -> "Quantised":
        """Read the ``codes``, ``scales`` and ``errors`` columns of a block."""
        return cls(
            to_matrix(block["codes"]),
            block["scales"].to_numpy(),
            block["errors"].to_numpy(),
        )

    def part(self, start: int, length: int) -> "Quantised":
        """Return a slice of up to ``length`` rows beginning at ``start``."""
        return Quantised(*(field[start : start + length] for field in self))

    def cosine_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the cosine similarity of each row with each row of ``other``."""
        # BLAS has no integer matrix multiplication, so use a float type that represents these sums exactly.
        exact_dtype = (
            np.float32 if self.codes.shape[1] * MAX_CODE**2 < 2**24 else np.float64
        )
        estimates = (
            self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        ) * np.outer(self.scales, other.scales)
        errors = np.outer(1 + self.errors, 1 + other.errors) - (1 - ROUNDING_TOLERANCE)
        return estimates - errors, estimates + errors


def nearest_by_cosine(
    queries: DataFrame, candidates: DataFrame, k: int, sizes: BlockSizes = BlockSizes()
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` candidates nearest to each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. Self-matches are excluded, ties are broken by
    the smaller id, and a query with fewer than ``k`` candidates returns all of them. Rows are dropped if
    their id is null, or their vector is null, empty, zero or has a null or non-finite component. Rows
    are deduplicated by id, and vectors of different dimensions are not compared. Other columns are
    ignored regardless of their names, and an empty input produces an empty result.
    """
    queries = _materialize_nonzero_vectors(queries)
    candidates = _materialize_nonzero_vectors(candidates)
    candidate_blocks = Blocks.deal(
        candidates, size("embedding"), sizes.candidates, _add_quantised_columns
    )
    query_blocks = Blocks.deal(
        queries, size("embedding"), sizes.queries, _quantise_block
    )
    bounds = materialize(
        query_blocks.meet(
            candidate_blocks.without("embedding"),
            partial(_compute_tile_bounds, k=k),
            _BOUNDS_SCHEMA,
        )
    )

    lower_bounds = bounds.select("vec_id", explode("lower").alias("floor"))
    thresholds = top_k_per_group(lower_bounds, "vec_id", [desc("floor")], k).filter(
        col("place") == k
    )
    unpruned = bounds.drop("lower").join(thresholds, "vec_id").filter("upper >= floor")
    rescore_queries = materialize(
        unpruned.join(queries, "vec_id").select("visit", "floor", *queries.columns)
    )
    rescore_blocks = Blocks.deal(
        rescore_queries, col("visit"), sizes.queries, _add_quantised_columns
    )
    discard(queries, candidates, query_blocks.table, bounds, rescore_queries)
    return merge_top_k(
        rescore_blocks.meet(
            candidate_blocks.apart(), partial(_refine_tile, k=k), _RESULT_SCHEMA
        ),
        k,
    )


def _materialize_nonzero_vectors(df: DataFrame) -> DataFrame:
    element_type = (
        "float" if dict(df.dtypes)["embedding"] == "array<float>" else "double"
    )
    return materialize(
        filter_valid_vectors(
            df.filter(exists("embedding", lambda x: x != 0)), element_type
        )
    )


def _add_quantised_columns(block: pa.Table) -> pa.Table:
    """Add the ``Quantised`` columns, and downcast ``embedding`` to float32 if the cast is lossless."""
    vectors = _rescale_vectors(block)
    codes, scales, errors = Quantised.of(vectors)
    vectors_f32 = vectors.astype(np.float32)
    list_columns = {
        "embedding": to_list_array(
            vectors_f32 if (vectors_f32 == vectors).all() else vectors
        ),
        "codes": to_list_array(codes),
    }
    return pa.table(
        dict(zip(block.column_names, block.columns))
        | list_columns
        | {"scales": scales, "errors": errors}
    )


def _quantise_block(block: pa.Table) -> pa.Table:
    return _add_quantised_columns(block).drop_columns("embedding")


def _iter_product_bounds(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield the query offset, candidate offset, and lower and upper bounds of each sub-tile; self-matches get -inf."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    quantised_queries = Quantised.read(queries)
    quantised_candidates = Quantised.read(candidates)
    n_rows, n_cols = PRODUCT_SHAPE
    for row_offset in range(0, len(queries), n_rows):
        for col_offset in range(0, len(candidates), n_cols):
            lower, upper = quantised_queries.part(row_offset, n_rows).cosine_bounds(
                quantised_candidates.part(col_offset, n_cols)
            )
            is_self_match = (
                query_ids[row_offset : row_offset + n_rows, None]
                == candidate_ids[col_offset : col_offset + n_cols]
            )
            lower[is_self_match] = upper[is_self_match] = -np.inf
            yield row_offset, col_offset, lower, upper


def _compute_tile_bounds(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    top_k_lower = np.full((len(queries), k), -np.inf)
    max_upper = np.full(len(queries), -np.inf)
    for row_offset, _, lower, upper in _iter_product_bounds(queries, candidates):
        rows = slice(row_offset, row_offset + len(lower))
        top_k_lower[rows] = np.partition(
            np.hstack([top_k_lower[rows], lower]), -k, axis=1
        )[:, -k:]
        max_upper[rows] = np.maximum(max_upper[rows], upper.max(axis=1))
    block_ids = pa.repeat(candidates["vec_id"][0], len(queries))
    return pa.table(
        [queries["vec_id"], block_ids, to_list_array(top_k_lower), max_upper],
        _BOUNDS_SCHEMA,
    )


def _refine_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidate_ids = candidates["vec_id"].to_numpy()
    thresholds = np.maximum(queries["floor"].to_numpy(), -1)
    query_vectors, candidate_vectors = (
        to_matrix(block["embedding"]).astype(np.float64)
        for block in (queries, candidates)
    )
    # Min-heaps of (score, -id), so the root is the worst entry: the lowest score and, on ties, the largest id.
    heaps = [[(-np.inf, 0)] * k for _ in query_vectors]
    for row_offset, col_offset, _, upper in _iter_product_bounds(queries, candidates):
        for row, upper_bounds in enumerate(upper, row_offset):
            unpruned = col_offset + np.flatnonzero(
                upper_bounds >= max(thresholds[row], heaps[row][0][0])
            )
            scores = _cosine_similarities(
                query_vectors[row], candidate_vectors[unpruned]
            )
            for index in top_k_indices(scores, candidate_ids[unpruned], k):
                heapq.heappushpop(
                    heaps[row],
                    (float(scores[index]), -int(candidate_ids[unpruned[index]])),
                )
    query_heaps = zip(queries["vec_id"].to_pylist(), heaps, strict=True)
    results = [
        (query_id, score, -negated_id)
        for query_id, heap in query_heaps
        for score, negated_id in heap
        if score > -np.inf
    ]
    return pa.Table.from_struct_array(pa.array(results, pa.struct(_RESULT_SCHEMA)))


def _rescale_vectors(block: pa.Table) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosine similarity and prevents overflow when squaring."""
    vectors = to_matrix(block["embedding"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute cosine similarities with row-wise sums, not BLAS, so that equal vectors score the same in every tile."""
    return (vectors * query).sum(axis=1) / (
        np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())
    )
