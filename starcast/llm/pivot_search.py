"""Exact maximum inner product search over integer vectors, using pivot-based pruning.

The pivot table stores the distance from every vector to each pivot. By the triangle inequality, the
largest difference between a query's and a candidate's pivot distances is a lower bound on their
distance d, which gives an upper bound on their inner product, (|q|^2 + |x|^2 - d^2) / 2. Candidates are
scored in descending order of that bound until no remaining candidate can reach the k-th best score.

The same bound prunes entire cells (groups of vectors with the same nearest pivot). A query probes its
nearest cell first, then only those other cells whose bound reaches the k-th best score found there.
"""

from functools import partial
from statistics import mode
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    size,
    struct,
)

from starcast.llm.sampling import sample_by_id
from starcast.llm.vector_blocks import (
    MAX_SCORE,
    Blocks,
    BlockSizes,
    IntegerVectors,
    to_list_array,
    compact,
)
from starcast.llm.vectors import (
    to_matrix,
    top_k_indices,
    merge_top_k,
    filter_valid_vectors,
)
from starcast.operators.joins import lookup
from starcast.storage.scratch import discard, materialize

N_PIVOTS = 32
PIVOT_SAMPLE_ROWS = 1000
# Candidates are scored in batches that start at this size and grow 4x at each step.
INITIAL_STEP_SIZE = 32
# Bounds are widened by this fraction of the squared norms involved, well above any floating-point error.
ROUNDING_TOLERANCE = 1e-5

_NEAREST_PIVOT_SQL = "int(array_position(distances, array_min(distances))) - 1"
_RESULT_SCHEMA = pa.schema(dict.fromkeys(("query_id", "score", "vec_id"), pa.int64()))


class PivotIndex(NamedTuple):
    """Pivots, the pivot table as ``blocks`` keyed by cell (``family``), and materialized statistics of ``cells``."""

    pivots: np.ndarray
    blocks: Blocks
    cells: DataFrame
    sizes: BlockSizes

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = N_PIVOTS,
        sample_rows: int = PIVOT_SAMPLE_ROWS,
        sizes: BlockSizes = BlockSizes(),
    ) -> "PivotIndex":
        """Build an index over ``vectors``, which must have ``vec_id`` and an integer ``embedding``.

        Pivots are selected by farthest-first traversal of a sample of at most ``sample_rows`` rows.
        They affect only how early a search terminates, never its results.
        """
        valid_df = materialize(filter_valid_vectors(vectors, "long"))
        sample = sample_by_id(valid_df, "vec_id", sample_rows).collect()
        pivots = _select_farthest_first_pivots(
            [row.embedding for row in sample] or [[]], n_pivots
        )
        cell_key = expr(f"xxhash64(size(embedding), {_NEAREST_PIVOT_SQL})")
        distances_df = materialize(
            _add_pivot_distances(valid_df, pivots).withColumn("family", cell_key)
        )
        blocks = Blocks.deal(
            distances_df.drop("square"), col("family"), sizes.candidates, compact
        )
        index = cls(
            pivots,
            blocks,
            materialize(_summarise_cells(distances_df, len(pivots))),
            sizes,
        )
        discard(valid_df, distances_df)
        return index

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` inner products of each query.

        Self-matches are excluded, ties are broken by the smaller id, and a query with fewer than ``k``
        candidates returns all of them. Rows with a null id, vector or component are skipped; zero
        vectors are kept. Ids are deduplicated, vectors of different dimensions are not compared, and
        scores saturate at the 64-bit limit. Other columns are ignored regardless of name, and empty
        input returns an empty result.
        """
        routed_df = materialize(
            self._with_prospects(
                _add_pivot_distances(filter_valid_vectors(queries, "long"), self.pivots)
            )
        )
        query_cols = ("vec_id", "embedding", "distances")
        nearest_df = routed_df.filter("prospects IS NOT NULL").selectExpr(
            *query_cols, "prospects[0].family AS family"
        )
        first_pass_df = materialize(
            merge_top_k(
                self._visit(nearest_df.withColumn("floor", lit(-MAX_SCORE)), k), k
            )
        )

        min_scores_df = first_pass_df.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        bounded_df = routed_df.join(min_scores_df, "vec_id", "left").withColumn(
            "floor", coalesce("floor", lit(-MAX_SCORE))
        )
        probe_cells_sql = "filter(prospects, (cell, place) -> place > 0 AND cell.bound >= floor).family"
        probes_df = materialize(
            bounded_df.selectExpr(
                *query_cols, f"explode({probe_cells_sql}) AS family", "floor"
            )
        )
        second_pass_df = self._visit(probes_df, k)
        discard(routed_df, probes_df)
        return merge_top_k(second_pass_df.unionByName(first_pass_df.drop("rank")), k)

    def _with_prospects(self, queries: DataFrame) -> DataFrame:
        """Add ``prospects``: the cells of the query's dimension, nearest first, each with an upper score ``bound``."""
        min_distance = "array_max(transform(distances, (own, p) -> greatest(cell.lows[p] - own, own - cell.highs[p], 0D)))"
        tolerance = f"{ROUNDING_TOLERANCE}D * (square + cell.square + pow(array_max(distances), 2))"
        upper_bound = f"greatest((square + cell.square - pow({min_distance}, 2)) / 2 + {tolerance}, {-MAX_SCORE}D)"
        fields = f"'distance', distances[cell.pivot], 'bound', {upper_bound}, 'family', cell.family"
        candidate_cells = expr(
            f"sort_array(transform(cells, cell -> named_struct({fields})))"
        )
        joined_df = lookup(
            queries.withColumn("dimensions", size("embedding")), self.cells
        )
        return joined_df.select(*queries.columns, candidate_cells.alias("prospects"))

    def _visit(self, probes_df: DataFrame, k: int) -> DataFrame:
        """Probe each row's cell (``family``) for candidates that reach its minimum score (``floor``)."""
        query_blocks = Blocks.deal(
            probes_df, col("family"), self.sizes.queries, compact
        )
        return query_blocks.meet(
            self.blocks, partial(_search_tile, k=k), _RESULT_SCHEMA
        )


class PivotBlock:
    """An in-memory block of the pivot table."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self._ids = ids
        self._vectors = IntegerVectors(vectors)
        self._by_pivot = np.ascontiguousarray(distances.T, np.float32)
        self._squares = np.square(self._vectors.norms)

    @property
    def evaluated(self) -> int:
        """The number of inner products computed so far."""
        return self._vectors.evaluated

    def best(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: int = -MAX_SCORE,
    ) -> list[tuple[int, int]]:
        """Return the top ``k`` (score, id) pairs scoring at least ``min_score``, given the query's pivot distances."""
        bounds = self._score_bounds(np.square(query, dtype=np.float64).sum(), distances)
        pending = np.flatnonzero((bounds >= min_score) & (self._ids != query_id))
        pending = pending[np.argsort(-bounds[pending])]

        scores = np.empty(0, np.int64)
        ids = np.empty(0, np.int64)
        batch_size = max(INITIAL_STEP_SIZE, k)
        while len(pending) and bounds[pending[0]] >= min_score:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            products = self._vectors.products(batch, query)
            if (is_eligible := products >= min_score).any():
                scores = np.append(scores, products[is_eligible])
                ids = np.append(ids, self._ids[batch[is_eligible]])
                top_indices = top_k_indices(scores, ids, k)
                scores = scores[top_indices]
                ids = ids[top_indices]
                min_score = scores[-1] if len(scores) == k else min_score
        return list(zip(scores.tolist(), ids.tolist(), strict=True))

    def _score_bounds(self, query_sq_norm: float, distances: np.ndarray) -> np.ndarray:
        diffs = self._by_pivot - distances.astype(np.float32)[:, None]
        min_distances = np.abs(diffs, out=diffs).max(axis=0).astype(np.float64)
        sq_norm_sums = query_sq_norm + self._squares
        bounds = (sq_norm_sums - min_distances**2) / 2 + ROUNDING_TOLERANCE * (
            sq_norm_sums + float(distances.max()) ** 2
        )
        return np.maximum(bounds, -MAX_SCORE)


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    def to_arrays(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            block["vec_id"].to_numpy(),
            to_matrix(block["embedding"]),
            to_matrix(block["distances"]),
        )

    block = PivotBlock(*to_arrays(candidates))
    probes = zip(*to_arrays(queries), queries["floor"].to_numpy(), strict=True)
    matches = [
        (query[0], *pair)
        for *query, min_score in probes
        for pair in block.best(*query, k, min_score)
    ]
    return pa.Table.from_struct_array(pa.array(matches, pa.struct(_RESULT_SCHEMA)))


def _summarise_cells(distances_df: DataFrame, n_pivots: int) -> DataFrame:
    """Collect the cells (at most ``n_pivots``) per ``dimensions`` value, with their min and max pivot distances."""
    mins, maxes = (
        ", ".join(f"{agg}(distances[{pivot}])" for pivot in range(n_pivots))
        for agg in ("min", "max")
    )
    agg_exprs = (
        f"array({mins}) AS lows",
        f"array({maxes}) AS highs",
        "max(square) AS square",
    )
    pivot = expr(_NEAREST_PIVOT_SQL).alias("pivot")
    cells_df = distances_df.groupBy(
        size("embedding").alias("dimensions"), "family", pivot
    ).agg(*map(expr, agg_exprs))
    return cells_df.groupBy("dimensions").agg(
        collect_list(struct(*cells_df.columns[1:])).alias("cells")
    )


def _select_farthest_first_pivots(sample: list[list[int]], n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sampled vectors that have the most common dimension."""
    most_common_dim = mode(map(len, sample))
    points = np.array(
        [vector for vector in sample if len(vector) == most_common_dim], np.float64
    )
    selected = []
    min_distances = np.full(len(points), np.inf)
    while len(selected) < n_pivots and min_distances.max() > 0:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[selected[-1]], axis=1)
        )
    return points[selected]


def _add_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's squared norm (``square``) and its ``distances`` to the pivots.

    Pivots are truncated or zero-padded to match the vector's dimension.
    """

    @arrow_udf("square double, distances array<float>")
    def compute_distances(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        sq_norms = np.empty(len(embeddings))
        distances = np.empty((len(embeddings), len(pivots)), np.float32)
        for dim in np.unique(dims):
            points = to_matrix(embeddings.filter(dims == dim)).astype(np.float64)
            resized_pivots = np.pad(pivots, ((0, 0), (0, dim)))[:, :dim]
            sq_norms[dims == dim] = np.square(points).sum(axis=1)
            distances[dims == dim] = np.column_stack(
                [np.linalg.norm(points - pivot, axis=1) for pivot in resized_pivots]
            )
        return pa.StructArray.from_arrays(
            [pa.array(sq_norms), to_list_array(distances)], ["square", "distances"]
        )

    return vectors.withColumn("measures", compute_distances("embedding")).select(
        *vectors.columns, "measures.*"
    )
