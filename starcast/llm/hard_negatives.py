"""Hard negative mining for contrastive training: find vectors with a different label that score just below a positive.

The positive search and the subsequent negative search both run on bounded-size tiles and traverse a spanning
tree of the tile's anchors. A tile returns only the top-k results per anchor, so a skewed label or a heavily
duplicated vector adds no extra cost. The score bounds affect only how many candidates are rescored, never
the results.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    forall,
    isnotnull,
    size,
    struct,
    xxhash64,
)

from starcast.llm import anchor_tree
from starcast.llm.vector_blocks import Blocks, BlockSizes, IntegerVectors, compact
from starcast.llm.vectors import to_matrix, top_k_indices, deduplicate_by_id
from starcast.operators.ranking import top_k_per_group
from starcast.storage.scratch import discard, materialize

_POSITIVE_SCHEMA = pa.schema(
    dict.fromkeys(("anchor_id", "positive_id", "positive_score"), pa.int64())
)
_NEGATIVE_SCHEMA = pa.schema(
    dict.fromkeys(
        (*_POSITIVE_SCHEMA.names, "negative_id", "negative_score"), pa.int64()
    )
)


class MiningConfig(NamedTuple):
    """The number of ``positives`` per anchor, the number of ``negatives`` per positive, and the negatives' score range.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score, inclusive.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the minimum and maximum score allowed for a negative."""
        return (
            -(-self.low_percent * positive_score // 100),
            self.high_percent * positive_score // 100,
        )


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    mining: MiningConfig = MiningConfig(),
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both inputs need ``vec_id``, an integer ``label`` and an integer ``embedding``. Scores are inner products
    with the anchor. An anchor's positives are the top-scoring candidates with the same label, excluding itself.
    Each positive is paired with up to ``mining.negatives`` top-scoring candidates that have a different label and
    fall in its score range, ranked from 1. Ties are broken by the smaller id. A positive with no negatives,
    such as one that scores below zero, produces no rows.

    Rows are dropped if their id, label, vector or any component is null. Rows are deduplicated by id, keeping
    the greatest vector and label. Vectors may have any dimension but are compared only within that dimension,
    and scores saturate at the 64-bit limits. Other columns are ignored, and an empty input produces an empty result.
    """
    anchors, candidates = (
        materialize(_filter_valid_vectors(df)) for df in (anchors, candidates)
    )

    def search_tiles(
        anchor_df: DataFrame, join_cols: list, tile_fn: partial, schema: pa.Schema
    ) -> DataFrame:
        join_key = xxhash64(size("embedding"), *join_cols)
        anchor_blocks = Blocks.deal(
            anchor_df, join_key, sizes.queries, _build_anchor_forest
        )
        return anchor_blocks.meet(
            Blocks.deal(candidates, join_key, sizes.candidates, compact),
            tile_fn,
            schema,
        )

    matches = search_tiles(
        anchors, ["label"], partial(_find_tile_positives, mining), _POSITIVE_SCHEMA
    )
    top_positives = top_k_per_group(
        matches, "anchor_id", [desc("positive_score"), "positive_id"], mining.positives
    )
    positives_agg = collect_list(struct("positive_id", "positive_score")).alias(
        "positives"
    )
    anchors_with_positives = materialize(
        anchors.join(
            top_positives.groupBy(col("anchor_id").alias("vec_id")).agg(positives_agg),
            "vec_id",
        )
    )

    matches = search_tiles(
        anchors_with_positives,
        [],
        partial(_find_tile_negatives, mining),
        _NEGATIVE_SCHEMA,
    )
    discard(anchors, candidates, anchors_with_positives)
    triplets = matches.withColumn("pair", struct("anchor_id", "positive_id"))
    ranked = top_k_per_group(
        triplets, "pair", [desc("negative_score"), "negative_id"], mining.negatives
    )
    return ranked.selectExpr(
        "anchor_id",
        "positive_id",
        "place AS rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    non_null_df = df.filter(
        isnotnull("vec_id") & isnotnull("label") & forall("embedding", isnotnull)
    )
    column_types = {"vec_id": "long", "embedding": "array<long>", "label": "long"}
    return deduplicate_by_id(
        non_null_df.select(
            *(col(name).cast(dtype) for name, dtype in column_types.items())
        ),
        df,
    )


def _build_anchor_forest(block: pa.Table) -> pa.Table:
    """Sort a block's anchors in tree traversal order. Anchors with the same label tend to be close, so they share trees."""
    block = block.sort_by("label")
    order, parents = anchor_tree.build_spanning_forest(to_matrix(block["embedding"]))
    return compact(block.take(order)).append_column("parent", pa.array(parents))


def _iter_anchor_bounds(
    anchors: pa.Table, candidates: pa.Table
) -> Iterator[anchor_tree.ScoreBounds]:
    candidate_vectors = IntegerVectors(to_matrix(candidates["embedding"]))
    return anchor_tree.iter_score_bounds(
        to_matrix(anchors["embedding"]), anchors["parent"].to_numpy(), candidate_vectors
    )


def _find_tile_positives(
    mining: MiningConfig, anchors: pa.Table, candidates: pa.Table
) -> pa.Table:
    ids = candidates["vec_id"].to_numpy()
    labels = candidates["label"].to_numpy()

    def find_positives(
        anchor_id: int, label: int, bounds: anchor_tree.ScoreBounds
    ) -> Iterator[tuple]:
        rows, scores = anchor_tree.select_top_k_candidates(
            bounds, (labels == label) & (ids != anchor_id), mining.positives
        )
        for index in top_k_indices(scores, ids[rows], mining.positives):
            yield anchor_id, ids[rows[index]], scores[index]

    anchor_columns = (anchors[name].to_numpy() for name in ("vec_id", "label"))
    return _to_arrow_table(
        map(find_positives, *anchor_columns, _iter_anchor_bounds(anchors, candidates)),
        _POSITIVE_SCHEMA,
    )


def _find_tile_negatives(
    mining: MiningConfig, anchors: pa.Table, candidates: pa.Table
) -> pa.Table:
    ids = candidates["vec_id"].to_numpy()
    labels = candidates["label"].to_numpy()

    def find_negatives(
        anchor_id: int,
        label: int,
        positives: pa.Scalar,
        bounds: anchor_tree.ScoreBounds,
    ) -> Iterator[tuple]:
        score_ranges = {
            tuple(record.values()): mining.window(record["positive_score"])
            for record in positives.as_py()
        }
        lows, highs = zip(*score_ranges.values(), strict=True)
        rows, scores = bounds.within(labels != label, min(lows), max(highs))
        for positive, (low, high) in score_ranges.items():
            in_range = np.flatnonzero((scores >= low) & (scores <= high))
            for index in in_range[
                top_k_indices(scores[in_range], ids[rows[in_range]], mining.negatives)
            ]:
                yield anchor_id, *positive, ids[rows[index]], scores[index]

    anchor_columns = (anchors[name].to_numpy() for name in ("vec_id", "label"))
    return _to_arrow_table(
        map(
            find_negatives,
            *anchor_columns,
            anchors["positives"],
            _iter_anchor_bounds(anchors, candidates),
        ),
        _NEGATIVE_SCHEMA,
    )


def _to_arrow_table(
    rows_per_anchor: Iterable[Iterable[tuple]], schema: pa.Schema
) -> pa.Table:
    rows = np.fromiter(
        (row for anchor_rows in rows_per_anchor for row in anchor_rows),
        (np.int64, len(schema)),
    )
    return pa.table(list(rows.T), schema)
