"""Size-bounded vector blocks and tiled search, where a tile pairs a query block with a candidate block.

Each block is a single row with one binary value, with integers downcast to the smallest type that fits.
Any data a search derives from the vectors is computed once, at packing time, and only packed blocks are
replicated to the tiles. Nothing is broadcast or collected. Vectors are only compared within the same
``family``, a grouping key such as the vector dimension.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, pmod, size, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm.vectors import to_matrix
from starcast.operators.joins import lookup
from starcast.operators.partitions import get_shuffle_partitions
from starcast.storage.scratch import discard, materialize

# float32 and float64 represent every integer up to twice these limits exactly.
EXACT_IN_FLOATS, EXACT_IN_DOUBLES = 2**23, 2**52
MAX_SCORE = 2**63 - 1

_BLOCK_SCHEMA = pa.schema(
    {
        "family": pa.int64(),
        "block": pa.int64(),
        "first_id": pa.int64(),
        "content": pa.binary(),
    }
)


class BlockSizes(NamedTuple):
    """Vector components per block. Query blocks are larger because candidates are replicated once per query block."""

    queries: int = 2**22
    candidates: int = 2**20


class Blocks(NamedTuple):
    """A materialized ``table`` with one row per block: ``family``, ``block``, ``first_id`` and serialized ``content``."""

    table: DataFrame

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        family: Column,
        components_per_block: int,
        preprocess: Callable[[pa.Table], pa.Table],
    ) -> "Blocks":
        """Hash-partition a materialized DataFrame by ``vec_id`` into blocks of about ``components_per_block`` components.

        This handles skew: a large family gets many blocks, and duplicate vectors are spread evenly across them.
        """
        keyed_df = df.withColumn("family", family.cast("long"))
        n_blocks = ceil(F.sum(size("embedding") + 1) / components_per_block).alias(
            "n_blocks"
        )
        block_counts_df = materialize(keyed_df.groupBy("family").agg(n_blocks))
        bucketed_df = lookup(keyed_df, block_counts_df).withColumn(
            "block", pmod(xxhash64("vec_id"), "n_blocks")
        )
        blocks = cls.pack(bucketed_df.drop("n_blocks"), preprocess)
        discard(block_counts_df)
        return blocks

    @classmethod
    def pack(
        cls, df: DataFrame, preprocess: Callable[[pa.Table], pa.Table]
    ) -> "Blocks":
        """Serialize each (``family``, ``block``) group into one row and materialize the result.

        ``preprocess`` is applied to the group's non-key columns, sorted by ``vec_id``, before serialization.
        """

        def pack_block(block: pa.Table) -> pa.Table:
            block = block.sort_by("vec_id")
            content = pa.array(
                [_serialize_table(preprocess(block.drop_columns(["family", "block"])))],
                pa.binary(),
            )
            return pa.table(
                [*block.select(["family", "block", "vec_id"])[:1].columns, content],
                _BLOCK_SCHEMA,
            )

        partitioned_df = df.repartition(
            get_shuffle_partitions(df.sparkSession), "family", "block"
        )
        packed_df = partitioned_df.groupBy("family", "block").applyInArrow(
            pack_block, from_arrow_schema(_BLOCK_SCHEMA)
        )
        return cls(materialize(packed_df))

    def without(self, column: str) -> "Blocks":
        """Return a materialized copy of the blocks with ``column`` dropped from their content."""

        def drop_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents = [
                    _serialize_table(_deserialize_table(content).drop_columns(column))
                    for content in batch["content"]
                ]
                yield batch.drop_columns("content").append_column(
                    "content", pa.array(contents, pa.binary())
                )

        return Blocks(
            materialize(self.table.mapInArrow(drop_column, self.table.schema))
        )

    def apart(self) -> "Blocks":
        """Put each block in its own family, keyed by ``first_id``, so queries can be routed to a single block."""
        return Blocks(
            self.table.selectExpr(
                "first_id AS family", "0L AS block", "first_id", "content"
            )
        )

    def meet(
        self,
        candidates: "Blocks",
        search: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Run ``search`` on every pair of query block and candidate block in the same family and return the results."""
        n_partitions = get_shuffle_partitions(self.table.sparkSession)
        tile_keys = ("family", "query_block", "candidate_block")

        def replicate_to_tiles(
            blocks: Blocks, other_blocks: Blocks, block_col: str, other_block_col: str
        ) -> GroupedData:
            max_block_df = materialize(
                other_blocks.table.groupBy("family").agg(F.max("block").alias("last"))
            )
            replicated_df = lookup(blocks.table, max_block_df).selectExpr(
                "family",
                f"block AS {block_col}",
                f"explode(sequence(0L, last)) AS {other_block_col}",
                "content",
            )
            # Tiles are small but compute-heavy, so fix the partition count to prevent size-based coalescing.
            return replicated_df.repartition(n_partitions, *tile_keys).groupBy(
                *tile_keys
            )

        tiles = replicate_to_tiles(
            self, candidates, tile_keys[1], tile_keys[2]
        ).cogroup(replicate_to_tiles(candidates, self, tile_keys[2], tile_keys[1]))
        return tiles.applyInArrow(
            partial(_search_tile, search, schema), from_arrow_schema(schema)
        )


class IntegerVectors:
    """Integer row vectors whose inner products are computed in the narrowest dtype that keeps them exact."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._by_type = {object: matrix}
        self.norms = np.linalg.norm(matrix.astype(np.float64), axis=1)
        self._longest = self.norms.max(initial=0)
        self.evaluated = 0

    def products(self, row_indices: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Return the selected rows' inner products with ``vector``, clipped to int64, and count them in ``evaluated``."""
        self.evaluated += len(row_indices)
        upper_bound = self._longest * np.linalg.norm(vector.astype(np.float64))
        if upper_bound > EXACT_IN_DOUBLES:
            unclipped = self._by_type[object][row_indices].astype(
                object
            ) @ vector.astype(object)
            return np.clip(unclipped, -MAX_SCORE, MAX_SCORE).astype(np.int64)
        dtype = np.float32 if upper_bound <= EXACT_IN_FLOATS else np.float64
        if dtype not in self._by_type:
            self._by_type[dtype] = self._by_type[object].astype(dtype)
        return np.einsum(
            "ij,j", self._by_type[dtype].take(row_indices, axis=0), vector.astype(dtype)
        ).astype(np.int64)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast an integer array to the smallest signed dtype that fits all of its values."""
    return values.astype(
        np.min_scalar_type(
            min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
        )
    )


def compact(block: pa.Table) -> pa.Table:
    """Downcast a block's integer ``embedding`` column to the smallest type that fits."""
    return block.drop_columns("embedding").append_column(
        "embedding", to_list_array(downcast_integers(to_matrix(block["embedding"])))
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(content.as_py()).read_all()


def _search_tile(
    search: Callable, schema: pa.Schema, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return schema.empty_table()
    return search(
        *(_deserialize_table(side["content"][0]) for side in (queries, candidates))
    )
