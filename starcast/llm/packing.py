"""Bin-pack document pieces into as few training sequences as possible.

Pieces are packed in shards of bounded size using best-fit decreasing. A local search then moves and
swaps pieces between underfull sequences while that increases the sum of squared fill levels, which
concentrates pieces in the fuller sequences so that the others can be emptied and dropped.

The first pass runs in the task that generates the pieces, and its full sequences are final. Only pieces
from underfull sequences are shuffled: they are hash-partitioned into new shards, so that each shard
reflects the corpus-wide length distribution, and then repacked.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from starcast.llm.tokens import Pieces
from starcast.storage.scratch import materialize

SHARD_PIECES = 4096
# Size of the sequence id range reserved for each task. The first pass assigns even ids and the second pass odd ids.
_IDS_PER_TASK = 2**36


def pack_pieces(
    pieces: Pieces | DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is between 1 and ``capacity``.

    Each sequence is filled contiguously from offset 0. Existing ``sequence_id`` and ``offset`` columns
    are replaced and all others are preserved. Every row is assigned exactly once, including duplicates
    and rows with a null id. Pieces of equal length are interchangeable, so which of them share a
    sequence depends on input order. Empty input returns an empty result.
    """
    if isinstance(pieces, DataFrame):
        pieces_df = pieces.drop("sequence_id", "offset")
        pieces = Pieces(pieces_df, iter, pieces_df.schema)
    source_df, make_pieces, row_type = pieces
    schema = (
        StructType()
        .add("row", row_type)
        .add("sequence_id", "long")
        .add("offset", "long")
        .toNullable()
    )

    def pack_shard(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = pc.struct_field(shard["row"], "length").to_pylist()
        bin_ids, offsets = _places(
            lengths, local_search(best_fit_decreasing(lengths, capacity), capacity)
        )
        return bin_ids, offsets, np.bincount(bin_ids, lengths)[bin_ids] < capacity

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() * _IDS_PER_TASK
        struct_batches = (
            pa.record_batch({"row": batch.to_struct_array()})
            for batch in make_pieces(batches)
        )
        for shard in _shards(struct_batches, shard_pieces):
            bin_ids, offsets, is_underfull = pack_shard(shard)
            sequence_ids = pa.array(2 * (base_id + bin_ids), mask=is_underfull)
            yield from pa.table(
                {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
            ).to_batches()
            base_id += len(shard)
            pa.default_memory_pool().release_unused()

    def repack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        bin_ids, offsets, _ = pack_shard(shard)
        sequence_ids = 2 * (bin_ids * n_shards + shard["shard"].to_numpy()) + 1
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    packed_df = materialize(
        source_df.mapInArrow(pack_partition, schema), compression="zstd"
    )
    # Hash the row position rather than its content so that duplicate rows do not skew the shards.
    underfull_df = packed_df.filter("sequence_id IS NULL").selectExpr(
        "row", "xxhash64(monotonically_increasing_id()) AS lot"
    )
    n_shards = max(math.ceil(underfull_df.count() / shard_pieces), 1)
    shards = underfull_df.withColumn("shard", pmod("lot", lit(n_shards))).groupBy(
        "shard"
    )
    repacked_df = shards.applyInArrow(repack_shard, schema)
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .union(repacked_df)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences_df = packed_df.groupBy("sequence_id").agg(parts)
    return sequences_df.select(
        "sequence_id", token_ids, "parts.doc_id", "parts.offset"
    ).toDF("sequence_id", "ids", "doc_ids", "offsets")


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each length, in descending order, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit sequences of {capacity}"
            )
        position = bisect_left(bins_by_free_space, (length, 0))
        if position == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = bins_by_free_space.pop(position)
        bins[bin_id].append(length)
        insort(bins_by_free_space, (free_space - length, bin_id))
    return bins


def local_search(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Exchange lengths between underfull bins while the sum of squared fills increases, then drop empty bins."""
    index = _BinExchangeIndex(bins, capacity)
    improved = True
    while improved:
        improved = False
        for bin_id in sorted(
            range(len(bins)), key=index.fills.__getitem__, reverse=True
        ):
            while index.top_up(bin_id):
                improved = True
    return [lengths for lengths in index.bins if lengths]


class _BinExchangeIndex:
    """Bins plus an index of the one- and two-piece subsets that each underfull bin can exchange.

    ``_offers[n][total]`` maps a bin to ``n`` of its lengths that sum to ``total``. ``_totals[n]`` is a
    bitset in which bit ``total`` is set if such a bin exists. This avoids comparing bins pairwise.
    """

    def __init__(self, bins: list[list[int]], capacity: int) -> None:
        self.bins = [sorted(lengths) for lengths in bins]
        self.fills = [sum(lengths) for lengths in bins]
        self._capacity = capacity
        self._offers = {1: defaultdict(dict), 2: defaultdict(dict)}
        self._totals = {1: 0, 2: 0}
        for bin_id in range(len(bins)):
            self._list(bin_id)

    def top_up(self, bin_id: int) -> bool:
        """Apply the move, 1-for-1 swap or 2-for-1 swap that adds the most to a bin; return whether one was found."""
        free_space = self._capacity - self.fills[bin_id]
        best_gain = 0
        best_exchange = None
        if not free_space or not self.bins[bin_id]:
            return False
        for outgoing in [(), *self._bundles(bin_id)]:
            for n_incoming in (1, 2) if len(outgoing) == 1 else (1,):
                gain_bits = (
                    self._totals[n_incoming] >> sum(outgoing) & (2 << free_space) - 1
                )
                while (gain := gain_bits.bit_length() - 1) > best_gain:
                    # The sum of squared fills increases iff this bin's new fill exceeds the other bin's old fill.
                    for other_id, incoming in self._offers[n_incoming][
                        sum(outgoing) + gain
                    ].items():
                        if (
                            other_id != bin_id
                            and self.fills[other_id] < self.fills[bin_id] + gain
                        ):
                            best_gain = gain
                            best_exchange = (other_id, outgoing, incoming)
                            break
                    gain_bits ^= 1 << gain
        if best_exchange:
            other_id, outgoing, incoming = best_exchange
            self._replace(bin_id, outgoing, incoming)
            self._replace(other_id, incoming, outgoing)
        return best_exchange is not None

    def _bundles(self, bin_id: int) -> list[tuple[int, ...]]:
        if self.fills[bin_id] == self._capacity:
            return []
        lengths = self.bins[bin_id]
        at_most_twice = [
            length
            for i, length in enumerate(lengths)
            if i < 2 or lengths[i - 2] != length
        ]
        singles, pairs = (
            {sum(subset): subset for subset in combinations(at_most_twice, size)}
            for size in (1, 2)
        )
        return [*singles.values(), *pairs.values()]

    def _list(self, bin_id: int) -> None:
        for subset in self._bundles(bin_id):
            self._offers[len(subset)][sum(subset)][bin_id] = subset
            self._totals[len(subset)] |= 1 << sum(subset)

    def _replace(
        self, bin_id: int, outgoing: tuple[int, ...], incoming: tuple[int, ...]
    ) -> None:
        for subset in self._bundles(bin_id):
            subsets_by_bin = self._offers[len(subset)][sum(subset)]
            del subsets_by_bin[bin_id]
            if not subsets_by_bin:
                self._totals[len(subset)] ^= 1 << sum(subset)
        for length in outgoing:
            self.bins[bin_id].remove(length)
        self.bins[bin_id] = sorted([*self.bins[bin_id], *incoming])
        self.fills[bin_id] += sum(incoming) - sum(outgoing)
        self._list(bin_id)


def _shards(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Rebatch the input into tables of ``n_rows`` rows; the last table may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        while sum(map(len, buffer)) >= n_rows:
            table = pa.Table.from_batches(buffer)
            yield table[:n_rows]
            buffer = list(filter(len, table[n_rows:].to_batches()))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _places(lengths: Sequence[int], bins: list[list[int]]) -> np.ndarray:
    """Return the bin id and offset of each row, given the lengths assigned to each bin."""
    slots_by_length = defaultdict(list)
    for bin_id, bin_lengths in enumerate(bins):
        offset = 0
        for length in reversed(bin_lengths):
            slots_by_length[length].append((bin_id, offset))
            offset += length
    return np.array([slots_by_length[length].pop() for length in lengths], np.int64).T
