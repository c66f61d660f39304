"""A size-bounded Bloom filter that lets rows with no possible join match skip the shuffle."""

import math
import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# A block is one cache line of eight 64-bit words, and a key sets one bit in each word of its block.
BLOCK_WORDS = 8
BITS_PER_KEY = 12
# Caps the filter at 32 MB. Exceeding its capacity only raises the false positive rate.
MAX_BLOCKS = 2**19
# At four bits per key, the false positive rate is already about one third.
MAX_SIEVED_KEYS = MAX_BLOCKS * BLOCK_WORDS * 64 // 4


class BlockedBloomFilter(NamedTuple):
    """A blocked Bloom filter stored as a DataFrame of at most ``n_blocks`` (``block``, ``words``) rows."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, keys_df: DataFrame, column: str, n_blocks: int
    ) -> "BlockedBloomFilter":
        """Build a filter from the keys in ``column``; each task pre-aggregates its blocks before the shuffle."""
        block, bits = _get_block_and_bits(column, n_blocks)
        words = array(*map(bit_or, bits))
        return cls(
            keys_df.groupBy(block.alias("block")).agg(words.alias("words")), n_blocks
        )

    def probe(self, df: DataFrame, column: str) -> DataFrame:
        """Add a ``possible_hit`` column that is true for every inserted key and for occasional false positives."""
        block, bits = _get_block_and_bits(column, self.n_blocks)
        all_bits_set = reduce(
            operator.and_,
            (col("words")[i].bitwiseAND(bit) != 0 for i, bit in enumerate(bits)),
        )
        joined_df = df.withColumn("block", block).join(
            broadcast(self.blocks), "block", "left"
        )
        possible_hit = isnotnull("words") & isnotnull(column) & all_bits_set
        return joined_df.select(*df.columns, possible_hit.alias("possible_hit"))


def get_num_blocks(n_keys: int, max_blocks: int = MAX_BLOCKS) -> int:
    """Return the number of blocks needed for ``n_keys`` keys, capped at ``max_blocks``."""
    return min(
        max(math.ceil(n_keys * BITS_PER_KEY / (64 * BLOCK_WORDS)), 1), max_blocks
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, column: str, also: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate rows, whose ``column`` may occur in ``keys_df`` or that satisfy ``also``, and the rest.

    ``keys_df`` should be materialized. If it has too many keys for an effective filter, all rows are candidates.
    """
    if (n_keys := keys_df.count()) > MAX_SIEVED_KEYS:
        return df, df.filter("false")
    probed_df = BlockedBloomFilter.build(keys_df, column, get_num_blocks(n_keys)).probe(
        df, column
    )
    is_candidate = col("possible_hit") if also is None else col("possible_hit") | also
    return tuple(
        probed_df.filter(condition).drop("possible_hit")
        for condition in (is_candidate, ~is_candidate)
    )


def _get_block_and_bits(column: str, n_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and one bit mask per word, each derived from six bits of a second hash."""
    key_hash = xxhash64(column)
    bit_positions = (
        shiftright(xxhash64(key_hash), 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOCK_WORDS)
    )
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    return pmod(key_hash, lit(n_blocks)), bits
