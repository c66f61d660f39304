"""Order MinHash (Marçais et al. 2019) on word shingles, and the corresponding edit similarity check."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from starcast.llm.alignment import count_banded_matches
from starcast.llm.words import hash_words, iter_text_slices, split_words

# The odd 64-bit constant nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OrderMinHash:
    """Parameters and methods for sketching and comparing texts.

    A text is represented as a sequence of lower-cased words. Each of the ``tables`` LSH tables selects
    the ``picks`` lowest-hashing shingles of ``shingle_words`` words and keeps them in text order; a
    shorter text is a single shingle. With the defaults, a copy with one word in twenty changed shares a
    bucket with its original with probability 0.99999. At the threshold (one word in nine) it is 0.9.

    Two texts are similar if a word alignment using insertions and deletions has matches in at least a
    ``threshold`` fraction of its columns. As in any seed-and-extend search, chance matches far from a
    seed must not be what meets the threshold: in both texts, the required number of words must lie in,
    or within ``reach`` words of, a shared shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 3
    tables: int = 40
    reach: int = 5
    seed: int = 0

    def words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the hashes of each text's words, in order."""
        for rows in iter_text_slices(texts):
            words = split_words(texts[rows])
            yield from words.per_text(hash_words(pc.utf8_lower(words.vocabulary)))

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return the hashes of a text's shingles, in order."""
        width = min(self.shingle_words, len(words))
        shingles = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingles = (
                shingles * _HASH_MULTIPLIER + words[offset : offset + len(shingles)]
            )
        return shingles

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one bucket id per table: a hash of the selected shingles in text order."""
        table_ids = np.arange(self.tables)
        buckets = _mix_bits(
            _mix_bits(
                table_ids.astype(np.uint64) + np.uint64(self.seed * self.tables + 1)
            )
        )
        ranks = np.outer(
            buckets.astype(np.uint32) | 1,
            _mix_bits(labelled(shingles)).astype(np.uint32),
        )
        min_positions = []
        for _ in range(min(self.picks, len(shingles))):
            min_positions.append(ranks.argmin(axis=1))
            ranks[table_ids, min_positions[-1]] = np.iinfo(np.uint32).max
        for positions in np.sort(min_positions, axis=0):
            buckets = _mix_bits(buckets ^ shingles[positions])
        return buckets.view(np.int64)

    def least_matches(
        self, total_length: int | np.ndarray | Column
    ) -> float | np.ndarray | Column:
        """Return the minimum number of matching words for two texts with ``total_length`` words combined."""
        return total_length * (self.threshold / (1 + self.threshold) - 1e-12)

    def seeded(self, positions: np.ndarray, n_words: int) -> int:
        """Count the words in or within ``reach`` of the shingles at ``positions``, which must be ascending."""
        ends = np.minimum(positions + self.shingle_words + self.reach, n_words)
        return int(
            (ends - np.maximum(positions - self.reach, np.append(0, ends[:-1]))).sum()
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check two word sequences by banded alignment, returning early if they share too few seeds or words."""
        min_matches = math.ceil(self.least_matches(len(left) + len(right)))
        shingled = [(self.shingles(words), len(words)) for words in (left, right)]
        for (shingles, n_words), (other_shingles, _) in (shingled, shingled[::-1]):
            sorted_other = np.sort(other_shingles)
            is_seed = (
                sorted_other.take(np.searchsorted(sorted_other, shingles), mode="clip")
                == shingles
            )
            if self.seeded(np.flatnonzero(is_seed), n_words) < min_matches:
                return False
        n_shared = len(
            np.intersect1d(labelled(left), labelled(right), assume_unique=True)
        )
        return (
            n_shared >= min_matches
            and count_banded_matches(left.tolist(), right.tolist(), min_matches)
            >= min_matches
        )


def labelled(hashes: np.ndarray) -> np.ndarray:
    """Make a text's word or shingle hashes unique by combining each with its occurrence index."""
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    occurrence_index = np.empty(len(hashes), np.uint64)
    occurrence_index[order] = np.arange(len(hashes)) - np.searchsorted(
        sorted_hashes, sorted_hashes
    )
    return hashes + occurrence_index * _HASH_MULTIPLIER


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * _HASH_MULTIPLIER
    return values ^ values >> 29
