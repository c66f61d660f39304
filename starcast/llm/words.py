"""Tokenize Arrow text batches into dictionary-encoded words, so each distinct word is processed only once."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in slices of about this many bytes to bound Python worker memory.
SLICE_BYTES = 4 * 2**20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Given one value per vocabulary entry, return each text's sequence of values."""
        token_values = values[self.codes]
        return [
            token_values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. ``texts`` must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the total length."""
    return np.cumulative_sum(np.asarray(lengths), dtype=np.int64, include_initial=True)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``SLICE_BYTES`` each, then release unused Arrow memory."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield slice(start, end)
    pa.default_memory_pool().release_unused()
