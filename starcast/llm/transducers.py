r"""State machines for streaming BPE encoding and decoding in constant memory.

Encoding has two stages. Pre-tokenization splits the text into the pre-tokens that the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

matches between special tokens. Whether a pre-token starts at a character depends only on a few
surrounding characters. The second stage merges each pre-token's bytes, and emits a token as soon as its
pre-token has ended or the merge list's lookahead has been read. Memory is thus bounded for any word length.
"""

import codecs
import re
from collections.abc import Collection, Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.merge_list import MergeList
from starcast.llm.words import lengths_to_offsets

# Terminates each text in a stream. It is not a valid character and is encoded as 0xFF, which UTF-8 never uses.
SEPARATOR = "\udcff"
SEPARATOR_ID = -1
# The characters with the Unicode property White_Space.
WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
# Context needed beyond a special token: a contraction and the character before it can affect a pre-token boundary.
_PATTERN_CONTEXT = 4


class PreTokenizer:
    """Emits text as UTF-8 bytes with pre-token start offsets, buffering the last few characters."""

    def __init__(self, special_tokens: Collection[str]) -> None:
        if any(
            _can_overlap(left, right)
            for left, right in product(special_tokens, repeat=2)
        ):
            raise ValueError("special strings that can overlap need unbounded context")
        self._special = [re.compile(re.escape(token)) for token in special_tokens]
        self._context = max(map(len, special_tokens), default=0) + _PATTERN_CONTEXT
        self._behind = self.held = ""

    def feed(self, chunk: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes whose boundaries are now final, and the offsets at which pre-tokens start in them."""
        text = self._behind + self.held + chunk
        start = len(self._behind)
        end = (
            len(text)
            if text.endswith(SEPARATOR)
            else max(len(text) - self._context, start)
        )
        self._behind, self.held = text[max(end - self._context, 0) : end], text[end:]
        data = np.frombuffer(_encode_utf8(text[start:end]), np.uint8)
        is_start = (data & 0xC0) != 0x80
        is_start[is_start] = self._starts(text)[start:end]
        return data, np.flatnonzero(is_start)

    def _starts(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        classes = _character_classes().take(code_points)
        is_whitespace = classes == _WHITE
        is_start = np.ones(len(text) + 1, bool)
        is_start[1:-1] = (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        special_spans = [
            match.span()
            for pattern in self._special
            for match in pattern.finditer(text)
        ]

        # The last character of a whitespace run starts a new pre-token, unless a special token or the end of text follows.
        is_whitespace_split = is_whitespace[:-1] & ~is_whitespace[1:]
        is_whitespace_split[[start - 1 for start, _ in special_spans if start]] = False
        is_start[: len(is_whitespace_split)] |= is_whitespace_split
        is_special = np.zeros(len(text), bool)
        for start, end in special_spans:
            (
                is_special[start:end],
                is_start[start:end],
                is_start[start],
                is_start[end],
            ) = (True, False, True, True)
        for start, end in map(re.Match.span, _CONTRACTION.finditer(text)):
            if is_start[start] and not is_special[start:end].any():
                is_start[start + 1], is_start[end] = False, True
        return is_start


class Encoder:
    """Encodes a stream of ``SEPARATOR``-terminated texts as ``SEPARATOR_ID``-terminated sequences of token ids.

    The ids do not depend on how the stream is split into chunks.
    """

    def __init__(self, merges: MergeList) -> None:
        special_tokens = merges.special | {SEPARATOR: SEPARATOR_ID}
        self._merges = merges
        self._splitter = PreTokenizer(special_tokens)
        self._special_pieces = pa.array(map(_encode_utf8, special_tokens), pa.binary())
        self._special_ids = pa.array(
            ([token_id] for token_id in special_tokens.values()), pa.list_(pa.int32())
        )
        # A window of this many bytes guarantees that at least its first token is stable.
        self._sight = merges.lookahead + int(merges.lengths.max()) + 1
        self._window = 8 * self._sight
        self._unstable = np.empty(0, np.uint8)

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes that have not been encoded yet."""
        return len(self._splitter.held) + len(self._unstable)

    def feed(self, chunk: str) -> np.ndarray:
        """Consume the next chunk and return the token ids that later input cannot change."""
        new_bytes, starts = self._splitter.feed(chunk)
        data = np.concatenate([self._unstable, new_bytes])
        starts += len(self._unstable)
        boundaries = np.concatenate([[0], starts[starts > 0], [len(data)]])
        for index in np.flatnonzero(np.diff(boundaries) > self._window)[::-1]:
            boundaries = np.insert(
                boundaries,
                index + 1,
                list(self._stable_cuts(data, boundaries[index], boundaries[index + 1])),
            )
        if not chunk.endswith(SEPARATOR):
            boundaries = np.concatenate(
                [
                    boundaries[:-1],
                    np.fromiter(self._stable_cuts(data, *boundaries[-2:]), np.int64),
                ]
            )
        self._unstable = data[boundaries[-1] :].copy()
        return self._ids(data, boundaries)

    def _stable_cuts(self, data: np.ndarray, start: int, end: int) -> Iterator[int]:
        """Slide a window over one pre-token and yield the end offset of each window's last stable token.

        No merge crosses these offsets, so the bytes on either side can be merged independently.
        """
        while end - start >= self._sight:
            window = data[start : min(start + self._window, end)]
            ids = self._merges.apply(
                window, np.array([0, len(window)])
            ).values.to_numpy()
            token_ends = np.cumsum(self._merges.lengths[ids])
            start += token_ends[token_ends < len(window) - self._merges.lookahead][-1]
            yield start

    def _ids(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Encode the segments between consecutive boundaries, merging each distinct segment only once."""
        buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        unique_segments = segments.dictionary
        merged_ids = self._merges.apply(
            _get_data_bytes(unique_segments),
            lengths_to_offsets(pc.binary_length(unique_segments).to_numpy()),
        )
        special_indices = (
            pc.index_in(unique_segments, self._special_pieces).fill_null(-1).to_numpy()
        )
        lookup_indices = np.where(
            special_indices < 0,
            np.arange(len(unique_segments)),
            len(unique_segments) + special_indices,
        )
        return (
            pa.concat_arrays([merged_ids, self._special_ids])
            .take(lookup_indices[segments.indices])
            .values.to_numpy()
        )


class Decoder:
    """Decodes a stream of token ids to text, buffering any incomplete trailing UTF-8 sequence.

    Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, merges: MergeList) -> None:
        self._spellings = merges.spellings
        self.held = b""

    def feed(self, ids: np.ndarray, is_last: bool = False) -> str:
        """Return the characters completed by ``ids``; ``is_last`` flushes the buffer and resets the decoder."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        data = self.held + _get_data_bytes(self._spellings.take(valid_ids)).tobytes()
        text, consumed = codecs.utf_8_decode(data, "replace", is_last)
        self.held = data[consumed:]
        return text


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    characters = pa.array(code_points.view("<U1"))
    classes = np.full(len(code_points), _OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(characters))] = _LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = _NUMBER
    classes[list(WHITESPACE_CODE_POINTS)] = _WHITE
    return classes


def _can_overlap(left: str, right: str) -> bool:
    return (left != right and right in left) or any(
        right.startswith(left[offset:]) for offset in range(1, len(left))
    )


def _encode_utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogateescape")


def _get_data_bytes(array: pa.BinaryArray) -> np.ndarray:
    """Return the concatenated bytes of ``array``, which must not be a slice of another array."""
    _, offsets, data = array.buffers()
    return np.frombuffer(
        data or b"",
        np.uint8,
        np.frombuffer(offsets, np.int32)[len(array)] if len(array) else 0,
    )
