"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from starcast.llm.corpus import text_or_empty
from starcast.llm.words import lengths_to_offsets, iter_text_slices, split_words

TOKEN_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
)
END_OF_LATIN = 0x250


class Pieces(NamedTuple):
    """A deferred ``mapInArrow``: ``make`` maps the batches of ``source`` to rows with ``schema``.

    Packing calls ``make`` directly, since a second Python worker per task would double the memory usage.
    """

    source: DataFrame
    make: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: StructType

    def select(self, *names: str) -> "Pieces":
        """Keep only the named columns."""
        transform = self.make
        schema = StructType([self.schema[name] for name in names])
        return Pieces(
            self.source,
            lambda batches: (batch.select(names) for batch in transform(batches)),
            schema,
        )

    def table(self) -> DataFrame:
        """Return the pieces as a DataFrame."""
        return self.source.mapInArrow(self.make, self.schema)


def tokenize_to_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    word_wise: bool = False,
) -> Pieces:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of ``capacity`` tokens plus a remainder.

    A piece has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, its
    ``ids`` as little-endian unsigned 32-bit integers, and their checksum ``ids_crc32``. ``tokenizer_path`` is a
    ``tokenizers`` JSON file on the driver. With ``word_wise``, each distinct word is tokenized only once
    per batch, which is several times faster. This is exact for tokenizers that drop whitespace and
    split letters from punctuation, and incorrect for others.

    A null or empty text yields one piece containing only ``eos_id``. Duplicate rows and rows with null ids
    each yield their own pieces, and empty input yields none.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    eos_bytes = np.array([eos_id], TOKEN_DTYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _WordEncoder(tokenizer).encode
            if word_wise
            else partial(_encode_texts, tokenizer)
        )
        for batch in filter(len, batches):
            parts = [batch[rows] for rows in iter_text_slices(batch["text"])]
            # A data mix repeats documents in adjacent rows, so deduplicate each slice's texts before tokenizing.
            for part, encoded in zip(
                parts, encode(part["text"].unique() for part in parts), strict=True
            ):
                text_indices = part["text"].dictionary_encode().indices.to_pylist()
                yield _split_into_pieces(
                    part["doc_id"],
                    [encoded[index] + eos_bytes for index in text_indices],
                    capacity,
                )

    texts_df = docs.select(docs["doc_id"].cast("long"), text_or_empty().alias("text"))
    return Pieces(texts_df, tokenize, StructType.fromDDL(PIECE_SCHEMA))


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
    ).tobytes()


def _encode_texts(
    tokenizer: Tokenizer, parts: Iterable[pa.Array]
) -> Iterator[list[bytes]]:
    for texts in parts:
        yield [_encode_text(tokenizer, text) for text in texts.to_pylist()]


class _WordEncoder:
    """Encodes texts by tokenizing each distinct word once and concatenating the token ids.

    Normalising and pre-tokenizing a word costs more than merging its symbols. The tokenizer handles
    Latin letters independently, so a lookup table replaces those two steps for words made only of them.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._spelling: dict[int, str] = {}
        for letter in filter(str.isalpha, map(chr, range(END_OF_LATIN))):
            single = self._prepared(letter)
            doubled = self._prepared(letter * 2)
            if len(single) == 1 and doubled == [single[0] * 2]:
                self._spelling[ord(letter)] = single[0]
        self._letters = f"[{''.join(map(chr, self._spelling))}]+"

    def encode(self, parts: Iterable[pa.Array]) -> Iterator[list[bytes]]:
        words_per_part = [_release_unused_memory(split_words(texts)) for texts in parts]
        merged_vocab = _release_unused_memory(
            pa.concat_arrays(
                [words.vocabulary for words in words_per_part]
            ).dictionary_encode()
        )
        ids_by_word = _release_unused_memory(
            self._encode_words(merged_vocab.dictionary)
        )
        for words, start in zip(
            words_per_part,
            lengths_to_offsets([len(words.vocabulary) for words in words_per_part]),
        ):
            ids = ids_by_word.take(
                merged_vocab.indices[start : start + len(words.vocabulary)]
            ).take(words.codes)
            yield _release_unused_memory(
                pc.binary_join(
                    pa.ListArray.from_arrays(words.offsets, ids), b""
                ).to_pylist()
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes; a trailing comma or full stop is tokenized separately."""
        segments = split_words(
            pc.replace_substring_regex(words, f"^({self._letters})([.,])$", r"\1 \2")
        )
        latin_mask = _release_unused_memory(
            pc.match_substring_regex(segments.vocabulary, f"^{self._letters}$")
        )
        encoded = (
            (
                self._encode_plain(segment)
                if is_latin
                else _encode_text(self._tokenizer, segment)
            )
            for segment, is_latin in zip(
                np.asarray(segments.vocabulary), np.asarray(latin_mask), strict=True
            )
        )
        ids = pa.array(encoded, pa.binary()).take(segments.codes)
        return pc.binary_join(pa.ListArray.from_arrays(segments.offsets, ids), b"")

    def _encode_plain(self, word: str) -> bytes:
        tokens = self._merge(word.translate(self._spelling))
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def _prepared(self, text: str) -> list[str]:
        normalised = (
            self._tokenizer.normalizer.normalize_str(text)
            if self._tokenizer.normalizer
            else text
        )
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                normalised
            )
        ]


def _release_unused_memory[T](result: T) -> T:
    """Release unused Arrow pool memory, which would otherwise be retained during the next step, and return ``result``."""
    pa.default_memory_pool().release_unused()
    return result


def _split_into_pieces(
    doc_ids: pa.Array, encoded_docs: list[bytes], capacity: int
) -> pa.RecordBatch:
    piece_bytes = capacity * TOKEN_DTYPE.itemsize
    records = [
        (row, offset // piece_bytes, ids[offset : offset + piece_bytes])
        for row, ids in enumerate(encoded_docs)
        for offset in range(0, len(ids), piece_bytes)
    ]
    row_indices, piece_indices, pieces = zip(*records, strict=True)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(list(row_indices)),
            "piece": pa.array(piece_indices, pa.int32()),
            "start": np.array(piece_indices, np.int64) * capacity,
            "length": pa.array(
                [len(piece) // TOKEN_DTYPE.itemsize for piece in pieces], pa.int64()
            ),
            "ids": pa.array(pieces, pa.binary()),
            "ids_crc32": pa.array(map(zlib.crc32, pieces), pa.int64()),
        }
    )
