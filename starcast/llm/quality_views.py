"""Feature extraction for the two document views used by the quality classifiers: content and page metadata."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
)

from starcast.llm.corpus import text_or_empty
from starcast.llm.words import hash_words, iter_text_slices, split_words

VIEWS = ("content", "metadata")
# Bytes are counted per class, with one extra catch-all class for the rest.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
LONG_WORD_LENGTH = 12
WORD_BUCKETS = 128
# Hashed word features are numerous and individually weak, so they are scaled down relative to the text statistics.
WORD_SCALE = 0.3
METADATA_BUCKETS = 192
_BYTE_CLASS_LOOKUP = np.array(
    [
        [*(chr(byte) in members for members in BYTE_CLASSES), True].index(True)
        for byte in range(256)
    ]
)


def document_views() -> Column:
    """Return a struct column with both views, computed from ``text``, ``lang``, ``source`` and ``n_chars``.

    The content view holds character, word and repetition features computed over the full text.
    The metadata view encodes source, language, size and line layout, with no lexical features.
    """

    # Return the whole struct from a single UDF so that a chained UDF can run in the same Python worker.
    @arrow_udf("content binary, metadata array<int>")
    def build_views(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        content = pa.array(
            (
                row.astype(np.float16).tobytes()
                for row in _extract_content_features(texts)
            ),
            pa.binary(),
        )
        return pa.StructArray.from_arrays([content, metadata], VIEWS)

    def log2_bucket(value: Column) -> Column:
        return floor(log2(value + 1))

    text = text_or_empty()
    n_lines = octet_length(text) - octet_length(replace(text, lit("\n"), lit(""))) + 1
    features = {
        "source": col("source"),
        "language": col("lang"),
        "size": log2_bucket(col("n_chars").cast("double")),
        "lines": log2_bucket(n_lines),
        "line length": log2_bucket(octet_length(text) / n_lines),
    }
    buckets = (
        pmod(F.hash(lit(name), feature), lit(METADATA_BUCKETS))
        for name, feature in features.items()
    )
    return build_views(text, array(*buckets))


def to_feature_matrices(views: pa.StructArray) -> list[np.ndarray]:
    """Convert a non-empty batch of ``document_views`` rows into one feature matrix per view in ``VIEWS``."""
    content = np.frombuffer(
        b"".join(views.field("content").to_pylist()), np.float16
    ).reshape(len(views), -1)
    metadata = np.zeros((len(views), METADATA_BUCKETS), np.float32)
    np.put_along_axis(
        metadata,
        views.field("metadata").flatten().to_numpy().reshape(len(views), -1),
        1,
        axis=1,
    )
    return [content.astype(np.float32), metadata]


def _extract_content_features(texts: pa.Array) -> Iterator[np.ndarray]:
    for batch in (texts[rows] for rows in iter_text_slices(texts)):
        words = split_words(batch)
        hashes = words.per_text(hash_words(words.vocabulary).view(np.int64))
        lengths = words.per_text(
            np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), LONG_WORD_LENGTH)
        )
        yield from map(
            _extract_text_features, batch.cast(pa.binary()).to_pylist(), hashes, lengths
        )


def _extract_text_features(
    text: bytes, words: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    n_words = max(len(words), 1)
    class_freqs = np.bincount(
        _BYTE_CLASS_LOOKUP, np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ) / max(len(text), 1)
    trigram_hashes = words[:-2] * 3 + words[1:-1] * 5 + words[2:] * 7
    # Repetition rates for consecutive duplicate words, duplicate words anywhere, and duplicate trigrams.
    hash_arrays = (words, np.sort(words), np.sort(trigram_hashes))
    repetition_rates = (
        np.array(
            [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in hash_arrays]
        )
        / n_words
    )
    length_freqs = np.bincount(lengths - 1, minlength=LONG_WORD_LENGTH) / n_words
    word_freqs = np.bincount(words % WORD_BUCKETS, minlength=WORD_BUCKETS) / n_words
    ratios = np.concatenate([class_freqs, repetition_rates])
    return np.concatenate(
        [ratios, np.sqrt(ratios), length_freqs, WORD_SCALE * np.sqrt(word_freqs)]
    )
