"""Byte-level BPE encoding and decoding of DataFrames using streaming transducers.

Neither operation shuffles. Each task streams its texts through one transducer in fixed-size chunks,
so apart from the current row and its result, memory usage is independent of text and word length.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starcast.llm.corpus import text_or_empty
from starcast.llm.merge_list import MergeList
from starcast.llm.transducers import SEPARATOR, SEPARATOR_ID, Decoder, Encoder
from starcast.llm.words import lengths_to_offsets, iter_text_slices

CHUNK_CHARACTERS = 2**21
CHUNK_IDS = 2**16


def encode_texts(
    docs: DataFrame, merges: MergeList, chunk_characters: int = CHUNK_CHARACTERS
) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and the token ``ids``, matching the ``tokenizers`` library.

    No tokens are added and there is no truncation or padding, regardless of text length. Special tokens
    in the text map to their own ids. Null or empty text produces an empty list. The output has one row
    per input row, including duplicates and rows with a null id, so empty input produces empty output.
    All other columns are dropped, regardless of their names.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(merges)
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            stream = SEPARATOR.join([*sub_batch["text"].to_pylist(), ""])
            chunks = (
                stream[start : start + chunk_characters]
                for start in range(0, len(stream), chunk_characters)
            )
            ids = np.concatenate([encoder.feed(chunk) for chunk in chunks])
            is_token = ids != SEPARATOR_ID
            offsets = lengths_to_offsets(
                np.diff(np.flatnonzero(~is_token), prepend=-1) - 1
            )
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"],
                    "ids": pa.ListArray.from_arrays(offsets, ids[is_token]),
                }
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode_ids(
    encoded_df: DataFrame, merges: MergeList, chunk_ids: int = CHUNK_IDS
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null and unknown ids are skipped, and a null or empty list decodes to an empty string. Invalid UTF-8,
    for example at the end of a truncated list, is replaced with U+FFFD. Lists may have any length.
    The output has one row per input row, and all other columns are dropped.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(merges)

        def decode_sequence(ids: np.ndarray) -> str:
            chunk_ends = range(chunk_ids, len(ids) + chunk_ids, chunk_ids)
            return "".join(
                decoder.feed(ids[end - chunk_ids : end], end >= len(ids))
                for end in chunk_ends
            )

        for batch in batches:
            ids = batch["ids"].values.fill_null(-1).to_numpy()
            texts = (
                decode_sequence(ids[start:end])
                for start, end in pairwise(batch["ids"].offsets.to_pylist())
            )
            yield batch.append_column(
                "text", pa.array(texts, pa.string(), size=len(batch))
            )
            pa.default_memory_pool().release_unused()

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, ids array<int>, text string")
