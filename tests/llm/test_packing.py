import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, permutations, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm import jobs
from starcast.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    local_search,
    pack_pieces,
)
from starcast.llm.tokens import tokenize_to_pieces
from tests.frames import count_shuffled_rows
from tests.llm.samples import documents, generate_words


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, chunk_index, start, len(
                token_ids[start : start + capacity]
            ), token_ids[start : start + capacity].tobytes()


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([5, 4, 3, 3, 3, 2], 10)
    assert len(initial_bins) == 3
    assert sorted(local_search(initial_bins, 10)) == [[2, 3, 5], [3, 3, 4]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=25), st.booleans())
def test_local_search_preserves_pieces_and_reaches_local_optimum(
    lengths, from_best_fit
):
    initial_bins = (
        best_fit_decreasing(lengths, 30)
        if from_best_fit
        else [[length] for length in lengths]
    )
    bins = local_search(initial_bins, 30)
    assert sorted(sum(bins, [])) == sorted(lengths)
    assert len(bins) <= len(initial_bins) and all(
        0 < sum(contents) <= 30 for contents in bins
    )
    for target_bin, source_bin in permutations(bins, 2):
        for n_removed, n_added in ((0, 1), (1, 1), (1, 2), (2, 1)):
            swaps = product(
                combinations(target_bin, n_removed), combinations(source_bin, n_added)
            )
            gains = {sum(added) - sum(removed) for removed, added in swaps}
            assert not any(
                gain > 0 and sum(source_bin) < sum(target_bin) + gain <= 30
                for gain in gains
            )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        best_fit_decreasing([11], 10)


@pytest.mark.parametrize(
    ("name", "word_wise"), [(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_sequences(spark, name, word_wise):
    rng = random.Random(3)
    fragments = [
        "ΟΔΟΣ",
        "İ",
        "é",
        "́",
        "it's",
        "'",
        "s",
        "<|endoftext|>",
        "😀",
        "12",
        *"ÄßǅſŉÑ×.,",
    ]
    fragments += " \t\n\x0b\x1c\x85  \0"
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(150)
    ]
    rows += [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, "a " * 63),
        (203, "a " * 64),
        *[(204, "the same")] * 300,
    ]
    rows.append((205, " ".join(generate_words(rng, 30_000))))

    pieces = tokenize_to_pieces(
        documents(spark, rows), get_tokenizer_path(name), 64, 0, word_wise
    )
    packed_df = pack_pieces(pieces, 64, shard_pieces=200)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert Counter(tuple(piece)[:5] for piece in packed_rows) == Counter(
        compute_expected_chunks(rows, get_tokenizer_path(name), 64)
    )
    assert count_gapless_sequences(packed_rows, 64) == len(
        sequences
    ) and pieces.table().count() == len(packed_rows)
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in packed_rows
    )


def test_shuffles_only_underfull_sequences_and_repacks_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    # One partition has only long pieces and another only their short complements; the rest fill sequences locally.
    length_expr = "CASE id DIV 500 WHEN 0 THEN 60 WHEN 1 THEN 40 ELSE 25 END AS length"
    packed_df = pack_pieces(
        spark.range(5000, numPartitions=10).selectExpr("id", length_expr), 100
    )
    assert count_gapless_sequences(packed_df.collect(), 100) == 1500
    assert count_shuffled_rows(packed_df) == 1000


def test_job_packs_within_one_sequence_of_lower_bound(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    rows = zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    expected = list(compute_expected_chunks(rows, get_tokenizer_path(), 2048))
    packed_rows = jobs.pack_documents(spark, medium_dir).collect()
    assert Counter(tuple(piece)[:5] for piece in packed_rows) == Counter(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    assert (
        count_gapless_sequences(packed_rows, 2048)
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )
