"""Tests for the streaming encoder and decoder against the ``tokenizers`` library and a reference BPE implementation."""

import hashlib
import os
import random
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm import jobs
from starcast.llm.bpe import decode_ids, encode_texts
from starcast.llm.merge_list import MergeList, sufficient_lookahead
from starcast.llm.transducers import SEPARATOR, SEPARATOR_ID, Decoder, Encoder
from tests.frames import get_physical_plan
from tests.llm.samples import documents

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_TOKENIZER_FILE)
MERGES = MergeList.load(TOKENIZER_PATH)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
# Synthetic text fragments that combine to cover every kind of pre-tokenization boundary.
TEXT_FRAGMENTS = [
    *"'stremld a1²Ⅷ!-\n\t\x00\x1c\x85\xa0　é́字🎬",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|endof",
    " the",
]


def encode_with_library(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


def encode_in_chunks(encoder, text, chunk_size):
    stream = text + SEPARATOR
    ids = [
        token_id
        for start in range(0, len(stream), chunk_size)
        for token_id in encoder.feed(stream[start : start + chunk_size])
    ]
    assert ids.pop() == SEPARATOR_ID and encoder.held == 0
    return ids


def reference_bpe(word, rules):
    symbols = [bytes([byte]) for byte in word]
    for rule in rules:
        i = 0
        while i < len(symbols) - 1:
            if (symbols[i], symbols[i + 1]) == rule:
                symbols[i : i + 2] = [b"".join(rule)]
            i += 1
    return symbols


def build_merge_list(rules):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(b"".join, rules)]
    return (
        MergeList(
            {token: token_id for token_id, token in enumerate(tokens)}, rules, {}
        ),
        tokens,
    )


def generate_merge_rules(rng, letters, n_rules):
    tokens = [bytes([letter]) for letter in letters]
    rules = []
    while len(rules) < n_rules:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 5:
            rules.append((left, right))
            tokens.append(left + right)
    return rules


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=40).map(
        "".join
    ),
    st.integers(1, 60),
)
def test_encoding_matches_library_for_any_chunk_size(text, chunk_size):
    assert encode_in_chunks(Encoder(MERGES), text, chunk_size) == encode_with_library(
        text
    )


def test_character_classes_match_library():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    text = "".join(f"a{chr(code_point)}'s" for code_point in code_points)
    assert encode_in_chunks(Encoder(MERGES), text, 50_000) == encode_with_library(text)


@pytest.mark.parametrize(
    "letters",
    ["a", "=-", "ACGT", "abcdefghijklmnopqrstuvwxyz", "0123456789", "字文ÃÂ", " \n"],
)
def test_long_word_is_encoded_incrementally_in_constant_memory(letters):
    text = "".join(random.Random(1).choices(letters, k=20_000))
    encoder = Encoder(MERGES)
    ids = []
    for start in range(0, len(text), 700):
        ids += encoder.feed(text[start : start + 700]).tolist()
        assert encoder.held < 3 * MERGES.lookahead
    assert (
        ids + encoder.feed(SEPARATOR).tolist()[:-1]
        == encode_with_library(text)
        == encode_in_chunks(encoder, text, 10**6)
    )


@pytest.mark.parametrize("seed", range(12))
def test_tokens_outside_lookahead_are_stable_for_any_suffix(seed):
    rules = generate_merge_rules(random.Random(seed), b"ab", 5)
    lookahead = sufficient_lookahead(rules)
    words = [
        bytes(word) for length in range(13) for word in product(b"ab", repeat=length)
    ]
    end_offsets = {
        word: list(accumulate(map(len, reference_bpe(word, rules)))) for word in words
    }
    for word in words:
        for length in range(len(word)):
            stable_offsets = [
                end for end in end_offsets[word[:length]] if end <= length - lookahead
            ]
            assert end_offsets[word][: len(stable_offsets)] == stable_offsets


def test_chained_merge_rules_require_full_lookahead():
    alphabet = bytes(range(ord("a"), ord("z") + 1))
    rules = [
        (alphabet[i : i + 1], alphabet[i + 1 : i + 2]) for i in reversed(range(25))
    ]
    merges, tokens = build_merge_list(rules)
    assert (
        merges.lookahead == 25
        and reference_bpe(alphabet, rules)[0] != reference_bpe(alphabet[:-1], rules)[0]
    )
    word = (alphabet + alphabet[:-1]) * 20
    assert [
        tokens[token_id]
        for token_id in encode_in_chunks(Encoder(merges), word.decode(), 1)
    ] == reference_bpe(word, rules)


@pytest.mark.parametrize("seed", range(10))
def test_encoding_matches_reference_for_random_merge_lists(seed):
    rng = random.Random(seed)
    rules = generate_merge_rules(rng, b"abc", 25)
    word = bytes(rng.choices(b"abc", k=1500))
    merges, tokens = build_merge_list(rules)
    assert [
        tokens[token_id]
        for token_id in encode_in_chunks(Encoder(merges), word.decode(), 37)
    ] == reference_bpe(word, rules)


def test_rejects_tokenizers_without_bounded_lookahead():
    with pytest.raises(ValueError, match="out of order"):
        build_merge_list([(b"ab", b"c"), (b"a", b"b")])
    with pytest.raises(ValueError, match="not a byte-level"):
        MergeList.load(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    with pytest.raises(ValueError, match="overlap"):
        Encoder(
            MergeList({bytes([byte]): byte for byte in range(256)}, [], {"##": 256})
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.integers(90, 260) | st.integers(0, 50_300) | st.just(50_256), max_size=30
    )
)
def test_incremental_decoding_matches_library_including_invalid_utf8(ids):
    decoder, text = Decoder(MERGES), ""
    for token_id in ids:
        text += decoder.feed(np.array([token_id]))
        assert len(decoder.held) <= 3
    assert text + decoder.feed(np.array([], int), is_last=True) == LIBRARY.decode(
        ids, skip_special_tokens=False
    )


def test_edge_case_rows_round_trip_without_shuffle(spark):
    # Synthetic text.
    long_text = "Ünd so weiter, 字 🎬 it's 42.\n\n" * 20_000 + "x" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, "a<|endoftext|> b")] * 2,
        (None, "x"),
        (5, long_text),
    ]
    decoded = decode_ids(
        encode_texts(documents(spark, rows), MERGES, chunk_characters=9973),
        MERGES,
        chunk_ids=101,
    )
    expected = [
        (doc_id, encode_with_library(text or ""), text or "") for doc_id, text in rows
    ]
    assert list(map(tuple, decoded.collect())) == expected
    assert "Exchange" not in get_physical_plan(decoded)
    assert decode_ids(encode_texts(documents(spark, []), MERGES), MERGES).isEmpty()


def test_decoding_handles_null_unknown_and_truncated_ids(spark):
    truncated_ids = encode_with_library("🎬")[:1]
    encoded = spark.createDataFrame(
        [(1, None), (2, [64, None, -5, 10**6, 65]), (3, truncated_ids), (4, [64])],
        ["doc_id", "ids"],
    )
    assert [row.text for row in decode_ids(encoded.coalesce(1), MERGES).collect()] == [
        "",
        "ab",
        "�",
        "a",
    ]


def test_round_trip_job_hashes_match_library(spark, medium_dir):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = set()
    for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        ids = encode_with_library(row["text"] or "")
        decoded = LIBRARY.decode(ids, skip_special_tokens=False)
        expected.add(
            (
                row["doc_id"],
                len(ids),
                hash_text(",".join(map(str, ids))),
                hash_text(decoded),
            )
        )
    assert (
        set(map(tuple, jobs.token_round_trip(spark, medium_dir).collect())) == expected
    )
