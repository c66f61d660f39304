"""Tests for PII sanitisation. All names, addresses and numbers are fictitious."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import jobs
from starcast.llm.identifiers import (
    IDENTIFIER_KINDS,
    IDENTIFIER_PREFILTER_PATTERN,
    find_identifiers,
)
from starcast.llm.sanitisation import DisclosurePolicy, sanitise
from tests.llm.samples import documents, generate_words

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- ()aé😀\n07",
    "a@b.c",
    "1.2",
    "255.",
    "256",
    "0001.",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "-0199",
]


def reference_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in IDENTIFIER_KINDS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert [identifier[:3] for identifier in find_identifiers(text)] == reference_spans(
        text
    )
    assert re.search(IDENTIFIER_PREFILTER_PATTERN, text) or not reference_spans(text)


def test_scans_long_character_runs_in_linear_time():
    text = "a" * 10**6 + " " + "1" * 10**6 + " x@y.z " + "@" * 10**5
    assert [identifier.kind for identifier in find_identifiers(text)] == ["email"]


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    rng = random.Random(12)
    filler_rows = [
        (n, "😀 write to the quiet one in " + " ".join(generate_words(rng, 30)))
        for n in range(60)
    ]
    pii_rows = [
        (100 + n, f"😀 write to «Quillfeather», ann@example.org in Zyxgrad! ({n})")
        for n in range(4)
    ]
    long_text = " ".join(generate_words(rng, 100_000))
    edge_cases = {
        (200, None): None,
        (201, ""): "",
        (201, "a@b.c"): "[EMAIL]",
        (None, "Onlyonce +1 (555) 010-0199"): "Onlyonce [PHONE]",
        (202, "+3056 9309 0259 04 overlaps"): "[PHONE] overlaps",
        (203, f"{long_text} 10.0.0.1"): f"{long_text} [IP]",
        (
            204,
            "not 10.0.0.256 nor 4111 1111 1111 1112",
        ): "not 10.0.0.256 nor 4111 1111 1111 1112",
    }
    duplicate_rows = [(300, "Copied 4111-1111-1111-1111")] * 5
    result = sanitise(
        documents(spark, filler_rows + pii_rows + list(edge_cases) + duplicate_rows)
    ).collect()

    expected = filler_rows + [
        (100 + n, f"😀 write to «Qui*», [EMAIL] in [REDACTED]! ({n})") for n in range(4)
    ]
    expected += [(doc_id, text) for (doc_id, _), text in edge_cases.items()] + [
        (300, "Copied [CARD]")
    ] * 5
    assert Counter((row.doc_id, row.text) for row in result) == Counter(expected)
    expected_spans = [
        ("term", 12, 24, "Qui*"),
        ("email", 27, 42, "[EMAIL]"),
        ("term", 46, 53, "[REDACTED]"),
    ]
    assert next((row.spans, row.terms) for row in result if row.doc_id == 100) == (
        expected_spans,
        "extra",
    )


@pytest.mark.parametrize("margin", [-0.01, 0.01])
def test_disclosure_uses_corpus_wide_document_frequencies(spark, margin):
    # Of 100 documents, 5 contain the email address, 6 contain the term, and 3 contain both.
    texts = (
        [f"{'owl' if n < 3 else 'the'} a@example.org {n}" for n in range(5)]
        + ["owl owl"] * 3
        + ["the"] * 92
    )
    disclosure = math.log((3 / 6) / (5 / 100)) / -math.log(5 / 100)
    result = sanitise(
        documents(spark, enumerate(texts)),
        DisclosurePolicy(threshold=disclosure + margin),
    ).collect()
    assert {row.doc_id for row in result if "[REDACTED]" in row.text} == (
        {0, 1, 2, 5, 6, 7} if margin < 0 else set()
    )


def test_masks_standalone_term_unless_it_cooccurs_with_email_only_in_near_duplicates(
    spark,
):
    rng = random.Random(20)
    surname_texts = [
        " ".join(
            [
                *generate_words(rng, 60),
                "Quillfeather, ann@example.org",
                *generate_words(rng, 60),
            ]
        )
        for _ in range(9)
    ]
    duplicated_text = " ".join(
        [
            *generate_words(rng, 100),
            "marmalade",
            *generate_words(rng, 100),
            "bob@example.org",
        ]
    )
    texts = [
        "Quillfeather was treated at the clinic",
        "I like marmalade",
        *(f"{duplicated_text} {n}" for n in range(9)),
    ]
    texts += surname_texts + [" ".join(generate_words(rng, 100)) for _ in range(300)]
    result = [
        row.text
        for row in sanitise(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]
    assert result[:2] == ["[REDACTED] was treated at the clinic", "I like marmalade"]
    assert not any("marmalade" in text or "Quillfeather" in text for text in result[2:])


@pytest.mark.parametrize("n_near", [0, 4])
def test_term_far_from_identifier_is_counted_and_masked(spark, n_near):
    bodies = ["the " * (1 if n < n_near else 5_000) for n in range(10)]
    texts = [f"Zyxwell {body}ann@example.org {n}" for n, body in enumerate(bodies)] + [
        "the"
    ] * 990
    result = sanitise(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    masked_texts = [f"[REDACTED] {body}[EMAIL] {n}" for n, body in enumerate(bodies)]
    assert [
        row.text == text
        for row, text in zip(result, masked_texts + texts[10:], strict=True)
    ] == [True] * 1_000


@pytest.mark.parametrize("threshold", [0.6, 0.9, 1.0])
def test_term_spans_match_brute_force(spark, no_broadcast, threshold):
    rng = random.Random(3)
    texts = [generate_words(rng, 200) for _ in range(300)]
    for words in texts:
        for n in rng.sample(range(40), rng.randint(0, 2)):
            addresses = [f"a{n}@example.org", f"10.0.0.{n}"] * (rng.random() < 0.8)
            words[:] = [f"name{n}"] * (rng.random() < 0.8) + words + addresses
    texts += texts[:30]
    inverted_index = defaultdict(set)
    for doc_id, words in enumerate(texts):
        for word in words:
            inverted_index[word].add(doc_id)

    def discloses_entity(term, entity):
        shared_doc_ids = inverted_index[term] & inverted_index[entity]
        information_content = math.log(len(texts) / len(inverted_index[entity]))
        disclosure = (
            information_content
            + math.log(len(shared_doc_ids) / len(inverted_index[term]))
        ) / information_content
        return (
            disclosure >= threshold
            and len({tuple(texts[doc_id]) for doc_id in shared_doc_ids}) >= 2
        )

    entities = set(filter(find_identifiers, inverted_index))
    cooccurrences = (
        (doc_id, term, entity)
        for entity in entities
        for doc_id in inverted_index[entity]
        for term in set(texts[doc_id])
    )
    risky_terms = {
        term
        for _, term, entity in cooccurrences
        if term not in entities and discloses_entity(term, entity)
    }
    expected = {
        (doc_id, term) for term in risky_terms for doc_id in inverted_index[term]
    }
    assert threshold == 1 or any(
        entities.isdisjoint(texts[doc_id]) for doc_id, _ in expected
    )
    joined_texts = [" ".join(words) for words in texts]
    result = sanitise(
        documents(spark, enumerate(joined_texts)), DisclosurePolicy(threshold=threshold)
    ).collect()
    spans = (
        (row.doc_id, span)
        for row in result
        for span in row.spans
        if span.kind == "term"
    )
    assert (
        expected
        and {
            (doc_id, joined_texts[doc_id][span.start : span.end])
            for doc_id, span in spans
        }
        == expected
    )


def test_job_reports_identifiers_and_leaves_other_documents_unchanged(
    spark, medium_dir
):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    result = jobs.find_personal_data(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        spans = reference_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert set(formatted_spans) <= set(
            row.spans.split(",")
        ) and not reference_spans(row.text)
        assert spans or (row.text, row.spans) == (texts[row.doc_id], "")
