"""Information-theoretic sanitisation (after Sánchez, Batet and Viejo 2013).

Masking an identifier is not enough if it can be inferred from the surrounding words. The disclosure
risk of a term t for a protected entity c is estimated from document frequencies over the whole corpus:

    disclosure(c; t) = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

It is 0 for a term that is independent of c, and 1 for a term that only occurs together with c. A term
that reaches the threshold is generalised to its stem (a fixed-length prefix) if the stem's own risk is
below the threshold, and is redacted otherwise. This applies to every text containing the term, since it
discloses the most in texts that contain no identifier.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    col,
    collect_set,
    count,
    exp,
    explode,
    expr,
    lit,
    log,
    md5,
    struct,
    try_divide,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from starcast.llm.bloom import split_by_bloom_filter
from starcast.llm.corpus import text_or_empty
from starcast.llm.identifiers import (
    IDENTIFIER_PREFILTER_PATTERN,
    Identifier,
    find_identifiers,
)
from starcast.llm.order_minhash import OrderMinHash
from starcast.llm.words import (
    hash_words,
    lengths_to_offsets,
    iter_text_slices,
    split_words,
)
from starcast.operators.joins import lookup
from starcast.storage.scratch import discard, materialize

# Characters stripped from both ends of a word to get its term: ASCII punctuation and common quotation marks.
PUNCTUATION = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~¡¿«»“”„‘’…"""
SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("replacement", pa.string()),
    ]
)
SANITISED_TYPE = pa.struct([("text", pa.string()), ("spans", pa.list_(SPAN_TYPE))])
# With picks=1, the probability that two texts collide in a hash table equals their shingle similarity.
_TEXT_MINHASH = OrderMinHash(picks=1, tables=16)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds that determine whether a term reveals an entity.

    A term co-occurs with an entity if a text contains both, at any distance. They must co-occur in at least
    ``min_texts`` distinct texts, since a single co-occurrence makes any rare word appear revealing.
    A generalised term keeps ``stem_length`` characters.

    Near-duplicates of a long text are distinct texts but not independent evidence: all of their rare words
    co-occur with their identifiers. So if an entity's texts with at least ``min_copy_words`` words have a mean
    shingle similarity of at least ``copy_resemblance``, its terms are masked only in texts that mention it.
    """

    threshold: float = 0.9
    min_texts: int = 2
    stem_length: int = 3
    min_copy_words: int = 30
    copy_resemblance: float = 0.2


class Span(NamedTuple):
    """A range of code points from ``start`` to ``end`` (exclusive) in a text, and its replacement."""

    kind: str
    start: int
    end: int
    replacement: str


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Mask the identifiers in each ``text``, and every occurrence of a term that reveals an identifier in the corpus.

    Returns the columns of ``docs`` with the sanitised ``text``, plus ``spans`` (overwriting any column of
    that name): ``kind``, ``start``, ``end`` and ``replacement`` in the original text, ordered by start.
    ``kind`` is one of ``identifiers.IDENTIFIER_KINDS`` or ``term``. Overlapping identifiers share one mask.

    Texts with nothing to mask, including null and empty ones, are unchanged and have no spans. Texts are
    never truncated, and ids are not used. Every row counts towards the statistics, and identical texts
    get identical results. Empty input returns no rows.
    """
    rows_df = docs.drop("spans").select(
        struct("*").alias("row"), text_or_empty().alias("text")
    )
    is_candidate = col("text").rlike(IDENTIFIER_PREFILTER_PATTERN)
    rows_df = rows_df.withColumn("fingerprint", unhex(md5("text")))
    candidates_df = rows_df.where(is_candidate)
    non_candidates_df = rows_df.where(~is_candidate)
    revealing_df, affects_non_candidates = _find_revealing_terms(
        rows_df.drop("row"), candidates_df.drop("row"), policy
    )
    if affects_non_candidates:
        candidates_df, non_candidates_df = split_by_bloom_filter(
            rows_df, revealing_df, "fingerprint", also=is_candidate
        )

    @arrow_udf(from_arrow_type(SANITISED_TYPE))
    def sanitise_batch(texts: pa.Array, terms: pa.Array) -> pa.Array:
        results = (
            _sanitise_text(*pair, policy)
            for pair in zip(texts.to_pylist(), terms.to_pylist(), strict=True)
        )
        return pa.array(results, SANITISED_TYPE)

    joined_df = candidates_df.drop("text").join(revealing_df, "fingerprint", "left")
    results_df = joined_df.withColumn(
        "result", sanitise_batch(text_or_empty("row.text"), "terms")
    )
    sanitised_df = results_df.select(
        col("row").withField("text", col("result.text")).alias("row"), "result.spans"
    )
    unchanged_df = non_candidates_df.select("row", array().alias("spans"))
    return sanitised_df.unionByName(unchanged_df).select("row.*", "spans")


def _find_revealing_terms(
    corpus_df: DataFrame, candidates_df: DataFrame, policy: DisclosurePolicy
) -> tuple[DataFrame, bool]:
    """Materialize the hashes of the revealing ``terms`` and stems for each text ``fingerprint``.

    Also returns whether any of them may occur in texts outside ``candidates_df``.
    """
    information_content = log(lit(corpus_df.count()) / col("with_entity"))
    # Since with_both <= with_entity, a term with a higher document frequency cannot reach the threshold.
    max_doc_freq = ceil(
        col("with_entity") * exp((1 - policy.threshold) * information_content)
    )
    mentions_df = _filter_mentions_by_support(candidates_df, policy)
    global_max_doc_freq = mentions_df.agg(F.max(max_doc_freq)).first()[0] or 0

    partial_counts_df = corpus_df.select("text").mapInArrow(
        partial(_count_terms, policy), "term long, documents long"
    )
    doc_freq_df = partial_counts_df.groupBy("term").agg(
        F.sum("documents").alias("with_term")
    )
    rare_terms_df = materialize(
        doc_freq_df.where(
            col("with_term").between(policy.min_texts, global_max_doc_freq)
        )
    )

    texts_df = materialize(
        candidates_df.join(mentions_df, "fingerprint", "left_semi").distinct()
    )
    rare_occurrences_df = materialize(
        _extract_term_occurrences(texts_df, policy).join(rare_terms_df, "term")
    )
    cooccurrences_df = rare_occurrences_df.join(mentions_df, "fingerprint").where(
        col("with_term") <= max_doc_freq
    )
    pair_counts_df = cooccurrences_df.groupBy(
        "entity", "term", "with_entity", "with_term"
    ).agg(F.sum("copies").alias("with_both"), count("*").alias("texts"))

    pmi = information_content + log(col("with_both") / col("with_term"))
    meets_threshold = try_divide(pmi, information_content) >= policy.threshold
    is_risky = (col("texts") >= policy.min_texts) & meets_threshold
    risky_df = materialize(
        pair_counts_df.where(is_risky).selectExpr(
            "entity", "term", "with_term > with_both AS stands_alone"
        )
    )
    matches_df = cooccurrences_df.join(
        risky_df, ["entity", "term"], "left_semi"
    ).select("fingerprint", "term")

    standalone_pairs_df = risky_df.where("stands_alone").join(
        _find_near_duplicate_entities(mentions_df, texts_df, policy),
        "entity",
        "left_anti",
    )
    standalone_terms_df = materialize(standalone_pairs_df.select("term").distinct())
    if affects_non_candidates := not standalone_terms_df.isEmpty():
        possible_hits_df, _ = split_by_bloom_filter(
            _extract_term_occurrences(corpus_df, policy), standalone_terms_df, "term"
        )
        matches_df = matches_df.unionByName(
            possible_hits_df.join(standalone_terms_df, "term")
        )
    revealing_df = materialize(
        matches_df.groupBy("fingerprint").agg(collect_set("term").alias("terms"))
    )
    discard(
        mentions_df,
        rare_terms_df,
        texts_df,
        rare_occurrences_df,
        risky_df,
        standalone_terms_df,
    )
    return revealing_df, affects_non_candidates


def _find_near_duplicate_entities(
    mentions_df: DataFrame, texts_df: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``entity`` whose texts are near-duplicates, based on their MinHash collision rate."""

    @arrow_udf("array<long>")
    def compute_minhash_buckets(batch: pa.Array) -> pa.Array:
        eligible_words = (
            words if len(words) >= policy.min_copy_words else None
            for words in _TEXT_MINHASH.words(batch)
        )
        sketches = [
            (
                None
                if words is None
                else _TEXT_MINHASH.buckets(_TEXT_MINHASH.shingles(words))
            )
            for words in eligible_words
        ]
        return pa.array(sketches, pa.list_(pa.int64()))

    buckets_df = texts_df.select(
        "fingerprint", explode(compute_minhash_buckets("text")).alias("bucket")
    ).join(mentions_df, "fingerprint")
    bucket_sizes_by_entity = (
        buckets_df.groupBy("entity", "texts", "bucket")
        .count()
        .groupBy("entity", "texts")
    )
    collisions_df = bucket_sizes_by_entity.agg(
        expr(f"sum(double(count) * (count - 1)) / {_TEXT_MINHASH.tables} AS pairs")
    )
    return collisions_df.where(
        col("pairs") >= policy.copy_resemblance * col("texts") * (col("texts") - 1)
    )


def _filter_mentions_by_support(
    candidates_df: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Materialize one row per ``entity`` and text, with its ``copies`` and their total, for entities in enough texts.

    Entities that occur in exactly the same texts are revealed by the same terms, so only one representative
    is kept. A repeated list of addresses then costs no more than a single address.
    """
    raw_mentions_df = candidates_df.mapInArrow(
        _extract_mentions, "fingerprint binary, entity long"
    )
    mentions_df = materialize(
        raw_mentions_df.groupBy("entity", "fingerprint").agg(count("*").alias("copies"))
    )
    totals_df = mentions_df.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        count("*").alias("texts"),
        bit_xor(xxhash64("fingerprint")).alias("text_set"),
    )
    by_text_set = totals_df.where(col("texts") >= policy.min_texts).groupBy(
        "text_set", "with_entity", "texts"
    )
    entities_df = materialize(
        by_text_set.agg(F.min("entity").alias("entity")).select(
            "entity", "with_entity", "texts"
        )
    )
    # A plain join would be skewed: all rows of a hot entity would go to one task.
    supported_df = materialize(
        lookup(mentions_df, entities_df).where("with_entity IS NOT NULL")
    )
    discard(mentions_df, entities_df)
    return supported_df


def _hash_terms(words: pa.Array, policy: DisclosurePolicy) -> np.ndarray:
    """Return two columns: the hash of each word's term, and of the stem that it would be generalised to."""
    terms = pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))
    stems = pc.utf8_slice_codeunits(terms, 0, policy.stem_length).dictionary_encode()
    return np.column_stack(
        [hash_words(terms), ~hash_words(stems.dictionary)[stems.indices]]
    ).view(np.int64)


def _iter_term_occurrences(
    texts: pa.Array, policy: DisclosurePolicy
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the unique hashes and the term and text indices of each distinct occurrence, for terms and then stems."""
    words = split_words(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    for hashes in _hash_terms(words.vocabulary, policy).T:
        terms, term_indices = np.unique(hashes, return_inverse=True)
        packed_pairs = np.sort(term_indices[words.codes] << 32 | text_indices)
        packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
        yield terms, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _count_terms(
    policy: DisclosurePolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the document frequency of every term and stem within each batch slice."""
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"])
    ):
        for terms, term_indices, _ in _iter_term_occurrences(texts, policy):
            yield pa.record_batch(
                {
                    "term": terms,
                    "documents": np.bincount(term_indices, minlength=len(terms)),
                }
            )


def _extract_term_occurrences(
    texts_df: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return one row per distinct ``term`` or stem of each text, with the text's ``fingerprint``."""

    def collect_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            for terms, term_indices, text_indices in _iter_term_occurrences(
                chunk["text"], policy
            ):
                offsets = lengths_to_offsets(
                    np.bincount(text_indices, minlength=len(chunk))
                )
                terms_per_text = pa.ListArray.from_arrays(
                    offsets,
                    terms[np.sort(text_indices << 32 | term_indices) & 0xFFFFFFFF],
                )
                yield pa.record_batch(
                    {"fingerprint": chunk["fingerprint"], "terms": terms_per_text}
                )

    term_lists_df = texts_df.mapInArrow(
        collect_terms, "fingerprint binary, terms array<long>"
    )
    return term_lists_df.select("fingerprint", explode("terms").alias("term"))


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct entities of each text."""
    for chunk in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        texts = enumerate(chunk["text"].to_pylist())
        mentions = dict.fromkeys(
            (row, f"{ident.kind}:{ident.value}")
            for row, text in texts
            for ident in find_identifiers(text)
        )
        yield pa.record_batch(
            {
                "fingerprint": chunk["fingerprint"].take(
                    pa.array([row for row, _ in mentions], pa.int64())
                ),
                "entity": hash_words(
                    pa.array([entity for _, entity in mentions], pa.string())
                ).view(np.int64),
            }
        )


def _extract_non_identifier_words(
    text: str, identifiers: list[Identifier]
) -> tuple[pa.Array, np.ndarray]:
    """Return the words that overlap no identifier, stripped of surrounding punctuation, and their start offsets."""
    starts, ends = np.array([word.span() for word in _WORD.finditer(text)]).T
    is_masked = np.zeros(len(text), bool)
    for identifier in identifiers:
        is_masked[identifier.start : identifier.end] = True
    masked_prefix_sums = lengths_to_offsets(is_masked)
    left_trimmed = pc.utf8_ltrim(
        pa.array(_WORD.findall(text), pa.string()), PUNCTUATION
    )
    lengths = pc.utf8_length(left_trimmed).to_numpy()
    is_unmasked_word = (masked_prefix_sums[starts] == masked_prefix_sums[ends]) & (
        lengths > 0
    )
    return (
        pc.utf8_rtrim(left_trimmed, PUNCTUATION).filter(is_unmasked_word),
        (ends - lengths)[is_unmasked_word],
    )


def _sanitise_text(
    text: str, revealing_hashes: list[int] | None, policy: DisclosurePolicy
) -> tuple[str, list[Span]]:
    identifiers = find_identifiers(text)
    spans = [
        Span(kind, start, end, f"[{kind.upper()}]")
        for kind, start, end, _ in identifiers
    ]
    if revealing_hashes:
        words, starts = _extract_non_identifier_words(text, identifiers)
        is_revealing_term, is_revealing_stem = np.isin(
            _hash_terms(words, policy), revealing_hashes
        ).T
        for index in np.flatnonzero(is_revealing_term):
            word, start = words[index].as_py(), int(starts[index])
            can_generalise = (
                len(word) > policy.stem_length and not is_revealing_stem[index]
            )
            replacement = (
                f"{word[: policy.stem_length]}*" if can_generalise else "[REDACTED]"
            )
            spans.append(Span("term", start, start + len(word), replacement))
        spans.sort(key=lambda span: span.start)

    segments, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            segments += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*segments, text[cursor:]]), spans
