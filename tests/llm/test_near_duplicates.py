import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from starcast.llm import jobs, near_duplicates
from starcast.llm.alignment import count_banded_matches
from starcast.llm.components import connected_components
from starcast.llm.near_duplicates import near_duplicate_classes
from starcast.llm.order_minhash import OrderMinHash
from tests.frames import make_df
from tests.llm.samples import documents, generate_words

SKETCH = OrderMinHash()


def count_max_matches(left, right):
    previous = [0] * (len(right) + 1)
    for x in left:
        current = [0]
        for column, y in enumerate(right):
            current.append(
                max(previous[column] + (x == y), previous[column + 1], current[-1])
            )
        previous = current
    return previous[-1]


def count_seeded_words(words, other_words):
    shingles = {
        tuple(other_words[start : start + 5]) for start in range(len(other_words) - 4)
    }
    seeds = (
        start
        for start in range(len(words) - 4)
        if tuple(words[start : start + 5]) in shingles
    )
    return len(
        {
            position
            for start in seeds
            for position in range(max(start - 5, 0), min(start + 10, len(words)))
        }
    )


def brute_force_clusters(texts):
    class_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        x, y = texts[i], texts[j]
        n_seeded = min(count_seeded_words(x, y), count_seeded_words(y, x))
        n_matches = n_seeded and min(count_max_matches(x, y), n_seeded)
        if 5 * n_matches >= 4 * (len(x) + len(y) - n_matches):
            low, high = sorted((class_ids[i], class_ids[j]))
            class_ids = [low if label == high else label for label in class_ids]
    return dict(enumerate(class_ids))


def compute_lcs_ratio(left, right):
    """Return the longest common subsequence length as a fraction of the longer text, without seeding or banding."""
    row = np.zeros(len(right) + 1, np.int64)
    right_hashes = np.array(list(map(hash, right)))
    for word in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_hashes == hash(word)))
        )
    return row[-1] / max(len(left), len(right))


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.random()}"
        ] * rng.randint(0, 1)
    return words


def hash_words(*texts):
    return list(SKETCH.words(pa.array([" ".join(words) for words in texts])))


def compute_bucket_match_rate(left, right):
    return np.mean(
        SKETCH.buckets(SKETCH.shingles(left)) == SKETCH.buckets(SKETCH.shingles(right))
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abc", max_size=25), st.text("abc", max_size=25), st.integers(0, 25))
def test_banded_alignment_matches_full_alignment(left, right, min_matches):
    expected = count_max_matches(left, right)
    actual = count_banded_matches(left, right, min_matches)
    assert actual == expected if expected >= min_matches else actual <= expected


def test_band_widens_for_moved_passage():
    words = np.arange(9000, dtype=np.uint64)
    assert SKETCH.are_similar(words, np.roll(words, 1000)) and not SKETCH.are_similar(
        words, np.roll(words, 1001)
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    words = generate_words(random.Random(8), 1000)
    blocks_reversed = [
        word for start in range(900, -1, -100) for word in words[start : start + 100]
    ]
    original, *variants = hash_words(words, words[:-20], blocks_reversed, words * 3)
    match_rates = [compute_bucket_match_rate(original, variant) for variant in variants]
    assert match_rates[0] > 0.75 and max(match_rates[1:]) < 0.25
    assert [SKETCH.are_similar(original, variant) for variant in variants] == [
        True,
        False,
        False,
    ]


def test_pairs_at_similarity_threshold_become_candidates():
    rng = random.Random(9)
    for _ in range(200):
        words = generate_words(rng, 100)
        original, at_threshold, below_threshold = hash_words(
            words, words[:-20], words[:-21]
        )
        assert SKETCH.are_similar(original, at_threshold) and not SKETCH.are_similar(
            original, below_threshold
        )
        assert compute_bucket_match_rate(original, at_threshold) > 0


@pytest.mark.parametrize(("n_changed", "recall"), [(10, 1), (20, 0.9)])
def test_detects_near_duplicates_with_random_substitutions(n_changed, recall):
    rng, detected = random.Random(19), []
    for _ in range(300):
        words, changed_indices = generate_words(rng, 200), rng.sample(
            range(200), n_changed
        )
        original, variant = hash_words(
            words,
            [
                f"new{i}" if i in changed_indices else word
                for i, word in enumerate(words)
            ],
        )
        detected.append(
            compute_bucket_match_rate(original, variant) > 0
            and SKETCH.are_similar(original, variant)
        )
    assert np.mean(detected) >= recall


def test_job_clusters_only_texts_with_high_lcs_ratio(spark, medium_dir):
    rows = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    doc_ids = {tuple(row["text"].lower().split()): row["doc_id"] for row in rows}
    word_counts = {words: Counter(words) for words in doc_ids}
    lcs_ratios = {}
    for shorter, longer in combinations(sorted(doc_ids, key=len), 2):
        if len(shorter) >= 0.8 * len(longer) and (
            word_counts[shorter] & word_counts[longer]
        ).total() >= 0.8 * len(longer):
            lcs_ratios[doc_ids[shorter], doc_ids[longer]] = compute_lcs_ratio(
                shorter, longer
            )

    class_ids = dict(
        jobs.near_duplicates(spark, medium_dir).select("doc_id", "class_id").collect()
    )
    detected = [
        class_ids[left_id] == class_ids[right_id]
        for (left_id, right_id), ratio in lcs_ratios.items()
        if ratio >= 0.9
    ]
    assert (
        len(class_ids) == len(rows) and len(detected) > 20 and np.mean(detected) >= 0.95
    )
    class_sizes = Counter(class_ids[doc_id] for doc_id in doc_ids.values())
    singleton_ids = set(doc_ids.values()).difference(
        *(pair for pair, ratio in lcs_ratios.items() if ratio >= 0.8)
    )
    assert all(class_sizes[class_ids[doc_id]] == 1 for doc_id in singleton_ids)


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = spark.range(1, 400).selectExpr(
        "xxhash64(id)", "xxhash64(if(id < 25, id - 1, 1000))"
    )
    assert sorted(
        size
        for _, size in connected_components(edges)
        .groupBy("component")
        .count()
        .collect()
    ) == [25, 376]


@pytest.mark.usefixtures("no_broadcast")
def test_dense_and_chained_clusters_match_brute_force_with_small_tiles(
    spark, monkeypatch
):
    rng = random.Random(10)
    link_counts = []
    original_tile_links = near_duplicates._tile_links

    def tile_links_spy(*args):
        links = original_tile_links(*args)
        link_counts.append(links.count())
        return links

    monkeypatch.setattr(near_duplicates, "_tile_links", tile_links_spy)
    base_words = generate_words(rng, 60)
    chain_words = generate_words(rng, 200)
    texts = [apply_random_edits(rng, base_words, rng.randrange(14)) for _ in range(50)]
    texts += [chain_words[start : start + 54] for start in range(0, 140, 5)]
    # Add near-duplicate pairs that match each other but none of their bucket leaders.
    for _ in range(20):
        variant = base_words[:52] + generate_words(rng, 4)
        texts += [variant + generate_words(rng, 6), variant + generate_words(rng, 6)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = near_duplicate_classes(
        docs, OrderMinHash(picks=1, tables=8), block_bytes=8192
    ).collect()
    assert {row.doc_id: row.class_id for row in result} == brute_force_clusters(texts)
    assert link_counts[0] > 0


@pytest.mark.usefixtures("no_broadcast")
def test_alignment_is_distributed_across_tasks_under_leader_skew(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    base_text = " ".join(generate_words(random.Random(18), 60))
    texts = make_df(
        spark,
        [(node, f"{base_text} {node}") for node in range(2001)],
        "node bigint, text string",
    )
    leader_expr = "named_struct('node', 2000L, 'component', 2000L) AS leader"
    followers = spark.range(2000).selectExpr(
        "id AS node", "id AS component", leader_expr
    )
    links = (
        near_duplicates._link_to_leaders(followers, texts, SKETCH)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(link[:2] for link in links) == [(node, 2000) for node in range(2000)]
    assert max(Counter(link.task for link in links).values()) < len(links) / 3


def test_clusters_edge_cases_and_skewed_groups_without_tiling(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_tile_links", None)
    rng = random.Random(11)
    long_doc = generate_words(rng, 40_000)
    base_doc = generate_words(rng, 150)
    shared_passage = generate_words(rng, 70)
    rows_by_class = {
        1: [(1, None), (2, ""), (3, " \n")],
        4: [
            (None, "Two words"),
            (4, "two\tWORDS"),
            (4, "two\tWORDS"),
            (5, "two words"),
        ],
        6: [(6, "two other words")],
        7: [
            (7, " ".join(long_doc)),
            (8, " ".join(apply_random_edits(rng, long_doc, 400))),
        ],
        100: [
            (100, " ".join(base_doc)),
            *(
                (101 + n, " ".join(apply_random_edits(rng, base_doc, 2)))
                for n in range(600)
            ),
        ],
        None: [(None, "a text without an id")],
    }
    rows_by_class |= {
        1000 + n: [(1000 + n, " ".join(shared_passage + generate_words(rng, 30)))]
        for n in range(300)
    }
    result = near_duplicate_classes(
        documents(spark, [row for rows in rows_by_class.values() for row in rows])
    ).collect()
    expected = Counter(
        (doc_id, class_id, doc_id == class_id)
        for class_id, rows in rows_by_class.items()
        for doc_id, _ in rows
    )
    assert Counter(row[:3] for row in result) == expected
