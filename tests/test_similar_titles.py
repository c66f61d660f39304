"""Check the set-similarity join and title audit against a brute-force all-pairs comparison on synthetic data."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from starcast.operators import set_similarity
from starcast.operators.set_similarity import find_similar_sets
from starcast.operators.titles import find_near_duplicate_titles
from starcast.sources.tables import SCHEMAS
from tests.frames import make_df


def audit(spark, titles):
    movies = make_df(
        spark,
        [(movie_id, title, None) for movie_id, title in titles.items()],
        SCHEMAS["movies"],
    )
    return {
        row.movie_id: tuple(row)[1:]
        for row in find_near_duplicate_titles(movies).collect()
    }


def reference_audit(titles):
    def extract_trigrams(title):
        normalized = " ".join(
            filter(None, (title or "").encode().lower().decode().split(" "))
        )
        return {normalized[start : start + 3] for start in range(len(normalized) - 2)}

    trigrams = {movie_id: extract_trigrams(title) for movie_id, title in titles.items()}
    report = {}
    for movie_id, left in trigrams.items():
        scores = [
            (Fraction(len(left & right), len(left | right)), -other_id)
            for other_id, right in trigrams.items()
            if left & right
        ]
        matches = [
            (jaccard, neg_id)
            for jaccard, neg_id in scores
            if jaccard >= Fraction(3, 5) and neg_id != -movie_id
        ]
        report[movie_id] = (
            (len(matches), -max(matches)[1], float(max(matches)[0]))
            if matches
            else (0, None, None)
        )
    return report


@pytest.mark.parametrize(
    ("threshold", "tile_sets"),
    [(Fraction(3, 5), 8), (Fraction(1, 4), 2048), (Fraction(1), 2048)],
)
def test_similarity_join_matches_brute_force_across_set_sizes(
    spark, threshold, tile_sets
):
    rng, sets = random.Random(4), []
    for size in (1, 2, 3, 5, 8, 20, 50, 63, 66, 80, 105, 160):
        base = rng.sample(range(3 * size + 5), size)
        for _ in range(25):
            added = rng.sample(range(3 * size + 5), rng.randint(0, size // 3 + 1))
            sets.append({*rng.sample(base, rng.randint(size // 2, size)), *added})
    similarities = {
        pair: (sets[pair[0]], sets[pair[1]])
        for pair in combinations(range(len(sets)), 2)
    }
    similarities = {
        pair: Fraction(len(left & right), len(left | right) or 1)
        for pair, (left, right) in similarities.items()
    }

    df = spark.createDataFrame(
        [*enumerate(map(list, sets)), (-1, None)], "number long, members array<int>"
    )
    actual = find_similar_sets(
        df, "number", col("members"), threshold, tile_sets
    ).collect()
    expected = [
        (*pair, float(jaccard))
        for pair, jaccard in similarities.items()
        if jaccard >= threshold
    ]
    assert sorted((*sorted(row[:2]), row.similarity) for row in actual) == expected


@pytest.mark.usefixtures("no_broadcast")
def test_audit_matches_brute_force_on_edge_case_titles(spark):
    rng = random.Random(5)
    long_title = "".join(rng.choices("abcdefghijklmnop ", k=4000))
    titles = [
        None,
        "",
        "ab",
        "ab",
        " a  b ",
        "A b",
        "aaa",
        "AAAAAA",
        "abcde",
        "abcdefg",
        "abcdefgh",
        "a\tb",
        "a\nb\n",
    ]
    titles += [
        "Élan (2001)",
        "élan (2001)",
        "élan (2001)",
        "🎬🎬x",
        "🎬🎬X",
        "🎬x",
        long_title,
        long_title[:3000],
        long_title[1900:],
    ]
    titles += [f"Episode {i} (2020)" for i in range(90)] + ["Episode 7  (2020)"] * 40
    titles = dict(
        zip(rng.sample(range(-(2**40), 2**40), len(titles)), titles, strict=True)
    )
    assert audit(spark, titles) == reference_audit(titles)


def test_candidate_generation_prunes_exact_duplicates_and_dissimilar_titles(
    spark, monkeypatch
):
    rng = random.Random(6)
    original_candidates = set_similarity._candidates
    captured = []
    monkeypatch.setattr(
        set_similarity,
        "_candidates",
        lambda *args: captured.append(original_candidates(*args)) or captured[0],
    )
    titles = {
        movie_id: f"The {''.join(rng.choices('abcdefgh', k=20))} (1999)"
        for movie_id in range(2000)
    }
    actual = audit(spark, titles | dict.fromkeys(range(2000, 7000), "Untitled"))
    assert (actual[2000], actual[6999], actual[0]) == (
        (4999, 2001, 1.0),
        (4999, 2000, 1.0),
        (0, None, None),
    )
    assert captured[0].count() < 2000
