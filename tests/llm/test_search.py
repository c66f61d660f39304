import math

import numpy as np
import pytest

from starcast.llm import cosine_search, jobs, jobs_sql
from starcast.llm.cosine_search import Quantised, nearest_by_cosine
from starcast.llm.pivot_search import PivotBlock, PivotIndex
from starcast.llm.vector_blocks import MAX_SCORE, Blocks, BlockSizes
from tests.compare import assert_same_table, run_sql
from tests.llm.samples import with_conflicting_columns


def make_vectors_df(spark, rows, element_type):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


def brute_force_top_k(rows, similarity_fn, k):
    for query_id, query in sorted(rows):
        candidates = (
            row for row in rows if row[0] != query_id and len(row[1]) == len(query)
        )
        scored = [
            (-similarity_fn(query, vector), vec_id) for vec_id, vector in candidates
        ]
        for rank, (negated_score, vec_id) in enumerate(
            sorted(scored)[:k] if query_id % 5 == 0 else [], 1
        ):
            yield query_id, rank, vec_id, -negated_score


@pytest.fixture
def meetings(monkeypatch):
    """Record the input row count of each ``Blocks.deal`` call and the packed candidate bytes of each block join."""
    metrics = {"dealt": [], "bytes": []}
    original_deal = Blocks.deal
    original_meet = Blocks.meet

    def deal_spy(df, *args):
        metrics["dealt"].append(df.count())
        return original_deal(df, *args)

    def meet_spy(queries, candidates, *args):
        metrics["bytes"].append(
            candidates.table.selectExpr("sum(length(content))").first()[0]
        )
        return original_meet(queries, candidates, *args)

    monkeypatch.setattr(Blocks, "deal", deal_spy)
    monkeypatch.setattr(Blocks, "meet", meet_spy)
    return metrics


def test_cosine_search_is_exact_on_edge_cases_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(cosine_search, "PRODUCT_SHAPE", (7, 16))
    rng = np.random.default_rng(4)
    centre = rng.normal(size=8)
    vectors = [
        *rng.normal(size=(150, 8)),
        *[centre] * 60,
        *(centre + rng.normal(size=(40, 8)) / 1000),
    ]
    vectors += [rng.normal(size=8) * 1e200, rng.normal(size=8) * 1e-200]
    valid_rows = [
        *enumerate(vector.tolist() for vector in vectors),
        (-5, [1.0, 0.0]),
        (-6, [-1.0, 1.0]),
    ]
    invalid_rows = [(300, None), (305, []), (310, [0.0] * 8), (None, centre.tolist())]
    invalid_rows += [
        (315 + 5 * i, [value, *centre[1:].tolist()])
        for i, value in enumerate((None, math.nan, math.inf))
    ]
    vectors_df = make_vectors_df(
        spark, valid_rows + valid_rows[:10] + invalid_rows, "double"
    )

    def cosine_similarity(left, right):
        return math.fsum(
            x / math.hypot(*left) * (y / math.hypot(*right))
            for x, y in zip(left, right)
        )

    actual = sorted(
        nearest_by_cosine(
            vectors_df.filter("vec_id % 5 = 0"), vectors_df, 3, BlockSizes(360, 360)
        ).collect()
    )
    expected = list(brute_force_top_k(valid_rows, cosine_similarity, 3))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_block_join_uses_one_byte_per_component_and_rescores_few_blocks(
    spark, meetings
):
    vectors = np.random.default_rng(8).normal(size=(3000, 256))
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()), "float")
    assert (
        nearest_by_cosine(
            vectors_df.filter("vec_id % 50 = 0"),
            vectors_df,
            2,
            BlockSizes(candidates=20_000),
        ).count()
        == 120
    )
    assert meetings["bytes"][0] < 1.2 * vectors.size
    assert meetings["dealt"][-1] < 60 * 10


def test_queries_skip_most_cells_of_clustered_vectors(spark, meetings):
    rng = np.random.default_rng(9)
    vectors = rng.choice([-100, 100], size=(20, 32)).repeat(30, axis=0) + rng.integers(
        -5, 6, size=(600, 32)
    )
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_vectors_df(spark, rows, "long")
    result_df = PivotIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 5 = 0"), 5
    )
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(rows, lambda left, right: int(np.dot(left, right)), 5)
    )
    assert meetings["dealt"][-1] < 0.15 * 120 * 32


def test_quantised_bounds_hold_and_are_tight():
    vectors = np.random.default_rng(5).standard_t(3, size=(200, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = Quantised.of(vectors).cosine_bounds(Quantised.of(vectors))
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()
    assert (upper - lower).mean() < 0.04


def test_pivot_search_is_exact_on_edge_cases_across_many_tiles(spark):
    rng = np.random.default_rng(6)
    vectors = [
        *rng.integers(-3, 4, size=(200, 4)).tolist(),
        *[[3, 3, 3, 3]] * 60,
        [0, 0, 0, 0],
    ]
    valid_rows = [
        *enumerate(vectors),
        (-5, [2**62, 1]),
        (-6, [2**62, 0]),
        (-10, [1, 2**53 + 1]),
        (-15, []),
        (-16, []),
    ]
    vectors_df = make_vectors_df(
        spark,
        valid_rows
        + valid_rows[:10]
        + [(300, None), (305, [9, 9, 9, None]), (None, [9] * 4)],
        "long",
    )

    def inner_product(left, right):
        return min(sum(x * y for x, y in zip(left, right)), MAX_SCORE)

    result_df = PivotIndex.build(
        vectors_df, n_pivots=6, sizes=BlockSizes(100, 100)
    ).search(vectors_df.filter("vec_id % 5 = 0"), 3)
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(valid_rows, inner_product, 3)
    )


def test_pivots_prune_most_candidates_in_clustered_block():
    rng = np.random.default_rng(7)
    vectors = rng.choice([-100, 100], size=(20, 32)).repeat(100, axis=0) + rng.integers(
        -5, 6, size=(2000, 32)
    )
    distances = np.linalg.norm(vectors[:, None] - vectors[::100], axis=2)
    block = PivotBlock(np.arange(2000), vectors, distances)
    top_k = sorted(
        (
            (-int(vectors[7] @ vector), vec_id)
            for vec_id, vector in enumerate(vectors)
            if vec_id != 7
        )
    )[:5]
    assert block.best(7, vectors[7], distances[7], 5) == [
        (-negated_score, vec_id) for negated_score, vec_id in top_k
    ]
    assert block.evaluated < 300


def test_empty_tables_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [], "long")
    assert (
        nearest_by_cosine(empty_df, empty_df, 5).count()
        == PivotIndex.build(empty_df).search(empty_df, 5).count()
        == 0
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.nearest_neighbours, jobs_sql.NEAREST_NEIGHBOURS),
        (jobs.top_inner_products, jobs_sql.TOP_INNER_PRODUCTS),
    ],
    ids=["cosine", "product"],
)
def test_jobs_have_full_recall(spark, medium_dir, job, statement):
    assert_same_table(job(spark, medium_dir).toArrow(), run_sql(statement, medium_dir))
