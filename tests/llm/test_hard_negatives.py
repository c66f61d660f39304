"""Tests for hard-negative mining against brute-force and SQL references. The vectors here are synthetic."""

from collections import Counter

import numpy as np
import pytest

from starcast.llm import anchor_tree, jobs, jobs_sql
from starcast.llm.hard_negatives import MiningConfig, mine_hard_negatives
from starcast.llm.vector_blocks import (
    MAX_SCORE,
    BlockSizes,
    IntegerVectors,
    downcast_integers,
)
from tests.compare import assert_same_table, run_sql
from tests.frames import bag
from tests.llm.samples import with_conflicting_columns

SCHEMA = "vec_id long, tag int, embedding array<long>"


def make_labelled_df(spark, rows):
    vectors = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    return vectors.withColumn("label", vectors.tag)


def brute_force_negatives(rows, is_anchor, config):
    valid_rows = {
        (vec_id, label, tuple(vector))
        for vec_id, label, vector in rows
        if vector is not None
    }
    valid_rows = [row for row in valid_rows if None not in (*row, *row[2])]
    triplets = []
    for anchor_id, anchor_label, anchor in filter(
        lambda row: is_anchor(row[0]), valid_rows
    ):
        scored = sorted(
            (
                -max(min(sum(map(int.__mul__, anchor, vector)), MAX_SCORE), -MAX_SCORE),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in valid_rows
            if vec_id != anchor_id and len(vector) == len(anchor)
        )
        for negated_score, positive_id, _ in [row for row in scored if row[2]][
            : config.positives
        ]:
            low, high = (
                config.low_percent * -negated_score,
                config.high_percent * -negated_score,
            )
            negatives = [
                row for row in scored if not row[2] and low <= 100 * -row[0] <= high
            ][: config.negatives]
            triplets += [
                (anchor_id, positive_id, rank, row[1], -negated_score, -row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return Counter(triplets)


@pytest.mark.parametrize(
    ("mining", "sizes"),
    [
        (MiningConfig(), BlockSizes()),
        (MiningConfig(3, 7, 35, 110), BlockSizes(60, 400)),
    ],
)
def test_mining_matches_brute_force_on_ties_duplicates_and_edge_cases(
    spark, mining, sizes
):
    rng = np.random.default_rng(2)
    rows = [
        (i, int(rng.choice([0, 0, 0, 1, 2, -3])), rng.integers(-3, 4, 4).tolist())
        for i in range(-20, 300)
    ]
    rows += [(i, i % 3, [2, 2, 1, 0]) for i in range(300, 460)] + [
        (i, i % 2, [0, 0, 0, 0]) for i in range(460, 470)
    ]
    rows += [
        (i, i % 2, (rng.integers(-9, 10, 2) * 10 ** (i % 11)).tolist())
        for i in range(470, 560)
    ]
    rows += [(i, i % 2, []) for i in range(560, 566)] + [
        (570, 9, [1, 1, 1, 1]),
        (575, None, [1, 1, 1, 1]),
    ]
    rows += [
        (580, 0, None),
        (585, 0, [1, None, 1, 1]),
        (None, 0, [3, 3, 3, 3]),
        *rows[:30],
    ]
    vectors = make_labelled_df(spark, rows)
    actual = mine_hard_negatives(
        vectors.filter("vec_id % 5 = 0"), vectors, mining, sizes
    )
    assert bag(actual) == brute_force_negatives(
        rows, lambda vec_id: vec_id % 5 == 0, mining
    )


def test_empty_anchors_or_candidates_return_no_rows(spark):
    vectors = make_labelled_df(spark, [(1, 0, [1]), (2, 0, [1]), (3, 1, [1])])
    empty_df = make_labelled_df(spark, [])
    assert (
        mine_hard_negatives(empty_df, vectors).isEmpty()
        and mine_hard_negatives(vectors, empty_df).isEmpty()
    )


def test_tree_bounds_hold_and_prune_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(4)
    centroids = rng.normal(0, 32, (12, 64))
    matrix = np.floor(
        centroids[rng.integers(0, 12, 3000)] + rng.normal(0, 1, (3000, 64))
    ).astype(np.int64)
    order, parents = anchor_tree.build_spanning_forest(matrix[:250])
    anchors = matrix[order]
    candidates = IntegerVectors(downcast_integers(matrix))
    assert sorted(order) == list(range(250)) and (parents < np.arange(250)).all()
    for anchor, bounds in zip(
        anchors,
        anchor_tree.iter_score_bounds(downcast_integers(anchors), parents, candidates),
        strict=True,
    ):
        scores = matrix @ anchor
        self_score = int(anchor @ anchor)
        assert (bounds.lower <= scores).all() and (scores <= bounds.upper).all()
        indices, _ = bounds.within(np.ones(3000, bool), 0.8 * self_score, self_score)
        assert (
            indices.tolist()
            == np.flatnonzero(
                (scores >= 0.8 * self_score) & (scores <= self_score)
            ).tolist()
        )
    assert candidates.evaluated < 0.2 * 250 * 3000


def test_job_matches_reference_sql(spark, medium_dir):
    actual = jobs.hard_negatives(spark, medium_dir).toArrow()
    assert len(actual)
    assert_same_table(actual, run_sql(jobs_sql.HARD_NEGATIVES, medium_dir))
