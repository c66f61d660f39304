"""Multi-pass computations must match the reference results without reshuffling the ratings on each pass."""

import random
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from starcast.models import backtests
from starcast.models.additive import FACTORS
from starcast.models.backfitting import backfit
from starcast.models.block_fitting import build_blocks_from_splits
from starcast.models.fitting import fit_additive
from starcast.operators import joins, skew
from starcast.operators.features import with_activity_counts
from starcast.operators.rating_blocks import BlockRows, RatingBlocks
from starcast.storage.scratch import materialize
from tests import brute_force
from tests.frames import bag, make_df, get_physical_plan

SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, genres string, movie_age int"
HOT_USER_ID = -(2**62)
YEAR_SECONDS = 366 * 86400


def generate_skewed_ratings(seed, n_rows, n_users, n_movies):
    """Generate ratings with duplicates, repeated user-movie pairs and null features; one user has about a third."""
    rng, rows = random.Random(seed), []
    for _ in range(n_rows):
        user = HOT_USER_ID if rng.random() < 1 / 3 else 2**62 + rng.randrange(n_users)
        movie = rng.randrange(n_movies)
        year = rng.randrange(4)
        rating = min(rng.randrange(1, 6) + movie % 4 + user % 3, 10) / 2
        rows.append(
            (
                user,
                movie,
                rating,
                year * YEAR_SECONDS,
                ["A", "", None][movie % 3],
                year + movie % 2 if movie else None,
            )
        )
    return rows + rows[: n_rows // 10]


TRAIN = generate_skewed_ratings(1, 600, 40, 30)
TEST = generate_skewed_ratings(2, 100, 44, 33)


def as_dicts(rows):
    return [
        dict(zip((field.split()[0] for field in SCHEMA.split(",")), row))
        for row in rows
    ]


def reference_rmse(terms, train=TRAIN, test=TEST):
    return brute_force.compute_additive_rmse(
        as_dicts(train), as_dicts(test), list(terms)
    )


def reference_effects(lam=4.75, iterations=1, rows=TRAIN, mu=None):
    """Return the effects by factor and value after ``iterations`` backfitting passes."""
    rows, effects = as_dicts(rows), {}
    mu = mean(row["rating"] for row in rows) if mu is None else mu
    for factor in FACTORS * iterations:
        residual_sums, other_factors = Counter(), [
            other for other in effects if other != factor
        ]
        for row in rows:
            residual_sums[row[factor]] += (
                row["rating"]
                - mu
                - sum(effects[other][row[other]] for other in other_factors)
            )
        effects[factor] = {
            value: residual_sums[value] / (n + lam)
            for value, n in Counter(row[factor] for row in rows).items()
        }
    return effects


def assert_effects(model, expected):
    for factor, effects_df in model.effects.items():
        actual = effects_df.select(factor, "effect").collect()
        assert len(actual) == len(expected[factor]) and dict(actual) == pytest.approx(
            expected[factor], abs=1e-12
        )


def make_terms(lam, factors=FACTORS):
    return [(factor, lam) for factor in factors]


@pytest.fixture(scope="module")
def train(spark):
    return materialize(make_df(spark, TRAIN, SCHEMA))


@pytest.fixture(scope="module")
def held_out(spark):
    return materialize(make_df(spark, TEST, SCHEMA))


@pytest.fixture
def train_is_never_joined(train, no_broadcast, monkeypatch):
    """Fail if a lookup shuffles the training set or any table with at least half as many rows."""
    original_salt_for = joins.salt_for

    def guarded_salt_for(df, key):
        assert df.count() < len(TRAIN) / 2, f"the ratings are shuffled by {key}"
        return original_salt_for(df, key)

    monkeypatch.setattr(joins, "salt_for", guarded_salt_for)
    monkeypatch.setattr(skew, "HOT_KEY_SAMPLE", 1.0)


@pytest.fixture
def calls_of(monkeypatch):
    """Provide a function that spies on a ``RatingBlocks`` method and returns its ``(args, result)`` call log."""

    def spy_on(method_name):
        calls = []
        original_method = getattr(RatingBlocks, method_name)

        def spy(blocks, *args, **kwargs):
            result = original_method(blocks, *args, **kwargs)
            calls.append((args, result))
            return result

        monkeypatch.setattr(RatingBlocks, method_name, spy)
        return calls

    return spy_on


pytestmark = pytest.mark.usefixtures("train_is_never_joined")


def test_only_hot_user_spans_blocks_and_map_does_not_shuffle(train):
    def count_ratings_per_user(block):
        return block.values("user_id"), BlockRows(block).sums("user_id")

    with build_blocks_from_splits(FACTORS, train) as blocks:
        block_counts = blocks.map(count_ratings_per_user, "user_id bigint, n bigint")
        actual = block_counts.collect()
    regular_user_ids = [row.user_id for row in actual if row.user_id != HOT_USER_ID]
    assert len(regular_user_ids) == len(set(regular_user_ids)) == len(actual) - 3
    assert sum(row.n for row in actual) == len(TRAIN)
    assert "Exchange" not in get_physical_plan(block_counts)


def test_backfit_matches_reference(train):
    assert_effects(backfit(train, iterations=2), reference_effects(iterations=2))


def test_activity_counts_preserve_rows_and_are_null_for_null_ids(spark):
    rows = [
        *TRAIN,
        (None, 1, None, None, None, None),
        (HOT_USER_ID, None, 1.0, 0, "A", 0),
    ]
    user_counts, movie_counts = (
        Counter(row[column] for row in rows if row[column] is not None)
        for column in (0, 1)
    )
    expected = Counter(
        (*row, user_counts.get(row[0]), movie_counts.get(row[1])) for row in rows
    )
    assert bag(with_activity_counts(make_df(spark, rows, SCHEMA))) == expected


def test_fit_additive_matches_reference(train):
    model = fit_additive(train, lam=0)
    assert (model.n_rows, model.mu) == (
        len(TRAIN),
        pytest.approx(mean(row[2] for row in TRAIN)),
    )
    assert_effects(model, reference_effects(lam=0))


def test_predict_scores_full_training_set_with_unseen_and_null_keys(spark, train):
    rows = [
        *TRAIN,
        *TEST,
        (None, 1, 3.0, 0, "", 1),
        (HOT_USER_ID, None, None, None, "unseen", 99),
    ]
    effects = reference_effects()
    mu = mean(row[2] for row in TRAIN)
    expected = {}
    for row, record in zip(rows, as_dicts(rows)):
        row_effects = [effects[factor].get(record[factor]) for factor in FACTORS]
        expected[row] = (
            *row_effects,
            mu if None in row_effects else mu + sum(row_effects),
            None in row_effects,
        )
    scored = fit_additive(train).predict(materialize(make_df(spark, rows, SCHEMA)))
    output_columns = (
        *(f"{factor}_effect" for factor in FACTORS),
        "prediction",
        "fallback",
    )
    results = [
        (row[:6], row[6:])
        for row in scored.select(*train.columns, *output_columns).collect()
    ]
    assert Counter(row for row, _ in results) == Counter(rows)
    assert all(
        outputs == pytest.approx(expected[row], abs=1e-12) for row, outputs in results
    )


def test_fit_on_empty_input_has_no_effects(train):
    model = fit_additive(train.filter("rating > 5"), factors=["movie_id", "user_id"])
    assert (model.n_rows, model.mu, model.listing().count()) == (0, None, 0)


def test_backtest_trains_on_prior_years(train):
    actual = sorted(backtests.backtest_by_year(train).collect())
    assert [row.rating_year for row in actual] == [1971, 1972, 1973]
    for year, row in enumerate(actual, 1):
        splits = [r for r in TRAIN if r[3] < year * YEAR_SECONDS], [
            r for r in TRAIN if r[3] == year * YEAR_SECONDS
        ]
        expected = (
            *map(len, splits),
            reference_rmse(make_terms(4.75), *splits),
            reference_rmse([], *splits),
        )
        assert (
            row.train_rows,
            row.test_rows,
            row.rmse,
            row.baseline_rmse,
        ) == pytest.approx(expected, abs=1e-12)
    assert backtests.backtest_by_year(train.filter("ts = 0")).collect() == []
