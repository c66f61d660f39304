import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from starcast.functions.calendar import utc_year
from starcast.operators import draws, splits
from starcast.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.frames import bag, make_df


def make_rating_rows(ratings):
    return [(i % 50, i % 23, rating, i) for i, rating in enumerate(ratings)]


def generate_half_star_ratings(n_rows):
    return make_rating_rows(
        random.Random(n_rows).choices([step / 2 for step in range(1, 11)], k=n_rows)
    )


SPLIT_CASES = {
    "no rows": make_rating_rows([None]),
    "one row": make_rating_rows([3.0]),
    "constant ratings": make_rating_rows([4.0] * 30),
    "interpolated quartiles": make_rating_rows([1.0, 2.0, 4.0, 4.5, None, 5.0, 0.5]),
    "usual": generate_half_star_ratings(20_000),
    "only copies": [(1, 1, 3.0, 1)] * 95,
    "equal hashes": [(1, 1, 1 + step / 100, 1) for step in range(200)] * 3,
}


@pytest.mark.parametrize("read_once", [False, True])
@pytest.mark.parametrize("case", SPLIT_CASES)
def test_stratified_split_matches_full_sort(spark, case, read_once):
    split_df = splits.stratified_split(
        make_df(spark, SPLIT_CASES[case]), read_once=read_once
    )
    assert bag(split_df) == Counter(
        brute_force.assign_stratified_holdout(SPLIT_CASES[case], 1)
    )


def test_resamples_only_tiny_stratum_and_materializes_few_rows(spark):
    max_hash_row = max(
        ((user, 99, 5.0, 0) for user in range(50)),
        key=brute_force.make_hash_sort_key(1),
    )
    rows = [*make_rating_rows([2.0, 3.0, 4.0] * 2000), max_hash_row, max_hash_row]
    sample = draws.draw_stratified_sample(
        draws.prepare_sampling_pool(make_df(spark, rows), 0.1, 1, store_far=False),
        1,
        0.1,
    )
    assert sample.marked.where(
        "rating = 5"
    ).count() == 2 and sample.pool.near.count() < 0.15 * len(rows)
    for read_once in (False, True):
        split_dfs = splits.three_way_split(make_df(spark, rows), read_once=read_once)
        assert tuple(map(bag, split_dfs)) == brute_force.three_way_split(rows)


@pytest.mark.parametrize(
    ("share", "expected"), [(0.1, [1, 1, 1]), (0.5, [2, 3, 1]), (1, [4, 5, 1])]
)
def test_tied_quartiles_merge_strata(spark, share, expected):
    ratings = make_df(
        spark, make_rating_rows([1.0, 2.0, 3.0, 3.0, 4.0, 4.0, 4.0, 4.0, 4.0, 5.0])
    )
    holdout_counts = Counter(
        row.stratum
        for row in splits.stratified_split(ratings, share).collect()
        if row.held_out
    )
    assert holdout_counts == dict(enumerate(expected))


def test_stratified_split_is_exact_above_histogram_and_boundary_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(draws, "MAX_HISTOGRAM_ROWS", 600)
    monkeypatch.setattr(draws, "MAX_BOUNDARY_ROWS", 2)
    rng = random.Random(3)
    rows = make_rating_rows(rng.uniform(0, 100) for _ in range(4000))
    rows += [min(rows, key=brute_force.make_hash_sort_key(9))] * 2000
    expected = brute_force.assign_stratified_holdout(rows, 9, Fraction(7, 100))
    assert bag(
        splits.stratified_split(make_df(spark, rows), share=0.07, seed=9)
    ) == Counter(expected)


def test_hash_collisions_are_ranked_without_collecting_to_driver(spark, monkeypatch):
    monkeypatch.setattr(draws, "MAX_BOUNDARY_ROWS", 20)
    monkeypatch.setattr(draws, "_find_boundaries", None)
    rows = SPLIT_CASES["equal hashes"] + make_rating_rows([1.5, 2.5] * 10)
    assert bag(splits.stratified_split(make_df(spark, rows))) == Counter(
        brute_force.assign_stratified_holdout(rows, 1)
    )


@pytest.mark.usefixtures("no_broadcast")
def test_three_way_split_ignores_row_order_and_breaks_ties_by_remaining_columns(spark):
    rows = generate_half_star_ratings(3000) + [
        (1000 + i, 1000 + i % 200, 3.0, 0) for i in range(300)
    ]
    rows_with_titles = [
        (*row, title) for row in rows for title in ("b", "B", "🎬", "～")
    ]
    ratings = make_df(
        spark, rows_with_titles, f"{SCHEMAS['ratings']}, title string"
    ).repartition(5)
    assert tuple(
        map(bag, splits.three_way_split(ratings))
    ) == brute_force.three_way_split(rows_with_titles)


def test_validation_keys_exist_in_development_set(spark):
    rows = generate_half_star_ratings(500) + [
        (1000 + i, i % 300, 3.0, 0) for i in range(400)
    ]
    development, validation, reassigned = map(
        bag, splits.covered_holdout(make_df(spark, rows))
    )
    assert development + validation == Counter(rows)
    for column in (0, 1):
        assert {row[column] for row in validation} <= {
            row[column] for row in development
        }
    initial_holdout = Counter(
        row[:4] for row in brute_force.assign_stratified_holdout(rows, 1) if row[-1]
    )
    assert (
        reassigned
        and Counter(row[:4] for row in reassigned.elements()) + validation
        == initial_holdout
    )


@pytest.mark.parametrize("share", [0, -0.1, 1.5])
def test_rejects_invalid_holdout_fraction(spark, share):
    with pytest.raises(ValueError, match="share"):
        splits.stratified_split(make_df(spark, []), share)


def test_hash_split_assignments_are_stable_as_table_grows(spark):
    rows = generate_half_star_ratings(2000)
    assert bag(splits.split_by_hash(make_df(spark, rows[:700]))) <= bag(
        splits.split_by_hash(make_df(spark, rows[::-1]))
    )


def test_hash_split_holds_out_about_ten_percent_of_each_group(spark, medium_dir):
    split_df = splits.split_by_hash(
        read_table(spark, medium_dir, "ratings")
    ).withColumn("year", utc_year("ts"))
    distinct_pdf = split_df.distinct().toArrow().to_pandas()
    for column in ("rating", "year", "user_id", "movie_id"):
        for size, n_held_out in (
            distinct_pdf.groupby(column)
            .held_out.agg(["size", "sum"])
            .itertuples(index=False)
        ):
            assert abs(n_held_out - size / 10) <= 2 + 1.5 * math.sqrt(size)
