"""Check estimates of retained, acquired and churned users against exact counts."""

import pytest

from starcast.operators.retention import (
    merge_user_sketches,
    estimate_user_retention,
    build_yearly_user_sketches,
)
from starcast.plans import history, history_sql
from tests.compare import assert_same_table, run_sql
from tests.frames import make_df

YEAR_SECONDS = 366 * 86_400


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_retention_is_exact_at_low_cardinality(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(history_sql.EXACT_USER_RETENTION, data_dir)
    assert_same_table(
        history.approx_user_retention(spark, data_dir).toArrow(), expected
    )


def test_merged_sketches_are_within_one_percent_at_high_cardinality(spark):
    users_by_year = {
        1970: range(2_000_000),
        1971: range(1_500_000, 2_400_000),
        1973: range(2_399_000, 2_400_500),
    }
    ratings = make_df(spark, [(9_000_000, 1, None, 2 * YEAR_SECONDS)])
    for year, ids in users_by_year.items():
        ratings = ratings.union(
            spark.range(ids.start, ids.stop).selectExpr(
                "id", "1", "3D", f"{(year - 1970) * YEAR_SECONDS}"
            )
        )
    partial_sketches = build_yearly_user_sketches(
        ratings.filter("user_id % 3 > 0")
    ).union(build_yearly_user_sketches(ratings.filter("user_id % 3 < 2")))

    actual = {
        row[:2]: row[2:]
        for row in estimate_user_retention(
            merge_user_sketches(partial_sketches)
        ).collect()
    }
    assert sorted(actual) == [(1970, 1971), (1970, 1973), (1971, 1973)]
    for (from_year, to_year), estimates in actual.items():
        from_users = users_by_year[from_year]
        to_users = users_by_year[to_year]
        n_retained = len(range(to_users.start, from_users.stop))
        expected = n_retained, len(to_users) - n_retained, len(from_users) - n_retained
        assert estimates == pytest.approx(expected, abs=0.01 * sum(expected))


def test_retention_is_empty_without_ratings(spark):
    assert estimate_user_retention(
        build_yearly_user_sketches(make_df(spark, []))
    ).isEmpty()
