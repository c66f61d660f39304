import numpy as np
import pytest

from starcast.operators import sketches
from starcast.plans import diagnostics, diagnostics_sql, features_sql, quality
from tests.compare import run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data_dir):
    return run_sql(features_sql.UNSPLIT_RATING_FEATURES, data_dir).to_pandas()


def assert_is_percentile(estimate, values, percentile):
    assert (
        np.sum(values < estimate - 1e-9) <= (percentile + 0.1) / 100 * len(values) + 1
    )
    assert (
        np.sum(values <= estimate + 1e-9) >= (percentile - 0.1) / 100 * len(values) - 1
    )
    assert np.isclose(values, estimate).any()


def test_distinct_counts_are_within_five_percent(spark, data_dir, exact):
    year_groups = exact.groupby(exact.ts.astype("datetime64[s]").dt.year)
    rows_by_period = {str(year): rows for year, rows in year_groups} | {"all": exact}
    estimates = quality.approx_distinct_by_year(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(rows_by_period)
    for period, n_rows, *counts in estimates:
        expected = (
            rows_by_period[period][["user_id", "movie_id", "genres"]]
            .nunique(dropna=False)
            .tolist()
        )
        assert n_rows == len(rows_by_period[period])
        assert counts == pytest.approx(expected, rel=0.05)


def test_activity_quantiles_are_within_rank_error_bound(spark, data_dir, exact):
    measures = {
        "user_count": exact.user_id.value_counts(),
        "movie_count": exact.movie_id.value_counts(),
        "movie_age": exact.movie_age.dropna(),
        "rating": exact.rating,
    }
    estimates = quality.approx_activity_quantiles(spark, data_dir).collect()
    assert len(estimates) == 20
    for measure, percentile, n_values, estimate in estimates:
        assert n_values == len(measures[measure])
        assert_is_percentile(estimate, measures[measure], percentile)


def test_error_quantiles_are_within_rank_error_bound(spark, odd_dir):
    scored = run_sql(diagnostics_sql.TEST_PREDICTIONS, odd_dir).to_pandas()
    estimates = diagnostics.approx_error_quantiles(spark, odd_dir).collect()
    assert len(estimates) == 3 * scored.rating.nunique()
    for rating, percentile, n_rows, estimate in estimates:
        errors = (scored.prediction[scored.rating == rating] - rating).abs()
        assert n_rows == len(errors)
        assert_is_percentile(estimate, errors, percentile)


def test_most_rated_movies_includes_all_heavy_hitters(spark, data_dir, exact):
    frequencies = exact.movie_id.value_counts(normalize=True)
    heavy_hitters = quality.approx_most_rated_movies(spark, data_dir).collect()
    required, allowed = (
        set(frequencies.index[frequencies >= threshold]) for threshold in (0.005, 0.004)
    )
    assert required <= {row.movie_id for row in heavy_hitters} <= allowed
    for movie_id, estimate, total in heavy_hitters:
        assert total == len(exact) and estimate / total == pytest.approx(
            frequencies[movie_id], abs=0.001
        )


def test_most_rated_movies_handles_cardinality_above_sketch_capacity(spark):
    key_expr = "CASE WHEN id < 1500 THEN -1 WHEN id < 2690 THEN -2 WHEN id % 100 = 0 THEN -3 ELSE id END AS movie_id"
    heavy_hitters = sketches.find_most_rated_movies(
        spark.range(0, 300_000, numPartitions=3).selectExpr(key_expr, "3D AS rating")
    )
    estimates = {row.movie_id: row.estimated_rows for row in heavy_hitters.collect()}
    assert estimates == pytest.approx({-1: 1500, -3: 2973}, abs=300)
