import numpy as np
import pytest

from starcast.functions.statistics import rmse
from starcast.models.fitting import fit_additive
from starcast.models.linear import fit_linear_model
from starcast.plans.inputs import build_model_splits
from tests.frames import make_df


@pytest.fixture(scope="module")
def splits(spark, medium_dir):
    return build_model_splits(spark, medium_dir)


def test_linear_model_handles_constant_and_collinear_features(spark):
    df = make_df(
        spark,
        [(x, 2 * x, 5, 1 + x / 2) for x in range(8)],
        "x int, twice int, constant int, rating double",
    )
    coefficients = fit_linear_model(df, ["x", "twice", "constant"]).collect()
    expected = {"intercept": 1, "x": 0.25, "twice": 0.125, "constant": 0}
    assert {row.term: row.coefficient for row in coefficients} == pytest.approx(
        expected
    )
    assert {row.train_rmse for row in coefficients} == {0}
