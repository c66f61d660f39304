import pytest
from starcast.models.additive import Recipe
from starcast.models.backfitting import backfit
from starcast.models.evaluation import summarize_errors
from starcast.models.fitting import fit_additive
from starcast.plans.inputs import build_feature_splits
from starcast.storage.scratch import materialize
from tests import brute_force
from tests.frames import make_df, get_physical_plan

SCHEMA = "user_id bigint, movie_id bigint, rating double, genres string, movie_age int"
TRAIN = [
    (1, 10, 5.0, "A", 1),
    (1, 20, 3.0, None, 2),
    (2, 10, 4.0, "A", 2),
    (2, 30, 2.0, None, 1),
    (3, 20, 3.5, None, 1),
    (3, 10, 3.5, "A", 1),
    (9, 10, None, "A", 1),
]
TEST = [(1, 30, 3.0, None, 2), (2, 20, 3.5, None, 1), (9, 10, 5.0, "A", 1)]


@pytest.fixture(scope="module")
def odd_sets(spark, odd_dir):
    return [materialize(df) for df in build_feature_splits(spark, odd_dir)[:2]]


@pytest.fixture(scope="module")
def true_error(odd_sets):
    train, test = (df.toArrow().to_pylist() for df in odd_sets)
    return lambda terms: brute_force.compute_additive_rmse(train, test, list(terms))


def collect_effects(model):
    return {
        (row.factor, row.factor_value): row.effect for row in model.listing().collect()
    }


@pytest.mark.parametrize(
    ("lam", "user_effects", "predictions", "rmse"),
    [
        (0, [0.291667, -0.083333, -0.208333], [1.979167, 3.322917, 3.5], 1.052530),
        (1, [0.222222, -0.25, -0.111111], [2.6875, 2.936111, 3.5], 0.942625),
    ],
)
def test_worked_example(spark, lam, user_effects, predictions, rmse):
    model = fit_additive(make_df(spark, TRAIN, SCHEMA), lam)
    effects = collect_effects(model)
    scored_df = model.predict(make_df(spark, TEST, SCHEMA))
    assert (model.mu, model.n_rows) == (3.5, 6)
    assert [effects["user_id", user_id] for user_id in "123"] == pytest.approx(
        user_effects, abs=1e-6
    )
    assert [
        row.prediction for row in scored_df.orderBy("user_id").collect()
    ] == pytest.approx(predictions, abs=1e-6)
    assert tuple(summarize_errors(scored_df).first()) == pytest.approx(
        (3, 1, rmse), abs=1e-6
    )
    assert "Python" not in get_physical_plan(scored_df)


def test_single_backfitting_iteration_matches_fit_additive(spark):
    train_df = make_df(spark, TRAIN, SCHEMA)
    assert collect_effects(backfit(train_df, iterations=1)) == pytest.approx(
        collect_effects(fit_additive(train_df))
    )


def test_rejects_negative_lambda():
    with pytest.raises(ValueError, match="lambda"):
        Recipe.of(lam=-1)


def test_count_factor_before_its_id_factor_requires_input_column(spark):
    with pytest.raises(ValueError, match="lack the factor user_count"):
        fit_additive(
            make_df(spark, TRAIN, SCHEMA), factors=("movie_id", "user_count", "user_id")
        )
