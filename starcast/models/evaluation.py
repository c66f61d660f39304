"""Evaluation of models and their recommendations on held-out ratings."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from starcast.functions.sql import explode_rows, create_literal_df, literal
from starcast.functions.statistics import DECIMALS, rmse
from starcast.models.additive import Recipe
from starcast.models.block_fitting import BlockFitter, FitSpec
from starcast.models.fitting import EffectFitter
from starcast.operators.partitions import cross_join_summaries
from starcast.sources.tables import filter_rated
from starcast.storage.scratch import materialize

# Each trial adds a column to the effect tables, so longer trial lists are fitted in batches.
TRIALS_PER_FIT = 48


class Trial(NamedTuple):
    """A recipe to score, and the label columns that identify it in the result."""

    labels: Mapping[str, float | int | str]
    recipe: Recipe


def score_trials(
    fitter: EffectFitter, test: DataFrame, trials: Sequence[Trial]
) -> DataFrame:
    """Fit the trials together and score them all in one pass over ``test``.

    Returns one row per trial: its labels, ``train_rows``, ``fallback_rows`` and ``rmse``.
    """
    joined = fitter.attach(filter_rated(test), (trial.recipe for trial in trials))
    alias_by_aggregate: dict[str, str] = {}

    def register_aggregate(sql: str) -> str:
        return alias_by_aggregate.setdefault(sql, f"_total_{len(alias_by_aggregate)}")

    results = [
        {
            **{name: literal(value) for name, value in labels.items()},
            "train_rows": joined.train_rows(recipe),
            "fallback_rows": register_aggregate(f"count_if({joined.fallback(recipe)})"),
            "squares": register_aggregate(
                f"sum(pow(rating - {joined.prediction(recipe)}, 2D))"
            ),
        }
        for labels, recipe in trials
    ]
    totals = joined.rows.selectExpr(
        "count(*) AS n", *map(" AS ".join, alias_by_aggregate.items())
    )
    return (
        totals.select(explode_rows(results), "n")
        .withColumn("rmse", expr("sqrt(squares / n)"))
        .drop("squares", "n")
    )


def build_score_table(
    spark: SparkSession,
    fitter: BlockFitter,
    label_col: str,
    specs: Mapping[int | str, FitSpec],
) -> DataFrame:
    """Return one row per fit spec, with its key in ``label_col`` and the fields of its ``FitScore``."""
    rows = (
        {label_col: key, **score._asdict()}
        for key, score in zip(specs, fitter.scores(list(specs.values())))
    )
    count_cols = (
        col(name).cast("bigint") for name in ("train_rows", "n_rows", "fallback_rows")
    )
    return create_literal_df(spark, rows).select(
        label_col, *count_cols, col("rmse").cast("double")
    )


def compute_rmse_by_recipe(
    fitter: BlockFitter, recipes: Sequence[Recipe]
) -> dict[Recipe, float | None]:
    """Return the test RMSE of each recipe, for use in adaptive searches."""
    return {
        recipe: score.rmse
        for recipe, score in zip(
            recipes, fitter.scores([FitSpec(r.terms) for r in recipes])
        )
    }


def error_sort_key(error: float | None) -> float:
    """Return a sort key for an error, rounded to remove floating-point noise. ``None`` sorts last."""
    return math.inf if error is None else round(error, DECIMALS)


def summarize_errors(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``n_rows``, ``fallback_rows`` and ``rmse`` of scored rows, overall or per group."""
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        count_if("fallback").alias("fallback_rows"),
        rmse().alias("rmse"),
    )


def evaluate_recommendations(
    recommendations: DataFrame,
    train: DataFrame,
    test: DataFrame,
    min_rating: float = 4.0,
) -> DataFrame:
    """Evaluate ``recommendations`` built from ``train`` against each user's relevant movies in ``test``.

    A movie is relevant if the user rated it at least ``min_rating`` in test and did not rate it in train,
    since already rated movies are never recommended. Returns one row: ``n_users`` with a relevant movie,
    ``hit_rate`` (the fraction of them recommended at least one), ``recall`` (the mean fraction of a user's
    relevant movies recommended) and ``movies_listed`` (the number of distinct movies recommended).
    """
    join_keys = ["user_id", "movie_id"]
    recommended = materialize(recommendations.selectExpr(*join_keys, "true AS listed"))
    liked = test.filter(col("rating") >= min_rating).select(join_keys).distinct()
    relevant = liked.join(
        filter_rated(train).select(join_keys).distinct(), join_keys, "left_anti"
    )
    user_recall = expr("count(listed) / count(*) AS found")
    per_user = (
        relevant.join(recommended, join_keys, "left")
        .groupBy("user_id")
        .agg(user_recall)
    )
    return cross_join_summaries(
        per_user.selectExpr(
            "count(*) AS n_users",
            "avg(int(found > 0)) AS hit_rate",
            "avg(found) AS recall",
        ),
        recommended.selectExpr("count(DISTINCT movie_id) AS movies_listed"),
    )
