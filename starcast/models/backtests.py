"""Yearly backtests and learning curves, which measure how model error depends on the training data."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starcast.functions.calendar import utc_year
from starcast.functions.hashing import seeded_bucket
from starcast.functions.sql import create_literal_df
from starcast.models.additive import DEFAULT_LAMBDA, FACTORS, Recipe
from starcast.models.block_fitting import BlockFitter, FitSpec, build_blocks_by_part
from starcast.models.evaluation import TRIALS_PER_FIT, build_score_table
from starcast.sources.tables import filter_rated
from starcast.storage.scratch import discard, materialize

LEARNING_CURVE_SEED = 5

_YEAR_COLUMNS = {
    "rating_year": "int",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "fallback_rows": "bigint",
    "rmse": "double",
    "baseline_rmse": "double",
}


def backtest_by_year(ratings_df: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Evaluate each UTC year after the first with a model trained on all earlier years, fitting in batches."""
    by_year_df, results = (
        materialize(
            filter_rated(ratings_df).select(
                *FACTORS, "rating", utc_year("ts").alias("part")
            )
        ),
        [],
    )
    with build_blocks_by_part(FACTORS, by_year_df) as blocks:
        discard(by_year_df)
        fitter = BlockFitter(blocks)
        years = tuple(fitter.parts)
        specs = [
            FitSpec(Recipe.of(lam=lam).terms, years[:index], year)
            for index, year in enumerate(years)
            if index
        ]
        # Halve the batch size: each year needs two columns, one for its row counts and one for its sums.
        for batch in batched(specs, TRIALS_PER_FIT // 2):
            scores = fitter.scores(
                [*batch, *(spec._replace(terms=()) for spec in batch)]
            )
            results += [
                (spec.scored, *score, baseline.rmse)
                for spec, score, baseline in zip(batch, scores, scores[len(batch) :])
            ]
    records = [dict(zip(_YEAR_COLUMNS, result)) for result in results] or [
        dict.fromkeys(_YEAR_COLUMNS)
    ]
    typed_cols = (
        col(name).cast(data_type) for name, data_type in _YEAR_COLUMNS.items()
    )
    return (
        create_literal_df(ratings_df.sparkSession, records)
        .select(*typed_cols)
        .dropna(subset="rating_year")
    )


def compute_learning_curve(
    train_df: DataFrame,
    test_df: DataFrame,
    lam: float = DEFAULT_LAMBDA,
    seed: int = LEARNING_CURVE_SEED,
) -> DataFrame:
    """Return the test error of models trained on nested samples of 1 to 10 ``tenths`` of ``train_df``."""
    bucketed_df = train_df.select(
        *FACTORS, "rating", seeded_bucket(seed, 10).alias("part")
    )
    combined_df = bucketed_df.union(test_df.select(*FACTORS, "rating", lit(10)))
    specs = {
        tenths: FitSpec(Recipe.of(lam=lam).terms, tuple(range(tenths)), scored=10)
        for tenths in range(1, 11)
    }
    with build_blocks_by_part(FACTORS, combined_df) as blocks:
        return build_score_table(
            train_df.sparkSession, BlockFitter(blocks), "tenths", specs
        ).drop("n_rows")
