"""Backfitting: iteratively refit each of the four effects on the residuals of the others."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from starcast.models.additive import DEFAULT_LAMBDA, FACTORS, AdditiveModel, Recipe
from starcast.models.block_fitting import build_blocks_from_splits
from starcast.operators.rating_blocks import Block, BlockRows
from starcast.sources.tables import filter_rated
from starcast.storage.scratch import materialize


class _Progress(NamedTuple):
    """Backfitting state.

    ``latest`` maps each factor to the name of its most recent stored effects. ``before_users`` does the
    same for the effects that the user effects were fitted against.
    """

    mu: float
    lam: float
    latest: Mapping[str, str]
    before_users: Mapping[str, str]

    @property
    def needs(self) -> set[tuple[str, str]]:
        return {*self.latest.items(), *self.before_users.items()}

    def without(self, factor: str) -> "_Progress":
        """Return the state to refit ``factor`` against, which excludes its own effects."""
        other_effects = {
            other: name for other, name in self.latest.items() if other != factor
        }
        return self._replace(
            latest=other_effects,
            before_users=other_effects if factor == "user_id" else self.before_users,
        )

    def sums(self, block: Block, factors: Sequence[str]) -> dict[str, np.ndarray]:
        """Return the block's rating count and residual sum per factor value, using the latest effects."""
        rows = BlockRows(block)
        residuals = rows["rating"] - self.mu
        for other in self.latest:
            residuals -= self.effects(block, other)[1].take(rows[other])
        return {
            factor: np.array([rows.sums(factor), rows.sums(factor, residuals)])
            for factor in factors
        }

    def shrink(self, totals: np.ndarray) -> np.ndarray:
        n_rows, residual_sums = totals
        return np.array([n_rows, residual_sums / (n_rows + self.lam)])

    def effects(self, block: Block, factor: str) -> np.ndarray:
        """Return the rating count and latest effect per value. User effects are computed locally in each block."""
        previous_state = self._replace(latest=self.before_users)
        return block.totals(
            factor,
            self.latest[factor],
            lambda: self.shrink(previous_state.sums(block, [factor])[factor]),
        )


def backfit(
    ratings_df: DataFrame, lam: float = DEFAULT_LAMBDA, iterations: int = 10
) -> AdditiveModel:
    """Initialize all effects to zero and refit them in order, ``iterations`` times.

    A single iteration is equivalent to the standard fit. More iterations converge to the joint ridge
    solution, which is independent of factor order. The ratings are shuffled only once, regardless of
    the number of iterations.
    """
    if iterations < 1:
        raise ValueError("backfitting needs at least one iteration")
    n_rows, mu = filter_rated(ratings_df).agg(count("*"), avg("rating")).collect()[0]
    state = _Progress(mu or 0.0, lam, {}, {})

    def build_effect_table(factor: str) -> DataFrame:
        schema = "n_rows bigint, effect double"
        dependencies = state.needs
        return materialize(
            blocks.per_value(
                factor, lambda block: state.effects(block, factor), schema, dependencies
            )
        )

    with build_blocks_from_splits(FACTORS, ratings_df) as blocks:
        for factor in FACTORS * iterations:
            refit_state = state.without(factor)
            effects_name = blocks.add_up(
                refit_state.sums, [factor], refit_state.needs, refit_state.shrink
            )
            state = refit_state._replace(
                latest={**refit_state.latest, factor: effects_name}
            )
            blocks.keep_only(state.needs)
        return AdditiveModel(
            mu,
            n_rows,
            Recipe.of(FACTORS, lam).terms,
            {factor: build_effect_table(factor) for factor in FACTORS},
        )
