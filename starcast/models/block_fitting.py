"""Fit and evaluate many additive models with a single shuffle of the ratings.

Each pass over the blocks fits one level of terms for all models. Only the sums for values shared across blocks
are stored. Each block recomputes its user effects on demand, one model at a time, so a grid search over lambda
costs CPU time but needs neither extra disk space nor wide rows.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starcast.models.additive import AdditiveModel, Term
from starcast.operators.partitions import union_all
from starcast.operators.rating_blocks import Block, BlockRows, Columns, RatingBlocks
from starcast.sources.tables import filter_rated
from starcast.storage.scratch import materialize

TRAIN, TEST = 0, 1


class FitSpec(NamedTuple):
    """A model to fit: its ordered ``terms``, the splits to train on (``parts``) and the split to evaluate (``scored``)."""

    terms: tuple[Term, ...]
    parts: tuple[int, ...] = (TRAIN,)
    scored: int = TEST


class FitScore(NamedTuple):
    """Evaluation metrics over ``n_rows`` scored rows. ``rmse`` is None if ``n_rows`` or ``train_rows`` is zero."""

    train_rows: int
    n_rows: int
    fallback_rows: int
    rmse: float | None


class _Step(NamedTuple):
    """An aggregation by ``factor`` over ``parts``: the rating count, or the sum of (rating - ``earlier`` effects)."""

    parts: tuple[int, ...]
    earlier: tuple[Term, ...]
    factor: str
    is_count: bool = False


class FitState(NamedTuple):
    """Fit metadata sent to tasks: the name and row index of each step's totals, and mu per set of training splits."""

    places: Mapping[_Step, tuple[str, int]]
    means: Mapping[tuple[int, ...], float]

    @property
    def needs(self) -> set[tuple[str, str]]:
        """The (factor, name) keys of the totals that a task depends on."""
        return {(step.factor, name) for step, (name, _) in self.places.items()}


class FittedBlock:
    """Effects and residuals within one block. Consecutive fits with a common prefix of terms reuse cached results."""

    def __init__(self, block: Block, state: FitState):
        self._block = block
        self._fitted = state
        self._held = {}

    def counts(self, parts: tuple[int, ...], factor: str) -> np.ndarray:
        """Return the number of training rows per value of ``factor``."""
        return self._latest(
            ("counts", factor),
            parts,
            lambda: self._totals(_Step(parts, (), factor, True)),
        )

    def effects(self, parts: tuple[int, ...], terms: tuple[Term, ...]) -> np.ndarray:
        """Return the last term's effect per value, or 0 for values with no training rows."""

        def compute_effects() -> np.ndarray:
            (factor, lam), step = terms[-1], _Step(parts, terms[:-1], terms[-1].factor)
            sums = self._latest(("sums", len(terms)), step, lambda: self._totals(step))
            n_rows = self.counts(parts, factor)
            return (sums - n_rows * self._fitted.means[parts]) / np.maximum(
                n_rows + lam, 1
            )

        return self._latest(("effects", len(terms)), (parts, terms), compute_effects)

    def remainders(self, parts: tuple[int, ...], terms: tuple[Term, ...]) -> np.ndarray:
        """Return each training row's rating minus the effects of ``terms``, without subtracting mu."""
        rows = self.rows(parts)

        def compute_residuals() -> np.ndarray:
            return self.remainders(parts, terms[:-1]) - self.effects(parts, terms).take(
                rows[terms[-1].factor]
            )

        return (
            self._latest(("remainders", len(terms)), (parts, terms), compute_residuals)
            if terms
            else rows["rating"]
        )

    def rows(self, parts: tuple[int, ...]) -> BlockRows:
        """Return the training rows."""
        return self._latest("train", parts, lambda: BlockRows(self._block, parts))

    def own_sums(self, step: _Step) -> np.ndarray:
        """Return this block's partial aggregate for ``step``."""
        values = 1.0 if step.is_count else self.remainders(step.parts, step.earlier)
        return self.rows(step.parts).sums(step.factor, values)

    def losses(self, spec: FitSpec) -> tuple[float, float]:
        """Return the fallback count and the sum of squared errors over all scored rows."""
        rows = self._latest(
            "scored", spec.scored, lambda: BlockRows(self._block, [spec.scored])
        )
        factors = {term.factor for term in spec.terms}

        def find_fallback_indices() -> np.ndarray:
            return np.flatnonzero(
                sum(
                    (self.counts(spec.parts, factor) == 0)[rows[factor]]
                    for factor in factors
                )
            )

        fallback_indices = self._latest(
            "fallbacks", (spec.parts, spec.scored, factors), find_fallback_indices
        )
        total_effects = np.zeros(len(rows["rating"]))
        for n_terms, term in enumerate(spec.terms, 1):
            total_effects += self.effects(spec.parts, spec.terms[:n_terms]).take(
                rows[term.factor]
            )
        total_effects[fallback_indices] = 0
        errors = rows["rating"] - (self._fitted.means[spec.parts] + total_effects)
        return (
            rows["copies"][fallback_indices].sum(),
            (rows["copies"] * errors**2).sum(),
        )

    def _totals(self, step: _Step) -> np.ndarray:
        name, row_index = self._fitted.places[step]
        return self._block.totals(
            step.factor, name, lambda: self.own_sums(step), row_index
        )

    def _latest[T](self, slot: Hashable, key: object, compute: Callable[[], T]) -> T:
        """Cache only the latest result per ``slot``, so memory use does not grow with the number of fits."""
        if slot not in self._held or self._held[slot][0] != key:
            self._held.pop(slot, None)
            self._held[slot] = key, compute()
        return self._held[slot][1]


class BlockFitter:
    """Fit models on blocks with ``rating`` and ``part`` columns. If given, ``mu`` overrides the training means."""

    def __init__(self, blocks: RatingBlocks, mu: float | None = None):
        def aggregate_by_part(block: Block) -> Columns:
            parts, part_indices = np.unique(block.column("part"), return_inverse=True)
            weights = block.column("copies")
            return (
                parts,
                np.bincount(part_indices, weights),
                np.bincount(part_indices, weights * block.column("rating")),
            )

        part_stats_df = (
            blocks.map(aggregate_by_part, "part int, n_rows bigint, stars double")
            .groupBy("part")
            .sum("n_rows", "stars")
        )
        self._sizes = {
            part: (n_rows, rating_sum)
            for part, n_rows, rating_sum in part_stats_df.collect()
        }
        self._blocks, self._given_mu = blocks, mu
        self._places: dict[_Step, tuple[str, int]] = {}

    @property
    def parts(self) -> list[int]:
        """The ids of the non-empty splits, in ascending order."""
        return sorted(self._sizes)

    def n_rows(self, parts: Iterable[int]) -> int:
        """Return the number of ratings in ``parts``."""
        return sum(self._sizes[part][0] for part in parts if part in self._sizes)

    def mu(self, parts: Sequence[int]) -> float | None:
        """Return the global mean used by models trained on ``parts``."""
        if self._given_mu is not None or not self.n_rows(parts):
            return self._given_mu
        return sum(
            self._sizes[part][1] for part in parts if part in self._sizes
        ) / self.n_rows(parts)

    def centre_on(self, mu: float | None) -> None:
        """Set ``mu`` for subsequent fits. Counts and raw rating sums do not depend on it, so they stay cached."""
        self._given_mu = mu
        self._places = {
            step: location
            for step, location in self._places.items()
            if not step.earlier
        }

    def fit(self, specs: Sequence[FitSpec]) -> FitState:
        """Compute the missing aggregates for ``specs``, with at most one pass over the blocks per level of terms."""
        pending_steps = sorted(
            _collect_steps(specs) - self._places.keys(),
            key=lambda step: (len(step.earlier), step),
        )
        for _, level_steps in groupby(pending_steps, lambda step: len(step.earlier)):
            self._fit_level(list(level_steps))
        return self._fitted(specs)

    def scores(self, specs: Sequence[FitSpec]) -> list[FitScore]:
        """Fit ``specs`` together and evaluate them all in one additional pass."""
        state = self.fit(specs)
        sorted_specs = sorted(
            set(specs), key=lambda spec: (spec.parts, spec.scored, spec.terms)
        )

        def compute_losses(block: Block) -> Columns:
            losses = np.array(
                list(map(FittedBlock(block, state).losses, sorted_specs))
            ).reshape(-1, 2)
            return np.arange(len(sorted_specs)), *losses.T

        losses_df = self._blocks.map(
            compute_losses, "number int, fallbacks bigint, squares double", state.needs
        )
        totals = {
            sorted_specs[row[0]]: row[1:]
            for row in losses_df.groupBy("number").sum("fallbacks", "squares").collect()
        }

        def build_score(spec: FitSpec) -> FitScore:
            n_train = self.n_rows(spec.parts)
            n_scored = self.n_rows([spec.scored])
            n_fallbacks, sse = totals.get(spec, (0, 0.0))
            return FitScore(
                n_train,
                n_scored,
                n_fallbacks,
                math.sqrt(sse / n_scored) if n_train and n_scored else None,
            )

        return [build_score(spec) for spec in specs]

    def model(self, spec: FitSpec) -> AdditiveModel:
        """Return the fitted model for ``spec``. Its effect tables are materialized, so they outlive the blocks."""
        state = self.fit([spec])

        def build_effect_table(terms: tuple[Term, ...]) -> DataFrame:
            def get_counts_and_effects(block: Block) -> Columns:
                fitted_block = FittedBlock(block, state)
                return fitted_block.counts(
                    spec.parts, terms[-1].factor
                ), fitted_block.effects(spec.parts, terms)

            effect_df = self._blocks.per_value(
                terms[-1].factor,
                get_counts_and_effects,
                "n_rows bigint, effect double",
                state.needs,
            )
            return materialize(effect_df.filter("n_rows > 0"))

        effects = {
            term.factor: build_effect_table(spec.terms[:n_terms])
            for n_terms, term in enumerate(spec.terms, 1)
        }
        return AdditiveModel(
            self.mu(spec.parts), self.n_rows(spec.parts), spec.terms, effects
        )

    def _fitted(self, specs: Sequence[FitSpec]) -> FitState:
        means = {spec.parts: self.mu(spec.parts) or 0.0 for spec in specs}
        return FitState(
            {step: self._places[step] for step in _collect_steps(specs)}, means
        )

    def _fit_level(self, steps: Sequence[_Step]) -> None:
        """Compute mutually independent ``steps`` in a single pass."""
        state = self._fitted([FitSpec(step.earlier, step.parts) for step in steps])
        step_counts = {}
        row_indices = {}
        for step in steps:
            row_indices[step] = step_counts.get(step.factor, 0)
            step_counts[step.factor] = row_indices[step] + 1

        def compute_partial_sums(
            block: Block, factors: Sequence[str]
        ) -> dict[str, np.ndarray]:
            fitted_block = FittedBlock(block, state)
            matrices = {
                factor: np.empty((step_counts[factor], block.size(factor)))
                for factor in factors
            }
            for step, row_index in row_indices.items():
                if step.factor in matrices:
                    matrices[step.factor][row_index] = fitted_block.own_sums(step)
            return matrices

        totals_name = self._blocks.add_up(
            compute_partial_sums, list(step_counts), state.needs
        )
        self._places |= {
            step: (totals_name, row_index) for step, row_index in row_indices.items()
        }
        if not steps[0].earlier:
            # Counts and raw rating sums are independent of lambda, so all later passes reuse them.
            self._blocks.deliver(totals_name)


def build_blocks_from_splits(
    factors: Sequence[str], *splits: DataFrame
) -> RatingBlocks:
    """Build blocks from the non-null ratings in ``splits``, setting ``part`` by position (``TRAIN``, ``TEST``, ...)."""
    columns = (*dict.fromkeys(factors), "rating")
    tagged_dfs = (
        df.select(*columns, lit(index).alias("part")) for index, df in enumerate(splits)
    )
    return build_blocks_by_part(factors, union_all(tagged_dfs))


def build_blocks_by_part(factors: Sequence[str], df: DataFrame) -> RatingBlocks:
    """Build blocks from the non-null ratings in ``df``, whose integer ``part`` column identifies the split."""
    columns = (*dict.fromkeys(factors), "double(rating) AS rating", "int(part) AS part")
    return RatingBlocks(filter_rated(df).selectExpr(*columns), factors)


def _collect_steps(specs: Iterable[FitSpec]) -> set[_Step]:
    steps = set()
    for spec in specs:
        for index, (factor, _) in enumerate(spec.terms):
            steps |= {
                _Step(spec.parts, spec.terms[:index], factor),
                _Step(spec.parts, (), factor, True),
            }
    return steps
