"""Fit many additive models in the same number of passes as a single model.

An effect is a residual sum divided by (rows + lambda). The fitter stores the sums and counts, one
column per distinct prefix of earlier terms, and divides only after the lookup. A grid of 41 lambdas
therefore adds columns instead of passes, recipes with a common prefix share columns, and later
``fit`` calls reuse earlier results.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starcast.functions.sql import literal
from starcast.models.additive import (
    DEFAULT_LAMBDA,
    ALL_ROWS_PREDICATE,
    FACTORS,
    AdditiveModel,
    Recipe,
)
from starcast.models.block_fitting import BlockFitter, FitSpec, build_blocks_from_splits
from starcast.operators.joins import lookup_wide
from starcast.operators.partitions import coalesce_if_tiny
from starcast.operators.rating_blocks import (
    RatingBlocks,
    may_exceed_broadcast_threshold,
)
from starcast.sources.tables import ID_COLUMNS, filter_rated
from starcast.storage.scratch import materialize, materialize_partitions

# Maps each activity count factor to the ID column by which training rows are counted.
ID_COLUMN_BY_COUNT_FACTOR = {"user_count": "user_id", "movie_count": "movie_id"}


class _Step(NamedTuple):
    """A fitting step that sums the residuals of the recipe ``after`` per value of ``factor``."""

    after: Recipe
    factor: str

    @classmethod
    def last_of(cls, recipe: Recipe) -> "_Step":
        return cls(recipe.parent, recipe.terms[-1].factor)


class _ResidualTotals(NamedTuple):
    """SQL expressions for a residual sum and its rating count."""

    residual: str
    n_rows: str

    def effect(self, lam: float) -> str:
        return f"{self.residual} / (double({self.n_rows}) + {lam!r}D)"


class _SubsetStats(NamedTuple):
    """The row count and mean rating of a training subset."""

    n_rows: int
    mu: float | None


class _ResidualSource(NamedTuple):
    """Raw or pre-aggregated ratings, with their sums of (rating - effects) for some recipes."""

    rows: DataFrame
    totals: Mapping[Recipe, _ResidualTotals]

    def starting_point(self, recipe: Recipe) -> Recipe | None:
        """Return the longest prefix of ``recipe`` whose sums are available in this source."""
        prefixes = [Recipe((), recipe.subset), *recipe.prefixes()]
        return next(
            (prefix for prefix in reversed(prefixes) if prefix in self.totals), None
        )

    def serves(self, step: _Step) -> bool:
        return (
            step.factor in self.rows.columns
            and self.starting_point(step.after) is not None
        )


@dataclass(frozen=True)
class JoinedEffects:
    """``rows`` joined to the effects of fitted recipes. The methods return SQL to evaluate on those rows."""

    rows: DataFrame
    totals: Mapping[_Step, _ResidualTotals]
    subsets: Mapping[str, _SubsetStats]

    def train_rows(self, recipe: Recipe) -> str:
        """Return SQL for the number of ratings the recipe was fitted on."""
        return f"{self.subsets[recipe.subset].n_rows}L"

    def mean(self, recipe: Recipe) -> str:
        """Return SQL for the recipe's mu, null if there are no training rows."""
        return f"double({literal(self.subsets[recipe.subset].mu)})"

    def effect(self, recipe: Recipe) -> str:
        """Return SQL for the effect of the recipe's last term, null if it is missing."""
        return self.totals[_Step.last_of(recipe)].effect(recipe.terms[-1].lam)

    def support(self, recipe: Recipe) -> str:
        """Return SQL for the number of training rows used to estimate the last term's effect."""
        return f"coalesce({self.totals[_Step.last_of(recipe)].n_rows}, 0L)"

    def effect_sum(self, recipes: Iterable[Recipe]) -> str:
        """Return SQL for the sum of the last-term effects of ``recipes``, null if any is missing."""
        return " + ".join(map(self.effect, recipes)) or "0D"

    def fallback(self, recipe: Recipe) -> str:
        """Return a SQL predicate that is true if the row is missing any of the recipe's effects."""
        return (
            " OR ".join(f"{self.support(prefix)} = 0L" for prefix in recipe.prefixes())
            or "false"
        )

    def prediction(self, recipe: Recipe) -> str:
        """Return SQL for the predicted rating."""
        return f"({self.mean(recipe)} + coalesce({self.effect_sum(recipe.prefixes())}, 0D))"


class EffectFitter:
    """Fits recipes on one training table. If given, ``mu`` overrides the training mean.

    The table may omit a count factor in ``ID_COLUMN_BY_COUNT_FACTOR`` if the recipes use all rows and fit its ID earlier.
    The count is then derived from the support of that ID's effect, and needs no extra join if it is the last term.
    """

    def __init__(self, train: DataFrame, mu: float | None = None):
        self._train = filter_rated(train)
        self._given_mu = mu
        self._subsets: dict[str, _SubsetStats] = {}
        self._fitted: dict[_Step, tuple[DataFrame, _ResidualTotals]] = {}
        self._pooled: _ResidualSource | None = None
        self._column_numbers = count()

    def fit(self, recipes: Iterable[Recipe]) -> "EffectFitter":
        """Compute the unfitted steps of ``recipes``, with one pass over the ratings per level of terms.

        Once no user or movie term is left, ratings are pre-aggregated by the remaining factors and
        later levels read only that aggregate. The default four-factor model thus takes three passes.
        """
        recipes = list(recipes)
        required_steps = dict.fromkeys(
            _Step.last_of(prefix) for recipe in recipes for prefix in recipe.prefixes()
        )
        while pending := [step for step in required_steps if step not in self._fitted]:
            ready = [
                step
                for step in pending
                if not step.after.terms or _Step.last_of(step.after) in self._fitted
            ]
            self._fit_level(self._source_for(pending, ready), ready)
        self._measure_subsets(self._train, _build_per_rating_totals(recipes))
        return self

    def model(self, recipe: Recipe) -> AdditiveModel:
        """Return the model for ``recipe``, fitting it if necessary."""
        self.fit([recipe])
        effects = {}
        for (factor, lam), prefix in zip(recipe.terms, recipe.prefixes()):
            table, totals = self._fitted[_Step.last_of(prefix)]
            effect_sql = f"{self._centred(totals, recipe.subset).effect(lam)} AS effect"
            observed = table.filter(f"{totals.n_rows} > 0")
            effects[factor] = observed.selectExpr(
                factor, f"{totals.n_rows} AS n_rows", effect_sql
            )
        n_rows, mu = self._centres()[recipe.subset]
        return AdditiveModel(mu, n_rows, recipe.terms, effects)

    def attach(self, df: DataFrame, recipes: Iterable[Recipe]) -> JoinedEffects:
        """Join all effects of ``recipes`` to ``df``, fitting them if necessary."""
        recipes = list(recipes)
        return self.fit(recipes)._attach_last_terms(
            df, [prefix for recipe in recipes for prefix in recipe.prefixes()]
        )

    def _attach_last_terms(
        self, df: DataFrame, recipes: Sequence[Recipe]
    ) -> JoinedEffects:
        fitted = {step: self._fitted[step] for step in map(_Step.last_of, recipes)}
        columns_by_table: dict[DataFrame, dict[str, None]] = {}
        for step, (table, totals) in fitted.items():
            centred_sql = f"{self._centred(totals, step.after.subset).residual} AS {totals.residual}"
            columns_by_table.setdefault(table, {}).update(
                dict.fromkeys((step.factor, centred_sql, totals.n_rows))
            )
        joined, sql = lookup_wide(
            df,
            *(
                table.selectExpr(*columns)
                for table, columns in columns_by_table.items()
            ),
        )
        totals_by_step = {
            step: _ResidualTotals(sql[totals.residual], sql[totals.n_rows])
            for step, (_, totals) in fitted.items()
        }
        return JoinedEffects(joined, totals_by_step, self._centres())

    def _centres(self) -> dict[str, _SubsetStats]:
        """Return the statistics of each subset, applying the ``mu`` override if there is one."""
        if self._given_mu is None:
            return self._subsets
        return {
            subset: stats._replace(mu=self._given_mu)
            for subset, stats in self._subsets.items()
        }

    def _centred(self, totals: _ResidualTotals, subset: str) -> _ResidualTotals:
        """Subtract mu from stored sums. This keeps mu out of the per-row code, so all folds and refits share that code."""
        mu = literal(self._centres()[subset].mu)
        return totals._replace(residual=f"({totals.residual} - {totals.n_rows} * {mu})")

    def _measure_subsets(
        self, table: DataFrame, totals: Mapping[Recipe, _ResidualTotals]
    ) -> None:
        """Cache the row count and mean of each new subset for which ``table`` has raw rating sums."""
        new_subsets = {
            recipe.subset: totals[recipe]
            for recipe in totals
            if not recipe.terms and recipe.subset not in self._subsets
        }
        if new_subsets:
            stats_exprs = (
                f"struct(coalesce(sum({n_rows}), 0), try_divide(sum({rating_sum}), sum({n_rows})))"
                for rating_sum, n_rows in new_subsets.values()
            )
            stats_row = coalesce_if_tiny(table).selectExpr(*stats_exprs).collect()[0]
            self._subsets |= {
                subset: _SubsetStats(*count_and_mean)
                for subset, count_and_mean in zip(new_subsets, stats_row)
            }

    def _source_for(
        self, pending: Sequence[_Step], ready: Sequence[_Step]
    ) -> _ResidualSource:
        """Return the smallest table from which all pending steps can be computed."""
        if self._pooled and all(map(self._pooled.serves, pending)):
            return self._pooled
        raw_source = _ResidualSource(
            self._train, _build_per_rating_totals(step.after for step in pending)
        )
        factors = _get_distinct_factors(pending)
        if len(ready) == len(pending) or any(
            factor in ID_COLUMNS for factor in factors
        ):
            return raw_source
        df, residuals = self._remainders(raw_source, ready, factors)
        aggregates, aliases = self._sums(residuals)
        self._pooled = _ResidualSource(
            coalesce_if_tiny(materialize(df.groupBy(*factors).agg(*aggregates))),
            aliases,
        )
        return self._pooled

    def _fit_level(self, source: _ResidualSource, steps: Sequence[_Step]) -> None:
        """Compute mutually independent ``steps`` in one pass over ``source``."""
        factors = _get_distinct_factors(steps)
        df, residuals = self._remainders(source, steps, factors)
        aggregates, aliases = self._sums(residuals)
        for factor, table in zip(
            factors, _aggregate_by_each_key(df, factors, aggregates)
        ):
            self._measure_subsets(table, aliases)
            step_columns = {
                step: aliases[step.after] for step in steps if step.factor == factor
            }
            unique_names = {
                column: f"{column}_{factor}"
                for columns in step_columns.values()
                for column in columns
            }
            renamed = table.selectExpr(factor, *map(" AS ".join, unique_names.items()))
            self._fitted |= {
                step: (renamed, _ResidualTotals(*map(unique_names.get, columns)))
                for step, columns in step_columns.items()
            }

    def _remainders(
        self, source: _ResidualSource, steps: Sequence[_Step], factors: Sequence[str]
    ) -> tuple[DataFrame, dict[Recipe, _ResidualTotals]]:
        """Return the rows to group by ``factors``, and SQL for each step's residual (rating - earlier effects)."""
        base_prefixes = {
            step.after: source.starting_point(step.after) for step in steps
        }
        remaining_prefixes = {
            recipe: recipe.prefixes()[len(base.terms) :]
            for recipe, base in base_prefixes.items()
        }
        lookup_recipes = [
            prefix for prefixes in remaining_prefixes.values() for prefix in prefixes
        ]
        joined = self._attach_last_terms(
            self._with_keys(source.rows, lookup_recipes), lookup_recipes
        )
        df = _with_count_factors(joined, lookup_recipes, factors)
        residuals = {}
        for recipe, base in base_prefixes.items():
            base_residual, n_rows = source.totals[base]
            effect_total = (
                f"double({n_rows}) * ({joined.effect_sum(remaining_prefixes[recipe])})"
            )
            residuals[recipe] = _ResidualTotals(
                f"{base_residual} - {effect_total}", n_rows
            )

        factor, *other_factors = _get_distinct_factors(steps)
        if (
            factor in ID_COLUMNS
            and not other_factors
            and len(residuals) > len(joined.totals) > 0
        ):
            # An ID's rows are spread across partitions, so map-side aggregation barely reduces them. When a
            # parameter grid makes the partial sums wider than the input rows, it is cheaper to shuffle the
            # rows. The rebalance hint does that while still splitting skewed keys.
            return df.hint("rebalance", factor), residuals
        return df, residuals

    def _with_keys(self, df: DataFrame, lookup_recipes: Sequence[Recipe]) -> DataFrame:
        """Add any missing count factors that are join keys for the last terms of ``lookup_recipes``."""
        missing_counts = [
            factor
            for factor in _get_distinct_factors(map(_Step.last_of, lookup_recipes))
            if factor not in df.columns
        ]
        if not missing_counts:
            return df
        id_recipes = [
            recipe
            for recipe in lookup_recipes
            if recipe.terms[-1].factor
            in map(ID_COLUMN_BY_COUNT_FACTOR.get, missing_counts)
        ]
        return _with_count_factors(
            self._attach_last_terms(df, id_recipes), id_recipes, missing_counts
        ).select(*df.columns, *missing_counts)

    def _sums(
        self, residuals: Mapping[Recipe, _ResidualTotals]
    ) -> tuple[list[Column], dict[Recipe, _ResidualTotals]]:
        """Return the aggregates that sum ``residuals``, and their column aliases per recipe."""
        aggregates, count_aliases, aliases = [], {}, {}
        for recipe, (residual, n_rows) in residuals.items():
            if n_rows not in count_aliases:
                count_aliases[n_rows] = f"_rows_{next(self._column_numbers)}"
                aggregates.append(expr(f"sum({n_rows}) AS {count_aliases[n_rows]}"))
            aliases[recipe] = _ResidualTotals(
                f"_sum_{next(self._column_numbers)}", count_aliases[n_rows]
            )
            aggregates.append(expr(f"sum({residual}) AS {aliases[recipe].residual}"))
        return aggregates, aliases


def fit_additive(
    train: DataFrame,
    lam: float = DEFAULT_LAMBDA,
    factors: Sequence[str] = FACTORS,
    mu: float | None = None,
    blocks: RatingBlocks | None = None,
) -> AdditiveModel:
    """Fit one model with the same lambda for all ``factors``; lambda 0 gives unregularized mean residuals.

    A table too large for broadcast lookups is fitted in blocks, so it is shuffled once rather than on every pass.
    To avoid the shuffle entirely, pass existing ``blocks`` whose parts together make up ``train``.
    """
    recipe = Recipe.of(factors, lam)
    if blocks:
        fitter = BlockFitter(blocks, mu)
        return fitter.model(FitSpec(recipe.terms, tuple(fitter.parts)))
    if (
        len(factors) > 1
        and set(factors) <= set(train.columns)
        and may_exceed_broadcast_threshold(train)
    ):
        with build_blocks_from_splits(factors, train) as blocks:
            return BlockFitter(blocks, mu).model(FitSpec(recipe.terms))
    return EffectFitter(train, mu).model(recipe)


def _build_per_rating_totals(
    recipes: Iterable[Recipe],
) -> dict[Recipe, _ResidualTotals]:
    """Return SQL for one rating's contribution to the raw sum and count of each recipe's subset."""
    subsets = (recipe.subset for recipe in recipes)
    return {
        Recipe((), subset): _ResidualTotals(
            f"if({subset}, rating, NULL)", f"if({subset}, 1L, 0L)"
        )
        for subset in subsets
    }


def _with_count_factors(
    joined: JoinedEffects, lookup_recipes: Sequence[Recipe], factors: Sequence[str]
) -> DataFrame:
    """Add any ``factors`` missing from the joined rows, using the support of the last terms of ``lookup_recipes``."""
    recipe_by_factor = {
        recipe.terms[-1].factor: recipe
        for recipe in lookup_recipes
        if recipe.subset == ALL_ROWS_PREDICATE
    }
    df = joined.rows
    for name in (factor for factor in factors if factor not in joined.rows.columns):
        if ID_COLUMN_BY_COUNT_FACTOR.get(name) not in recipe_by_factor:
            raise ValueError(
                f"the training rows lack the factor {name}, and no earlier term supplies it"
            )
        df = df.withColumn(
            name,
            expr(joined.support(recipe_by_factor[ID_COLUMN_BY_COUNT_FACTOR[name]])),
        )
    return df


def _get_distinct_factors(steps: Iterable[_Step]) -> list[str]:
    return list(dict.fromkeys(step.factor for step in steps))


def _aggregate_by_each_key(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> list[DataFrame]:
    """Materialize one aggregate table per grouping key, scanning ``df`` once."""
    if len(keys) == 1:
        return [materialize(df.groupBy(*keys).agg(*aggregates))]
    when_clauses = " ".join(
        f"WHEN grouping({key}) = 0 THEN {index}" for index, key in enumerate(keys)
    )
    grouped = df.groupingSets([[key] for key in keys], *keys)
    totals = grouped.agg(expr(f"CASE {when_clauses} END AS key_number"), *aggregates)
    return materialize_partitions(
        totals, "key_number", ([index] for index in range(len(keys)))
    )
