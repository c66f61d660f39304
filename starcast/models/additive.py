"""The additive rating model: a global mean plus one effect per factor.

    effect(value) = sum over its training rows of (rating - mu - earlier effects) / (rows + lambda)
    prediction    = mu + all effects, or mu alone if any of them is missing

All factors are categorical, and null is treated as a regular category. Lambda is the regularization
strength, which shrinks the effects of rare values towards zero.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starcast.functions.sql import create_literal_df, literal
from starcast.functions.statistics import zero_small_values
from starcast.operators.block_joins import lookup_in_blocks, should_use_block_lookup
from starcast.operators.joins import lookup
from starcast.operators.partitions import union_all
from starcast.sources.tables import filter_rated

FACTORS = ("movie_id", "user_id", "genres", "movie_age")
DEFAULT_LAMBDA = 4.75
ALL_ROWS_PREDICATE = "true"


class Term(NamedTuple):
    """A model factor and the regularization strength (lambda) for its effects."""

    factor: str
    lam: float


class Recipe(NamedTuple):
    """A model specification: ordered ``terms`` and a SQL predicate, ``subset``, that filters the training rows."""

    terms: tuple[Term, ...] = ()
    subset: str = ALL_ROWS_PREDICATE

    @classmethod
    def of(
        cls,
        factors: Iterable[str] = FACTORS,
        lam: float = DEFAULT_LAMBDA,
        subset: str = ALL_ROWS_PREDICATE,
    ) -> "Recipe":
        """Create a recipe that uses the same lambda for all ``factors``."""
        if lam < 0:
            raise ValueError(f"lambda must not be negative, but is {lam}")
        return cls(tuple(Term(factor, float(lam)) for factor in factors), subset)

    @property
    def parent(self) -> "Recipe":
        """This recipe without its last term."""
        return Recipe(self.terms[:-1], self.subset)

    def then(self, factor: str, lam: float) -> "Recipe":
        """Return a copy of this recipe with a term appended."""
        return Recipe((*self.terms, Term(factor, float(lam))), self.subset)

    def prefixes(self) -> list["Recipe"]:
        """Return a recipe for each non-empty prefix of the terms, shortest first."""
        return [
            Recipe(self.terms[: index + 1], self.subset)
            for index in range(len(self.terms))
        ]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Each table in ``effects`` has the columns (factor, ``n_rows``, ``effect``).

    If the model was fitted with its own ``catalogue``, genres and titles must be looked up in that catalogue.
    """

    mu: float | None
    n_rows: int
    terms: tuple[Term, ...]
    effects: Mapping[str, DataFrame]
    catalogue: DataFrame | None = None

    @property
    def factors(self) -> list[str]:
        """The factors in fitting order."""
        return [term.factor for term in self.terms]

    def predict(self, df: DataFrame, *extra_lookups: DataFrame) -> DataFrame:
        """Score ``df``, which must have a column per factor. ``extra_lookups`` are joined in the same shuffles.

        Adds ``mu``, a ``<factor>_effect`` per factor (null if missing), the unclipped ``prediction``, a
        ``fallback`` flag (true if it fell back to mu) and ``partial_prediction`` (mu plus the known effects).
        A materialized input comparable in size to the training set uses a block lookup, with one packed shuffle.
        """
        effect_cols = [f"{factor}_effect" for factor in self.factors]
        effect_dfs = [
            self.effects[factor].selectExpr(factor, f"effect AS {factor}_effect")
            for factor in self.factors
        ]
        if (
            not extra_lookups
            and should_use_block_lookup(df, *effect_dfs)
            and 2 * df.count() > self.n_rows
        ):
            df = lookup_in_blocks(df, *effect_dfs)
            effect_dfs = []
        mu_expr = f"double({literal(self.mu)})"
        sum_expr = " + ".join([mu_expr, *effect_cols])
        return lookup(df, *effect_dfs, *extra_lookups).selectExpr(
            "*",
            f"{mu_expr} AS mu",
            f"coalesce({sum_expr}, {mu_expr}) AS prediction",
            f"({sum_expr}) IS NULL AS fallback",
            " + ".join([mu_expr, *(f"coalesce({name}, 0)" for name in effect_cols)])
            + " AS partial_prediction",
        )

    def pair_residuals(self, df: DataFrame) -> DataFrame:
        """Return the mean residual for each (user, movie) pair as ``value``."""
        grouped = self.predict(filter_rated(df)).groupBy("user_id", "movie_id")
        return grouped.agg(expr("avg(rating - partial_prediction) AS value"))

    def listing(self) -> DataFrame:
        """Return all effects as one DataFrame of ``factor``, ``factor_value`` (string), ``n_rows`` and ``effect``."""
        effects_df = union_all(
            effect_df.selectExpr(
                f"{literal(factor)} AS factor",
                f"string({factor}) AS factor_value",
                "n_rows",
                "effect",
            )
            for factor, effect_df in self.effects.items()
        )
        return zero_small_values(effects_df, "effect")

    def listing_with_mean(self) -> DataFrame:
        """Return ``listing`` plus a row for the global mean, with factor ``mu``."""
        effects_df = self.listing()
        mean_df = create_literal_df(
            effects_df.sparkSession,
            [{"factor": "mu", "n_rows": self.n_rows, "effect": self.mu}],
        )
        return union_all([effects_df, mean_df])
