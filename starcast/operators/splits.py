"""Reproducible train, test and validation splits of the ratings.

All splits drop null ratings, keep every other row exactly once, and preserve extra columns.
The exact splits read their input once and return scans of materialized tables, which are cheap to reuse.
If the input is a plain scan and ``read_once`` is set, as when the result is published, they materialize
only the candidate rows for sampling and re-read the rest from the input.
The column names ``stratum`` and ``held_out`` are reserved.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starcast.operators.draws import (
    SamplingPool,
    to_exact_fraction,
    prepare_sampling_pool,
    draw_stratified_sample,
)
from starcast.operators.joins import lookup
from starcast.operators.partitions import union_all
from starcast.sources.tables import ID_COLUMNS, filter_rated
from starcast.storage.scratch import discard, materialize_partitions, union_scans

HOLDOUT_FRACTION = 0.1
VALIDATION_SEED = 1
TEST_SEED = 2

_UNSEEN_FLAGS = ("unseen_user", "unseen_movie")
_IS_UNSEEN_SQL = " OR ".join(_UNSEEN_FLAGS)


class Holdout(NamedTuple):
    """A holdout split in which every validation user and movie also occurs in the development set.

    ``returned`` holds the sampled rows that were moved back to ``development`` to guarantee this,
    with the reason flags ``unseen_user`` and ``unseen_movie``.
    """

    development: DataFrame
    validation: DataFrame
    returned: DataFrame


class Splits(NamedTuple):
    """The ``train`` set for fitting, ``test`` set for model selection and ``validation`` set for final evaluation only."""

    train: DataFrame
    test: DataFrame
    validation: DataFrame

    @property
    def development(self) -> DataFrame:
        """The union of the train and test sets."""
        return self.train.unionByName(self.test)


def stratified_split(
    ratings: DataFrame,
    share: float = HOLDOUT_FRACTION,
    seed: int = VALIDATION_SEED,
    read_once: bool = False,
) -> DataFrame:
    """Add ``stratum``, the rating's quartile bin, and a ``held_out`` flag set for an exact fraction of each bin."""
    pool, flagged, stratum = draw_stratified_sample(
        prepare_sampling_pool(ratings, share, seed, store_far=not read_once),
        seed,
        share,
    )
    non_candidates = pool.far.withColumns({"stratum": stratum, "held_out": lit(False)})
    return union_all([flagged, non_candidates]).select(
        *ratings.columns, "stratum", "held_out"
    )


def covered_holdout(
    ratings: DataFrame,
    share: float = HOLDOUT_FRACTION,
    seed: int = VALIDATION_SEED,
    read_once: bool = False,
) -> Holdout:
    """Sample a stratified validation set, moving rows with an unseen user or movie back to the development set."""
    development_pool, validation = _split_off_validation(
        prepare_sampling_pool(ratings, share, seed, store_far=not read_once),
        seed,
        share,
    )
    return Holdout(
        development=union_scans(
            ratings.schema, development_pool.far, development_pool.near
        ),
        validation=validation,
        returned=development_pool.near.filter(_IS_UNSEEN_SQL).select(
            *ratings.columns, *_UNSEEN_FLAGS
        ),
    )


def three_way_split(
    ratings: DataFrame,
    share: float = HOLDOUT_FRACTION,
    validation_seed: int = VALIDATION_SEED,
    test_seed: int = TEST_SEED,
    read_once: bool = False,
) -> Splits:
    """Sample a validation set with no unseen users or movies, then a test set from the rest without that check."""
    pool = prepare_sampling_pool(
        ratings, share, validation_seed, test_seed, store_far=not read_once
    )
    development_pool, validation = _split_off_validation(pool, validation_seed, share)
    test_sample = draw_stratified_sample(development_pool, test_seed, share)
    assigned = test_sample.marked.select(
        *ratings.columns, expr("int(held_out) AS _part")
    )
    unsampled, test = materialize_partitions(assigned, "_part", ([0], [1]))
    discard(test_sample.pool.near)
    return Splits(
        union_scans(ratings.schema, test_sample.pool.far, unsampled), test, validation
    )


def split_by_hash(
    ratings: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = VALIDATION_SEED
) -> DataFrame:
    """Add a ``held_out`` flag set for approximately ``share`` of the rows, based on a per-row hash.

    The fraction holds in expectation within any rating value, year, user or movie, and a row's
    assignment is stable as the table grows. No preliminary pass over the data is needed.
    """
    fraction = to_exact_fraction(share)
    held_out_sql = f"pmod(xxhash64({seed:d}, user_id, movie_id, ts), {fraction.denominator}) < {fraction.numerator}"
    return filter_rated(ratings).withColumn("held_out", expr(held_out_sql))


def union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named splits into one DataFrame, with each name in the ``split`` column."""
    return union_all(df.withColumn("split", lit(name)) for name, df in splits.items())


def _split_off_validation(
    pool: SamplingPool, seed: int, share: float
) -> tuple[SamplingPool, DataFrame]:
    """Return the development pool, with ``_UNSEEN_FLAGS`` added to its ``near`` rows, and the validation set."""
    pool, candidates, _ = draw_stratified_sample(pool, seed, share)
    unsampled_counts = candidates.selectExpr(
        *ID_COLUMNS, "bigint(NOT held_out) AS weight"
    ).union(pool.census.drop("rating"))
    id_weights = unsampled_counts.selectExpr(
        "stack(2, 0, user_id, NULL, 1, NULL, movie_id) AS (kind, user_id, movie_id)",
        "weight",
    )
    unseen_ids = (
        id_weights.groupBy("kind", *ID_COLUMNS)
        .agg(expr("sum(weight) = 0 AS unseen"))
        .filter("unseen")
    )
    unseen_by_kind = materialize_partitions(unseen_ids, "kind", ([0], [1]))
    flag_lookups = (
        ids.selectExpr(key, f"unseen AS {flag}")
        for ids, key, flag in zip(unseen_by_kind, ID_COLUMNS, _UNSEEN_FLAGS)
    )
    flagged = lookup(candidates, *flag_lookups)
    split_id = expr(f"int(held_out AND NOT ({_IS_UNSEEN_SQL}))")
    assigned = (
        flagged.fillna(False, _UNSEEN_FLAGS)
        .withColumn("_part", split_id)
        .drop("stratum", "held_out")
    )
    development, validation = materialize_partitions(assigned, "_part", ([0], [1]))
    discard(pool.near, *unseen_by_kind)
    return pool._replace(near=development), union_scans(pool.schema, validation)
