"""Skew-resistant ordered window aggregates that spread a hot key's rows over multiple tasks.

A hot key is range-partitioned by time into slices of roughly equal row count, however skewed its timestamps are.
Each slice is pre-aggregated and gets a carry-over row with the aggregates of all preceding slices. A single
shuffle and a regular window per slice then give the same result as one window over the whole key.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from starcast.operators.partitions import get_shuffle_partitions, union_all
from starcast.operators.ranking import with_count_below
from starcast.storage.scratch import materialize

# Keep slices smaller than partitions, since several may hash to the same partition.
SLICES_PER_PARTITION = 4
SAMPLED_ROWS_PER_SLICE = 32


class RunningAggregate(NamedTuple):
    """An aggregate function ``how`` (``F.sum``, ``F.min`` or ``F.max``) and its input ``value``. Nulls are ignored."""

    how: Callable[[str], Column]
    value: Column


def fold_earlier(
    rows: DataFrame, key: str, time: Column, **folds: RunningAggregate
) -> DataFrame:
    """Add each running aggregate over rows with the same ``key`` and a strictly smaller ``time``, or null if there are none.

    ``time`` must be a non-null integer. ``rows`` is read several times, so materialize it if it is expensive to compute.
    """
    prepared = rows.withColumns(
        {"_at": time.cast("long")} | {name: agg.value for name, agg in folds.items()}
    )
    sliced, has_hot_keys = _slice_hot_keys(prepared, key)
    # Rows with the same timestamp are outside each other's window frames, so a hot timestamp can be salted safely.
    salt = pmod(xxhash64(spark_partition_id(), *rows.columns), "_parts")
    salted = sliced.withColumns({"_part": salt, "_is_row": lit(True)}).drop(
        "_is_hot", "_parts"
    )
    if has_hot_keys:
        salted = union_all(
            [salted, _build_carry_over_rows(sliced.filter("_is_hot"), key, folds)]
        )
    preceding_window = (
        Window.partitionBy(key, "_slice", "_part")
        .orderBy("_at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    aggregated = salted.withColumns(
        {name: agg.how(name).over(preceding_window) for name, agg in folds.items()}
    )
    return aggregated.filter("_is_row").select(*rows.columns, *folds)


def fold_later(
    rows: DataFrame, key: str, time: Column, **folds: RunningAggregate
) -> DataFrame:
    """Like ``fold_earlier``, but aggregate over rows with a strictly greater ``time``."""
    return fold_earlier(rows, key, -time, **folds)


def with_trailing_mean(
    rows: DataFrame, key: str, time: str, value_col: str, window_length: int
) -> DataFrame:
    """Add the per-key ``trailing_count`` and ``trailing_mean`` of ``value_col`` over the window before each row.

    The window is ``[time - window_length, time)``, so later rows never affect the result.
    ``previous_<time>`` is the key's previous timestamp, even if outside the window. Each value is added
    to a running total on arrival and subtracted on expiry, so the cost does not depend on the window length.
    """
    arrivals = rows.selectExpr(
        "*",
        f"{time} AS _moment",
        f"bigint({value_col} IS NOT NULL) AS _n",
        f"{value_col} AS _amount",
    )
    expiries = rows.selectExpr(
        key,
        f"try_add({time}, {window_length:d}L) AS _moment",
        "-1L AS _n",
        f"-{value_col} AS _amount",
    )
    aggregates = {
        "_count": RunningAggregate(F.sum, col("_n")),
        "_total": RunningAggregate(F.sum, col("_amount")),
        "_previous": RunningAggregate(F.max, col(time)),
    }
    deltas = union_all([arrivals, expiries.dropna(subset=["_moment", "_amount"])])
    return (
        fold_earlier(deltas, key, col("_moment"), **aggregates)
        .filter("_n >= 0")
        .selectExpr(
            *rows.columns,
            "coalesce(_count, 0) AS trailing_count",
            "try_divide(_total, _count) AS trailing_mean",
            f"_previous AS previous_{time}",
        )
    )


def _slice_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, bool]:
    """Return the rows with ``_is_hot``, ``_slice`` and the slice's salt count ``_parts``, and whether any key is hot.

    A boundary timestamp forms its own slice, with one salt per occurrence in the key's boundaries.
    """
    boundaries = materialize(_compute_slice_boundaries(rows, key))
    max_boundaries = boundaries.agg(F.max(size("_cuts"))).first()[0] or 0

    joined = rows.join(
        broadcast(boundaries), col(key).eqNullSafe(col("_hot_key")), "left"
    )
    for name, comparison in (("_before", "<"), ("_until", "<=")):
        joined = with_count_below(
            joined, name, "_cuts", "_at", max_boundaries, comparison
        )
    slice_exprs = (
        "_cuts IS NOT NULL AS _is_hot",
        "_before + _until AS _slice",
        "greatest(_until - _before, 1L) AS _parts",
    )
    return joined.selectExpr(*rows.columns, *slice_exprs), max_boundaries > 0


def _compute_slice_boundaries(rows: DataFrame, key: str) -> DataFrame:
    """Return each ``_hot_key`` with its sorted slice boundary timestamps.

    A sample, which affects only load balancing, is range-partitioned, sorted and split into fixed-size runs.
    A key gets a boundary after each run that it fills entirely. The total number of boundaries is roughly
    capped at the number of slices regardless of table size, so the result can be broadcast.
    """
    n_slices = SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    sample_fraction = min(SAMPLED_ROWS_PER_SLICE * n_slices / max(rows.count(), 1), 1.0)
    sample = rows.select(col(key).alias("_hot_key"), "_at").sample(
        sample_fraction, seed=0
    )
    # The tiebreaker lets a hot timestamp span several range partitions.
    ordered = materialize(
        sample.withColumn("_tie", monotonically_increasing_id())
    ).orderBy("_hot_key", "_at", "_tie")
    with_run_id = ordered.withColumn(
        "_run", expr(f"monotonically_increasing_id() DIV {SAMPLED_ROWS_PER_SLICE}")
    )
    runs = with_run_id.groupBy("_hot_key", "_run").agg(
        F.max("_at").alias("_at"), count("*").alias("_length")
    )
    full_runs = runs.filter(f"_length = {SAMPLED_ROWS_PER_SLICE}")
    return full_runs.groupBy("_hot_key").agg(
        sort_array(collect_list("_at")).alias("_cuts")
    )


def _build_carry_over_rows(
    hot_rows: DataFrame, key: str, folds: dict[str, RunningAggregate]
) -> DataFrame:
    """Return one row per slice and salt, timestamped just before the slice, with the aggregates of all preceding slices."""
    agg_exprs = (agg.how(name).alias(name) for name, agg in folds.items())
    slices = hot_rows.groupBy(key, "_slice", "_parts").agg(
        (F.min("_at") - 1).alias("_at"), *agg_exprs
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = slices.withColumns(
        {name: agg.how(name).over(preceding_window) for name, agg in folds.items()}
    )
    return carry_over.withColumn(
        "_part", expr("explode(sequence(0L, _parts - 1))")
    ).drop("_parts")
