"""Exact stratified sampling without sorting or shuffling the table.

The strata are the rating quartiles, and each contributes its first ``ceil(n * share)`` rows in seeded
hash order. Ranking within four strata would limit parallelism to four tasks. Instead, a histogram of
hash positions locates the last sampled row of each stratum, and sampling becomes a comparison with
that cutoff. Only the histogram and the few rows around each cutoff are collected to the driver.

Hashes are uniformly distributed, so a 10% sample has its cutoff near 10% of the hash range. Rows well
beyond that are excluded as candidates up front: they are counted, but never ranked or rewritten.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from starcast.functions.hashing import POSITIONS, digest_position_sql, seeded_digest
from starcast.functions.sql import case_when_sql, literal
from starcast.operators.partitions import repeat_rows, repartition_if_small, union_all
from starcast.operators.ranking import with_running_total
from starcast.sources.tables import ID_COLUMNS, filter_rated
from starcast.storage.scratch import discard, materialize, materialize_partitions

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
# Rows are candidates up to this multiple of the sampling fraction. A stratum with a later cutoff is fully reprocessed.
CANDIDATE_MARGIN = 1.2
BINS_PER_SIDE = 64
# Limits on rows collected to the driver. Above them, the search runs additional distributed passes.
MAX_HISTOGRAM_ROWS = 50_000
MAX_BOUNDARY_ROWS = 5_000


class SamplingPool(NamedTuple):
    """Ratings with the columns in ``schema``, split into candidates (always materialized) and non-candidates.

    ``near`` holds the candidates: rows with a hash position below the threshold ``reach`` for any of
    ``seeds``. Their positions, capped at ``reach``, are in extra columns. ``far`` holds all other rows.
    ``census`` counts those without hashing: it has ratings and ids whose ``weight`` sums to the same counts.
    """

    near: DataFrame
    far: DataFrame
    census: DataFrame
    schema: StructType
    seeds: tuple[int, ...]
    reach: int


class StratifiedSample(NamedTuple):
    """The candidates of ``pool``, ``marked`` with ``stratum`` and ``held_out``. Non-candidates are never sampled."""

    pool: SamplingPool
    marked: DataFrame
    stratum: Column


class _HistogramBin(NamedTuple):
    """A histogram bin for one rating value or stratum, with ``n_rows`` at hash positions ``low`` to ``high``."""

    key: float
    bin: int
    n_rows: int
    low: int
    high: int


class _CutoffWindow(NamedTuple):
    """A hash range, ``low`` to ``high``, with ``n_rows`` of a stratum, of which the first ``wanted`` are sampled."""

    low: int
    high: int
    n_rows: int
    wanted: int

    @property
    def is_narrow(self) -> bool:
        return self.n_rows <= MAX_BOUNDARY_ROWS or self.low == self.high


class _StratumCutoff(NamedTuple):
    """SQL predicates for a stratum's sampled rows and its cutoff row, and how that row's duplicates are split."""

    is_drawn: str
    is_last: str
    copies_drawn: int
    copies_left: int


def to_exact_fraction(share: float) -> Fraction:
    """Convert ``share`` to a fraction without floating-point error, so that 0.1 of 30 is exactly 3."""
    if not 0 < share <= 1:
        raise ValueError(f"a share must be above 0 and at most 1, not {share}")
    return Fraction(share).limit_denominator(10**9)


def prepare_sampling_pool(
    ratings: DataFrame, share: float, *seeds: int, store_far: bool = True
) -> SamplingPool:
    """Hash and materialize the non-null ratings, for sampling a fraction ``share`` with any of ``seeds``.

    If ``store_far`` is false, non-candidates are recomputed from ``ratings`` on every read. This avoids
    writing most of the table, which pays off if it is a plain scan and the result is read only once.
    """
    threshold = min(
        math.ceil(to_exact_fraction(share) * CANDIDATE_MARGIN * POSITIONS), POSITIONS
    )
    rated = filter_rated(ratings)
    if store_far:
        candidates, non_candidates = materialize_partitions(
            _with_hash_positions(rated, seeds, threshold), "_near", ([1], [0])
        )
        return SamplingPool(
            candidates,
            non_candidates,
            _to_weighted_ratings(non_candidates, 1),
            ratings.schema,
            seeds,
            threshold,
        )
    hashed = _with_hash_positions(repartition_if_small(rated), seeds, threshold)
    candidates = _filter_without_pushdown(hashed, "_near = 1").drop("_near")
    non_candidates = _filter_without_pushdown(hashed, "_near = 0").select(
        *rated.columns
    )
    candidates = materialize(candidates)
    # Give the pool a view of the candidates, so that ``census`` stays readable after they are discarded.
    return SamplingPool(
        candidates.select("*"),
        non_candidates,
        _to_weighted_ratings(rated, 1).union(_to_weighted_ratings(candidates, -1)),
        ratings.schema,
        seeds,
        threshold,
    )


def draw_stratified_sample(
    pool: SamplingPool, seed: int, share: float
) -> StratifiedSample:
    """Sample ``share`` of each stratum of ``pool``. Use the result's pool afterwards, as it may have been replaced.

    Hash ties are broken by rating and then by the other columns. Duplicate rows may be split between
    the sample and the remainder to keep the counts exact.
    """
    position_col = _position_column_name(seed)
    stratum_sql, windows = _find_cutoff_windows(pool, position_col, share)
    if overflow_strata := [
        stratum_id
        for stratum_id, window in windows.items()
        if window.high >= pool.reach
    ]:
        # The cutoff of a tiny or heavily duplicated stratum can fall anywhere in the hash range.
        pool = _promote_strata_to_candidates(
            pool, expr(stratum_sql).isin(overflow_strata)
        )
        stratum_sql, windows = _find_cutoff_windows(pool, position_col, share)
    stratified = pool.near.withColumn("stratum", expr(stratum_sql))
    while wide_windows := {
        stratum_id: window
        for stratum_id, window in windows.items()
        if not window.is_narrow
    }:
        windows |= _narrow_windows(stratified, position_col, wide_windows)
    if any(window.n_rows > MAX_BOUNDARY_ROWS for window in windows.values()):
        return StratifiedSample(
            pool, _mark_held_out_by_rank(stratified, seed, windows), expr(stratum_sql)
        )
    return StratifiedSample(
        pool,
        _mark_held_out(stratified, _find_boundaries(stratified, seed, windows)),
        expr(stratum_sql),
    )


def _position_column_name(seed: int) -> str:
    return f"_position_{seed:d}".replace("-", "minus_")


def _with_hash_positions(
    ratings: DataFrame, seeds: Iterable[int], threshold: int
) -> DataFrame:
    """Add the candidate flag ``_near`` (1 or 0) and, for candidates, a hash position per seed."""
    digests = {_position_column_name(seed): seeded_digest(seed) for seed in seeds}
    # Compare the hex strings, so that most rows skip the numeric conversion.
    below_threshold = {
        name: f"{name} < '{threshold:08x}'" if threshold < POSITIONS else "true"
        for name in digests
    }
    is_candidate = " OR ".join(below_threshold.values())
    positions = {
        name: expr(
            f"CASE WHEN {predicate} THEN {digest_position_sql(name)} WHEN {is_candidate} THEN {threshold}L END"
        )
        for name, predicate in below_threshold.items()
    }
    return ratings.withColumns(digests).withColumns(
        {**positions, "_near": expr(f"int({is_candidate})")}
    )


def _filter_without_pushdown(df: DataFrame, test: str) -> DataFrame:
    """Filter by the SQL predicate ``test`` without predicate pushdown, which would compute the hashes twice."""
    return df.selectExpr("*", f"explode(if({test}, array(0), NULL)) AS _kept").drop(
        "_kept"
    )


def _to_weighted_ratings(ratings: DataFrame, weight: int) -> DataFrame:
    return ratings.selectExpr(*ID_COLUMNS, "rating", f"{weight:d}L AS weight")


def _find_cutoff_windows(
    pool: SamplingPool, position_col: str, share: float
) -> tuple[str, dict[int, _CutoffWindow]]:
    """Return the SQL expression for a row's stratum, and the histogram bin containing each stratum's cutoff."""
    non_candidates = pool.census.selectExpr(
        "rating", f"{pool.reach}L AS {position_col}", "weight"
    )
    stratum_sql, histograms = _compute_strata_histograms(
        non_candidates.union(pool.near.selectExpr("rating", position_col, "1L")),
        position_col,
        share,
    )
    return stratum_sql, {
        stratum_id: _find_window(
            bins, math.ceil(to_exact_fraction(share) * sum(b.n_rows for b in bins))
        )
        for stratum_id, bins in histograms.items()
    }


def _promote_strata_to_candidates(
    pool: SamplingPool, is_promoted: Column
) -> SamplingPool:
    """Make all rows of the given strata candidates, with uncapped positions. Other non-candidates are not written."""
    promoted = union_all(
        df.filter(is_promoted).select(*pool.schema.names)
        for df in (pool.near, pool.far)
    )
    hashed = _with_hash_positions(promoted, pool.seeds, POSITIONS).drop("_near")
    candidates = materialize(union_all([pool.near.filter(~is_promoted), hashed]))
    discard(pool.near)
    return pool._replace(
        near=candidates,
        far=pool.far.filter(~is_promoted),
        census=pool.census.filter(~is_promoted),
    )


def _compute_strata_histograms(
    df: DataFrame, position_col: str, share: float
) -> tuple[str, dict[int, list[_HistogramBin]]]:
    """Return the SQL expression for a row's stratum, and each stratum's histogram of hash positions.

    For discrete star ratings, one histogram per rating value also yields the quartiles. High-cardinality
    ratings need a separate, distributed quartile computation.
    """
    bin_sql = _bin_number_sql(position_col, 0, POSITIONS, share)
    bins = _collect_histogram(df, "rating", position_col, bin_sql)
    if len(bins) < MAX_HISTOGRAM_ROWS:
        cut_points = _quartiles_from_histogram(bins)
        return _stratum_sql(cut_points), _group_by_key(
            bins, lambda b: bisect_left(cut_points, b.key)
        )
    stratum_sql = _stratum_sql(_quartiles_from_ranks(df))
    return stratum_sql, _group_by_key(
        _collect_histogram(df, stratum_sql, position_col, bin_sql), lambda b: b.key
    )


def _quartiles_from_histogram(bins: list[_HistogramBin]) -> list[float]:
    counts = Counter()
    for b in bins:
        counts[b.key] += b.n_rows
    values = sorted(counts)
    return (
        _cuts(
            values, list(accumulate(counts[value] for value in values)), counts.total()
        )
        if values
        else []
    )


def _quartiles_from_ranks(df: DataFrame) -> list[float]:
    (total,), counts = df.agg(F.sum("weight")).first(), df.groupBy("rating").agg(
        F.sum("weight").alias("count")
    )
    ranked = with_running_total(
        counts.filter("count > 0"), ["rating"], col("count"), "last_rank"
    )
    ranks = {1} | {
        round_fn(1 + (total - 1) * quartile)
        for quartile in QUARTILES
        for round_fn in (math.floor, math.ceil)
    }
    contains_rank = " OR ".join(
        f"{rank} BETWEEN last_rank - count + 1 AND last_rank" for rank in ranks
    )
    matches = sorted(
        ranked.filter(contains_rank).select("last_rank", "rating").collect()
    )
    return _cuts(
        [row.rating for row in matches], [row.last_rank for row in matches], total
    )


def _cuts(values: list[float], last_ranks: list[int], total: int) -> list[float]:
    """Return the distinct, linearly interpolated quartiles that exceed the minimum."""
    quartiles = set()
    for quartile in QUARTILES:
        rank = 1 + (total - 1) * quartile
        lower, upper = (
            values[bisect_left(last_ranks, round_fn(rank))]
            for round_fn in (math.floor, math.ceil)
        )
        quartiles.add(
            lower if lower == upper else lower + float(rank % 1) * (upper - lower)
        )
    return sorted(quartile for quartile in quartiles if quartile > values[0])


def _stratum_sql(cut_points: list[float]) -> str:
    branches = " ".join(
        f"WHEN rating <= {literal(cut_point)} THEN {stratum_id}"
        for stratum_id, cut_point in enumerate(cut_points)
    )
    return f"CASE {branches} ELSE {len(cut_points)} END" if cut_points else "int(0)"


def _bin_number_sql(position_col: str, low: int, high: int, share: float) -> str:
    """Return SQL for a row's bin number. Bins are narrowest at the cutoff expected for uniform hashes."""
    distance = f"(({position_col} - {literal(float(low + (high - low) * share))}) / {high - low})"
    return f"floor({BINS_PER_SIDE} * signum({distance}) * sqrt(sqrt(abs({distance}))))"


def _collect_histogram(
    df: DataFrame, key: str, position_col: str, bin_sql: str
) -> list[_HistogramBin]:
    """Collect up to ``MAX_HISTOGRAM_ROWS`` bins, which is far more than four strata can produce."""
    binned = df.selectExpr(
        f"{key} AS key", f"{bin_sql} AS bin", position_col, "weight"
    ).groupBy("key", "bin")
    bins = binned.agg(
        F.sum("weight").alias("n_rows"), F.min(position_col), F.max(position_col)
    ).filter("n_rows > 0")
    return [_HistogramBin(*row) for row in bins.limit(MAX_HISTOGRAM_ROWS).collect()]


def _find_window(bins: list[_HistogramBin], target_rank: int) -> _CutoffWindow:
    """Return the window of the bin that contains the row at ``target_rank``."""
    for _, group in sorted(_group_by_key(bins, lambda b: b.bin).items()):
        n_rows = sum(b.n_rows for b in group)
        if target_rank <= n_rows:
            return _CutoffWindow(
                min(b.low for b in group),
                max(b.high for b in group),
                n_rows,
                target_rank,
            )
        target_rank -= n_rows
    raise RuntimeError("the rows changed between two passes of the draw")


def _narrow_windows(
    df: DataFrame, position_col: str, windows: Mapping[int, _CutoffWindow]
) -> dict[int, _CutoffWindow]:
    bin_sql = case_when_sql(
        "stratum",
        {
            stratum_id: _bin_number_sql(
                position_col, w.low, w.high, w.wanted / w.n_rows
            )
            for stratum_id, w in windows.items()
        },
    )
    bins = _collect_histogram(
        _filter_to_windows(df, position_col, windows).withColumn("weight", lit(1)),
        "stratum",
        position_col,
        bin_sql,
    )
    histograms = _group_by_key(bins, lambda b: b.key)
    return {
        stratum_id: _find_window(histograms[stratum_id], window.wanted)
        for stratum_id, window in windows.items()
    }


def _find_boundaries(
    df: DataFrame, seed: int, windows: Mapping[int, _CutoffWindow]
) -> dict[int, _StratumCutoff]:
    """Collect and sort the rows of each narrow window to find the last sampled row of its stratum."""
    position_col = _position_column_name(seed)
    row_hash_sql = (
        f"md5(to_json(struct({', '.join(f'`{name}`' for name in df.columns)})))"
    )
    hash_columns = {"_digest": seeded_digest(seed), "_identity": expr(row_hash_sql)}
    window_df = _filter_to_windows(df, position_col, windows).withColumns(hash_columns)
    sort_keys = ["_digest", "rating", *df.columns]
    sorted_rows = sorted(
        window_df.collect(),
        key=lambda row: [(row[name] is not None, row[name]) for name in sort_keys],
    )

    cutoffs = {}
    for stratum_id, stratum_rows in _group_by_key(
        sorted_rows, lambda row: row.stratum
    ).items():
        sampled, remaining = (
            stratum_rows[: windows[stratum_id].wanted],
            stratum_rows[windows[stratum_id].wanted :],
        )
        cutoff_row = sampled[-1]
        is_sampled = f"{position_col} <= {cutoff_row[position_col]}"
        if tied_hashes := {
            row["_identity"]
            for row in remaining
            if row[position_col] == cutoff_row[position_col]
        } - {cutoff_row["_identity"]}:
            is_sampled += f" AND ({position_col} < {cutoff_row[position_col]} OR {row_hash_sql} NOT IN ({', '.join(map(literal, tied_hashes))}))"
        is_cutoff_row = f"{position_col} = {cutoff_row[position_col]} AND {row_hash_sql} = {literal(cutoff_row['_identity'])}"
        duplicate_counts = (
            sum(row["_identity"] == cutoff_row["_identity"] for row in rows)
            for rows in (sampled, remaining)
        )
        cutoffs[stratum_id] = _StratumCutoff(
            is_sampled, is_cutoff_row, *duplicate_counts
        )
    return cutoffs


def _mark_held_out(df: DataFrame, cutoffs: Mapping[int, _StratumCutoff]) -> DataFrame:
    """Add ``held_out``. No predicate can distinguish duplicates, so those that straddle a cutoff are regenerated."""
    held_out = expr(
        case_when_sql(
            "stratum",
            {stratum_id: cutoff.is_drawn for stratum_id, cutoff in cutoffs.items()},
            "false",
        )
    )
    straddled = {
        stratum_id: cutoff
        for stratum_id, cutoff in cutoffs.items()
        if cutoff.copies_left
    }
    if not straddled:
        return df.withColumn("held_out", held_out)
    straddles_cutoff = case_when_sql(
        "stratum",
        {stratum_id: cutoff.is_last for stratum_id, cutoff in straddled.items()},
        "false",
    )
    split_counts = case_when_sql(
        "stratum",
        {
            s: f"map(true, {c.copies_drawn}L, false, {c.copies_left}L)"
            for s, c in straddled.items()
        },
    )
    duplicates_df = (
        df.filter(straddles_cutoff)
        .distinct()
        .selectExpr("*", f"explode({split_counts}) AS (held_out, _copies)")
    )
    other_df = df.filter(f"NOT {straddles_cutoff}").withColumn("held_out", held_out)
    return other_df.unionByName(materialize(repeat_rows(duplicates_df, "_copies")))


def _mark_held_out_by_rank(
    df: DataFrame, seed: int, windows: Mapping[int, _CutoffWindow]
) -> DataFrame:
    """Add ``held_out`` with a distributed sort of the windows, for when one position has too many rows to collect."""
    position_col = _position_column_name(seed)
    stratum_ids = sorted(windows)
    distinct_df = (
        _filter_to_windows(df, position_col, windows)
        .groupBy(*df.columns)
        .agg(expr("count(*) AS _copies"))
    )
    sort_keys = ["stratum", seeded_digest(seed), "rating", *df.columns]
    ranked = with_running_total(distinct_df, sort_keys, col("_copies"), "_rank")
    rank_offsets = accumulate(
        (windows[stratum_id].n_rows for stratum_id in stratum_ids), initial=0
    )
    cutoff_rank = case_when_sql(
        "stratum",
        {
            s: f"{offset + windows[s].wanted}L"
            for s, offset in zip(stratum_ids, rank_offsets)
        },
    )
    n_remaining = f"least(greatest(_rank - {cutoff_rank}, 0L), _copies)"
    split_counts = expr(
        f"stack(2, true, _copies - {n_remaining}, false, {n_remaining}) AS (held_out, _side)"
    )
    window_df = materialize(
        repeat_rows(
            ranked.select(*df.columns, split_counts).filter("_side > 0"), "_side"
        )
    )
    predicates = {
        s: f"if({position_col} BETWEEN {w.low} AND {w.high}, NULL, {position_col} < {w.low})"
        for s, w in windows.items()
    }
    return (
        df.withColumn("held_out", expr(case_when_sql("stratum", predicates)))
        .dropna(subset="held_out")
        .unionByName(window_df)
    )


def _filter_to_windows(
    df: DataFrame, position_col: str, windows: Mapping[int, _CutoffWindow]
) -> DataFrame:
    predicates = {
        stratum_id: f"{position_col} >= {w.low} AND {position_col} <= {w.high}"
        for stratum_id, w in windows.items()
    }
    low = min((w.low for w in windows.values()), default=0)
    high = max((w.high for w in windows.values()), default=0)
    return df.filter(
        f"{position_col} <= {high} AND {position_col} >= {low} AND {case_when_sql('stratum', predicates, 'false')}"
    )


def _group_by_key[T](items: Iterable[T], key: Callable[[T], int]) -> dict[int, list[T]]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups
