"""Exact Jaccard set similarity self-join using prefix filtering.

With each set's elements sorted by ascending frequency, two sets with enough overlap have their first
common elements in the prefix of both (Xiao et al. 2008). Sets are therefore joined on a signature made of
two prefix elements: with a small vocabulary, such as character n-grams, a single element would match a
constant fraction of all other sets. Joined pairs must also pass size, positional and bitmap filters.
Only the few remaining candidates leave the join to be verified in full.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, explode, expr

from starcast.operators.joins import lookup
from starcast.operators.partitions import get_shuffle_partitions, repartition_if_small
from starcast.storage.scratch import discard, materialize

# Larger sets have too many element pairs, so they are indexed by single elements, as are sets that can match on one.
MAX_PAIRED_SIZE = 64
# Sets that share a signature are joined in tiles of about this many sets per side.
SETS_PER_TILE = 2048


def find_similar_sets(
    df: DataFrame,
    id_column: str,
    elements: Column,
    threshold: Fraction,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return each pair with Jaccard ``similarity`` of at least ``threshold`` once, with ids ``one`` and ``other``.

    Ids must be unique and ``elements`` must be an array; a null or empty array matches nothing. Deduplicate
    identical sets first, since they would all be paired with each other.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold of {threshold} is not above 0 and at most 1")
    sets_df = _order_elements_by_frequency(
        df.select(id_column, explode(array_distinct(elements))).toDF("id", "element")
    )
    candidates_df = materialize(
        _candidates(
            materialize(_build_signatures(repartition_if_small(sets_df), threshold)),
            threshold,
            tile_sets,
        )
    )
    lookup_dfs = (
        sets_df.selectExpr(f"id AS {side}", f"elements AS {side}_elements")
        for side in ("one", "other")
    )
    overlaps_df = lookup(candidates_df, *lookup_dfs).selectExpr(
        "one",
        "other",
        "bigint(size(array_intersect(one_elements, other_elements))) AS shared",
        "size(one_elements) + size(other_elements) AS sizes",
    )
    similar_df = overlaps_df.filter(
        f"shared * {threshold.denominator} >= (sizes - shared) * {threshold.numerator}"
    )
    return similar_df.selectExpr(
        "one", "other", "shared / (sizes - shared) AS similarity"
    )


def _order_elements_by_frequency(elements_df: DataFrame) -> DataFrame:
    """Materialize each set's ``elements`` (rarest first), ``size`` and XOR ``bitmap`` of one hashed bit per element."""
    elements_df = materialize(elements_df)
    frequencies_df = materialize(elements_df.groupBy("element").count())
    agg_exprs = (
        expr("sort_array(collect_list(struct(count, element))).element AS elements"),
        expr("count(*) AS size"),
        expr("bit_xor(shiftleft(1L, hash(element) & 63)) AS bitmap"),
    )
    sets_df = materialize(
        lookup(elements_df, frequencies_df).groupBy("id").agg(*agg_exprs)
    )
    discard(elements_df, frequencies_df)
    return sets_df


def _build_signatures(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the signatures each set uses to probe for smaller sets; ``is_indexed`` marks those larger sets can find.

    ``reach`` is an upper bound on the overlap with any set whose first common elements are the signature.
    """
    # Minimum overlap required with a smaller set (which is also that set's minimum size) and with a larger set.
    min_probe_overlap = _ceil_fraction_sql("size", threshold)
    min_index_overlap, smallest_match_overlap = (
        _ceil_fraction_sql(size, 2 * threshold / (1 + threshold))
        for size in ("size", min_probe_overlap)
    )
    is_pair_indexed = f"(size <= {MAX_PAIRED_SIZE} AND {min_index_overlap} > 1)"
    set_columns = ("id", "size", "bitmap")

    probe_df = sets_df.filter(
        f"size > {MAX_PAIRED_SIZE} OR {smallest_match_overlap} = 1"
    )
    single_signatures_df = probe_df.withColumn(
        "first", expr(f"explode(sequence(0, int(size - {min_probe_overlap})))")
    ).selectExpr(
        *set_columns,
        "xxhash64(elements[first]) AS signature",
        "size - first AS reach",
        f"NOT {is_pair_indexed} AND size - first >= {min_index_overlap} AS is_indexed",
    )
    probe_df = sets_df.filter(f"size > 1 AND {min_probe_overlap} <= {MAX_PAIRED_SIZE}")
    second_positions_df = probe_df.withColumn(
        "second",
        expr(f"explode(sequence(1, int(size + 1 - greatest({min_probe_overlap}, 2))))"),
    )
    pair_signatures_df = second_positions_df.withColumn(
        "first", expr("explode(sequence(0, second - 1))")
    ).selectExpr(
        *set_columns,
        "xxhash64(elements[first], elements[second]) AS signature",
        "size + 1 - second AS reach",
        f"{is_pair_indexed} AND size + 1 - second >= {min_index_overlap} AS is_indexed",
    )
    return single_signatures_df.union(pair_signatures_df)


def _candidates(
    signatures: DataFrame, threshold: Fraction, tile_sets: int
) -> DataFrame:
    """Return the distinct pairs that share a signature and pass the filters; hot signatures are split into tiles."""
    block_counts_df = signatures.groupBy("signature").agg(
        expr(f"ceil(count(*) / {tile_sets:d}) AS one_blocks"),
        expr(
            f"greatest(ceil(count_if(is_indexed) / {tile_sets:d}), 1) AS other_blocks"
        ),
    )
    tiled_df = lookup(
        signatures, materialize(block_counts_df.filter("one_blocks > 1"))
    ).fillna(1, ["one_blocks", "other_blocks"])
    join_keys = ["signature", "one_block", "other_block"]

    def replicate_to_tiles(df: DataFrame, side: str, opposite_side: str) -> DataFrame:
        replicated_df = df.selectExpr(
            "signature",
            f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {opposite_side}_blocks - 1)) AS {opposite_side}_block",
            f"id AS {side}",
            *(f"{name} AS {side}_{name}" for name in ("size", "bitmap", "reach")),
        )
        return replicated_df.repartition(
            get_shuffle_partitions(signatures.sparkSession), *join_keys
        ).hint("merge")

    min_overlap = _ceil_fraction_sql(
        "(one_size + other_size)", threshold / (1 + threshold)
    )
    joined_df = replicate_to_tiles(tiled_df, "one", "other").join(
        replicate_to_tiles(tiled_df.filter("is_indexed"), "other", "one"), join_keys
    )
    candidates_df = joined_df.filter(
        f"""(one_size > other_size OR one_size = other_size AND one > other)
        AND least(one_reach, other_reach) >= {min_overlap}
        AND bit_count(one_bitmap ^ other_bitmap) <= one_size + other_size - 2 * {min_overlap}"""
    )
    return candidates_df.select("one", "other").distinct()


def _ceil_fraction_sql(count_sql: str, share: Fraction) -> str:
    """Return SQL for ``ceil(count_sql * share)``, using integer arithmetic to avoid floating-point error."""
    return f"(({count_sql} * {share.numerator} + {share.denominator - 1}) DIV {share.denominator})"
