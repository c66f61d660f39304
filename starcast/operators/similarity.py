"""Top-k movie neighbours by exact cosine similarity, computed over the users who rated both movies.

The sparse rating matrix is multiplied by its transpose in tiles. Movies are hash-partitioned into
blocks, with the block count derived from the number of pairwise products, and each block is
materialized once. A tile reads two blocks, so its sums are complete and no ratings are replicated
for it; it emits only the top ``k`` neighbours per movie.

Hot movies, which have too many ratings for one block, are multiplied with all other movies in slices
partitioned by user instead. Only these few movies need a shuffle of partial sums.

A pair needs ``min_common`` users, so the ``min_common - 1`` most active users cannot qualify one on
their own. They are excluded from the product, where their cost would be quadratic, and their exact
contribution is added to the candidate pairs generated by other users.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, expr, first, lit, when

from starcast.functions.statistics import DECIMALS, ZERO_TOLERANCE
from starcast.operators import similarity_tiles
from starcast.operators.joins import lookup
from starcast.operators.parcels import pack_rows, pack, unpack_rows
from starcast.operators.ranking import top_k_per_group
from starcast.sources.tables import filter_rated
from starcast.storage.buckets import get_bucket_keys
from starcast.storage.scratch import discard, materialize, materialize_buckets

MIN_COMMON_USERS = 5
# Per-task memory and compute targets.
TILE_RATINGS = 4_000_000
TILE_PRODUCTS = 200_000_000
HOT_MOVIE_RATINGS = 250_000
MIN_BLOCKS = 4


def find_nearest_movies(
    ratings: DataFrame, k: int = 10, min_common: int = MIN_COMMON_USERS
) -> DataFrame:
    """Return each movie's ``k`` most similar movies, among those with a positive ``similarity``.

    A user's ratings of one movie are averaged, and then centred on the mean of that user's averages.
    Pairs with fewer than ``min_common`` users, or with a near-zero norm, are excluded.
    """
    mean_ratings = materialize(
        filter_rated(ratings)
        .groupBy("user_id", "movie_id")
        .agg(avg("rating").alias("mean"))
    )
    user_stats = materialize(
        mean_ratings.groupBy("user_id").agg(
            avg("mean").alias("offset"), count("*").alias("n_movies")
        )
    )
    movie_counts = materialize(
        mean_ratings.groupBy("movie_id").agg(count("*").alias("n_users"))
    )
    eligible = lookup(mean_ratings, user_stats.drop("n_movies"), movie_counts).filter(
        f"n_users >= {min_common:d}"
    )
    is_hot_sql = f"n_users > {HOT_MOVIE_RATINGS} AS is_hot"
    entries = materialize(
        eligible.selectExpr("user_id", "movie_id", "mean - offset AS value", is_hot_sql)
    )
    active_user_ids = [
        row.user_id
        for row in user_stats.orderBy(desc("n_movies"), "user_id")
        .limit(min_common - 1)
        .collect()
    ]
    discard(mean_ratings, user_stats, movie_counts)

    candidates = _best_in_tiles(
        entries.filter("NOT is_hot"), active_user_ids, k, min_common
    )
    if not entries.filter("is_hot").isEmpty():
        candidates = candidates.unionByName(
            _compute_hot_movie_similarities(entries, active_user_ids, min_common)
        )
    nearest = top_k_per_group(
        candidates,
        "movie_id",
        [F.round("similarity", DECIMALS).desc(), "neighbour_id"],
        k,
    )
    return nearest.select(
        "movie_id", "place", "neighbour_id", "common_users", "similarity"
    )


def _best_in_tiles(
    entries: DataFrame, active_user_ids: list[int], k: int, min_common: int
) -> DataFrame:
    """Return up to ``k`` neighbours per movie and tile."""

    def find_tile_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                low, low_ratings, high, high_ratings = (value.as_py() for value in row)
                if len(
                    tile := _unpack_common_user_ratings(
                        {low: low_ratings, high: high_ratings}
                    )
                ):
                    yield from similarity_tiles.find_top_k_neighbours(
                        tile, low, high, active_user_ids, k, min_common
                    ).to_batches()

    return _tiles(entries, _choose_block_count(entries, active_user_ids)).mapInArrow(
        find_tile_neighbours, similarity_tiles.NEIGHBOUR_SCHEMA
    )


def _unpack_common_user_ratings(packed_blocks: dict[int, bytes]) -> pa.Table:
    """Deserialize a tile's blocks, keeping only the ratings of users present in both."""
    tables = [unpack_rows([ratings]) for ratings in packed_blocks.values()]
    filtered = (
        table.filter(pc.is_in(table["user_id"], other["user_id"].unique()))
        for table, other in zip(tables, tables[::-1])
    )
    return pa.concat_tables(
        table.append_column("block", pa.repeat(block, len(table)))
        for block, table in zip(packed_blocks, filtered)
    )


def _choose_block_count(entries: DataFrame, active_user_ids: list[int]) -> int:
    """Return the smallest block count that keeps a tile within ``TILE_PRODUCTS`` and ``TILE_RATINGS``.

    With b blocks, a tile has 1/b^2 of the products. It has at most 2/b of the ratings, and at most
    two ratings per product.
    """
    user_counts = (
        entries.filter(~col("user_id").isin(active_user_ids)).groupBy("user_id").count()
    )
    n_ratings, n_products = (
        user_counts.selectExpr("sum(count)", "sum(pow(count, 2))")
        .fillna(0)
        .collect()[0]
    )
    blocks_for_ratings = min(
        2 * n_ratings / TILE_RATINGS, math.sqrt(2 * n_products / TILE_RATINGS)
    )
    return math.ceil(
        max(math.sqrt(n_products / TILE_PRODUCTS), blocks_for_ratings, MIN_BLOCKS)
    )


def _tiles(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Materialize each ``block`` with its serialized ``ratings``, then self-join on ``block <= other``."""

    def merge_batches(packed_batches: pa.Table) -> pa.Table:
        ratings = unpack_rows(packed_batches["parcel"].to_pylist()).sort_by("user_id")
        return pa.table(
            {"block": packed_batches["block"][:1], "ratings": [pack(ratings)]}
        )

    bucket_keys = get_bucket_keys(entries.sparkSession, n_blocks)
    block = lit(bucket_keys)[expr(f"int(pmod(xxhash64(movie_id), {len(bucket_keys)}))")]
    packed_batches = pack_rows(
        entries.drop("is_hot").withColumn("block", block), "block"
    ).repartition(n_blocks, "block")
    merged = packed_batches.groupBy("block").applyInArrow(
        merge_batches, "block int, ratings binary"
    )
    # The groupBy makes Spark read each bucket as a separate partition, so the join runs one task per tile.
    blocks = (
        materialize_buckets(merged, "block", n_blocks)
        .groupBy("block")
        .agg(first("ratings").alias("ratings"))
    )
    return blocks.hint("shuffle_replicate_nl").join(
        blocks.toDF("other", "other_ratings"), expr("block <= other")
    )


def _compute_hot_movie_similarities(
    entries: DataFrame, active_user_ids: list[int], min_common: int
) -> DataFrame:
    """Return the positive similarities between hot movies and all other movies, in both directions."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return similarity_tiles.compute_hot_movie_sums(
            pa.Table.from_batches(batches), active_user_ids
        )

    n_slices = math.ceil(entries.count() / TILE_RATINGS)
    user_slice = expr(f"array(pmod(xxhash64(user_id), {n_slices}))")
    all_slices = expr(f"sequence(0L, {n_slices - 1})")
    slice_id = explode(
        when(col("user_id").isin(active_user_ids), all_slices).otherwise(user_slice)
    )
    partial_sums = (
        entries.withColumn("slice", slice_id)
        .groupBy("slice")
        .applyInArrow(compute_partial_sums, similarity_tiles.SUMS_SCHEMA)
    )
    # The most active users are replicated to every slice, so use max() to count their contribution once.
    sum_exprs = (
        expr(f"sum({name}) + max(active_{name}) AS {name}")
        for name in similarity_tiles.SUM_NAMES
    )
    sums = partial_sums.groupBy("movie_id", "neighbour_id").agg(*sum_exprs)
    symmetric_pairs = sums.filter(
        f"n >= {min_common:d} AND xx >= {ZERO_TOLERANCE} AND yy >= {ZERO_TOLERANCE}"
    ).selectExpr(
        "stack(2, movie_id, neighbour_id, neighbour_id, movie_id) AS (movie_id, neighbour_id)",
        "bigint(n) AS common_users",
        "try_divide(xy, sqrt(xx * yy)) AS similarity",
    )
    return symmetric_pairs.filter(F.round("similarity", DECIMALS) > 0)
