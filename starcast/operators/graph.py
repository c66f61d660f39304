"""Algorithms on the bipartite graph in which each rating is an edge between a user and a movie."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, when

from starcast.operators.joins import lookup
from starcast.operators.partitions import get_shuffle_partitions, union_all
from starcast.session import run_in_parallel
from starcast.sources.tables import filter_rated
from starcast.storage.scratch import PartitionedScratchTable, discard, materialize

MIN_BUCKETS = 16


def filter_to_k_core(ratings: DataFrame, min_partners: int = 5) -> DataFrame:
    """Keep the ratings in the k-core: the largest subgraph where every vertex has degree ``min_partners`` or more.

    Vertices with a lower degree are removed iteratively until none remain, with no iteration limit.
    Edges and degrees are bucketed by vertex. Each iteration reads only the edge buckets of the vertices
    it removes, and rewrites only the degree buckets of their neighbours.
    """
    rated = filter_rated(ratings)
    n_buckets = max(get_shuffle_partitions(rated.sparkSession), MIN_BUCKETS)
    bucket = expr(f"pmod(xxhash64(member), {n_buckets})")
    both_directions = "stack(2, user, movie, movie, user) AS (member, partner)"
    edges = PartitionedScratchTable(
        _to_vertex_pairs(rated.select("user_id", "movie_id").distinct()).selectExpr(
            both_directions
        ),
        bucket,
    )
    # The low-degree vertices of bucket b are stored separately, in partition -1 - b.
    partition_key = when(col("partners") < min_partners, -1 - bucket).otherwise(bucket)
    vertices = PartitionedScratchTable(
        edges.scan(edges.parts).groupBy("member").agg(F.count("*").alias("partners")),
        partition_key,
    )
    while low_degree_partitions := {
        partition for partition in vertices.parts if partition < 0
    }:
        _remove_vertices(low_degree_partitions, vertices, edges, bucket)

    core = vertices.scan(vertices.parts)
    users = core.filter("member.is_user").selectExpr(
        "member.id AS user_id", "true AS has_user"
    )
    movies = core.filter("NOT member.is_user").selectExpr(
        "member.id AS movie_id", "true AS has_movie"
    )
    return (
        lookup(rated, users, movies)
        .filter("has_user AND has_movie")
        .select(*ratings.columns)
    )


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return ``first_user_id``, ``n_users``, ``n_movies`` and ``n_rows`` per connected component.

    Uses graph contraction. Each user is first merged into their most rated movie, which leaves a much
    smaller graph of movies. Every vertex is then repeatedly merged into its highest-degree neighbour,
    with ties broken by a hash reseeded on each iteration. A hub absorbs all its neighbours in one iteration
    and a path roughly halves, so the number of iterations grows with the logarithm of a component's
    size rather than with its diameter.
    """
    rated = filter_rated(ratings).select("user_id", "movie_id")
    movies = materialize(rated.groupBy("movie_id").agg(F.count("*").alias("n_rows")))
    users = materialize(
        lookup(rated, movies)
        .groupBy("user_id")
        .agg(max_by("movie_id", "n_rows").alias("node"))
    )
    edges = materialize(_build_distinct_edges(lookup(rated, users), "node", "movie_id"))
    groups = union_all(
        [
            users.selectExpr("node", "user_id AS first_user_id", "1L AS n_users"),
            movies.selectExpr("movie_id AS node", "1L AS n_movies", "n_rows"),
        ]
    )
    for iteration in count():
        if edges.isEmpty():
            return _merge_components(groups).drop("node")
        edges, groups = _merge_neighbours(edges, groups, seed=iteration)


def _to_vertex_pairs(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "struct(true AS is_user, user_id AS id) AS user",
        "struct(false AS is_user, movie_id AS id) AS movie",
    )


def _remove_vertices(
    partitions: set[int],
    vertices: PartitionedScratchTable,
    edges: PartitionedScratchTable,
    bucket: Column,
) -> None:
    """Drop the given low-degree ``partitions`` of ``vertices``, and decrement their neighbours' degrees."""
    removed_vertices = vertices.scan(partitions).selectExpr(
        "member", "true AS is_removed"
    )
    removed_edges = lookup(
        edges.scan(-1 - partition for partition in partitions), removed_vertices
    ).filter("is_removed")
    deltas = PartitionedScratchTable(
        removed_edges.groupBy(col("partner").alias("member")).agg(
            expr("-count(*) AS partners")
        ),
        bucket,
    )
    per_vertex = (
        vertices.scan(deltas.parts)
        .unionByName(deltas.scan(deltas.parts))
        .groupBy("member")
    )
    # Previously removed vertices have only a negative delta, so the filter drops them.
    vertices.replace(
        partitions | deltas.parts,
        per_vertex.agg(F.sum("partners").alias("partners")).filter("partners > 0"),
    )
    deltas.discard(deltas.parts)


def _build_distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = df.selectExpr(
        f"least({src_col}, {dst_col}) AS low", f"greatest({src_col}, {dst_col}) AS high"
    )
    return endpoints.filter("low < high").distinct()


def _merge_neighbours(
    edges: DataFrame, groups: DataFrame, seed: int
) -> list[DataFrame]:
    """Relabel each vertex as the highest-degree one among itself and its neighbours; return the new edges and groups."""
    degrees = materialize(
        edges.selectExpr("stack(2, low, high) AS neighbour")
        .groupBy("neighbour")
        .count()
    )
    neighbours = lookup(
        edges.selectExpr("stack(2, low, high, high, low) AS (node, neighbour)"), degrees
    )
    candidates = neighbours.unionByName(degrees.selectExpr("*", "neighbour AS node"))
    leader_expr = expr(
        f"max(struct(count, xxhash64({seed}, neighbour), neighbour)).neighbour AS leader"
    )
    leaders = materialize(candidates.groupBy("node").agg(leader_expr))

    relabelled_edges = lookup(
        edges, leaders.toDF("low", "low_leader"), leaders.toDF("high", "high_leader")
    )
    merged_groups = _merge_components(
        lookup(groups, leaders).withColumn("node", coalesce("leader", "node"))
    )
    results = [
        _build_distinct_edges(relabelled_edges, "low_leader", "high_leader"),
        merged_groups,
    ]
    materialized = run_in_parallel(edges.sparkSession, materialize, results)
    discard(edges, groups, degrees, leaders)
    return materialized


def _merge_components(groups: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("n_users", "n_movies", "n_rows"))
    return groups.groupBy("node").agg(
        F.min("first_user_id").alias("first_user_id"), *totals
    )
