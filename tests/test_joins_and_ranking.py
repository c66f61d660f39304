from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, spark_partition_id

from starcast.operators.joins import lookup
from starcast.operators.partitions import (
    get_broadcast_threshold,
    estimate_size_bytes,
    repeat_rows,
)
from starcast.operators.ranking import top_k_per_group, with_running_total
from starcast.operators.skew import salt_for
from starcast.storage.scratch import materialize
from tests.frames import bag, make_df, get_physical_plan


@pytest.mark.parametrize(("threshold", "is_broadcast"), [("10MB", True), ("-1", False)])
def test_lookup_matches_null_values_but_not_null_ids(
    spark, configure, threshold, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = make_df(
        spark,
        [(1, "A"), (None, None), (2, ""), (3, "a")] * 500,
        "user_id bigint, genres string",
    )
    users = make_df(
        spark, [(1, 10), (None, 20), (2, 30), (2, 40)], "user_id bigint, x int"
    )
    genres = make_df(spark, [("A", 1), (None, 2), ("", 3)], "genres string, y int")
    joined = lookup(df, users, genres).select("user_id", "genres", "x", "y")
    expected = [
        (1, "A", 10, 1),
        (None, None, None, 2),
        (2, "", 30, 3),
        (2, "", 40, 3),
        (3, "a", None, None),
    ]
    assert bag(joined) == Counter(expected * 500)
    assert ("Broadcast" in get_physical_plan(joined)) == is_broadcast


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_distributes_hot_key_across_tasks_in_one_shuffle(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS movie_id"
    )
    lookup_dfs = (
        spark.range(60_000).selectExpr("id AS movie_id", f"id + {n} AS column_{n}")
        for n in range(2)
    )
    joined = lookup(df, *lookup_dfs)
    assert get_physical_plan(joined).count("Exchange hashpartitioning") == 3
    hot_key_counts = (
        joined.withColumn("task", spark_partition_id())
        .filter("movie_id = 0")
        .groupBy("task")
        .count()
    )
    sizes = [size for _, size in hot_key_counts.collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 10_000


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("row_type", "table_type"), [("int", "bigint"), ("bigint", "int")]
)
def test_hot_keys_match_across_integer_widths(spark, row_type, table_type):
    df = spark.range(5000).selectExpr(f"{row_type}(id % 3) AS movie_age")
    lookup_df = spark.range(3).selectExpr(
        f"{table_type}(id) AS movie_age", "id AS found"
    )
    assert lookup(df, lookup_df).filter("found = movie_age").count() == 5000


def test_salts_only_hot_keys_in_proportion_to_frequency(spark, configure):
    configure("spark.sql.shuffle.partitions", "100")
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN -2 WHEN id % 300 = 2 THEN -3 ELSE id END AS movie_id"
    salt = salt_for(spark.range(1_000_000).selectExpr(key_expr), "movie_id")
    salt_counts = (
        spark.range(-3, 1_000_000)
        .toDF("movie_id")
        .select("movie_id", F.size(salt.all_of_key).alias("n"))
    )
    assert dict(salt_counts.filter("n != 1").collect()) == {-1: 256, -2: 16}


def test_unique_keys_are_not_replicated_at_high_partition_counts(spark, configure):
    configure("spark.sql.shuffle.partitions", "8000")
    df = spark.range(100_000).toDF("movie_id")
    assert df.select(explode(salt_for(df, "movie_id").all_of_key)).count() == 100_000


@pytest.mark.parametrize("column", ["title", "upper(title)", "tags", "movie_id + 1"])
def test_broadcast_decision_uses_uncompressed_size(spark, column):
    wide_columns = (
        "id AS movie_id",
        "repeat('Long Title ', 1000) AS title",
        "array_repeat(0D, 1000) AS tags",
    )
    movies = materialize(spark.range(2000).selectExpr(*wide_columns))
    assert estimate_size_bytes(movies) < get_broadcast_threshold(spark) / 5
    joined = lookup(
        spark.range(100_000).toDF("movie_id"),
        movies.selectExpr("movie_id", f"{column} AS found"),
    )
    assert ("Broadcast" in get_physical_plan(joined)) == (column == "movie_id + 1")


def test_small_batch_prefilters_large_table_with_semi_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "20KB")
    lookup_df = materialize(
        spark.range(200_000).selectExpr("string(nullif(id, 5)) AS genres", "id")
    )
    joined = lookup(
        materialize(
            make_df(spark, [("7",), (None,), ("x",)], "genres string").coalesce(1)
        ),
        lookup_df,
    )
    assert "LeftSemi" in get_physical_plan(joined)
    assert bag(joined) == Counter([("7", 7), (None, 5), ("x", None)])


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    repeated = repeat_rows(
        make_df(spark, [(1, 90_001), (2, 1), (3, 2)], "id int, copies bigint"), "copies"
    )
    assert dict(repeated.groupBy("id").count().collect()) == {1: 90_001, 2: 1, 3: 2}
    assert (
        max(
            size for _, size in repeated.groupBy(spark_partition_id()).count().collect()
        )
        < 20_000
    )


def test_top_k_per_group_limits_before_shuffle(spark):
    top_k = top_k_per_group(
        spark.range(1000).selectExpr("id % 2 AS parity", "id"),
        "parity",
        [desc("id")],
        2,
    )
    assert bag(top_k) == Counter([(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_k)


def test_running_total_continues_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    totals = with_running_total(spark.range(500), [desc("id")], col("id") % 7, "total")
    ordered_ids = range(499, -1, -1)
    assert dict(totals.collect()) == dict(
        zip(ordered_ids, accumulate(row_id % 7 for row_id in ordered_ids))
    )
    assert "SinglePartition" not in get_physical_plan(totals)
