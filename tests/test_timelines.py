"""Test ordered window aggregates and the point-in-time join against brute-force results on synthetic data."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from starcast.operators.intervals import join_point_in_time
from starcast.operators.timeline import (
    RunningAggregate,
    fold_earlier,
    fold_later,
    with_trailing_mean,
)
from starcast.plans import history, history_sql
from starcast.storage.versions import VersionedDirectory
from tests import odd_tables
from tests.compare import assert_same_table, run_sql
from tests.faults import stop_before_commit
from tests.frames import bag, make_df, get_physical_plan

VERSION_SCHEMA = "key int, name string, valid_from timestamp, valid_to timestamp"


def timestamp_at(microseconds):
    return (
        None
        if microseconds is None
        else odd_tables.BASE_TIME + timedelta(microseconds=microseconds)
    )


def compute_max_partition_fraction(df):
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_running_aggregates_match_brute_force_with_hot_keys_tied_timestamps_and_nulls(
    spark,
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([1, 1, None, rng.randrange(90)]),
            rng.choice([7, rng.randrange(-99, 99)]),
            rng.choice([None, n]),
        )
        for n in range(1500)
    ]
    df, aggregates = make_df(spark, rows, "key int, at int, value int"), {
        "total": F.sum,
        "low": F.min,
        "high": F.max,
    }
    aggregates = {
        name: RunningAggregate(agg_fn, col("value"))
        for name, agg_fn in aggregates.items()
    }
    for fold_fn, sign in ((fold_earlier, 1), (fold_later, -1)):
        expected = Counter()
        for row in rows:
            window_values = [
                value
                for key, time, value in rows
                if key == row[0] and sign * time < sign * row[1]
            ]
            window_values = [value for value in window_values if value is not None]
            expected[
                *row,
                *(
                    agg_fn(window_values) if window_values else None
                    for agg_fn in (sum, min, max)
                ),
            ] += 1
        assert bag(fold_fn(df, "key", col("at"), **aggregates)) == expected


def test_trailing_mean_includes_window_start_and_excludes_current_second(spark):
    rows = [
        (1, 1, 1.0, 0),
        (2, 1, 2.0, 0),
        (3, 1, None, 5),
        (4, 1, 4.0, 10),
        (5, 1, 5.0, 11),
        (6, 1, 3.0, 2**63 - 1),
    ]
    result_df = with_trailing_mean(
        make_df(spark, [*rows, (7, 2, 1.0, 6)]), "movie_id", "ts", "rating", 10
    )
    assert [tuple(row)[4:] for row in result_df.orderBy("user_id").collect()] == [
        (0, None, None),
        (0, None, None),
        (2, 1.5, 0),
        (2, 1.5, 5),
        (1, 4.0, 10),
        (0, None, 11),
        (0, None, None),
    ]
    assert with_trailing_mean(
        make_df(spark, []), "movie_id", "ts", "rating", 10
    ).isEmpty()


@pytest.mark.parametrize(
    "ts",
    ["id", "if(id % 10 = 0, id * 1000, id % 50)", "5L"],
    ids=["even", "burst", "one second"],
)
def test_trailing_mean_avoids_partition_skew_for_single_hot_key(spark, configure, ts):
    configure("spark.sql.adaptive.enabled", "false")
    ratings = spark.range(40_000).selectExpr(
        "id AS user_id", "1L AS movie_id", "3D AS rating", f"{ts} AS ts"
    )
    result_df = with_trailing_mean(ratings, "movie_id", "ts", "rating", 900)
    assert compute_max_partition_fraction(result_df.filter("trailing_count >= 0")) < 0.4


def test_hot_key_among_rare_keys_is_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "40")
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id AS at"
    )
    result_df = fold_earlier(
        skewed_df, "key", col("at"), earlier=RunningAggregate(F.sum, lit(1))
    )
    assert result_df.filter(
        "NOT earlier <=> if(key = -1, nullif(at DIV 3, 0), NULL)"
    ).isEmpty()
    assert compute_max_partition_fraction(result_df.filter("earlier > 0")) < 0.15


def test_point_in_time_join_matches_brute_force_without_sort_merge_or_nested_loop_join(
    spark,
):
    rng, versions = random.Random(2), []
    for key, n_versions in ((1, 300), (2, 3), (3, 1), (None, 2)):
        bounds = [None, *sorted(rng.choices(range(1000), k=n_versions - 1)), None]
        versions += [
            (key, f"{key}/{n}", bounds[n], bounds[n + 1])
            for n in range(n_versions)
            if n % 7 != 1
        ]
    rows = [
        (n, rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice([500, None, *range(1000)]))
        for n in range(1200)
    ]
    rows += [(0, 1, versions[100][2])] * 300

    expected = Counter()
    for number, key, time in rows:
        matching_versions = [
            (name, timestamp_at(start), timestamp_at(end))
            for version_key, name, start, end in versions
            if version_key == key
            and time is not None
            and (start is None or start <= time)
            and (end is None or time < end)
        ]
        expected[
            number,
            key,
            timestamp_at(time),
            bool(matching_versions),
            *(matching_versions[0] if matching_versions else [None] * 3),
        ] += 1
    events_df = make_df(
        spark,
        [(*row[:2], timestamp_at(row[2])) for row in rows],
        "number int, key int, seen timestamp",
    )
    versions_df = make_df(
        spark,
        [(*row[:2], timestamp_at(row[2]), timestamp_at(row[3])) for row in versions],
        VERSION_SCHEMA,
    )
    joined_df = join_point_in_time(events_df, "seen", versions_df, "key")
    assert bag(joined_df) == bag(
        spark.createDataFrame(list(expected.elements()), joined_df.schema)
    )
    assert "SortMergeJoin" not in get_physical_plan(
        joined_df
    ) and "NestedLoop" not in get_physical_plan(joined_df)


def test_history_and_events_are_published_together_and_survive_interrupted_rerun(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path)
    history.point_in_time_catalogue(spark, odd_dir, output_dir)
    with stop_before_commit(output_dir):
        history.point_in_time_catalogue(spark, odd_dir, output_dir)
    published_tables = VersionedDirectory(spark, output_dir).tables()
    assert_same_table(
        published_tables["history"].toArrow(),
        run_sql(history_sql.CATALOGUE_HISTORY, odd_dir),
    )
    assert_same_table(
        published_tables["events"].toArrow(),
        run_sql(history_sql.EVENTS_WITH_VERSIONS, odd_dir),
    )
