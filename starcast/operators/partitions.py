"""Helpers for estimating the size of, repartitioning and combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

# By default, Spark does not split a file scan into partitions smaller than this.
MIN_SCAN_BYTES = 4 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes; it is negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df``: file bytes for a scan, a loose upper bound after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a file scan with no shuffle, and therefore cheap to recompute."""
    if df.isStreaming:
        return False
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() not in ("Project", "Filter", "Union", "LogicalRelation"):
            return False
        stack += map(node.children().apply, range(node.children().size()))
    return True


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use every core; return a larger one unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * MIN_SCAN_BYTES // 2
        else df
    )


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a scan of a few megabytes to one partition, so that aggregating it needs no shuffle."""
    return df.coalesce(1) if estimate_size_bytes(df) < MIN_SCAN_BYTES else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned_df = union_all(summary_dfs)
    return unioned_df.selectExpr(
        *(f"max({name}) AS {name}" for name in unioned_df.columns)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    A count n is split into sqrt(n) chunks that are shuffled before being exploded, so no single task explodes a
    huge count. The partition count is explicit because Spark would otherwise coalesce the tiny chunk rows again.
    """
    chunk_size_sql = f"ceil(sqrt({count_col}))"
    chunks_df = df.withColumn(
        "_done", expr(f"explode(sequence(0L, {count_col} - 1, {chunk_size_sql}))")
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    copy_index = expr(
        f"explode(sequence(1L, least({count_col} - _done, {chunk_size_sql})))"
    )
    return repartitioned_df.withColumn("_copy", copy_index).drop(
        count_col, "_done", "_copy"
    )
