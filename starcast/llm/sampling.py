"""Bounded, deterministic sampling for fitting small models, without collecting rows from every partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, struct, xxhash64

from starcast.operators.ranking import top_k_per_group

NUM_SALT_BUCKETS = 256


def sample_by_id(df: DataFrame, id_column: str, limit: int, seed: int = 0) -> DataFrame:
    """Sample up to ``limit`` rows from a materialized table with unique ids, or all rows if it is within the limit."""
    hash_bucket = pmod(xxhash64(lit(seed), id_column), lit(max(df.count(), 1)))
    return (
        df.filter(hash_bucket < 2 * limit).orderBy(hash_bucket, id_column).limit(limit)
    )


def salted_top_per_group(
    df: DataFrame, group_column: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Run ``top_k_per_group`` in two stages, first per salted key and then per group.

    With few groups, even ``k`` rows from each upstream task would overload a single downstream task.
    """
    salted_df = df.withColumn(
        "heat", struct(group_column, spark_partition_id() % NUM_SALT_BUCKETS)
    )
    return top_k_per_group(
        top_k_per_group(salted_df, "heat", order_by, k).select(*df.columns),
        group_column,
        order_by,
        k,
    )
