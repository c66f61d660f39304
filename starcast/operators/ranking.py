"""Ranks and running totals that never shuffle a whole table or a skewed group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from starcast.storage.scratch import materialize


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the ``row_number`` limit before the shuffle, so each map task emits at most
    ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {k:d}")


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add the inclusive running total of an integer ``weight`` over the whole table.

    Rows are range-partitioned by ``order_by``. One total per partition is collected, and each partition
    is offset by the totals of the preceding ones. A weight of 1 gives 1-based row numbers.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        output_col, partition_offset + F.sum(weight).over(window)
    ).drop("_range")


def with_count_below(
    df: DataFrame,
    output_col: str,
    boundaries: str,
    value: str,
    max_length: int,
    op: str = "<",
) -> DataFrame:
    """Add the number of entries in the sorted array ``boundaries`` that satisfy ``entry <op> value``.

    The array may have at most ``max_length`` entries. The binary search is unrolled into one projection
    per bit, so it stays within whole-stage codegen.
    """
    df = df.withColumn(output_col, lit(0))
    for step in (1 << bit for bit in reversed(range(max_length.bit_length()))):
        df = df.withColumn(
            output_col,
            expr(
                f"{output_col} + if(get({boundaries}, {output_col} + {step - 1}) {op} {value}, {step}, 0)"
            ),
        )
    return df
