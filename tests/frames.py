"""Helpers for building, collecting and inspecting small test DataFrames."""

from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starcast.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = SCHEMAS["ratings"]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def bag(rows: DataFrame) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect()))


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(rows: DataFrame) -> int:
    """Return the number of shuffle records written. ``rows`` must have been collected with AQE disabled."""
    total = 0
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += (node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total
