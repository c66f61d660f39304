"""Helpers for generating SQL expressions.

A parameter grid needs hundreds of expression nodes. Passing them to Spark as SQL strings takes one
call per column, whereas ``Column`` operators take several calls per node.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr


def literal(value: float | int | str | None) -> str:
    """Format ``value`` as a SQL literal; floats are converted to doubles without loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def case_when_sql(
    column: str, cases: Mapping[int, str], otherwise: str = "NULL"
) -> str:
    """Build a SQL ``CASE`` expression that selects from ``cases`` by the value of an integer ``column``."""
    branches = " ".join(
        f"WHEN {value} THEN {sql}" for value, sql in sorted(cases.items())
    )
    return f"CASE {column} {branches} ELSE {otherwise} END" if cases else otherwise


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Return a generator expression that explodes each input row into one row per name-to-SQL mapping."""
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in row.items()) for row in rows
    )
    return expr(
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, float | int | str | None]]
) -> DataFrame:
    """Create a small DataFrame from Python values without starting a Python worker."""
    literal_rows = (
        {name: literal(value) for name, value in row.items()} for row in rows
    )
    return spark.range(1, numPartitions=1).select(explode_rows(literal_rows))
