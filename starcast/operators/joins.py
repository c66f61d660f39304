"""Skew-aware lookup joins that scale to large tables and hot keys."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr

from starcast.operators.partitions import estimate_size_bytes
from starcast.operators.sizes import fits_broadcast, choose_shuffle_join_hint
from starcast.operators.skew import salt_for
from starcast.sources.tables import ID_COLUMNS

# A lookup table at least this many times larger than the input is prefiltered by the input's join keys.
PREFILTER_SIZE_RATIO = 50
MIN_PACKED_COLUMNS = 4


class _Side(NamedTuple):
    """A lookup table keyed on its first column, with its size on disk, broadcast flag and shuffle join hint."""

    table: DataFrame
    size: int
    is_small: bool
    strategy: str

    @classmethod
    def of(cls, table: DataFrame) -> "_Side":
        return cls(
            table,
            estimate_size_bytes(table),
            fits_broadcast(table),
            choose_shuffle_join_hint(table),
        )


def lookup(rows: DataFrame, *tables: DataFrame) -> DataFrame:
    """Left-join each of ``tables`` to ``rows`` on the table's first column.

    Joins are null-safe, except that a null user or movie id matches nothing.

    A table that passes ``fits_broadcast`` is broadcast. Larger tables use a shuffle join, with the
    hot keys of ``rows`` salted in proportion to their frequency; tables with the same join key share
    one shuffle of ``rows``. Hot key detection samples ``rows``, so pass all the tables in one call
    rather than nesting lookups.
    """
    return _join_lookup_tables(rows, [_Side.of(table) for table in tables])


def lookup_wide(
    rows: DataFrame, *tables: DataFrame
) -> tuple[DataFrame, dict[str, str]]:
    """Run ``lookup`` on wide tables; return the joined DataFrame and a SQL expression for each added column.

    Columns of the same type are packed into one array, because Spark disables whole-stage codegen for rows
    with over 100 fields. Table sizes are estimated before packing, as the planner cannot size an array.
    """
    sides, column_exprs = [], {}
    for table in tables:
        (key, _), *value_dtypes = table.dtypes
        columns_by_type = defaultdict(list)
        select_exprs = [key]
        for name, data_type in value_dtypes:
            columns_by_type[data_type].append(name)
        for names in columns_by_type.values():
            if len(names) < MIN_PACKED_COLUMNS:
                select_exprs += names
                column_exprs |= {name: name for name in names}
            else:
                select_exprs.append(f"array({', '.join(names)}) AS {names[0]}_onwards")
                column_exprs |= {
                    name: f"{names[0]}_onwards[{index}]"
                    for index, name in enumerate(names)
                }
        sides.append(_Side.of(table)._replace(table=table.selectExpr(*select_exprs)))
    return _join_lookup_tables(rows, sides), column_exprs


def _join_lookup_tables(rows: DataFrame, sides: Sequence[_Side]) -> DataFrame:
    large_sides_by_key = defaultdict(list)
    for side in sides:
        if not side.is_small:
            large_sides_by_key[side.table.columns[0]].append(side)

    salts = {key: salt_for(rows, key) for key in large_sides_by_key}
    joined_df = (
        rows.withColumns({f"_salt_{key}": salt.of_row for key, salt in salts.items()})
        if large_sides_by_key
        else rows
    )
    for key, large_sides in large_sides_by_key.items():
        for side in large_sides:
            salted_df = _prefilter_by_keys(side, rows).withColumn(
                f"_salt_{key}", explode(salts[key].all_of_key)
            )
            joined_df = _join_on_keys(
                joined_df, salted_df.hint(side.strategy), [key, f"_salt_{key}"], "left"
            )
        joined_df = joined_df.drop(f"_salt_{key}")
    for side in sides:
        if side.is_small:
            joined_df = _join_on_keys(
                joined_df, broadcast(side.table), side.table.columns[:1], "left"
            )
    return joined_df


def _prefilter_by_keys(side: _Side, rows: DataFrame) -> DataFrame:
    """Semi-join a large lookup table with the keys of a much smaller input to reduce shuffle volume."""
    key = side.table.columns[0]
    if estimate_size_bytes(
        rows
    ) * PREFILTER_SIZE_RATIO > side.size or not fits_broadcast(rows.select(key)):
        return side.table
    return _join_on_keys(side.table, broadcast(rows.select(key)), [key], "left_semi")


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if keys[0] in ID_COLUMNS:
        return left.join(right, keys, how)
    key_aliases = {key: f"_matched_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
