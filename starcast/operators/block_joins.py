"""Lookup joins of numeric values by user, movie and other keys, using a single shuffle of packed rows."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from starcast.operators.partitions import is_plain_scan
from starcast.operators.rating_blocks import (
    Block,
    Columns,
    RatingBlocks,
    may_exceed_broadcast_threshold,
)
from starcast.operators.sizes import fits_broadcast


def should_use_block_lookup(df: DataFrame, *tables: DataFrame) -> bool:
    """Return whether ``lookup`` would shuffle ``df`` by user, and ``df`` is flat and cheap enough to scan into blocks."""
    user_table = next(
        (table for table in tables if table.columns[0] == "user_id"), None
    )
    if (
        user_table is None
        or user_table.dtypes[0] not in df.dtypes
        or "copies" in df.columns
    ):
        return False
    is_flat = all(
        isinstance(field.dataType, NumericType | StringType) for field in df.schema
    )
    return (
        is_flat
        and is_plain_scan(df)
        and may_exceed_broadcast_threshold(df)
        and not fits_broadcast(user_table)
    )


def lookup_in_blocks(df: DataFrame, *tables: DataFrame) -> DataFrame:
    """Run a block-wise ``lookup``. Each table has a unique join key and one double column; one key is ``user_id``."""
    columns = df.columns
    value_column_by_key = dict(table.columns for table in tables)

    def lookup_values(block: Block, key: str) -> pa.Array | pa.ChunkedArray:
        if key in result_names:
            values, is_missing = block.totals(key, result_names[key], own=None)
            return pa.array(values, mask=is_missing > 0)
        if (users := block.visitors()) is None:
            return pa.nulls(block.size(key), pa.float64())
        return users[value_column_by_key[key]].take(
            pc.index_in(block.values(key), users[key], skip_nulls=True)
        )

    def join_block(block: Block) -> Columns:
        return [
            *map(block.original, columns),
            *(
                lookup_values(block, key).take(block.column(key))
                for key in value_column_by_key
            ),
        ]

    blocks = RatingBlocks(df, list(value_column_by_key), merge_copies=False)
    table_by_key = dict(zip(value_column_by_key, tables))
    result_names = {
        key: blocks.evaluate(
            key,
            [f"coalesce({column}, 0D)", f"double({column} IS NULL)"],
            table_by_key[key],
        )
        for key, column in value_column_by_key.items()
        if key != "user_id"
    }
    schema = StructType(
        [
            *df.schema.toNullable(),
            *(StructField(name, DoubleType()) for name in value_column_by_key.values()),
        ]
    )
    return blocks.map(
        join_block, schema, result_names.items(), visitors=table_by_key["user_id"]
    )
