"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect(config={"threads": 4, "temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            source = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and within floating-point tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=2e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_columns = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    sort_keys = non_float_columns | {
        name: pc.round(table[name], 7)
        for name in table.column_names
        if name not in non_float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
