"""Estimates of a table's in-memory size, which can be a thousand times its size on disk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from starcast.operators.partitions import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from starcast.storage import files

FIELD_BYTES = 8
# Above this many files, one Spark job is faster than reading the Parquet footers sequentially.
MAX_FOOTERS = 32
# Use a shuffled hash join up to this partition size, and a sort-merge join above it.
MAX_HASHED_PARTITION_BYTES = 32 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Check the uncompressed size of ``table`` against ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = get_broadcast_threshold(df.sparkSession)
    if estimate_size_bytes(df) > threshold:
        return False
    size_bytes = _estimate_bytes_from_footers(df)
    return (_measure_bytes(df) if size_bytes is None else size_bytes) <= threshold


def choose_shuffle_join_hint(df: DataFrame) -> str:
    """Return the ``shuffle_hash`` join hint if the partitions of ``df`` fit in memory, otherwise ``merge``."""
    fits_in_memory = estimate_size_bytes(
        df
    ) <= MAX_HASHED_PARTITION_BYTES * get_shuffle_partitions(df.sparkSession)
    return "shuffle_hash" if fits_in_memory else "merge"


def _estimate_bytes_from_footers(df: DataFrame) -> int | None:
    """Return an upper bound on the size of a Parquet scan of fixed-width or unmodified string columns, else None."""
    plan = scan = df._jdf.queryExecution().optimizedPlan()
    while scan.nodeName() in ("Project", "Filter"):
        scan = scan.child()
    paths = df.inputFiles() if scan.nodeName() == "LogicalRelation" else None
    if (
        paths is None
        or len(paths) > MAX_FOOTERS
        or not all(path.endswith(".parquet") for path in paths)
    ):
        return None
    variable_width_cols = {
        index: field.name
        for index, field in enumerate(df.schema)
        if not _has_fixed_width(field.dataType)
    }
    if not all(
        scan.outputSet().contains(plan.output().apply(index))
        for index in variable_width_cols
    ):
        return None
    footer_stats = [
        files.parquet_extent(df.sparkSession, path, *variable_width_cols.values())
        for path in paths
    ]
    if None in footer_stats:
        return None
    return sum(
        n_rows * FIELD_BYTES * len(df.columns) + string_bytes
        for n_rows, string_bytes in footer_stats
    )


def _measure_bytes(df: DataFrame) -> int:
    """Sum the sizes of all rows in bytes.

    A nested value counts as four times the length of its string form, which has at least two bytes per element.
    """
    row_bytes = lit(FIELD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if not _has_fixed_width(field.dataType):
            factor = 1 if field.dataType.typeName() in ("string", "binary") else 4
            row_bytes += factor * coalesce(
                octet_length(df[field.name].cast("string")), lit(0)
            ).cast("long")
    return df.coalesce(1).agg(F.sum(row_bytes)).collect()[0][0] or 0


def _has_fixed_width(data_type: DataType) -> bool:
    return isinstance(
        data_type,
        NumericType | BooleanType | DateType | TimestampType | TimestampNTZType,
    )
