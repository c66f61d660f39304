"""Intermediate tables in the cluster's shared directory.

Writing a result and reading it back truncates its lineage, makes it survive executor loss, and gives
the planner size statistics. A job decorated with ``frees_scratch`` deletes the tables that its result
does not read; all others are deleted when the process that wrote them exits.
"""

import re
import tempfile
from collections.abc import Callable, Iterable
from contextvars import ContextVar
from functools import cache, reduce, wraps
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from starcast.session import holding
from starcast.storage import files
from starcast.storage.buckets import append_bucketed, read_bucketed, write_bucketed

# Below this many partitions, a task writes them concurrently. By default it would sort its rows by partition and spill.
MAX_OPEN_PARTITIONS = 8

# The directories backing each scan returned by this module. ``discard`` never deletes anything else.
_folders: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()
# The tables written so far by the innermost ``frees_scratch`` job.
_scratch_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "scratch tables"
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``; only a local session may fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="starcast-")).as_uri())
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new path in the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/output-{uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a scan of it, using the ``spark`` session if given."""
    spark = spark or rows.sparkSession
    path = _new_table_path(spark)
    _create_writer(rows).parquet(path, compression=compression)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _folders[materialized] = [path]
    return materialized


def materialize_partitions(
    rows: DataFrame, column: str, groups: Iterable[Iterable[int]]
) -> list[DataFrame]:
    """Write ``rows`` once, partitioned by an integer ``column``; return one scan per group of values.

    Each scan reads only its own partition directories, so the planner knows the size of each. The
    partition column is dropped.
    """
    spark = rows.sparkSession
    path = _new_table_path(spark)
    with holding(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_PARTITIONS)
    ):
        _create_writer(rows).partitionBy(column).parquet(path)
    existing_names = set(files.list_names(spark, path))
    schema = rows.drop(column).schema

    def read_partitions(values: Iterable[int]) -> DataFrame:
        partition_dirs = [
            f"{path}/{name}"
            for value in values
            if (name := f"{column}={value}") in existing_names
        ]
        df = spark.read.schema(schema).parquet(*partition_dirs)
        _folders[df] = partition_dirs
        return df

    return [read_partitions(values) for values in groups]


def materialize_buckets(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Write ``rows`` bucketed by ``key``, so that grouping the returned scan by that key needs no shuffle."""
    path = _new_table_path(rows.sparkSession)
    write_bucketed(rows, path, [key], n_buckets, **_get_write_options(rows))
    bucketed = read_bucketed(
        rows.sparkSession, path, ", ".join(map(" ".join, rows.dtypes)), [key]
    )
    _folders[bucketed] = [path]
    return bucketed


def append_to_buckets(bucketed: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Append ``rows`` to a table from ``materialize_buckets``, and return a scan of the full table."""
    (path,), schema = _folders[bucketed], ", ".join(map(" ".join, bucketed.dtypes))
    append_bucketed(rows.select(*bucketed.columns), path, schema, [key])
    combined = read_bucketed(bucketed.sparkSession, path, schema, [key])
    _folders[combined] = [path]
    return combined


def union_scans(schema: StructType, *scans: DataFrame) -> DataFrame:
    """Union the ``schema`` columns of several DataFrames, as a single scan if all came from this module."""
    if not all(scan in _folders for scan in scans):
        return reduce(DataFrame.union, (scan.select(*schema.names) for scan in scans))
    paths = (path for scan in scans for path in _folders[scan])
    return scans[0].sparkSession.read.schema(schema).parquet(*paths)


def discard(*tables: DataFrame) -> None:
    """Delete the scratch tables backing scans returned by this module; other DataFrames are ignored."""
    for table in tables:
        for path in _folders.pop(table, []):
            _delete_dir(table.sparkSession, path)


def frees_scratch[**P, R: DataFrame | None](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate ``job`` to delete its scratch tables when it returns or fails, except those its result reads."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        written_tables, result = [], None
        token = _scratch_tables.set(written_tables)
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _scratch_tables.reset(token)
            input_files = (
                "\n".join(result.inputFiles())
                if written_tables and result is not None
                else ""
            )
            for spark, path in written_tables:
                if path.rpartition("/")[2] in input_files:
                    _scratch_tables.get([]).append((spark, path))
                else:
                    _delete_dir(spark, path)

    return wrapper


class PartitionedScratchTable:
    """A scratch table with numbered partitions that can be read or replaced independently."""

    def __init__(self, rows: DataFrame, part: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._part = part
        self._folders: dict[int, str] = {}
        self.replace((), rows)

    @property
    def parts(self) -> set[int]:
        """The ids of the non-empty partitions."""
        return set(self._folders)

    def scan(self, partition_ids: Iterable[int]) -> DataFrame:
        """Read the given partitions."""
        paths = (
            self._folders[partition_id]
            for partition_id in self.parts.intersection(partition_ids)
        )
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def replace(self, partition_ids: Iterable[int], rows: DataFrame) -> None:
        """Replace the given partitions with ``rows``, which may be derived from this table."""
        path = _new_table_path(self._spark)
        # Rebalancing keeps the file count per partition low, and still splits a skewed partition across tasks.
        _create_writer(
            rows.withColumn("_part", self._part).hint("rebalance", "_part")
        ).partitionBy("_part").parquet(path)
        self.discard(partition_ids)
        names = (
            name
            for name in files.list_names(self._spark, path)
            if name.startswith("_part=")
        )
        self._folders |= {
            int(name.removeprefix("_part=")): f"{path}/{name}" for name in names
        }

    def discard(self, partition_ids: Iterable[int]) -> None:
        """Delete the given partitions."""
        for partition_id in self.parts.intersection(partition_ids):
            _delete_dir(self._spark, self._folders.pop(partition_id))


def _delete_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(**_get_write_options(rows))


def _get_write_options(rows: DataFrame) -> dict[str, str]:
    """Return Parquet write options tuned to the columns of ``rows``.

    Dictionary encoding is limited to columns whose values repeat; on ids, timestamps and sums it is pure overhead.
    A binary value may be a multi-megabyte block, so tables with binary columns check page size from the first row.
    Tables of individual ratings are large and mostly numeric, which the default codec compresses poorly.
    """
    dictionary_columns = (
        name
        for name, data_type in rows.dtypes
        if data_type in ("string", "int") or name == "rating"
    )
    overrides = {
        f"parquet.enable.dictionary#{name}": "true" for name in dictionary_columns
    }
    if "binary" in dict(rows.dtypes).values():
        overrides["parquet.page.size.row.check.min"] = "1"
    if "rating" in rows.columns:
        overrides |= {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": "1",
        }
    return {"parquet.enable.dictionary": "false", **overrides}


def _new_table_path(spark: SparkSession) -> str:
    path = f"{_get_scratch_dir(spark, get_shared_dir(spark))}/{uuid4().hex}"
    _scratch_tables.get([]).append((spark, path))
    return path


@cache
def _get_scratch_dir(spark: SparkSession, parent: str) -> str:
    scratch_dir = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = files.resolve_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir
