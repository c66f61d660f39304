"""Parquet directories bucketed by key, so that joins on that key do not shuffle them.

Spark stores bucketing metadata in its catalog. Here each directory records its own bucket count, and is
registered in the catalog only while a write runs or a scan is planned.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.sql import literal
from starcast.operators.partitions import get_shuffle_partitions
from starcast.storage import files


def write_bucketed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    n_buckets: int | None = None,
    **options: str,
) -> None:
    """Write one bucket per shuffle partition by default; input just grouped by ``keys`` yields one file per bucket."""
    spark = df.sparkSession
    n_buckets = n_buckets or get_shuffle_partitions(df.sparkSession)
    with _temp_table_name(spark) as table_name:
        writer = df.write.options(**options).bucketBy(n_buckets, *keys)
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, path)
        )
    files.write_text(spark, f"{path}/_buckets", str(n_buckets))


def get_bucket_keys(spark: SparkSession, n_buckets: int) -> list[int]:
    """Return an ``int`` key that hashes to each bucket. Sequential keys would collide, leaving a third empty."""
    candidates = spark.range(40 * n_buckets, numPartitions=1).selectExpr(
        f"pmod(hash(int(id)), {n_buckets}) AS bucket", "id"
    )
    return sorted(key for _, key in candidates.groupBy("bucket").min("id").collect())


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Read a directory written by ``write_bucketed``."""
    with _temp_bucketed_table(spark, path, schema, keys) as table_name:
        return spark.table(table_name)


def append_bucketed(df: DataFrame, path: str, schema: str, keys: Sequence[str]) -> None:
    """Append ``df`` to a bucketed directory. DataFrames read before the append do not see the new rows."""
    with _temp_bucketed_table(df.sparkSession, path, schema, keys) as table_name:
        df.write.insertInto(table_name)


@contextmanager
def _temp_bucketed_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> Iterator[str]:
    bucket_spec = f"CLUSTERED BY ({', '.join(keys)}) INTO {int(files.read_text(spark, f'{path}/_buckets'))} BUCKETS"
    location = literal(files.qualify_path(spark, path))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION {location}"
        )
        yield table_name


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit. Its data files are kept."""
    table_name = f"starcast_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
