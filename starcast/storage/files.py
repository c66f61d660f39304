"""File utilities that work on any Hadoop-compatible file system."""

import posixpath
from functools import lru_cache
from itertools import islice
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``: absolute and including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Join the paths in the JVM to avoid one Py4J call per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(map(posixpath.basename, listing.splitlines()))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob ``pattern``."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new directory ``path``, and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small UTF-8 file. Fails if the file already exists instead of overwriting it."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@lru_cache(maxsize=1024)
def parquet_extent(
    spark: SparkSession, uri: str, *string_columns: str
) -> tuple[int, int] | None:
    """Return a file's row count and decoded byte size of ``string_columns``, or None if the footer lacks size stats."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(unquote(uri))
    input_file_class = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    input_file = input_file_class.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    reader = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file
    )
    try:
        sizes = []
        for row_group in reader.getRowGroups() if string_columns else ():
            chunks = (
                chunk
                for chunk in row_group.getColumns()
                if chunk.getPath().toDotString() in string_columns
            )
            size_stats = [
                chunk.getSizeStatistics()
                for chunk in islice(chunks, len(string_columns))
            ]
            if len(size_stats) < len(string_columns) or any(
                stats is None for stats in size_stats
            ):
                return None
            sizes += (
                stats.getUnencodedByteArrayDataBytes().orElse(None)
                for stats in size_stats
            )
        return None if None in sizes else (reader.getRecordCount(), sum(sizes))
    finally:
        reader.close()


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)
