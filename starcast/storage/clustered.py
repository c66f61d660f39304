"""A table clustered on two columns, so that range queries on either or both can skip most files.

Rows are range-partitioned into stripes by quantiles of the first column, and each stripe into files by the second
(sort-tile packing, Leutenegger et al. 1997). Unlike ranges of a Z-order curve, the files' bounding boxes do not
overlap. Of n files, a narrow range on one column reads about sqrt(n), and a narrow range on both reads one.
"""

import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    try_divide,
    when,
)

from starcast.operators.ranking import with_count_below
from starcast.storage import files
from starcast.storage.versions import VersionedDirectory

# A table has at least MIN_FILES files, unless that would leave fewer than MIN_ROWS_PER_FILE rows in each.
MIN_FILES = 64
MIN_ROWS_PER_FILE = 750
TARGET_ROWS_PER_FILE = 8_000_000


class RangeScanResult(NamedTuple):
    """The matching ``rows``, the number of files scanned, and the fraction of the table's rows in those files."""

    rows: DataFrame
    n_files: int
    cost: float


class ClusteredTable:
    """A clustered table stored in ``table_dir``. Its data files and manifest are replaced atomically."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._spark = spark
        self._versions = VersionedDirectory(spark, table_dir)

    def write(
        self,
        df: DataFrame,
        stripe_col: str,
        tile_col: str,
        rows_per_file: int = TARGET_ROWS_PER_FILE,
    ) -> None:
        """Write ``df`` with one shuffle, split into stripes by the integer ``stripe_col`` and files by ``tile_col``."""
        n_rows = df.count()
        n_files = max(
            math.ceil(n_rows / rows_per_file),
            min(n_rows // MIN_ROWS_PER_FILE, MIN_FILES),
            1,
        )
        boundaries = _compute_stripe_boundaries(
            df, stripe_col, round(math.sqrt(n_files))
        )
        boundaries_sql = (
            f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
        )
        striped_df = with_count_below(
            df, "_stripe", boundaries_sql, stripe_col, len(boundaries), "<="
        )
        # The input partition ID breaks ties, so that even identical rows are distributed across files.
        partitioned_df = striped_df.withColumn("_source", spark_partition_id())
        partitioned_df = partitioned_df.repartitionByRange(
            n_files, "_stripe", tile_col, *df.columns, "_source"
        )
        # Partition ID and stripe are both non-decreasing in sort order, so their sum is unique per pair.
        numbered_df = partitioned_df.select(
            *df.columns, expr("bigint(spark_partition_id() + _stripe) AS file_no")
        )

        with self._versions.new_version() as path:
            numbered_df.sortWithinPartitions(
                "file_no", stripe_col, tile_col
            ).write.partitionBy("file_no").parquet(f"{path}/rows")
            files.write_text(
                self._spark, f"{path}/schema.txt", numbered_df.schema.toDDL()
            )
            bounds = (
                expr(f"{agg}({name}) AS {agg}_{name}")
                for name in (stripe_col, tile_col)
                for agg in ("min", "max")
            )
            manifest = (
                self._scan(path, f"{path}/rows")
                .groupBy("file_no")
                .agg(F.count("*").alias("n_rows"), *bounds)
            )
            manifest.write.parquet(f"{path}/manifest")

    def manifest(self) -> DataFrame:
        """Return per-file statistics: ``file_no``, ``n_rows``, and ``min_`` and ``max_`` of both clustering columns."""
        return self._spark.read.parquet(f"{self._versions.current()}/manifest")

    def scan(self) -> DataFrame:
        """Return all rows, each with its ``file_no``."""
        path = self._versions.current()
        return self._scan(path, f"{path}/rows")

    def read(self, **ranges: tuple[int, int]) -> RangeScanResult:
        """Read the rows within the given inclusive column ranges. Non-overlapping files are pruned before listing."""
        path = self._versions.current()
        file_filter = lit(True)
        row_filter = lit(True)
        for name, (low, high) in ranges.items():
            file_filter &= greatest(f"min_{name}", lit(low)) <= least(
                f"max_{name}", lit(high)
            )
            row_filter &= col(name).between(low, high)
        manifest = self._spark.read.parquet(f"{path}/manifest")
        scanned_fraction = try_divide(
            F.sum(when(file_filter, col("n_rows"))), F.sum("n_rows")
        )
        file_numbers, cost = manifest.agg(
            collect_list(when(file_filter, col("file_no"))), scanned_fraction
        ).first()
        df = self._scan(
            path, *(f"{path}/rows/file_no={file_no}" for file_no in file_numbers)
        )
        return RangeScanResult(df.filter(row_filter), len(file_numbers), cost or 0.0)

    def _scan(self, path: str, *data_dirs: str) -> DataFrame:
        reader = self._spark.read.schema(
            files.read_text(self._spark, f"{path}/schema.txt")
        )
        return reader.option("basePath", f"{path}/rows").parquet(*data_dirs)


def _compute_stripe_boundaries(df: DataFrame, column: str, n_stripes: int) -> list[int]:
    """Return the lower bound of each stripe after the first. A hot key that fills a stripe gets its own."""
    if n_stripes < 2:
        return []
    probabilities = [i / n_stripes for i in range(n_stripes + 1)]
    quantiles = (
        df.agg(percentile_approx(column, probabilities, 100 * n_stripes)).first()[0]
        or []
    )
    hot_keys = (
        value
        for value, count in Counter(quantiles).items()
        if count > 1 and value < 2**63 - 1
    )
    return sorted({*quantiles[1:-1], *(value + 1 for value in hot_keys)})
