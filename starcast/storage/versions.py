"""Versioned output directories with atomic commits.

Every write goes to a new subdirectory, and is committed by creating an empty marker file of the same
name in ``_committed``. Creating that marker is atomic on both HDFS and object stores. Readers thus
never see a partial write, and a rerun replaces a result without deleting anything.

Markers are grouped into numbered pages, so finding the latest commits takes a few existence checks and
one short listing, however long a stream has been running.
"""

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import islice
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starcast.session import run_in_parallel
from starcast.storage import files
from starcast.storage.scratch import resolve_output_dir

SNAPSHOT_LABEL = "snapshot"
COMMITS_PER_PAGE = 100
_BATCH_LABEL_PREFIX = "batch-"


def format_batch_label(batch_id: int) -> str:
    """Return the commit label for a batch id."""
    return f"{_BATCH_LABEL_PREFIX}{batch_id:d}"


class Version(NamedTuple):
    """A committed write: its sequence number, label and data path."""

    number: int
    label: str
    path: str

    @property
    def batch_id(self) -> int:
        """The batch id, for a version labeled with ``format_batch_label``."""
        return int(self.label.removeprefix(_BATCH_LABEL_PREFIX))


class VersionedDirectory:
    """An ordered series of committed writes, with one writer and any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first, listing marker pages lazily."""
        for page in range(self._last_page(), -1, -1):
            for name in reversed(files.list_names(self.spark, self._page(page))):
                number, _, label = name.split("-", 2)
                yield Version(int(number), label, f"{self.folder}/{name}")

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return sorted(self.newest_first())

    def latest(self) -> Version | None:
        """Return the latest committed version, if there is one."""
        return next(self.newest_first(), None)

    def is_current(self, label: str) -> bool:
        """Return whether the latest committed version has this label."""
        return any(version.label == label for version in islice(self.newest_first(), 1))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed; batches must be committed in increasing id order."""
        batches = (
            version
            for version in self.newest_first()
            if version.label.startswith(_BATCH_LABEL_PREFIX)
        )
        return any(batch_id <= version.batch_id for version in islice(batches, 1))

    def current(self) -> str:
        """Return the path of the latest committed version."""
        if not (latest := self.latest()):
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return latest.path

    @contextmanager
    def new_version(self, label: str = SNAPSHOT_LABEL) -> Iterator[str]:
        """Yield a new path to write to, and commit it if the block exits without an error."""
        number = latest.number + 1 if (latest := self.latest()) else 0
        name = f"{number:08d}-{uuid4().hex[:12]}-{label}"
        yield f"{self.folder}/{name}"
        files.write_text(self.spark, f"{self._page(number // COMMITS_PER_PAGE)}/{name}")

    def publish(
        self, tables: Mapping[str, DataFrame], label: str = SNAPSHOT_LABEL
    ) -> dict[str, DataFrame]:
        """Atomically commit the named tables as the new current version, and return scans of them."""
        with self.new_version(label) as path:
            scans = run_in_parallel(
                self.spark,
                lambda name: files.write_table(tables[name], f"{path}/{name}"),
                tables,
            )
        return dict(zip(tables, scans))

    def read(self, name: str) -> DataFrame:
        """Read one table from the current version."""
        return self.spark.read.parquet(f"{self.current()}/{name}")

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables that ``publish`` stored in the current version."""
        path = self.current()
        return {
            name: self.spark.read.parquet(f"{path}/{name}")
            for name in files.list_names(self.spark, path)
        }

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` as a new batch, unless ``batch_id`` is already committed."""
        if not self.has_batch(batch_id):
            with self.new_version(format_batch_label(batch_id)) as path:
                df.write.parquet(path)

    def read_appended(self, schema: str) -> DataFrame:
        """Return the rows of all appended batches."""
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in self.versions())
        )

    def _page(self, page: int) -> str:
        return f"{self.folder}/_committed/{page:06d}"

    def _last_page(self) -> int:
        def is_missing(page: int) -> bool:
            return not files.exists(self.spark, self._page(page))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def publish(
    tables: Mapping[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Publish a job's tables to ``output_dir``, or to a new shared directory, and return scans of them."""
    spark = next(iter(tables.values())).sparkSession
    return VersionedDirectory(spark, resolve_output_dir(spark, output_dir)).publish(
        tables
    )
