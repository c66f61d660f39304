"""A merge-on-read table with one row per key, where an upsert writes only the changed rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starcast.operators.partitions import union_all
from starcast.operators.sizes import choose_shuffle_join_hint
from starcast.storage.buckets import read_bucketed, write_bucketed
from starcast.storage.versions import (
    SNAPSHOT_LABEL,
    Version,
    VersionedDirectory,
    format_batch_label,
)

MAX_PENDING_CHANGES = 32


@dataclass(frozen=True)
class MergeOnReadTable:
    """A snapshot bucketed by key plus subsequent change batches, which are merged at read time.

    ``merge`` aggregates rows with the same ``keys`` into one row of ``schema``. It must be
    commutative and associative, like sum or max. Every ``MAX_PENDING_CHANGES`` upserts, the
    changes are compacted into a new snapshot.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    merge: Callable[[GroupedData], DataFrame]

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has a commit."""
        if not self._store.latest():
            self._write_snapshot(self._merged(df))

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, unique_keys: bool = False
    ) -> None:
        """Atomically merge ``df`` into the table. Batch ids must increase, and each is applied at most once.

        Set ``unique_keys`` if ``df`` has no duplicate keys, to skip the pre-aggregation and its shuffle.
        """
        if batch_id is None or not self.has_batch(batch_id):
            with self._store.new_version(
                "changes" if batch_id is None else format_batch_label(batch_id)
            ) as path:
                changes = (
                    df.to(StructType.fromDDL(self.schema))
                    if unique_keys
                    else self._merged(df)
                )
                changes.write.parquet(path)
        if len(self._live_paths()[1]) >= MAX_PENDING_CHANGES:
            self.compact()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return self._store.has_batch(batch_id)

    def latest_commit(self) -> Version | None:
        """Return the latest commit (changes or snapshot), or None if there is none."""
        return self._store.latest()

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the changes written by a committed batch."""
        label = format_batch_label(batch_id)
        return self._scan(
            [
                next(
                    version.path
                    for version in self._store.newest_first()
                    if version.label == label
                )
            ]
        )

    def compact(self) -> None:
        """Compact the pending changes into a new snapshot, so that reads need no merge."""
        if self._live_paths()[1]:
            self._write_snapshot(self.read())

    def read(self) -> DataFrame:
        """Return the table as of its latest commit; later upserts do not affect the result.

        The changed keys are joined against the bucketed snapshot. Only matching rows are
        re-aggregated; all others pass through without a shuffle or a sort.
        """
        snapshot_path, change_paths = self._live_paths()
        changes = self._scan(change_paths)
        if not snapshot_path:
            return self._merged(changes) if len(change_paths) > 1 else changes
        snapshot = read_bucketed(self.spark, snapshot_path, self.schema, self.keys)
        if not change_paths:
            return snapshot
        matched, unmatched = self._part_by_keys(snapshot, changes)
        return self._merged(changes.unionByName(matched)).unionByName(unmatched)

    def read_matching(self, lookup: DataFrame) -> DataFrame:
        """Return the rows whose keys occur in ``lookup`` or contain a null, without shuffling the snapshot."""
        snapshot_path, change_paths = self._live_paths()
        snapshot = (
            read_bucketed(self.spark, snapshot_path, self.schema, self.keys)
            if snapshot_path
            else self._scan([])
        )
        keys = lookup.select(*self.keys).distinct()
        return self._merged(
            union_all(
                self._part_by_keys(df, keys)[0]
                for df in (snapshot, self._scan(change_paths))
            )
        )

    def obsolete_paths(self) -> list[str]:
        """List the directories the table no longer needs. Delete them only once no reader is using them."""
        versions = self._store.versions()
        snapshot_number = max(
            (version.number for version in versions if version.label == SNAPSHOT_LABEL),
            default=0,
        )
        # A resumed stream may still read the batch that triggered the compaction.
        return [
            version.path for version in versions if version.number < snapshot_number - 1
        ]

    @property
    def _store(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, self.folder)

    def _live_paths(self) -> tuple[str | None, list[str]]:
        """Return the paths of the latest snapshot, if any, and of the changes committed after it."""
        change_paths = []
        for version in self._store.newest_first():
            if version.label == SNAPSHOT_LABEL:
                return version.path, change_paths
            change_paths.append(version.path)
        return None, change_paths

    def _part_by_keys(
        self, df: DataFrame, lookup: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows that may match a key in ``lookup`` and the rest.

        A null-safe join could not use the bucketing, so the few keys containing a null always count as matched.
        """
        has_null = expr(" OR ".join(f"{key} IS NULL" for key in self.keys))
        keys = lookup.select(*self.keys).hint(choose_shuffle_join_hint(lookup))
        matched, unmatched = (
            df.filter(~has_null).join(keys, keys.columns, how)
            for how in ("left_semi", "left_anti")
        )
        return matched.unionByName(df.filter(has_null)), unmatched

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df.groupBy(*self.keys)).to(StructType.fromDDL(self.schema))

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write_snapshot(self, df: DataFrame) -> None:
        with self._store.new_version(SNAPSHOT_LABEL) as path:
            write_bucketed(df, path, self.keys)


def add_up(*columns: str) -> Callable[[GroupedData], DataFrame]:
    """Return a merge function that sums ``columns``."""
    return lambda grouped: grouped.agg(
        *(expr(f"sum({name}) AS {name}") for name in columns)
    )


def merge_by_max(*columns: str) -> Callable[[GroupedData], DataFrame]:
    """Return a merge function that keeps the maximum row ordered by ``columns``, with nulls sorting lowest."""
    max_sql = f"max(struct({', '.join(columns)})) AS _kept"
    return (
        lambda grouped: grouped.agg(expr(max_sql)).select("*", "_kept.*").drop("_kept")
    )
