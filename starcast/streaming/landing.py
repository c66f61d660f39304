"""Incremental ingestion of rating files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.partitions import union_all
from starcast.sources.text import LoadedRatings, read_loaded_ratings, write_rating_lines
from starcast.storage.merge_table import MergeOnReadTable, add_up
from starcast.storage.versions import VersionedDirectory, format_batch_label
from starcast.streaming.jobs import StreamJob

_COUNT_COLUMNS = ("accepted_lines", "rejected_lines", "null_ratings")


class RatingFileLoader(StreamJob):
    """Loads each new file into a ratings table and a quarantine table, and maintains per-file statistics.

    Expects a stream from ``sources.text.stream_lines``. Files must appear atomically, for example by a rename.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._batches = VersionedDirectory(spark, f"{folder}/lines")
        schema = f"file_name string, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, stars double"
        self._tally = MergeOnReadTable(
            spark,
            f"{folder}/tally",
            schema,
            ["file_name"],
            add_up(*_COUNT_COLUMNS, "stars"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self._batches.has_batch(batch_id):
            with self._batches.new_version(format_batch_label(batch_id)) as path:
                write_rating_lines(batch, path)
        # Count the stored rows to avoid parsing twice and to keep the statistics consistent with the tables.
        ratings, quarantine = read_loaded_ratings(self.spark, self._batches.current())
        accepted = ratings.selectExpr(
            "file_name",
            "1L AS accepted_lines",
            "bigint(rating IS NULL) AS null_ratings",
            "rating AS stars",
        )
        rejected = quarantine.selectExpr("file_name", "1L AS rejected_lines")
        self._tally.upsert(
            union_all([accepted, rejected]).fillna(0, _COUNT_COLUMNS), batch_id
        )

    def loaded(self) -> LoadedRatings:
        """Return the ratings and quarantine tables for all committed batches."""
        return read_loaded_ratings(
            self.spark, *(version.path for version in self._batches.versions())
        )

    def result(self) -> DataFrame:
        avg_rating_sql = (
            "try_divide(stars, accepted_lines - null_ratings) AS avg_rating"
        )
        return self._tally.read().selectExpr(
            "file_name", *_COUNT_COLUMNS, avg_rating_sql
        )
