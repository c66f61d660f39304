"""Stateful jobs that evict state as event time advances, without dropping late events.

The clock is the maximum ``received_at`` seen so far, so device clock skew cannot advance it. Spark's
built-in watermarks drop late data, so these jobs instead keep their state in a small table of open
rows, which each batch replaces. Rows that the clock has passed move to an upsert table, where late
events can still update them.
"""

from abc import abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.sources.tables import filter_rated
from starcast.storage import files
from starcast.storage.merge_table import MergeOnReadTable
from starcast.storage.versions import Version, VersionedDirectory, format_batch_label
from starcast.streaming.jobs import FeedJob

# The clock value before the first event, in Unix seconds.
MIN_EVENT_TIME = -(2**62)


class BatchState(NamedTuple):
    """The state after a batch: the ``clock``, the rows still ``open``, and its ``changes`` to the closed rows."""

    clock: int
    open: DataFrame
    changes: DataFrame


class EventTimeJob(FeedJob):
    """A job over rated events that keeps open rows in state and evicts them to the ``closed`` table.

    Each batch writes its new state, and then upserts the changes recorded in it. That upsert commits
    the batch, so readers never see duplicate or missing rows.
    """

    def __init__(self, spark: SparkSession, folder: str, closed: MergeOnReadTable):
        super().__init__(spark, folder)
        self.closed = closed
        self._states = VersionedDirectory(spark, f"{folder}/state")

    @abstractmethod
    def advance(
        self, previous_state: BatchState, events: DataFrame, clock: int
    ) -> DataFrame:
        """Return all rows open at ``clock`` and the changes to closed rows, distinguished by ``is_open``."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self._states.has_batch(batch_id):
            previous_state = self._read(self._states.latest())
            (clock,) = batch.selectExpr(
                f"greatest(unix_seconds(max(received_at)), {previous_state.clock}L)"
            ).first()
            with self._states.new_version(format_batch_label(batch_id)) as path:
                state_df = self.advance(previous_state, filter_rated(batch), clock)
                schema = StructType.fromDDL(f"{self.closed.schema}, is_open boolean")
                state_df.to(schema).write.partitionBy("is_open").parquet(path)
                files.write_text(self.spark, f"{path}/_clock", str(clock))
        self.closed.upsert(self._read(self._states.latest()).changes, batch_id)

    def state(self) -> BatchState:
        """Return the state as of the last committed batch."""
        committed = (
            version
            for version in self._states.newest_first()
            if self.closed.has_batch(version.batch_id)
        )
        return self._read(next(committed, None))

    def open_and_closed(self) -> DataFrame:
        """Return the open and closed rows as of the same batch, even while the stream is running."""
        while True:
            commit = self.closed.latest_commit()
            combined = self.state().open.unionByName(self.closed.read())
            if commit == self.closed.latest_commit():
                return combined

    def _read(self, version: Version | None) -> BatchState:
        def read_partition(is_open: str) -> DataFrame:
            paths = [f"{version.path}/is_open={is_open}"] if version else []
            existing_paths = (path for path in paths if files.exists(self.spark, path))
            return self.spark.read.schema(self.closed.schema).parquet(*existing_paths)

        clock = (
            int(files.read_text(self.spark, f"{version.path}/_clock"))
            if version
            else MIN_EVENT_TIME
        )
        return BatchState(clock, read_partition("true"), read_partition("false"))
