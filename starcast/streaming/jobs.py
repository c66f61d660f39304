"""Base classes for streaming jobs with checkpointing, exactly-once batches and a queryable result."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starcast.session import run_in_parallel
from starcast.storage.scratch import frees_scratch
from starcast.streaming.receipts import SeenIdStore


class StreamJob(ABC):
    """A streaming job that stores its tables and its checkpoint under ``folder``.

    On restart, Spark replays the unfinished batch with the same id and rows. Every write in ``apply``
    is atomic and skipped if that id is already committed, so no data is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's table as of the last committed batch; safe to call while the stream is running."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job; ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.foreachBatch(self._process).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(batch, batch_id)


class FeedJob(StreamJob):
    """A rating feed job that processes each ``event_id`` exactly once, however late it or its duplicates arrive."""

    @frees_scratch
    def _process(self, batch: DataFrame, batch_id: int) -> None:
        seen_ids = SeenIdStore(self.spark, f"{self.folder}/receipts")
        new_events = seen_ids.first_deliveries(batch, batch_id)
        run_in_parallel(
            self.spark,
            lambda step: step(new_events, batch_id),
            (self.apply, seen_ids.record),
        )
