"""Deduplication of redelivered events without unbounded streaming state.

Duplicates can arrive arbitrarily late, so a watermark would either drop or double-count some events.
However, a duplicate keeps the ``received_at`` of its first delivery. Event ids are therefore stored on
disk, partitioned by that day, and each batch reads only the partitions for the days it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from starcast.operators.sizes import fits_broadcast
from starcast.storage import files
from starcast.storage.scratch import materialize

_RECEIVED_DAY_EXPR = "floor(unix_seconds(received_at) / 86400) AS day"


class SeenIdStore:
    """Stores seen event ids with the id of the batch that first delivered them, partitioned by UTC day.

    A batch reads only the entries of earlier batches. Partial output from a failed attempt therefore
    cannot affect its retry, and the store needs no commit protocol.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ``batch_df``, drop events recorded by earlier batches, and materialize the result."""
        events = materialize(batch_df.dropDuplicates(["event_id"]), self._spark)
        if not (
            existing_partitions := set(files.list_names(self._spark, self._folder))
        ):
            return events
        partitions = existing_partitions.intersection(
            f"day={day}"
            for (day,) in events.selectExpr(_RECEIVED_DAY_EXPR).distinct().collect()
        )
        reader = self._spark.read.schema("event_id bigint, batch_id bigint")
        seen_ids = reader.parquet(
            *(f"{self._folder}/{partition}" for partition in partitions)
        ).filter(f"batch_id < {batch_id:d}")
        if fits_broadcast(event_ids := events.select("event_id")):
            seen_ids = seen_ids.join(broadcast(event_ids), "event_id", "left_semi")
        return materialize(events.join(seen_ids, "event_id", "left_anti"))

    def record(self, events: DataFrame, batch_id: int) -> None:
        """Append the ids of a batch's deduplicated events to the store."""
        entries = events.selectExpr(
            "event_id", f"{batch_id:d}L AS batch_id", _RECEIVED_DAY_EXPR
        )
        entries.hint("rebalance", "day").write.partitionBy("day").parquet(
            self._folder, mode="append"
        )
