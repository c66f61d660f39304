"""Per-movie rating aggregates over sliding event-time windows of the rating stream."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from starcast.sources.tables import SCHEMAS, filter_rated
from starcast.storage.merge_table import MergeOnReadTable, add_up
from starcast.storage.versions import VersionedDirectory
from starcast.streaming.event_time import EventTimeJob, BatchState

_KEY_COLUMNS = ("window_start", "movie_id")
_MERGE_BY_SUM = add_up("n_rows", "stars", "late_rows")


class WindowConfig(NamedTuple):
    """Window duration (``length``), ``slide`` interval and allowed lateness (``patience``), all in seconds."""

    length: int = 86_400
    slide: int = 21_600
    patience: int = 86_400


class SlidingPopularity(EventTimeJob):
    """Maintains the rating count and mean per movie for each sliding window over ``ts``.

    An event received more than ``patience`` seconds after its ``ts`` is late. It is counted separately in
    ``late_rows`` and written unchanged to a side table. Lateness depends only on the event itself, so batch
    boundaries and restarts never change the result. A window is finalized and evicted from state once any
    further event for it would be late.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: WindowConfig = WindowConfig()
    ):
        if config.length % config.slide:
            raise ValueError(
                f"a window of {config.length} seconds is no multiple of its slide, {config.slide}"
            )
        schema = "window_start bigint, movie_id bigint, n_rows bigint, stars double, late_rows bigint"
        super().__init__(
            spark,
            folder,
            MergeOnReadTable(
                spark, f"{folder}/windows", schema, _KEY_COLUMNS, _MERGE_BY_SUM
            ),
        )
        self._windows = config
        self._late = VersionedDirectory(spark, f"{folder}/late")
        self._is_late = expr(
            f"CAST(unix_micros(received_at) AS DECIMAL(19)) / 1000000 - ts > {config.patience:d}"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._late.append(filter_rated(batch_df).filter(self._is_late), batch_id)
        super().apply(batch_df, batch_id)

    def advance(
        self, previous_state: BatchState, events: DataFrame, stream_time: int
    ) -> DataFrame:
        length, slide, allowed_lateness = self._windows
        # Pre-aggregate events into one pane per slide interval before exploding them into overlapping windows.
        panes = events.groupBy(
            expr(f"ts - pmod(ts, {slide:d}) AS pane"), "movie_id"
        ).agg(
            count_if(~self._is_late).alias("n_rows"),
            F.sum(when(~self._is_late, col("rating"))).alias("stars"),
            count_if(self._is_late).alias("late_rows"),
        )
        window_starts = expr(
            f"explode(sequence(pane - {length - slide:d}, pane, {slide:d}))"
        )
        partial_aggs = (
            panes.withColumn("window_start", window_starts)
            .drop("pane")
            .unionByName(previous_state.open)
        )
        return _MERGE_BY_SUM(partial_aggs.groupBy(*_KEY_COLUMNS)).withColumn(
            "is_open", col("window_start") > stream_time - length - allowed_lateness
        )

    def result(self) -> DataFrame:
        avg_rating_expr = "try_divide(stars, n_rows) AS avg_rating"
        return self.open_and_closed().selectExpr(
            *_KEY_COLUMNS, "n_rows", avg_rating_expr, "late_rows"
        )

    def late_events(self) -> DataFrame:
        """Return the side table, which contains each late event exactly once."""
        return self._late.read_appended(SCHEMAS["rating_feed"])
