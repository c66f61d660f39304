"""Per-user sessionization of the rating stream, based on an inactivity gap."""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from starcast.operators.joins import lookup
from starcast.storage.merge_table import MergeOnReadTable, add_up
from starcast.storage.scratch import materialize
from starcast.streaming.event_time import EventTimeJob, BatchState

SESSION_GAP_SECONDS = 1800

_KEY_COLUMNS = ("user_id", "start_ts", "end_ts")


class RatingSessions(EventTimeJob):
    """Maintains the first and last ``ts``, rating count and mean rating of each session.

    A session is closed and evicted from state once stream time, which any user's event can advance, is
    more than ``gap_seconds`` past its end. A late event can start, extend or merge sessions, even closed
    ones, which are retracted by a row with negated totals and then rewritten. The result therefore matches
    a batch job over the same events, regardless of arrival order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        schema = "user_id bigint, start_ts bigint, end_ts bigint, n_rows bigint, stars double"
        super().__init__(
            spark,
            folder,
            MergeOnReadTable(
                spark, f"{folder}/sessions", schema, _KEY_COLUMNS, _apply_retractions
            ),
        )
        self._idle = gap_seconds

    def advance(
        self, previous_state: BatchState, events: DataFrame, stream_time: int
    ) -> DataFrame:
        partial_sessions = aggregate_partial_sessions(events, self._idle)
        reopened = self._within_reach(partial_sessions, previous_state.clock)
        sessions = merge_sessions(
            partial_sessions.unionByName(previous_state.open).unionByName(reopened),
            self._idle,
        )
        retractions = reopened.selectExpr(
            *_KEY_COLUMNS, "-n_rows AS n_rows", "-stars AS stars", "false AS is_open"
        )
        return sessions.withColumn(
            "is_open", col("end_ts") >= stream_time - self._idle
        ).unionByName(retractions)

    def result(self) -> DataFrame:
        return self.open_and_closed().selectExpr(
            *_KEY_COLUMNS, "n_rows", "stars / n_rows AS avg_rating"
        )

    def _within_reach(self, partial_sessions: DataFrame, stream_time: int) -> DataFrame:
        """Materialize the closed sessions that may merge with ``partial_sessions``.

        Only a partial session that starts before ``stream_time`` can merge with a closed one.
        """
        late_by_user = partial_sessions.filter(col("start_ts") < stream_time).groupBy(
            "user_id"
        )
        late_ranges = materialize(
            late_by_user.agg(
                F.min("start_ts").alias("earliest"), F.max("end_ts").alias("latest")
            )
        )
        if late_ranges.isEmpty():
            return partial_sessions.limit(0)
        is_within_gap = f"end_ts >= earliest - {self._idle:d} AND start_ts <= latest + {self._idle:d}"
        return materialize(
            lookup(self.closed.read(), late_ranges)
            .filter(is_within_gap)
            .drop("earliest", "latest")
        )


def aggregate_partial_sessions(ratings: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each user's ratings into time buckets too short to contain a session boundary.

    This partial aggregation reduces even the most active user to a few rows per hour.
    """
    intervals = ratings.selectExpr(
        "user_id", "ts AS start_ts", "ts AS end_ts", "1L AS n_rows", "rating AS stars"
    )
    return _aggregate_session_totals(
        intervals.withColumn(
            "part", expr(f"start_ts - pmod(start_ts, {gap_seconds + 1:d})")
        )
    )


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's partial or complete sessions that overlap or are at most ``gap_seconds`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    previous_end_ts = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "follows_break", col("start_ts") - previous_end_ts > gap_seconds
    )
    return _aggregate_session_totals(
        flagged.withColumn("part", count_if("follows_break").over(user_window))
    )


def _aggregate_session_totals(df: DataFrame) -> DataFrame:
    agg_exprs = (
        "min(start_ts) AS start_ts",
        "max(end_ts) AS end_ts",
        "sum(n_rows) AS n_rows",
        "sum(stars) AS stars",
    )
    return df.groupBy("user_id", "part").agg(*map(expr, agg_exprs)).drop("part")


def _apply_retractions(same_session: GroupedData) -> DataFrame:
    return add_up("n_rows", "stars")(same_session).filter("n_rows != 0")
