"""Upserts from change feeds into the current ratings and catalogue tables.

Both tables keep the maximum row per key under a fixed ordering. Upserts are therefore idempotent and
independent of batching and arrival order, and an interrupted run can safely be restarted.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_date

from starcast.functions.calendar import utc_date
from starcast.operators.partitions import union_all
from starcast.sources.tables import RATING_COLUMNS, filter_rated
from starcast.storage.merge_table import MergeOnReadTable, merge_by_max

_KEEP_LATEST_RATING = merge_by_max("ts", "event_id", "rating")
_KEEP_LATEST_ENTRY = merge_by_max("changed_at", "update_id", "title", "genres")


def open_current_ratings_table(spark: SparkSession, table_dir: str) -> MergeOnReadTable:
    """Open the table of each user's current rating per movie.

    The row with the latest ``ts`` is kept. Ties are broken by the highest ``event_id``, so feed events
    take precedence over historical rows, where it is null, and then by the highest rating.
    """
    schema = (
        "user_id bigint, movie_id bigint, rating double, ts bigint, event_id bigint"
    )
    return MergeOnReadTable(
        spark, table_dir, schema, ("user_id", "movie_id"), _KEEP_LATEST_RATING
    )


def compute_current_ratings(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the ratings that the current ratings table would hold after upserting ``feed``, without writing them."""
    return _KEEP_LATEST_RATING(
        filter_rated(union_all([history, feed])).groupBy("user_id", "movie_id")
    ).select(*RATING_COLUMNS)


def upsert_rating_feed(
    table: MergeOnReadTable,
    history: DataFrame,
    feed: DataFrame,
    days_per_commit: int = 31,
) -> None:
    """Initialize ``table`` from ``history`` if it is new, then upsert ``feed`` by UTC date of ``received_at``.

    A backlog is processed in batches of ``days_per_commit`` days. Null ratings are ignored, not treated as deletes.
    """
    table.initialize(
        filter_rated(history).withColumn("event_id", lit(None).cast("bigint"))
    )
    events = filter_rated(feed)
    days = (
        events.select(unix_date(utc_date("unix_seconds(received_at)")))
        .distinct()
        .collect()
    )
    for batch in batched(sorted(day for (day,) in days), days_per_commit):
        start, end = (
            f"timestamp_seconds({day * 86400})" for day in (batch[0], batch[-1] + 1)
        )
        table.upsert(events.filter(f"received_at >= {start} AND received_at < {end}"))


def open_catalogue_table(spark: SparkSession, table_dir: str) -> MergeOnReadTable:
    """Open the catalogue table, which keeps the latest update per movie, breaking ties by the highest ``update_id``."""
    schema = "movie_id bigint, title string, genres string, update_id bigint, changed_at timestamp"
    return MergeOnReadTable(spark, table_dir, schema, ("movie_id",), _KEEP_LATEST_ENTRY)


def compute_current_catalogue(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the records that the catalogue table would hold after upserting ``updates``, without writing them."""
    return _KEEP_LATEST_ENTRY(union_all([movies, updates]).groupBy("movie_id")).select(
        *movies.columns
    )


def upsert_movie_updates(
    table: MergeOnReadTable, movies: DataFrame, updates: DataFrame
) -> None:
    """Initialize ``table`` from ``movies`` if it is new, then upsert ``updates``, each of which is a full record."""
    table.initialize(
        movies.selectExpr(
            "*", "bigint(NULL) AS update_id", "CAST(NULL AS TIMESTAMP) AS changed_at"
        )
    )
    table.upsert(updates)


def classify_catalogue_changes(current: DataFrame, original: DataFrame) -> DataFrame:
    """Compare each current record with ``original`` and add its ``status``: inserted, updated or unchanged."""
    before = original.selectExpr("movie_id", "struct(title, genres) AS before")
    status_sql = """CASE WHEN before IS NULL THEN 'inserted'
                     WHEN title <=> before.title AND genres <=> before.genres THEN 'unchanged'
                     ELSE 'updated' END AS status"""
    return current.join(before, "movie_id", "left").selectExpr(
        "movie_id", "title", "genres", "update_id", status_sql
    )
