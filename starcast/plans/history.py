"""Point-in-time jobs that keep future data from leaking into features or tests."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import intervals, retention
from starcast.operators.timeline import with_trailing_mean
from starcast.sources.tables import read_table, filter_rated
from starcast.storage.files import write_table
from starcast.storage.scratch import frees_scratch, materialize, resolve_output_dir
from starcast.storage.versions import VersionedDirectory


@frees_scratch
def point_in_time_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each feed event to the catalogue version that was valid when the event was received.

    The ``history`` (SCD Type 2) and ``events`` tables are published together; a rerun replaces both.
    """
    movies_df, updates_df, feed_df = (
        read_table(spark, data_dir, name)
        for name in ("movies", "movie_updates", "rating_feed")
    )
    events_df = materialize(
        feed_df.select("event_id", "movie_id", "received_at").dropDuplicates(
            ["event_id"]
        )
    )
    with VersionedDirectory(
        spark, resolve_output_dir(spark, output_dir)
    ).new_version() as path:
        history_df = write_table(
            intervals.build_catalogue_history(movies_df, updates_df), f"{path}/history"
        )
        joined_df = intervals.join_point_in_time(
            events_df, "received_at", history_df, "movie_id"
        )
        return write_table(joined_df.drop("received_at"), f"{path}/events")


@frees_scratch
def movie_trailing_mean(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Add the movie's previous rating timestamp and its trailing count and mean over ``days`` days to each rating."""
    ratings_df = filter_rated(read_table(spark, data_dir, "ratings"))
    return with_trailing_mean(ratings_df, "movie_id", "ts", "rating", days * 86_400)


@frees_scratch
def approx_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate retained, gained and churned users for each pair of years, to show how fast user effects go stale."""
    return retention.estimate_user_retention(
        retention.build_yearly_user_sketches(read_table(spark, data_dir, "ratings"))
    )
