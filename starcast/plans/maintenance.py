"""Table maintenance jobs. Rerunning a job on the same ``output_dir`` is idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.operators import upserts
from starcast.sources.tables import read_table
from starcast.storage.clustered import ClusteredTable
from starcast.storage.scratch import resolve_output_dir

UNBOUNDED_RANGE = (-(2**63), 2**63 - 1)


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's daily batches into the table holding the latest rating per user and movie."""
    table = upserts.open_current_ratings_table(
        spark, resolve_output_dir(spark, output_dir)
    )
    history_df = read_table(spark, data_dir, "ratings")
    upserts.upsert_rating_feed(
        table, history_df, read_table(spark, data_dir, "rating_feed")
    )
    return table.read()


def merge_movie_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert movie updates into the stored catalogue and label each movie as inserted, updated or unchanged."""
    table = upserts.open_catalogue_table(spark, resolve_output_dir(spark, output_dir))
    movies_df = read_table(spark, data_dir, "movies")
    upserts.upsert_movie_updates(
        table, movies_df, read_table(spark, data_dir, "movie_updates")
    )
    return upserts.classify_catalogue_changes(table.read(), movies_df)


def range_readable_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all ratings clustered by movie and time for data skipping, and return them with their ``file_no``."""
    table = ClusteredTable(spark, resolve_output_dir(spark, output_dir))
    table.write(read_table(spark, data_dir, "ratings"), "movie_id", "ts")
    return table.scan()


def read_rating_range(
    spark: SparkSession,
    table_dir: str,
    movies: tuple[int, int] = UNBOUNDED_RANGE,
    times: tuple[int, int] = UNBOUNDED_RANGE,
) -> DataFrame:
    """Read inclusive ranges of movie ids and Unix times from the table written by ``range_readable_ratings``.

    Adds a ``read_cost`` column: the fraction of the table's rows contained in the scanned files.
    """
    result = ClusteredTable(spark, table_dir).read(movie_id=movies, ts=times)
    return result.rows.withColumn("read_cost", lit(result.cost))
