"""Schemas and readers for the input tables. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
ID_COLUMNS = ("user_id", "movie_id")
# Maximum files per micro-batch, so that a stream interrupted during a backlog loses little progress.
FILES_PER_BATCH = 1000

# ``ts`` is Unix seconds throughout.
SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_feed": "event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint, received_at timestamp",
    "movie_updates": "update_id bigint, movie_id bigint, title string, genres string, changed_at timestamp",
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, ts bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids schema inference from the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source only accepts a single file if the path is a glob, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def filter_rated(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null rating, so that sums and counts cover the same rows."""
    return ratings.filter("rating IS NOT NULL")
