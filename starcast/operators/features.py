"""Feature engineering for ratings: movie attributes, calendar features, and user and movie activity counts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starcast.functions import calendar
from starcast.functions.catalogue import release_year
from starcast.operators.joins import lookup
from starcast.operators.rating_blocks import (
    Block,
    BlockRows,
    Columns,
    RatingBlocks,
    may_exceed_broadcast_threshold,
)
from starcast.session import run_in_parallel
from starcast.sources.tables import ID_COLUMNS, filter_rated
from starcast.storage.scratch import materialize

NUMERIC_FEATURES = (
    "user_count",
    "movie_count",
    "movie_age",
    "rating_month",
    "rating_hour",
)


def with_catalogue(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres``, null for unknown movies. A duplicate catalogue entry duplicates its ratings."""
    return lookup(ratings, movies.select("movie_id", "title", "genres")).select(
        *ratings.columns, "title", "genres"
    )


def extract_movie_attributes(movies: DataFrame) -> DataFrame:
    """Return ``movie_id``, ``genres`` and the ``release_year`` parsed from the title."""
    return movies.select(
        "movie_id", "genres", release_year("title").alias("release_year")
    )


def with_movie_features(
    ratings: DataFrame, movies: DataFrame, keep_ts: bool = True
) -> DataFrame:
    """Add ``genres`` and ``movie_age``. Titles are parsed once per movie and dropped before the join.

    ``ts`` is the least compressible column. If ``keep_ts`` is false, it is dropped and only its year goes through the join.
    """
    if keep_ts:
        return with_movie_age(lookup(ratings, extract_movie_attributes(movies))).select(
            *ratings.columns, "genres", "movie_age"
        )
    joined = lookup(
        ratings.withColumn("_year", calendar.utc_year("ts")).drop("ts"),
        extract_movie_attributes(movies),
    )
    return joined.select(
        *ratings.drop("ts").columns, "genres", expr("_year - release_year AS movie_age")
    )


def with_movie_age(rows: DataFrame) -> DataFrame:
    """Replace ``release_year`` with ``movie_age`` as of the UTC year of ``ts``. The age may be negative."""
    return rows.withColumn(
        "movie_age", calendar.utc_year("ts") - col("release_year")
    ).drop("release_year")


def with_month_and_hour(rows: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``rating_month`` in UTC, and ``rating_hour`` in the time zone ``zone``."""
    hour = calendar.utc_hour("ts") if zone == "UTC" else calendar.local_hour("ts", zone)
    return rows.withColumns(
        {"rating_month": calendar.utc_month("ts"), "rating_hour": hour}
    )


def with_calendar_features(rows: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add the UTC timestamp, date, year, month and hour of ``ts``, and its ``local_hour`` in ``zone``."""
    return rows.withColumns(
        {
            "rated_at": calendar.utc_timestamp("ts"),
            "rating_date": calendar.utc_date("ts"),
            "rating_year": calendar.utc_year("ts"),
            "rating_month": calendar.utc_month("ts"),
            "rating_hour": calendar.utc_hour("ts"),
            "local_hour": calendar.local_hour("ts", zone),
        }
    )


def compute_activity_counts(rows: DataFrame) -> list[DataFrame]:
    """Return the materialized tables (``user_id``, ``user_count``) and (``movie_id``, ``movie_count``)."""

    def count_by_entity(entity: str) -> DataFrame:
        return materialize(
            rows.groupBy(f"{entity}_id").agg(expr(f"count(*) AS {entity}_count"))
        )

    return run_in_parallel(rows.sparkSession, count_by_entity, ("user", "movie"))


def with_activity_counts(
    rows: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Add ``user_count`` and ``movie_count``: the row counts per id in ``reference_df``, which defaults to ``rows``.

    The counts are aggregated and joined back, since a window function would send all rows of a hot movie to one task.
    They are null for ids missing from ``reference_df``.
    """
    if reference_df is None and may_exceed_broadcast_threshold(rows):
        return _with_block_activity_counts(rows)
    counts = compute_activity_counts(rows if reference_df is None else reference_df)
    return lookup(rows, *counts).select(*rows.columns, "user_count", "movie_count")


def with_explored_features(
    rows: DataFrame, zone: str = "UTC", without: Sequence[str] = ()
) -> DataFrame:
    """Add the remaining ``NUMERIC_FEATURES`` to rows that have ``movie_age``, computing counts over ``rows``.

    Counting shuffles every column of a large table, so list unneeded columns in ``without`` to drop them first.
    """
    return with_activity_counts(with_month_and_hour(rows, zone).drop(*without))


def with_all_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``genres`` and the ``NUMERIC_FEATURES`` to the non-null ratings, with at most one shuffle per join key."""
    rated = filter_rated(ratings)
    joined = lookup(
        rated, extract_movie_attributes(movies), *compute_activity_counts(rated)
    )
    feature_columns = (
        "genres",
        "movie_age",
        "rating_month",
        "rating_hour",
        "user_count",
        "movie_count",
    )
    return with_month_and_hour(with_movie_age(joined)).select(
        *ratings.columns, *feature_columns
    )


def _with_block_activity_counts(rows: DataFrame) -> DataFrame:
    """Add both counts with one shuffle of packed ``rows``, where lookup joins would need two on every read."""

    def count_by_key(block: Block, keys: Sequence[str]) -> dict[str, np.ndarray]:
        return {key: BlockRows(block).sums(key)[None] for key in keys}

    def build_count_column(block: Block, key: str) -> pa.Array:
        (totals,) = block.totals(
            key, totals_name, lambda: count_by_key(block, [key])[key]
        )
        return pa.array(totals, mask=np.asarray(block.values(key).is_null())).take(
            block.column(key)
        )

    def append_counts(block: Block) -> Columns:
        return [
            *map(block.original, columns),
            *(build_count_column(block, key) for key in ID_COLUMNS),
        ]

    blocks = RatingBlocks(rows, ID_COLUMNS, merge_copies=False)
    columns = rows.columns
    totals_name = blocks.add_up(count_by_key, ID_COLUMNS)
    schema = (
        rows.schema.toNullable().add("user_count", "long").add("movie_count", "long")
    )
    return blocks.map(append_counts, schema, [(key, totals_name) for key in ID_COLUMNS])
