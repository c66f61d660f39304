"""Version histories (SCD Type 2) and point-in-time joins.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); a null bound is open-ended. A
plain join would pair every row of a key with every version of it before filtering on time. Here both sides
are binned by time and merged in order, so the cost is linear in their combined size and hot keys are spread
across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, unix_micros, when

from starcast.operators.partitions import union_all
from starcast.operators.timeline import RunningAggregate, fold_earlier, fold_later
from starcast.storage.merge_table import merge_by_max
from starcast.storage.scratch import materialize

# Sentinel in epoch microseconds, earlier than any real timestamp.
_MIN_VALID_FROM = -(2**62)


def build_catalogue_history(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every version of each movie, with the movie columns, ``update_id``, ``valid_from`` and ``valid_to``.

    Rows of ``movies`` are the initial versions and have a null ``valid_from``. An update overwrites the whole record
    at its ``changed_at``, even with null or unchanged values. For simultaneous updates, the highest id is kept.
    """
    deduplicated_updates = merge_by_max("update_id", "title", "genres")(
        updates.groupBy("movie_id", "changed_at")
    )
    versions = union_all(
        [
            movies,
            materialize(deduplicated_updates).withColumnRenamed(
                "changed_at", "valid_from"
            ),
        ]
    )
    return with_valid_to(
        versions.select(*movies.columns, "update_id", "valid_from"), "movie_id"
    )


def with_valid_to(versions: DataFrame, key: str) -> DataFrame:
    """Add ``valid_to``, set to the ``valid_from`` of the next version with the same ``key``."""
    return fold_later(
        versions, key, _start(), valid_to=RunningAggregate(F.min, col("valid_from"))
    )


def join_point_in_time(
    df: DataFrame,
    time_col: str,
    versions: DataFrame,
    key: str,
    match_col: str = "listed",
) -> DataFrame:
    """Left-join each row to the version of its ``key`` that is valid at the timestamp in ``time_col``.

    A key's versions must not overlap, but may have gaps. The boolean column ``match_col`` indicates whether a
    version matched, and is always false for a null timestamp. Both inputs are read several times.
    """
    version_columns = versions.drop(key).columns
    version = struct(_start().alias("start"), struct(*version_columns).alias("entry"))
    # Shift each version back by one microsecond, so that it precedes a row timestamped exactly at its start.
    version_events = versions.filter("(valid_from < valid_to) IS NOT FALSE").select(
        key, (_start() - 1).alias("_moment"), version.alias("_version")
    )
    row_events = df.withColumn(
        "_moment", coalesce(unix_micros(time_col), lit(_MIN_VALID_FROM - 1))
    )
    merged = fold_earlier(
        union_all([row_events, version_events]),
        key,
        col("_moment"),
        _latest=RunningAggregate(F.max, col("_version")),
    )
    is_valid = expr(
        f"_latest IS NOT NULL AND ({time_col} < _latest.entry.valid_to) IS NOT FALSE"
    )
    matched_columns = (
        when(is_valid, col("_latest.entry")[name]).alias(name)
        for name in version_columns
    )
    return merged.filter("_version IS NULL").select(
        *df.columns, is_valid.alias(match_col), *matched_columns
    )


def _start() -> Column:
    return coalesce(unix_micros("valid_from"), lit(_MIN_VALID_FROM))
