"""Parser for the JSON Lines rating feed, whose schema varies by producer.

Each line is parsed into a ``VARIANT``, so there is no schema inference and malformed lines cannot fail the
load. Each column is read from the first of its aliases present, and all other fields are preserved unchanged.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_keys,
    size,
    sort_array,
    to_variant_object,
    transform_keys,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from starcast.sources.tables import SCHEMAS
from starcast.storage import files

# The envelope object in which some producers nest fields, and each column's aliases in order of precedence.
ENVELOPE_FIELD = "subject"
FIELD_ALIASES = {
    "event_id": ("event_id",),
    "user_id": ("user_id", f"{ENVELOPE_FIELD}.user_id"),
    "movie_id": ("movie_id", f"{ENVELOPE_FIELD}.movie_id"),
    "rating": ("rating", "stars"),
    "ts": ("ts",),
    "received_at": ("received_at",),
}
REQUIRED_FIELDS = ("event_id", "user_id", "movie_id", "ts", "received_at")

_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(\.[0-9]++)?([eE][+-]?[0-9]{1,2})?\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]++)?"
)
_FIELD_MAP_TYPE = "map<string, variant>"


class LoadedFeed(NamedTuple):
    """Valid lines as typed ``events``, and quarantined raw lines with a ``reason``; both include ``file_name``."""

    events: DataFrame
    quarantine: DataFrame


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line``, setting ``reason`` if it is not a single JSON object or lacks a valid ID or timestamp.

    Numbers may be encoded as strings. ``received_at`` is an ISO timestamp, in UTC unless it has an offset. A
    non-numeric rating becomes null, and its JSON text is preserved in ``unread_rating``. The variant column
    ``unknown`` holds all other fields, with envelope fields flattened to ``subject.<name>``, and
    ``unknown_fields`` lists their names; both are null if there are none.
    """
    fields = col("fields")
    resolved_df = _with_parsed_fields(lines).withColumns(
        {
            column: coalesce(
                *(when(map_contains_key(fields, name), name) for name in aliases),
                lit(aliases[0]),
            )
            for column, aliases in FIELD_ALIASES.items()
        }
    )
    extras_df = resolved_df.withColumn(
        "others",
        map_filter(fields, lambda name, _: ~name.isin(*map(col, FIELD_ALIASES))),
    )
    strings_df = extras_df.withColumns(
        {column: fields[col(column)].try_cast("string") for column in FIELD_ALIASES}
    )
    has_unknown = size("others") > 0
    rating = _cast_if_matches("rating", _NUMBER_PATTERN, "double")
    typed_df = strings_df.withColumns(
        {
            column: _cast_if_matches(column, _INTEGER_PATTERN, "bigint")
            for column in ("event_id", "user_id", "movie_id", "ts")
        }
        | {
            "rating": rating,
            "received_at": _parse_timestamp("received_at"),
            "unknown_fields": when(
                has_unknown, array_join(sort_array(map_keys("others")), ",")
            ),
            "unknown": when(has_unknown, to_variant_object("others")),
            "unread_rating": when(rating.isNull(), col("rating")),
        }
    )
    reasons = (
        when(isnull(column), f"no usable {column}") for column in REQUIRED_FIELDS
    )
    reason = coalesce(when(fields.isNull(), "not one JSON object"), *reasons)
    return typed_df.withColumn("reason", reason).drop("fields", "others")


def write_feed_lines(lines: DataFrame, path: str) -> LoadedFeed:
    """Parse ``lines`` and write the typed events and the quarantined lines under ``path`` in a single pass."""
    is_accepted = isnull("reason")
    status_columns = {
        "accepted": is_accepted,
        "raw_line": when(~is_accepted, col("raw_line")),
    }
    parse_feed_lines(lines).withColumns(status_columns).write.partitionBy(
        "accepted"
    ).parquet(path)
    for value in ("true", "false"):
        files.make_dirs(lines.sparkSession, f"{path}/accepted={value}")
    return read_loaded_feed(lines.sparkSession, path)


def read_loaded_feed(spark: SparkSession, path: str) -> LoadedFeed:
    """Read the events and quarantined lines that ``write_feed_lines`` wrote under ``path``."""
    extra_columns_ddl = (
        "unknown_fields string, unknown variant, unread_rating string, file_name string"
    )
    return LoadedFeed(
        spark.read.schema(f"{SCHEMAS['rating_feed']}, {extra_columns_ddl}").parquet(
            f"{path}/accepted=true"
        ),
        spark.read.schema("file_name string, raw_line string, reason string").parquet(
            f"{path}/accepted=false"
        ),
    )


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` map with the envelope flattened; it is null unless the line is a single JSON object."""
    # The parser ignores trailing content. To detect it, parse the line inside an array, followed by a sentinel.
    sentinel = xxhash64("raw_line")
    wrapped_json = concat(lit("["), "raw_line", lit(","), sentinel, lit("]"))
    wrapped_df = lines.withColumn("sealed", try_parse_json(wrapped_json))
    is_single_value = try_variant_get("sealed", "$[1]", "bigint") == sentinel
    parsed_df = wrapped_df.withColumn(
        "outer",
        when(is_single_value, try_variant_get("sealed", "$[0]", _FIELD_MAP_TYPE)),
    )

    envelope = col("outer")[ENVELOPE_FIELD].try_cast(_FIELD_MAP_TYPE)
    nested = transform_keys(
        envelope, lambda name, _: concat(lit(f"{ENVELOPE_FIELD}."), name)
    )
    can_flatten = isnotnull("nested") & ~arrays_overlap(
        map_keys("outer"), map_keys("nested")
    )
    flattened = map_concat(
        map_filter("outer", lambda name, _: name != ENVELOPE_FIELD), "nested"
    )
    fields = when(can_flatten, flattened).otherwise(col("outer"))
    return parsed_df.withColumn("nested", nested).select(
        *lines.columns, fields.alias("fields")
    )


def _cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    return when(col(column).rlike(pattern), col(column).try_cast(data_type))


def _parse_timestamp(column: str) -> Column:
    as_utc = when(
        col(column).rlike(rf"{_TIMESTAMP_PATTERN}\z"),
        concat(column, lit("Z")).try_cast("timestamp"),
    )
    return coalesce(
        _cast_if_matches(
            column,
            rf"{_TIMESTAMP_PATTERN}(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)\z",
            "timestamp",
        ),
        as_utc,
    )
