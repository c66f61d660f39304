"""Resolve "not modified" revisit records in a web archive to their original content.

On an HTTP 304 response, a crawler stores a revisit record with no body. Its content comes from the
latest earlier full response for the same canonical URL, provided that their cache validators match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    get,
    isnull,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)

from starcast.llm.urls import canonical_url
from starcast.operators.ranking import with_running_total
from starcast.operators.skew import salt_for
from starcast.storage.scratch import materialize

# Headers that a 304 may update (RFC 9110, 15.4.5). None of them describes the stored payload or the connection.
REFRESHED_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_IS_FULL_RESPONSE = (
    "record_type = 'response' AND status IN (200, 203) AND truncated IS NOT TRUE"
)
_IS_REVISIT = """record_type = 'revisit' AND endswith(profile, '/server-not-modified')
    OR record_type IN ('revisit', 'response') AND status = 304 OR record_type = 'unreadable'"""


def resolve_revisits(
    records: DataFrame, refreshed_headers: Sequence[str] = REFRESHED_HEADERS
) -> DataFrame:
    """Resolve the not-modified revisits in ``records``, which must have the ``warc.read_records`` schema.

    Returns each revisit's ``record_id``, ``url``, ``captured_at`` and ``outcome``, plus the ``response_id``
    and ``response_at`` of the response it was validated against. The outcome is one of:

    - ``resolved``: the ETags match (weak comparison) or, if either is missing, the Last-Modified dates do.
      ``status``, ``payload`` and ``headers`` come from the response, with the revisit's
      ``refreshed_headers`` taking precedence. These three columns are null for all other outcomes.
    - ``changed``: the validator differs, so the version the server referred to is not in the archive.
    - ``unverified``: the revisit and the response have no validator in common.
    - ``no_response``: there is no strictly earlier full response, or the revisit has no URL or timestamp.
    - ``unreadable``: the row represents a corrupt part of the archive, which may have contained revisits.

    Timestamp ties between responses are broken by the highest record id. Every revisit produces one row,
    including duplicates and revisits with a null id. Null headers are treated as empty, payloads are never
    truncated, and other columns are ignored regardless of name. Input without revisits returns an empty result.
    """
    filtered_df = records.filter(f"({_IS_FULL_RESPONSE}) OR ({_IS_REVISIT})").select(
        monotonically_increasing_id().alias("row"),
        expr(f"({_IS_FULL_RESPONSE}) IS TRUE").alias("is_full"),
        canonical_url(col("url")).alias("resource"),
        *("record_id", "record_type", "url", "captured_at", "status", "payload"),
        coalesce("headers", array()).alias("headers"),
    )
    # Materialize so the archives are read only once. Column pruning skips the payloads until the final join.
    captures_df = materialize(filtered_df, compression="zstd")
    revisit_struct = struct(
        "record_id", "record_type", "url", "captured_at", "headers"
    ).alias("revisit")
    revisits_df = captures_df.filter("NOT is_full").select("row", revisit_struct)
    matched_df = materialize(
        revisits_df.join(_match_latest_earlier_responses(captures_df), "row", "left")
    )

    joined_df = _join_responses(
        matched_df, captures_df.filter("is_full").drop("record_type")
    )
    joined_df = joined_df.withColumn("outcome", _resolution_outcome())
    content_cols = {
        "status": col("status"),
        "headers": _merge_headers(refreshed_headers),
        "payload": col("payload"),
    }
    return joined_df.select(
        *("revisit.record_id", "revisit.url", "revisit.captured_at", "outcome"),
        col("record_id").alias("response_id"),
        col("captured_at").alias("response_at"),
        *(
            when(col("outcome") == "resolved", value).alias(name)
            for name, value in content_cols.items()
        ),
    )


def _match_latest_earlier_responses(captures_df: DataFrame) -> DataFrame:
    """As-of join revisits to their latest earlier response, returning ``row`` and ``response_row`` for each match.

    Captures are range-partitioned and sorted by URL and time, so even a single hot URL is split across tasks.
    The running count of responses at a revisit is then the serial number of the response it refers to.
    """
    sort_cols = ["resource", "captured_at", "is_full", "record_id", "row"]
    timeline_df = captures_df.withColumn(
        "record_id", when(col("is_full"), col("record_id"))
    ).select(*sort_cols)
    valid_df = timeline_df.dropna(subset=["resource", "captured_at"])
    numbered_df = with_running_total(
        valid_df, sort_cols, col("is_full").cast("long"), "serial"
    )
    responses_df = numbered_df.filter("is_full").selectExpr(
        "serial", "resource", "row AS response_row"
    )
    return (
        numbered_df.filter("NOT is_full")
        .join(responses_df, ["serial", "resource"])
        .select("row", "response_row")
    )


def _join_responses(matched_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Attach responses with a salted join that shuffles payloads once and replicates heavily revisited ones."""
    salt = salt_for(matched_df, "response_row", "row")
    replicated_df = responses_df.withColumnRenamed("row", "response_row").withColumn(
        "salt", explode(salt.all_of_key)
    )
    return matched_df.withColumn("salt", salt.of_row).join(
        replicated_df.hint("merge"), ["response_row", "salt"], "left"
    )


def _get_header(headers_col: str, name: str) -> Column:
    return get(F.filter(headers_col, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _resolution_outcome() -> Column:
    header_cols = ("revisit.headers", "headers")
    new_etag, old_etag = (
        regexp_replace(_get_header(column, "etag"), "^W/", "") for column in header_cols
    )
    new_date, old_date = (
        _get_header(column, "last-modified") for column in header_cols
    )
    validators_match = coalesce(new_etag == old_etag, new_date == old_date)
    validation_outcome = (
        when(validators_match, "resolved")
        .when(~validators_match, "changed")
        .otherwise("unverified")
    )
    unreadable_case = when(col("revisit.record_type") == "unreadable", "unreadable")
    return unreadable_case.when(isnull("response_row"), "no_response").otherwise(
        validation_outcome
    )


def _merge_headers(refreshed_headers: Sequence[str]) -> Column:
    allowed_names = [name.lower() for name in refreshed_headers]
    updated_headers = F.filter(
        "revisit.headers", lambda header: lower(header["name"]).isin(allowed_names)
    )

    def is_retained(old: Column) -> Column:
        name = lower(old["name"])
        return ~(
            name.isin(allowed_names)
            & exists("revisit.headers", lambda new: lower(new["name"]).eqNullSafe(name))
        )

    return concat(F.filter("headers", is_retained), updated_headers)
