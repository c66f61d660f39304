"""Column expressions for parsing and canonicalising URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    trim,
    unhex,
    upper,
    when,
)

# Query parameters that only track the traffic source.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Percent-encoded RFC 3986 unreserved characters: letters, digits and - . _ ~
UNRESERVED_ESCAPE = r"(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_URL_PARTS_PATTERN = (
    r"^\s*(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the path, with A-Z lowercased; empty if there is no ``://``."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the path between the host and the query or fragment; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, so that equivalent URLs compare equal; null if there is no host.

    Drops ``http://`` or ``https://``, credentials, ``www.``, ports 80 and 443, dot segments,
    empty segments, tracking parameters and the fragment. The host is lowercased, percent-encoding
    is normalised, and the remaining query parameters are sorted.
    """
    url_parts = array(
        *(
            regexp_extract(trim(url), _URL_PARTS_PATTERN, group)
            for group in (1, 2, 3, 4)
        )
    )
    # Binding the parts to a lambda variable makes Spark evaluate them once, however often they are referenced.
    return transform(
        array(url_parts),
        lambda parts: _build_canonical_url(parts[0], parts[1], parts[2], parts[3]),
    )[0]


def _build_canonical_url(
    scheme: Column, authority: Column, path: Column, query: Column
) -> Column:
    prefix = when(lower(scheme).isin("", "http", "https"), "").otherwise(
        concat(lower(scheme), lit("://"))
    )
    host = regexp_replace(lower(authority), r"^www\.|\.?(:(80|443)?)?$", "")
    return concat(
        prefix, nullif(host, lit("")), _resolve_path(path), _sort_query_params(query)
    )


def _resolve_path(path: Column) -> Column:
    """Resolve dot segments from right to left, where each ``..`` removes one preceding segment."""

    def make_state(skip_count: Column, suffix: Column) -> Column:
        return struct(skip_count.alias("cancel"), suffix.alias("kept"))

    def prepend_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", make_state(acc.cancel + 1, acc.kept))
            .when(acc.cancel > 0, make_state(acc.cancel - 1, acc.kept))
            .otherwise(make_state(acc.cancel, concat(lit("/"), segment, acc.kept)))
        )

    segments = reverse(split(_normalise_escapes(path), "/"))
    resolved = regexp_replace(
        aggregate(segments, make_state(lit(0), lit("")), prepend_segment).kept,
        "^$",
        "/",
    )
    return when(path.rlike("%|/[./]"), resolved).otherwise(
        concat(lit("/"), btrim(path, lit("/")))
    )


def _sort_query_params(query: Column) -> Column:
    params = split(_normalise_escapes(query), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER)
    )
    sorted_query = regexp_replace(
        array_join(sort_array(filtered_params), "&"), r"(?s)^(?=.)", "?"
    )
    return when(query == "", "").otherwise(sorted_query)


def _normalise_escapes(text: Column) -> Column:
    def normalise_chunk(chunk: Column) -> Column:
        hex_digits = substring(chunk, 2, 2)
        rest = substr(chunk, lit(4))
        return (
            when(
                chunk.rlike(UNRESERVED_ESCAPE),
                concat(unhex(hex_digits).cast("string"), rest),
            )
            .when(
                chunk.rlike("^%[0-9A-Fa-f]{2}"),
                concat(lit("%"), upper(hex_digits), rest),
            )
            .otherwise(chunk)
        )

    normalised = array_join(transform(split(text, "(?=%)"), normalise_chunk), "")
    return when(text.contains("%"), normalised).otherwise(text)
