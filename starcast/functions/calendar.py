"""Extract date and time fields from Unix epoch seconds, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, expr, hour, lit, month, year


def utc_timestamp(seconds: str) -> Column:
    """Return the UTC time as a ``TIMESTAMP_NTZ``."""
    return expr(f"timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00')")


def utc_date(seconds: str) -> Column:
    """Return the UTC date."""
    return expr(f"date_from_unix_date(CAST(floor({seconds} / 86400) AS INT))")


def utc_year(seconds: str) -> Column:
    """Return the UTC year."""
    return year(utc_date(seconds))


def utc_month(seconds: str) -> Column:
    """Return the UTC month, 1 to 12."""
    return month(utc_date(seconds))


def utc_hour(seconds: str) -> Column:
    """Return the UTC hour, 0 to 23."""
    return expr(f"CAST(pmod({seconds}, 86400) DIV 3600 AS INT)")


def local_hour(seconds: str, zone: str) -> Column:
    """Return the hour in ``zone``, such as ``Europe/Athens``, with daylight saving time."""
    return hour(convert_timezone(lit("UTC"), lit(zone), utc_timestamp(seconds)))
