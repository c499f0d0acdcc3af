"""Strict date parsing and UTC date/time helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_OFFSET = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, returning null for invalid input."""
    return F.when(text.rlike(rf"^{_DAY}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid or has no UTC offset."""
    # Spark only parses an offset when the seconds field is present.
    with_seconds = F.regexp_replace(text, "(T[0-9]{2}:[0-9]{2})([Z+-])", "$1:00$2")
    return F.when(
        text.rlike(rf"^{_DAY}T{_TIME}{_OFFSET}\z"), with_seconds.try_cast("timestamp")
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the number of whole ``bucket_seconds`` intervals from the epoch to ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(time_bucket(timestamp, 86400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_seconds(time_bucket(timestamp, 3600) * 3600)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def format_utc(timestamp: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format ``timestamp`` in UTC using ``pattern``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    # date_format would use the session time zone and shift times that fall in its DST gap.
    formatted = F.to_csv(
        F.struct(utc_ntz.alias("clock")), {"timestampNTZFormat": pattern}
    )
    return F.when(utc_ntz.isNotNull(), formatted)


def format_utc_iso(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``YYYY-MM-DDTHH:MM:SS.ffffff`` in UTC, omitting a zero fraction."""
    return F.replace(
        format_utc(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit(".000000")
    )
