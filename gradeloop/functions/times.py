"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Bounds of the years 1 to 9999, in seconds since the epoch.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def time_bucket(timestamp: str, seconds: int) -> Column:
    """Return the index of the timestamp's epoch-aligned tumbling window of length `seconds`."""
    return expr(f"floor(unix_seconds({timestamp}) / {seconds:d})")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"
    )


def add_seconds(timestamp: str, seconds: str) -> Column:
    """Add `seconds` to a timestamp, rounding to the nearest microsecond.

    The result is capped at the end of the year 9999 to avoid overflow.
    """
    offset_micros = (
        f"CAST(round(least({seconds}, {MAX_EPOCH_SECONDS}) * 1000000) AS BIGINT)"
    )
    shifted = f"timestamp_micros(least(unix_micros({timestamp}) + {offset_micros}, {MAX_EPOCH_SECONDS * 1_000_000}))"
    return expr(f"IF({timestamp} IS NULL OR {seconds} IS NULL, NULL, {shifted})")


def from_micros(micros: int | None) -> datetime | None:
    """Convert a collected `unix_micros` value to a UTC datetime."""
    if micros is None:
        return None
    return _EPOCH + timedelta(microseconds=micros)


def to_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to a `unix_micros` value."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)
