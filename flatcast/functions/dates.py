"""Date and time helpers. Timestamps are interpreted in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_ordinal(date: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return year(date) * 12 + month(date)


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Extract the ``month_num`` and ``year`` features from a date."""
    return {"month_num": month(date), "year": year(date)}


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
