"""Date and time helpers. Days and months are computed in UTC, regardless of session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

from bindery.functions.columns import ColumnLike, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# The first and the last millisecond of the years 1 to 9999.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def utc_date(instant: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: ColumnLike) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def utc_hour(instant: ColumnLike) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def date_key(date: ColumnLike) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def format_year_month(date: ColumnLike) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date, "yyyy-MM")


def month_name(date: ColumnLike) -> Column:
    """Return the full English name of a date's month."""
    return date_format(date, "MMMM")


def day_name(date: ColumnLike) -> Column:
    """Return the full English name of a date's weekday."""
    return date_format(date, "EEEE")


def is_weekend(date: ColumnLike) -> Column:
    """Return true if the date is a Saturday or Sunday."""
    return weekday(date) >= 5


def calendar_months_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def from_epoch_millis(millis: ColumnLike) -> Column:
    """Convert epoch milliseconds to a timestamp; return null outside the UTC years 1 to 9999."""
    millis = as_column(millis)
    in_range = millis.between(*EPOCH_MILLIS_RANGE)
    return when(in_range, timestamp_millis(millis))
