"""Wall-clock date and time helpers. All results are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    expr,
    lit,
    pmod,
    substring,
    to_date,
    window,
)

from tickloom.functions.text import is_full_match

SECONDS_PER_DAY = 24 * 3600
SESSION_OPEN_SECONDS = 9 * 3600 + 15 * 60
SESSION_CLOSE_SECONDS = 15 * 3600 + 30 * 60
CLOCK_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_period(timestamp_col: str, start: date | None, end: date | None) -> Column:
    """Build a ``start <= timestamp_col < end`` predicate that supports pushdown. None means unbounded."""
    start_filter = (
        lit(True)
        if start is None
        else col(timestamp_col) >= timestamp_ntz_literal(start)
    )
    return (
        start_filter
        if end is None
        else start_filter & (col(timestamp_col) < timestamp_ntz_literal(end))
    )


def day_range_bounds(
    first_day: date | None, last_day: date | None
) -> tuple[date | None, date | None]:
    """Convert an inclusive date range to half-open ``[start, end)`` bounds."""
    return first_day, (
        last_day + timedelta(days=1) if last_day and last_day < date.max else None
    )


def month_bounds(day: date) -> tuple[date, date]:
    """Return the half-open ``[start, end)`` bounds of the month containing ``day``."""
    month_start = day.replace(day=1)
    return month_start, (month_start + timedelta(days=31)).replace(day=1)


def in_date_range(
    timestamp_col: str, first_day: date | None, last_day: date | None
) -> Column:
    return in_period(timestamp_col, *day_range_bounds(first_day, last_day))


def is_clock_time(text: Column) -> Column:
    """Check whether ``text`` is a valid HH:mm:ss time. Strings in this format sort chronologically."""
    return is_full_match(text, CLOCK_TIME_PATTERN)


def combine_date_time(day: Column, clock_time: Column) -> Column:
    """Combine a date and an HH:mm:ss time into a timestamp."""
    return concat(day.cast("string"), lit(" "), clock_time).try_cast("timestamp_ntz")


def format_clock_time(timestamp: Column) -> Column:
    """Format a timestamp as HH:mm:ss."""
    return substring(timestamp.cast("string"), 12, 8)


def format_month(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM, the partition value used by stored tables."""
    return date_format(timestamp, "yyyy-MM")


def seconds_interval(seconds: Column | float) -> Column:
    """Convert a number of seconds to an interval."""
    return expr("INTERVAL 1 SECOND") * seconds


def millis_between(start: Column, end: Column) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return ((end - start) * 1000).cast("long")


def bucket_start(timestamp: Column, bucket_seconds: Column | int) -> Column:
    """Floor a non-null ``timestamp`` to the start of its time bucket of length ``bucket_seconds``.

    Each day's buckets are aligned to the 09:15 session open.
    """
    if isinstance(bucket_seconds, int) and SECONDS_PER_DAY % bucket_seconds == 0:
        offset = SESSION_OPEN_SECONDS % bucket_seconds
        return window(
            timestamp, f"{bucket_seconds} seconds", startTime=f"{offset} seconds"
        )["start"]
    midnight = to_date(timestamp).cast("timestamp_ntz")
    second_of_day = (timestamp - midnight).cast("long")
    return midnight + seconds_interval(
        second_of_day - pmod(second_of_day - SESSION_OPEN_SECONDS, lit(bucket_seconds))
    )
