"""Strict string parsers. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    find_in_set,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)
from pyspark.sql.types import DataType, StringType, TimestampNTZType

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?)?"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including newlines."""
    return btrim(text, lit(" \t\r\n\f\v"))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_full_match_group(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group if the entire string matches ``pattern``; otherwise return an empty string."""
    return regexp_extract(text, rf"\A(?:{pattern})\z", group)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date or timestamp as ``timestamp_ntz``, ignoring any time zone offset.

    A plain cast would also accept strings truncated after the year or month.
    """
    return when(
        is_full_match(text, _ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def make_date_from_month_name(day: Column, month_name: Column, year: Column) -> Column:
    """Build a date from a day, a case-insensitive three-letter month and a year. Invalid dates become null."""
    month = find_in_set(lower(month_name), lit(",".join(MONTHS).lower()))
    return concat_ws("-", year, month.cast("string"), day).try_cast("date")


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse one field of a delimited line as ``data_type``. Empty or malformed values become null."""
    if isinstance(data_type, StringType):
        return null_if_empty(text)
    if isinstance(data_type, TimestampNTZType):
        return parse_iso_timestamp(text)
    return text.try_cast(data_type.simpleString())
