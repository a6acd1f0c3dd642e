"""Exchange codes for segments, instrument types and option types."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import when

# Exchange segments: cash market, and futures and options.
CASH, DERIVATIVES = 1, 2
SEGMENTS = {CASH: "NSECM", DERIVATIVES: "NSEFO"}

# Instrument types.
FUTURE, OPTION, EQUITY = 1, 2, 8

# Option types.
CALL, PUT = 3, 4
OPTION_TYPES = {CALL: "CE", PUT: "PE"}

# Series codes for index options and tradable equities.
INDEX_OPTION_SERIES = "OPTIDX"
EQUITY_SERIES = ("EQ", "BE")


def translate(value: Column, pairs: Iterable[tuple]) -> Column:
    """Map ``value`` using (source, target) ``pairs``. Unmapped values become null."""
    (source, target), *remaining_pairs = pairs
    result = when(value == source, target)
    for source, target in remaining_pairs:
        result = result.when(value == source, target)
    return result


def segment_name(code: Column) -> Column:
    return translate(code, SEGMENTS.items())


def segment_code(name: Column) -> Column:
    return translate(name, zip(SEGMENTS.values(), SEGMENTS))


def option_type_name(code: Column) -> Column:
    return translate(code, OPTION_TYPES.items())


def option_type_code(name: Column) -> Column:
    return translate(name, zip(OPTION_TYPES.values(), OPTION_TYPES))


def parse_yes_no(flag: Column) -> Column:
    """Parse a case-insensitive Y/N flag as a boolean. Any other value becomes null."""
    return when(flag.isin("Y", "y"), True).when(flag.isin("N", "n"), False)
