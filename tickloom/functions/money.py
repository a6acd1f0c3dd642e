"""Exact arithmetic on prices and amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    lit,
    nullifzero,
    try_divide,
    when,
    zeroifnull,
)

PRICE_TYPE = "decimal(12,2)"
AMOUNT_TYPE = "decimal(18,2)"


def nearest_strike(spot: Column, step: Column) -> Column:
    """Round ``spot`` to the nearest multiple of ``step``, using half-even rounding.

    Returns null unless ``step`` is positive.
    """
    return when(step > 0, bround(spot / step).cast("long") * step)


def safe_int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero. Returns null if the divisor is zero."""
    return call_function("div", dividend, nullifzero(lit(divisor)))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Perform floating-point division. Returns null if the divisor is zero."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``. Returns 0 if no rows match."""
    return zeroifnull(F.sum(when(condition, value)))
