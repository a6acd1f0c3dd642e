"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, no matter how many times ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``value`` for ``select`` so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter once per reference.
    Spark does not push a filter below the generator that produces its input.
    """
    return explode(array(value))


def evaluate_fields_once(struct: Column) -> Column:
    """Like :func:`evaluate_once`, but expand a struct into one column per field.

    Prefer this to chaining ``evaluate_once`` calls: Spark 4.1 can lose a column when it prunes a struct below them.
    """
    return inline(array(struct))


def last_offset_sql(sorted_array: str, comparison: str) -> str:
    """Build SQL that binary-searches an ascending array for the last offset within an upper bound, or -1 if none.

    Both arguments are SQL fragments, e.g. ``last_offset_sql("times", "<= end_ts")``.
    """
    return f"""
        aggregate(
            transform(sequence(int(log2(greatest(size({sorted_array}), 1))), 0), power -> shiftleft(1, power)),
            -1,
            (found, stride) -> if(get({sorted_array}, found + stride) {comparison}, found + stride, found)
        )"""
