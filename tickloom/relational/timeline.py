"""Skew-resistant running aggregates and as-of joins.

A window partitioned only by key sends all rows of a busy instrument or order to one task. Instead,
each key's rows are split into time slices. Each slice is aggregated, the few partial aggregates are
accumulated per key, and every slice is then processed independently, starting from its carry-in value.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tickloom.functions.clock import bucket_start
from tickloom.relational.joins import (
    lookup_join,
    possible_matches,
    with_bloom_filter_flag,
)
from tickloom.storage.workspace import materialize

SLICE_SECONDS = 3600


class RunningAggregate(NamedTuple):
    """An input value and an aggregate function that can merge its own partial results, like ``F.sum`` or ``F.max``."""

    aggregate: Callable[[str], Column]
    value: Column


def with_preceding_aggregates(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    tie_break: Sequence[str],
    slice_seconds: int = SLICE_SECONDS,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` over the strictly preceding rows of the same key.

    Rows are ordered by the non-null ``time``, then by ``tie_break``. The first row of each key gets nulls.
    """
    return with_running_aggregates(
        df,
        key,
        [time, *tie_break],
        bucket_start(col(time), slice_seconds),
        False,
        **aggregates,
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    slice_expr: Column,
    inclusive: bool,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` over each key's preceding rows, including the current row if ``inclusive``.

    The first column of ``order`` must be non-null, and ``slice_expr`` must bucket it into coarser ranges.
    """

    def build_window_columns(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: spec.aggregate(name).over(running_window)
            for name, spec in aggregates.items()
        }

    sliced = df.withColumn("_slice", slice_expr).withColumns(
        {name: spec.value for name, spec in aggregates.items()}
    )
    carry_in = (
        sliced.groupBy(*key, "_slice")
        .agg(*(spec.aggregate(name).alias(name) for name, spec in aggregates.items()))
        .withColumns(
            build_window_columns(Window.partitionBy(*key).orderBy("_slice"), -1)
        )
        .dropna(how="all", subset=list(aggregates))
    )
    # A carry-in row has null sort columns, so it sorts first within its slice.
    return (
        sliced.unionByName(carry_in, allowMissingColumns=True)
        .withColumns(
            build_window_columns(
                Window.partitionBy(*key, "_slice").orderBy(*order),
                0 if inclusive else -1,
            )
        )
        .filter(isnotnull(order[0]))
        .drop("_slice")
    )


def join_asof(
    requests: DataFrame,
    facts: DataFrame,
    key: Sequence[str],
    time: str,
    slice_seconds: int = SLICE_SECONDS,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Join each request to the running ``aggregates`` over the facts with its key, at or before its time.

    Both DataFrames must have the ``key`` and ``time`` columns. Requests without matching facts get nulls. ``facts``
    is read once. ``requests`` is read several times, so materialize it first if it is expensive to compute.
    """
    slice_expr = bucket_start(col(time), slice_seconds)
    request_keys = requests.select(*key, time).dropna().withColumn("_asked", lit(True))
    values = (spec.value.alias(name) for name, spec in aggregates.items())
    fact_values = facts.filter(isnotnull(time)).select(*key, time, *values)
    timeline = (
        _prune_and_coarsen_facts(fact_values, request_keys, key, time, slice_expr)
        .unionByName(request_keys, allowMissingColumns=True)
        .groupBy(*key, time)
        .agg(
            F.max("_asked").alias("_asked"),
            *(spec.aggregate(name).alias(name) for name, spec in aggregates.items()),
        )
    )
    merge_aggregates = {
        name: RunningAggregate(spec.aggregate, col(name))
        for name, spec in aggregates.items()
    }
    asof_values = with_running_aggregates(
        materialize(timeline, "timeline"),
        key,
        [time],
        slice_expr,
        True,
        **merge_aggregates,
    ).filter("_asked")
    return lookup_join(requests, asof_values.drop("_asked"), [*key, time], "left")


def _prune_and_coarsen_facts(
    facts: DataFrame,
    request_keys: DataFrame,
    key: Sequence[str],
    time: str,
    slice_expr: Column,
) -> DataFrame:
    """Drop facts with unrequested keys, and truncate timestamps to the slice start in slices without requests.

    Results are unchanged, but most slices then aggregate to a single row before the shuffle.
    """
    sliced = possible_matches(facts, request_keys, key).withColumn("_slice", slice_expr)
    flagged = with_bloom_filter_flag(
        sliced,
        request_keys.withColumn("_slice", slice_expr),
        [*key, "_slice"],
        "_is_fine",
    )
    coarsened_time = when(col("_is_fine"), col(time)).otherwise(col("_slice"))
    return flagged.withColumn(time, coarsened_time).select(facts.columns)
