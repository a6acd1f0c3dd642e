"""Classify ticks as usable, unpriced or price spikes using a centred rolling median.

Most instrument-days are small, so one shuffle and sort handles both deduplication and the rolling median.

That window would skew the busiest instrument onto a few tasks, so large days are split into time slices. A tick
whose whole window lies within its slice is evaluated there. The first and last few ticks of every slice then go
through a second, much smaller per-day window, which gives boundary ticks the same neighbours as in the full day.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    isnull,
    lag,
    lead,
    to_date,
    when,
    xxhash64,
)

from tickloom.functions.clock import bucket_start
from tickloom.operators.ticks import INSTRUMENT_KEY, deduplicate_priced_ticks

KEPT = "kept"
SPIKE = "spike"
NO_PRICE = "no_price"
TICK_COLUMNS = ("seq", "segment", "instrument_id", "ts", "price", "quantity")

MEDIAN_WINDOW_RADIUS = 5
SPIKE_FACTOR = 5
SLICE_SECONDS = 900

# An instrument-day with this many rows, including duplicates, is about 1 MB, which is too small to cause task skew.
MAX_UNSLICED_DAY_ROWS = 2**14

_DAY_HASH_BITS = 20
_INSTRUMENT_DAY_KEY = (*INSTRUMENT_KEY, "day")


def classify_ticks(
    ticks: DataFrame,
    radius: int = MEDIAN_WINDOW_RADIUS,
    factor: int = SPIKE_FACTOR,
    slice_seconds: int = SLICE_SECONDS,
    max_unsliced_rows: int = MAX_UNSLICED_DAY_ROWS,
) -> DataFrame:
    """Deduplicate ticks and add a rolling ``median_price`` and an ``outcome``.

    A tick without a positive price is 'no_price' and has no median. For other ticks, the window is the tick itself and
    the ``radius`` nearest priced ticks on each side, ordered by (ts, seq) within its instrument and day. The window
    shrinks symmetrically near the start and end of the day, so a steady trend is never flagged. A tick above
    ``median * factor`` or below ``median / factor`` is a 'spike'; all others are 'kept'.
    """
    if radius < 1 or factor <= 1 or slice_seconds < 1:
        raise ValueError(
            "reach and slice length must be at least 1, and the factor above 1"
        )
    small_days, large_days = _split_days_by_size(
        ticks.withColumn("day", to_date("ts")), max_unsliced_rows
    )
    medians = _compute_unsliced_medians(small_days, radius).unionByName(
        _compute_sliced_medians(large_days, radius, slice_seconds)
    )

    price = col("price")
    median = col("median_price")
    is_spike = (price > factor * median) | (factor * price < median)
    return medians.withColumn(
        "outcome", when(median.isNull(), NO_PRICE).when(is_spike, SPIKE).otherwise(KEPT)
    )


def _split_days_by_size(
    ticks: DataFrame, max_unsliced_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ticks into small instrument-days with no null ``ts`` or ``seq``, and all other days, which need slicing.

    The days to slice are broadcast as truncated hashes, which caps the broadcast at 2^20 rows for any feed size. A
    small day with a hash collision is also sliced, which does not affect the result.
    """
    day_hash = xxhash64(*_INSTRUMENT_DAY_KEY).bitwiseAND(2**_DAY_HASH_BITS - 1)
    needs_slices = (F.count("*") > max_unsliced_rows) | bool_or(
        isnull("ts") | isnull("seq")
    )
    days_to_slice = (
        ticks.groupBy(*_INSTRUMENT_DAY_KEY)
        .agg(needs_slices.alias("needs_slices"))
        .filter("needs_slices")
    )
    hashes = broadcast(days_to_slice.select(day_hash.alias("listed")).distinct())
    join_condition = day_hash == col("listed")
    return ticks.join(hashes, join_condition, "left_anti"), ticks.join(
        hashes, join_condition, "left_semi"
    )


def _compute_unsliced_medians(ticks: DataFrame, radius: int) -> DataFrame:
    """Deduplicate ticks by comparing adjacent sorted rows, and add ``median_price`` to the priced ones."""
    sort_cols = ("ts", "seq", "price", "quantity")
    day_window = Window.partitionBy(*_INSTRUMENT_DAY_KEY, "is_priced").orderBy(
        *sort_cols
    )
    is_duplicate = reduce(
        and_, (lag(name).over(day_window).eqNullSafe(col(name)) for name in sort_cols)
    )
    flagged_ticks = ticks.withColumn("is_priced", col("price") > 0).withColumn(
        "is_replay", is_duplicate
    )
    medians = _with_rolling_median(
        flagged_ticks.filter("NOT is_replay"), day_window, radius
    )
    return medians.select(
        *TICK_COLUMNS, when(col("is_priced"), col("median_price")).alias("median_price")
    )


def _compute_sliced_medians(
    ticks: DataFrame, radius: int, slice_seconds: int
) -> DataFrame:
    """Deduplicate ticks and add ``median_price`` for days of any size. Duplicates are combined before the first shuffle."""
    sliced_ticks = deduplicate_priced_ticks(ticks).withColumns(
        {"day": to_date("ts"), "slice": bucket_start(col("ts"), slice_seconds)}
    )
    day_window = Window.partitionBy(*_INSTRUMENT_DAY_KEY).orderBy("ts", "seq")
    slice_window = Window.partitionBy(*_INSTRUMENT_DAY_KEY, "slice").orderBy(
        "ts", "seq"
    )

    def has_neighbours(count: int) -> Column:
        return (
            lag("seq", count).over(slice_window).isNotNull()
            & lead("seq", count).over(slice_window).isNotNull()
        )

    flagged_ticks = sliced_ticks.withColumns(
        {"is_inner": has_neighbours(radius), "is_deep": has_neighbours(2 * radius)}
    )
    interior_ticks = _with_rolling_median(flagged_ticks, slice_window, radius).filter(
        "is_inner"
    )
    boundary_ticks = _with_rolling_median(
        flagged_ticks.filter("NOT is_deep"), day_window, radius
    ).filter("NOT is_inner")
    unpriced_ticks = (
        ticks.filter("price IS NULL OR price <= 0").select(*TICK_COLUMNS).distinct()
    )
    return (
        interior_ticks.union(boundary_ticks)
        .select(*TICK_COLUMNS, "median_price")
        .unionByName(unpriced_ticks, allowMissingColumns=True)
    )


def _with_rolling_median(
    ticks: DataFrame, window: WindowSpec, radius: int
) -> DataFrame:
    """Add ``median_price`` over a centred window with an equal number of ticks, at most ``radius``, on each side."""
    offsets = range(1, radius + 1)
    shift_fns = {"before": lag, "after": lead}
    neighbour_cols = {
        f"{side}_{offset}": shift_fns[side]("price", offset).over(window)
        for side in shift_fns
        for offset in offsets
    }
    pair_count_sql = " + ".join(
        f"int(before_{offset} IS NOT NULL AND after_{offset} IS NOT NULL)"
        for offset in offsets
    )
    neighbours_sql = ", ".join(
        f"if(pairs >= {offset}, {side}_{offset}, NULL)"
        for side in shift_fns
        for offset in offsets
    )
    # Nulls from missing pairs sort first, which shifts the median's index.
    median_sql = f"sort_array(array(price, {neighbours_sql}))[{2 * radius} - pairs] AS median_price"
    return (
        ticks.withColumns(neighbour_cols)
        .withColumn("pairs", expr(pair_count_sql))
        .selectExpr(*ticks.columns, median_sql)
    )
