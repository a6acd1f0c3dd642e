"""Reconciliation checks across bars, ticks, orders and positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    greatest,
    isnull,
    lit,
    size,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tickloom.functions import codes
from tickloom.operators.instruments import get_watched_indices
from tickloom.operators.positions import booked_rows
from tickloom.operators.ticks import deduplicate_priced_ticks
from tickloom.relational.joins import lookup_join
from tickloom.relational.ordering import first_per_group
from tickloom.storage.workspace import materialize


def find_bar_gaps(
    fo_bars: DataFrame, equity_bars: DataFrame, master: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Summarise, per contract and day, the timestamps where the underlying index has a bar but the contract does not.

    Distinct bar timestamps are collected into one array per instrument and day. Its size is bounded by
    the session length (375 for one-minute bars), regardless of duplicate bars.
    """
    indices = get_watched_indices(watchlist).select("underlying", "spot_name")
    listings = lookup_join(
        master.selectExpr("name AS underlying", "description AS name"),
        indices,
        "underlying",
    )
    contracts = materialize(
        first_per_group(listings, ["name"], ["underlying"]), "index-contracts"
    )

    def collect_bar_times(
        bars: DataFrame, instruments: DataFrame, *group_cols: str
    ) -> DataFrame:
        return (
            lookup_join(
                bars.filter("datetime IS NOT NULL AND close IS NOT NULL"),
                instruments,
                "name",
            )
            .groupBy(to_date("datetime").alias("trade_date"), *group_cols)
            .agg(collect_set("datetime").alias("times"))
        )

    actual = collect_bar_times(fo_bars, contracts, "name", "underlying", "spot_name")
    expected = collect_bar_times(
        equity_bars, indices.selectExpr("spot_name AS name").distinct(), "name"
    )
    expected = expected.selectExpr(
        "name AS spot_name", "trade_date", "sort_array(times) AS expected"
    )
    return (
        lookup_join(actual, expected, ["spot_name", "trade_date"], "left")
        .withColumn("expected", coalesce("expected", array()))
        .withColumn("missing", array_except("expected", "times"))
        .select(
            col("name").alias("contract"),
            "trade_date",
            "underlying",
            size("expected").cast("long").alias("expected_bars"),
            size("missing").cast("long").alias("missing_bars"),
            _longest_gap(col("expected"), col("missing"))
            .cast("long")
            .alias("longest_gap"),
            get("missing", 0).alias("first_missing"),
        )
    )


def _longest_gap(expected: Column, missing: Column) -> Column:
    """Count the longest consecutive run of ``missing`` times in ``expected``, in one pass over both sorted arrays."""

    def make_state(
        missing_count: Column, current_gap: Column, longest_gap: Column
    ) -> Column:
        return struct(
            missing_count.alias("found"),
            current_gap.alias("gap"),
            longest_gap.alias("longest"),
        )

    def update_state(acc: Column, ts: Column) -> Column:
        gap_extended = make_state(
            acc.found + 1, acc.gap + 1, greatest(acc.longest, acc.gap + 1)
        )
        gap_reset = make_state(acc.found, lit(0), acc.longest)
        return when(ts == get(missing, acc.found), gap_extended).otherwise(gap_reset)

    initial_state = make_state(lit(0), lit(0), lit(0))
    return when(size(missing) <= 1, size(missing)).otherwise(
        aggregate(expected, initial_state, update_state).longest
    )


def reconcile_ticks_with_bars(
    ticks: DataFrame, fo_bars: DataFrame, master: DataFrame
) -> DataFrame:
    """Compare the tick price range with the bar price range per derivative and day.

    A non-zero ``ticks_outside`` suggests bad prices; a null bar range suggests the instrument's bars are not collected.
    """
    contracts = (
        master.filter(col("exchange_segment") == codes.SEGMENTS[codes.DERIVATIVES])
        .groupBy(col("exchange_instrument_id").alias("instrument_id"))
        .agg(F.min("description").alias("contract"))
    )
    bar_ranges = fo_bars.groupBy(
        col("name").alias("contract"), to_date("datetime").alias("trade_date")
    ).agg(F.min("low").alias("bar_low"), F.max("high").alias("bar_high"))
    bar_ranges = lookup_join(contracts, bar_ranges, "contract").drop("contract")
    priced_ticks = deduplicate_priced_ticks(
        ticks.filter(col("segment") == codes.DERIVATIVES)
    ).withColumn("trade_date", to_date("ts"))
    return (
        lookup_join(priced_ticks, bar_ranges, ["instrument_id", "trade_date"], "left")
        .groupBy("instrument_id", "trade_date", "bar_low", "bar_high")
        .agg(
            count("*").alias("tick_count"),
            F.min("price").alias("tick_low"),
            F.max("price").alias("tick_high"),
            expr("count_if(price < bar_low OR price > bar_high)").alias("outside"),
        )
        .join(contracts, "instrument_id", "left")
        .selectExpr(
            "instrument_id",
            "trade_date",
            "contract",
            "tick_count",
            "tick_low",
            "tick_high",
            "bar_low",
            "bar_high",
            "CASE WHEN bar_low IS NOT NULL AND bar_high IS NOT NULL THEN outside END AS ticks_outside",
        )
    )


def reconcile_orders_with_positions(
    events: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the orders whose filled quantity at the broker differs from the booked quantity."""
    filled = events.groupBy("order_id").agg(
        zeroifnull(F.max("cum_qty")).alias("filled_qty")
    )
    booked = (
        booked_rows(positions, "order_id", "quantity")
        .groupBy("order_id")
        .agg(zeroifnull(F.sum("quantity")).alias("booked_qty"))
    )
    mismatch_type = (
        when(isnull("filled_qty"), "no_order")
        .when(isnull("booked_qty"), "not_booked")
        .when(col("booked_qty") < col("filled_qty"), "under_booked")
        .otherwise("over_booked")
    )
    return (
        filled.join(booked, "order_id", "full")
        .withColumn("problem", mismatch_type)
        .fillna(0, ["filled_qty", "booked_qty"])
        .filter("order_id IS NOT NULL AND filled_qty != booked_qty")
    )
