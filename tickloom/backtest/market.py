"""Select the option contracts for each run and load their intraday prices.

Each slot has one or two ``expiries``. Its ``contracts`` array lists the call and then the put for each
expiry, and a contract's index in that array is its *series*.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    expr,
    get,
    pmod,
    struct,
    to_date,
    when,
    xxhash64,
)

from tickloom.functions.arrays import last_offset_sql
from tickloom.functions.clock import day_range_bounds
from tickloom.functions.money import nearest_strike
from tickloom.operators.bars import COMPLETENESS_ORDER, has_prices
from tickloom.operators.contracts import (
    CHAIN_KEY,
    EXPIRY_TYPES,
    build_expiry_calendar,
    next_listed_expiry,
    build_option_chain,
    tradable_expiry,
)
from tickloom.relational.joins import lookup_join, selective_join, spread
from tickloom.sources.periods import Source, read_periods
from tickloom.storage.workspace import materialize_with_metrics

MAX_SERIES = 2 * len(EXPIRY_TYPES)

_LOOKAHEAD_PASSES = 4
LOOKAHEAD = 2**_LOOKAHEAD_PASSES

_STRIKE_DAY_KEY = ("strike", "trade_date", "underlying")
_RUNS_PER_SALT = 500


class SlotPlan(NamedTuple):
    """Materialized ``slots`` with their contracts, plus the statistics used by downstream scans and joins."""

    slots: DataFrame
    n_series: int
    n_slots: int
    first_day: date | None
    last_day: date | None


def select_contracts(
    slots: DataFrame, instrument_master: DataFrame, by_expiry_type: bool = False
) -> SlotPlan:
    """Add the at-the-money ``strike``, ``expiries`` and ``contracts``, with nulls for any that are not listed.

    Uses the nearest expiry, or both the weekly and monthly expiries if ``by_expiry_type`` is set.
    """
    trade_date = col("trade_date")
    expiries = (
        [tradable_expiry(trade_date, expiry_type) for expiry_type in EXPIRY_TYPES]
        if by_expiry_type
        else [next_listed_expiry("trade_date")]
    )
    selections = lookup_join(
        slots, build_expiry_calendar(instrument_master), "underlying", "left"
    ).select(
        *slots.columns,
        nearest_strike(col("spot_entry"), col("step")).alias("strike"),
        array(*expiries).alias("expiries"),
        array().cast("array<string>").alias("contracts"),
    )
    chain = build_option_chain(instrument_master, "description", call="call", put="put")
    for offset in range(len(expiries)):
        joined = lookup_join(
            selections.withColumn("expiry", get("expiries", offset)),
            chain,
            CHAIN_KEY,
            "left",
        )
        selections = joined.withColumn(
            "contracts", concat("contracts", array("call", "put"))
        ).select(selections.columns)
    materialized, stats = materialize_with_metrics(
        selections, "slot-plan", count("*"), F.min(trade_date), F.max(trade_date)
    )
    return SlotPlan(materialized, 2 * len(expiries), *stats)


def with_option_prices(runs: DataFrame, plan: SlotPlan, fo_bars: Source) -> DataFrame:
    """Join each run to the intraday price arrays of its selected contracts; see :func:`price_paths`.

    ``first_bar`` and ``last_bar`` are the offsets of the run's entry and end in those arrays. To handle skew,
    the runs of a hot slot are salted and its prices are replicated once per salt. Few option bars are ever at
    the money, so the plan is used to filter the bar table at scan time, before any shuffle.
    """
    salt_count = ceil(col("sharers") / _RUNS_PER_SALT)
    strikes = plan.slots.groupBy(*_STRIKE_DAY_KEY, "contracts").agg(
        F.max(salt_count).alias("salts")
    )
    required_contracts = strikes.selectExpr(
        *_STRIKE_DAY_KEY, "salts", "posexplode(contracts) AS (series, name)"
    )
    paths = (
        read_periods(
            fo_bars, "datetime", day_range_bounds(plan.first_day, plan.last_day)
        )
        .filter(has_prices())
        .withColumn("trade_date", to_date("datetime"))
        .transform(
            selective_join,
            required_contracts,
            ["name", "trade_date"],
            plan.n_slots * plan.n_series,
        )
        .transform(price_paths, [*_STRIKE_DAY_KEY, "salts"], plan.n_series)
    )
    replicated_paths = paths.selectExpr(
        "* EXCEPT (salts)", "explode(sequence(0, salts - 1)) AS salt"
    )
    salted_runs = runs.withColumn("salt", pmod(xxhash64("config_id"), salt_count))
    join_key = [*_STRIKE_DAY_KEY, "salt"]
    # Use a sort-merge join: rows holding a full day of prices are too wide to broadcast efficiently.
    joined = spread(salted_runs, *join_key).join(
        spread(replicated_paths, *join_key).hint("merge"), join_key, "left"
    )
    return joined.drop("sharers", "salt").selectExpr(
        "*",
        "int(array_position(times, entry_ts)) - 1 AS first_bar",
        f"{last_offset_sql('times', '<= end_ts')} AS last_bar",
    )


def price_paths(bars: DataFrame, key: list[str], n_series: int) -> DataFrame:
    """Collect the bars of each ``series`` into parallel arrays, one row per ``key`` (which must include the date).

    ``times`` lists the timestamps at which any series has a bar, so its length is bounded by the bars in a day.
    ``bars`` holds each series' prices in integer hundredths, which are as exact as decimals and much cheaper:

    - ``high`` and ``low``, null where the contract has no bar;
    - ``high_ahead`` and ``low_ahead``, their rolling max and min over the next ``LOOKAHEAD`` offsets;
    - ``close``, forward-filled across gaps, and ``latest``, the offset of the bar it was taken from.
    """
    series_cols = [f"series{index}" for index in range(n_series)]
    bar_version = struct(*COMPLETENESS_ORDER)
    return (
        bars.groupBy("datetime", *key)
        .agg(
            *(
                F.max(when(col("series") == index, bar_version)).alias(name)
                for index, name in enumerate(series_cols)
            )
        )
        .selectExpr(
            *key,
            f"struct(datetime, {', '.join(map(_prices_in_hundredths_sql, series_cols))}) AS moment",
        )
        .transform(spread, *key)
        .groupBy(*key)
        .agg(expr("sort_array(collect_list(moment)) AS day"))
        .selectExpr("*", *map(_bar_offsets_sql, series_cols))
        .selectExpr("*", *map(_forward_filled_offsets_sql, series_cols))
        .selectExpr(
            *key,
            "day.datetime AS times",
            f"array({', '.join(map(_price_arrays_sql, series_cols))}) AS bars",
        )
    )


def _prices_in_hundredths_sql(series: str) -> str:
    return ", ".join(
        f"bigint({series}.{price} * 100) AS {series}_{price}"
        for price in ("high", "low", "close")
    )


def _bar_offsets_sql(series: str) -> str:
    return f"filter(sequence(0, size(day) - 1), bar -> day[bar].{series}_close IS NOT NULL) AS {series}_offsets"


def _forward_filled_offsets_sql(series: str) -> str:
    previous_offset = (
        f"get({series}_offsets, {last_offset_sql(f'{series}_offsets', '< bar')})"
    )
    return f"transform(day, (moment, bar) -> if(moment.{series}_close IS NULL, {previous_offset}, bar)) AS {series}_latest"


def _price_arrays_sql(series: str) -> str:
    def lookahead_sql(price: str, extreme_fn: str) -> str:
        # Each pass doubles the size of the window that an element covers.
        shifts = ", ".join(str(2**power) for power in range(_LOOKAHEAD_PASSES))
        return f"""aggregate(array({shifts}), day.{series}_{price}, (near, shift) ->
            zip_with(near, slice(near, shift + 1, size(near)), (here, there) -> {extreme_fn}(here, there)))"""

    return f"""named_struct(
        'high', day.{series}_high,
        'low', day.{series}_low,
        'high_ahead', {lookahead_sql("high", "greatest")},
        'low_ahead', {lookahead_sql("low", "least")},
        'close', transform({series}_latest, bar -> day[bar].{series}_close),
        'latest', {series}_latest
    )"""
