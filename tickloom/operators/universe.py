"""Select the instruments to collect bars for: futures, options on the strike grid, and watchlist equities."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    lit,
    month,
    struct,
    when,
)

from tickloom.functions import codes
from tickloom.functions.clock import timestamp_ntz_literal, month_bounds
from tickloom.functions.money import PRICE_TYPE
from tickloom.operators.instruments import (
    filter_index_options,
    get_snapshot,
    get_watched_indices,
)
from tickloom.relational.joins import lookup_join
from tickloom.sources.periods import Source, read_periods

# Derivative series to collect and underlyings to exclude.
COLLECTED_SERIES = ("OPTIDX", "FUTIDX", "FUTSTK")
EXCLUDED_UNDERLYINGS = ("FINNIFTY",)

UNIVERSE_COLUMNS = (
    "exchange_segment",
    "instrument_type",
    "exchange_instrument_id",
    "name",
    "description",
    "series",
    "underlying_index_name",
    "contract_expiration",
    "strike_price",
    "option_type",
)

# Generate the grid in blocks so that an outlier strike cannot produce one huge array.
_GRID_BLOCK_SIZE = 10_000

# For this many past years, bars from other months are pruned at scan time. Older bars are read and then filtered.
_SKIPPED_YEARS = 5


def filter_live_contracts(master: DataFrame, today: date) -> DataFrame:
    """Return the contracts in today's snapshot that expire between today and midnight on the first of the month after next."""
    max_expiry = add_months(lit(today.replace(day=1)), 2).cast("timestamp_ntz")
    return get_snapshot(master, today).filter(
        col("contract_expiration").between(timestamp_ntz_literal(today), max_expiry)
    )


def filter_current_month_bars(
    fo_bars: Source, today: date, any_year: bool
) -> DataFrame:
    """Return the bars for the current month, or for that calendar month in every year if ``any_year`` is set."""
    if not any_year:
        return read_periods(fo_bars, "datetime", month_bounds(today))
    years = range(today.year - _SKIPPED_YEARS, today.year + 1)
    (_, first_end), *middle_periods, (last_start, _) = (
        month_bounds(date(year, today.month, 1)) for year in years
    )
    bars = read_periods(
        fo_bars, "datetime", (None, first_end), *middle_periods, (last_start, None)
    )
    return bars.filter(month("datetime") == today.month)


def compute_strike_bounds(
    master: DataFrame,
    fo_bars: Source,
    watchlist: DataFrame,
    today: date,
    any_year: bool = False,
) -> DataFrame:
    """Return each index's ``lowest`` and ``highest`` strike with bars this month, widened to cover its watchlist range."""
    contracts_with_bars = (
        filter_current_month_bars(fo_bars, today, any_year)
        .selectExpr("name AS description")
        .distinct()
    )
    observed_bounds = (
        lookup_join(master, contracts_with_bars, "description", "left_semi")
        .groupBy(col("name").alias("underlying"))
        .agg(
            F.min("strike_price").alias("seen_low"),
            F.max("strike_price").alias("seen_high"),
        )
    )
    return (
        get_watched_indices(watchlist)
        .join(observed_bounds, "underlying", "left")
        .selectExpr(
            "underlying",
            "step",
            "least(seen_low, low) AS lowest",
            "greatest(seen_high, high) AS highest",
        )
    )


def build_strike_grid(bounds: DataFrame) -> DataFrame:
    """Generate each index's strikes from ``lowest`` to ``highest`` by ``step``, skipping indices without a positive step."""
    return (
        bounds.filter("step > 0 AND lowest <= highest")
        .selectExpr("*", "(highest - lowest) div step AS last_rung")
        .selectExpr(
            "*", f"explode(sequence(0, last_rung, {_GRID_BLOCK_SIZE})) AS block"
        )
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {_GRID_BLOCK_SIZE - 1}, last_rung))) AS rung",
        )
        .selectExpr(
            "underlying", f"cast(lowest + rung * step AS {PRICE_TYPE}) AS strike"
        )
    )


def filter_watchlist_equities(master: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the master rows for tradable equities on the watchlist, across all snapshots."""
    tradable_equities = master.filter(
        (col("instrument_type") == codes.EQUITY)
        & col("series").isin(*codes.EQUITY_SERIES)
    )
    return lookup_join(
        tradable_equities,
        watchlist.filter("kind = 'equity'").select("name"),
        "name",
        "left_semi",
    )


def build_instrument_universe(
    master: DataFrame,
    fo_bars: Source,
    watchlist: DataFrame,
    today: date,
    strict: bool = False,
) -> DataFrame:
    """Return today's live futures, live options on the strike grid, and watchlist equities.

    By default, matching is permissive: bars from this calendar month in any year widen the grid, and an option
    may match any index's grid. ``strict`` uses only this year's bars and the grid of the option's own underlying.
    """
    grid = build_strike_grid(
        compute_strike_bounds(master, fo_bars, watchlist, today, any_year=not strict)
    )
    join_key = ["strike_price", "name"] if strict else ["strike_price"]
    strikes = (
        grid.selectExpr("strike AS strike_price", "underlying AS name")
        .select(join_key)
        .distinct()
    )

    is_collected = col("series").isin(*COLLECTED_SERIES) & ~col("name").isin(
        *EXCLUDED_UNDERLYINGS
    )
    live_contracts = filter_live_contracts(master, today).filter(is_collected)
    futures = live_contracts.filter(col("instrument_type") == codes.FUTURE)
    options = lookup_join(
        live_contracts.filter(col("instrument_type") == codes.OPTION),
        strikes,
        join_key,
        "left_semi",
    )
    universe = futures.unionByName(options).unionByName(
        filter_watchlist_equities(master, watchlist)
    )
    return universe.select(*UNIVERSE_COLUMNS).distinct()


def get_feed_names(universe: DataFrame) -> DataFrame:
    """Return one instrument type and name per (segment, instrument_id), the key used by the tick feed."""
    name = when(col("instrument_type") == codes.EQUITY, col("name")).otherwise(
        col("description")
    )
    name_struct = struct(
        "instrument_type", name.isNull().alias("unnamed"), name.alias("instrument_name")
    )
    segment = codes.segment_code(col("exchange_segment")).alias("segment")
    return (
        universe.groupBy(col("exchange_instrument_id").alias("instrument_id"), segment)
        .agg(F.min(name_struct).alias("naming"))
        .select(
            "segment",
            "instrument_id",
            "naming.instrument_type",
            "naming.instrument_name",
        )
    )


def compute_grid_coverage(
    master: DataFrame, fo_bars: Source, watchlist: DataFrame, today: date
) -> DataFrame:
    """Count the live calls and puts listed at each strike of each index's own grid."""

    def count_listed(option_type: int):
        return count_distinct(
            when(col("option_type") == option_type, col("exchange_instrument_id"))
        )

    counts = (
        filter_index_options(filter_live_contracts(master, today))
        .groupBy(col("name").alias("underlying"), col("strike_price").alias("strike"))
        .agg(
            count_listed(codes.CALL).alias("calls"),
            count_listed(codes.PUT).alias("puts"),
        )
    )
    grid = build_strike_grid(compute_strike_bounds(master, fo_bars, watchlist, today))
    return grid.join(counts, ["underlying", "strike"], "left").fillna(
        0, ["calls", "puts"]
    )
