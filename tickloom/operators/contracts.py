"""Option contract selection: resolve at-the-money strikes and the applicable expiry for a date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    date_sub,
    explode,
    expr,
    last_day,
    min_by,
    next_day,
    sequence,
    sort_array,
    to_date,
    when,
)

from tickloom.functions import codes
from tickloom.functions.arrays import last_offset_sql
from tickloom.functions.money import nearest_strike
from tickloom.operators.bars import get_valid_bars
from tickloom.operators.instruments import filter_index_options, get_watched_indices
from tickloom.operators.lookups import UNKNOWN_ID
from tickloom.relational.joins import lookup_join

CHAIN_KEY = ("underlying", "expiry", "strike")

WEEKLY, MONTHLY = EXPIRY_TYPES = ("Weekly", "Monthly")


def build_expiry_calendar(master: DataFrame) -> DataFrame:
    """Collect each index's expiry dates into a sorted ``listed`` array, which grows by about one date a week."""
    return (
        filter_index_options(master)
        .filter("name IS NOT NULL")
        .groupBy(col("name").alias("underlying"))
        .agg(sort_array(collect_set(to_date("contract_expiration"))).alias("listed"))
    )


def next_listed_expiry(date_col: str) -> Column:
    """Return the earliest date in ``listed`` on or after the date in ``date_col``."""
    return expr(f"get(listed, {last_offset_sql('listed', f'< {date_col}')} + 1)")


def with_next_expiry(df: DataFrame, master: DataFrame, date_col: str) -> DataFrame:
    """Add the next ``expiry`` for each row's ``underlying``, or null if none is listed."""
    with_calendar = lookup_join(df, build_expiry_calendar(master), "underlying", "left")
    return with_calendar.withColumn("expiry", next_listed_expiry(date_col)).drop(
        "listed"
    )


def resolve_expiries(master: DataFrame, bars: DataFrame) -> DataFrame:
    """Resolve the weekly and monthly expiry for each index and calendar date in the date range of ``bars``.

    Contracts expire on Thursday, or on Wednesday if that Thursday is not listed. The fallback date may
    also be unlisted, which ``weekly_listed`` and ``monthly_listed`` indicate. ``next_listed`` is always tradable.
    """
    date_range = bars.agg(
        sequence(to_date(F.min("datetime")), to_date(F.max("datetime")))
    ).scalar()
    day = col("calendar_date")
    weekly, monthly = (
        _scheduled_expiry(day, expiry_type) for expiry_type in EXPIRY_TYPES
    )
    return (
        build_expiry_calendar(master)
        .withColumn("period", date_range)
        .withColumn("calendar_date", explode("period"))
        .select(
            "underlying",
            day,
            weekly.alias("weekly_expiry"),
            _is_listed(weekly).alias("weekly_listed"),
            monthly.alias("monthly_expiry"),
            _is_listed(monthly).alias("monthly_listed"),
            next_listed_expiry("calendar_date").alias("next_listed"),
        )
    )


def tradable_expiry(day: Column, expiry_type: str) -> Column:
    """Return the weekly or monthly expiry as in :func:`resolve_expiries`, or null if it is unlisted or has passed."""
    expiry = _scheduled_expiry(day, expiry_type)
    return when(_is_listed(expiry) & (expiry >= day), expiry)


def _scheduled_expiry(day: Column, expiry_type: str) -> Column:
    thursday, wednesday = (
        next_day(date_sub(day, 1), weekday) for weekday in ("THU", "WED")
    )
    if expiry_type == MONTHLY:
        thursday = next_day(date_sub(last_day(thursday), 7), "THU")
        wednesday = date_sub(thursday, 1)
    return when(_is_listed(thursday), thursday).otherwise(wednesday)


def _is_listed(expiry: Column) -> Column:
    return array_contains("listed", expiry)


def build_option_chain(
    master: DataFrame, value_col: str, call: str, put: str
) -> DataFrame:
    """Return the minimum ``value_col`` for calls and for puts per index, expiry and integer strike."""

    def min_for_type(option_type: int) -> Column:
        return F.min(when(col("option_type") == option_type, col(value_col)))

    return (
        filter_index_options(master)
        .filter("strike_price = floor(strike_price)")
        .groupBy(
            col("strike_price").cast("long").alias("strike"),
            to_date("contract_expiration").alias("expiry"),
            col("name").alias("underlying"),
        )
        .agg(min_for_type(codes.CALL).alias(call), min_for_type(codes.PUT).alias(put))
    )


def compute_atm_strikes(equity_bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute the at-the-money strike at each bar's close for every index on the watchlist."""
    indices = get_watched_indices(watchlist).selectExpr(
        "underlying", "spot_name AS name", "step"
    )
    spot_bars = get_valid_bars(
        lookup_join(equity_bars.drop("symbol"), indices, "name", "left_semi")
    )
    strike = nearest_strike(col("close"), col("step")).alias("strike")
    return lookup_join(spot_bars, indices, "name").select(
        "underlying", "datetime", col("close").alias("spot"), strike
    )


def resolve_atm_contracts(
    index_quotes: DataFrame, watchlist: DataFrame, master: DataFrame
) -> DataFrame:
    """Resolve the at-the-money strike, next expiry, and call and put instrument ids for each index quote."""
    indices = (
        get_watched_indices(watchlist)
        .groupBy(col("spot_name").alias("index_name"))
        .agg(
            F.min("underlying").alias("underlying"),
            min_by("step", "underlying").alias("step"),
        )
    )
    with_strike = lookup_join(index_quotes, indices, "index_name", "left").withColumns(
        {
            "spot": col("price"),
            "strike": nearest_strike(col("price"), col("step")),
            "day": to_date("ts"),
        }
    )
    chain = build_option_chain(
        master, "exchange_instrument_id", call="ce_id", put="pe_id"
    )
    return (
        lookup_join(
            with_next_expiry(with_strike, master, "day"), chain, CHAIN_KEY, "left"
        )
        .select(
            "call_id",
            "quote_no",
            "underlying",
            "spot",
            "strike",
            "expiry",
            "ce_id",
            "pe_id",
        )
        .fillna(UNKNOWN_ID, ["ce_id", "pe_id"])
    )
