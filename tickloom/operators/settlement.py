"""Settle derivative positions that are still open at contract expiry."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from tickloom.functions import codes
from tickloom.functions.clock import day_range_bounds
from tickloom.functions.money import AMOUNT_TYPE, PRICE_TYPE
from tickloom.operators.bars import COMPLETENESS_ORDER, has_prices
from tickloom.operators.instruments import get_latest_listings
from tickloom.operators.positions import fills
from tickloom.relational.joins import lookup_join, possible_matches
from tickloom.relational.screening import first_rejection_reason
from tickloom.sources.periods import Source, read_periods
from tickloom.storage.workspace import materialize_with_metrics

SETTLEMENT_KEY = ("account_id", "instrument_id", "product_type")
DERIVATIVES_EXCHANGE = codes.SEGMENTS[codes.DERIVATIVES]

_CONTRACT_TERM_COLUMNS = (
    "underlying",
    "expiry",
    "instrument_type",
    "strike_price",
    "option_type",
    "spot_name",
)


def get_contract_terms(master: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each derivative's terms from its latest master row that has all the fields needed for settlement.

    ``spot_name`` identifies the bars whose close settles the contract. It comes from the watchlist and defaults to the underlying.
    """
    is_option = isnotnull("strike_price") & col("option_type").isin(*codes.OPTION_TYPES)
    term_cols = (
        "name",
        "contract_expiration",
        "instrument_type",
        "strike_price",
        "option_type",
    )
    complete_listings = (
        master.filter(col("exchange_segment") == DERIVATIVES_EXCHANGE)
        .filter((col("instrument_type") == codes.FUTURE) | is_option)
        .dropna(subset=["name", "contract_expiration"])
        .selectExpr("exchange_instrument_id AS instrument_id", "updated_at", *term_cols)
    )
    latest_listings = get_latest_listings(complete_listings, ["instrument_id"])
    terms = lookup_join(
        latest_listings, watchlist.select("name", "spot_name"), "name", "left"
    ).withColumns(
        {
            "expiry": to_date("contract_expiration"),
            "spot_name": coalesce("spot_name", "name"),
        }
    )
    return terms.withColumnRenamed("name", "underlying").select(
        "instrument_id", *_CONTRACT_TERM_COLUMNS
    )


def settle_expiries(
    positions: DataFrame,
    terms: DataFrame,
    equity_bars: Source,
    today: date,
    since: date | None = None,
) -> DataFrame:
    """Return one row per position open at the end of its expiry date, for expiries from ``since`` through ``today``.

    ``level`` is the underlying's last close on that date. ``settle_price`` is that level for a future and the
    intrinsic value for an option. ``cash`` is ``net_qty * settle_price``, so a short position pays. Fills after expiry
    are ignored. Positions that cannot be settled have a ``reason``: 'no_closing_level', or 'no_terms' for an open
    position whose instrument is missing from ``terms`` and whose expiry is therefore unknown.
    """
    expiry = col("expiry")
    cutoff_date = coalesce("expiry", lit(today))
    open_positions = (
        lookup_join(
            fills(positions).filter(col("exchange") == DERIVATIVES_EXCHANGE),
            terms,
            "instrument_id",
            "left",
        )
        .filter(
            cutoff_date.between(since or cutoff_date, today)
            & (to_date("entry_date") <= cutoff_date)
        )
        .groupBy(*SETTLEMENT_KEY, *_CONTRACT_TERM_COLUMNS)
        .agg(F.sum(col("sign") * col("quantity").cast("long")).alias("net_qty"))
        .filter("net_qty != 0")
    )
    open_positions, (n_open, *expiry_range) = materialize_with_metrics(
        open_positions, "expiring", count("*"), F.min(expiry), F.max(expiry)
    )

    join_key = ["spot_name", "expiry"]
    bars = read_periods(
        equity_bars, "datetime", day_range_bounds(*expiry_range)
    ).filter(has_prices())
    spot_bars = bars.withColumns(
        {"spot_name": col("name"), "expiry": to_date("datetime")}
    )
    last_close = F.max(struct("datetime", *COMPLETENESS_ORDER))["close"].alias("level")
    closing_levels = (
        possible_matches(spot_bars, open_positions, join_key, n_open)
        .groupBy(join_key)
        .agg(last_close)
    )

    level = col("level")
    intrinsic_value = expr(
        f"greatest(if(option_type = {codes.CALL}, level - strike_price, strike_price - level), 0)"
    )
    settle_price = (
        when(level.isNull() | (col("instrument_type") == codes.FUTURE), level)
        .otherwise(intrinsic_value)
        .cast(PRICE_TYPE)
    )
    return lookup_join(open_positions, closing_levels, join_key, "left").select(
        *SETTLEMENT_KEY,
        "underlying",
        expiry,
        "net_qty",
        level,
        settle_price.alias("settle_price"),
        (col("net_qty") * settle_price).cast(AMOUNT_TYPE).alias("cash"),
        first_rejection_reason(
            no_terms=expiry.isNull(), no_closing_level=level.isNull()
        ).alias("reason"),
    )
