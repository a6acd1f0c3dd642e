"""Build end-of-day statements for every account.

Fills and ticks are first aggregated to one row per position or instrument and day, so the number of days bounds
every window. Positions are forward-filled only while they are open; the remaining days are filled at account level.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lag,
    lead,
    max_by,
    sequence,
    struct,
    to_date,
    when,
)

from tickloom.functions import codes
from tickloom.functions.arrays import last_offset_sql
from tickloom.functions.clock import in_date_range
from tickloom.functions.money import AMOUNT_TYPE
from tickloom.operators.positions import POSITION_KEY, fills
from tickloom.operators.settlement import DERIVATIVES_EXCHANGE, SETTLEMENT_KEY
from tickloom.operators.ticks import INSTRUMENT_KEY
from tickloom.relational.joins import lookup_join, with_bloom_filter_flag
from tickloom.storage.workspace import materialize_with_metrics


def build_daily_statements(
    positions: DataFrame,
    ticks: DataFrame,
    settlements: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return one row per account and day from its first fill onward, where a day is any date with a fill or a tick.

    ``cash`` is cumulative sell value minus buy value. Each of the ``settlements`` with a cash amount adds that amount
    and closes its quantity as of expiry. ``market_value`` values open positions at the instrument's latest tick,
    however stale, falling back to the position's latest fill. ``total_pnl`` is their sum and ``day_pnl`` its daily change.
    Only days from ``first_day`` through ``last_day`` are valued; earlier activity is carried in as an opening balance.
    """
    daily_fills, (n_daily_fills, fill_days) = materialize_with_metrics(
        _aggregate_daily_fills(positions, last_day),
        "position-days",
        count("*"),
        collect_set("trade_date"),
    )
    closing_prices, (tick_days,) = materialize_with_metrics(
        _get_closing_prices(ticks, _with_segment(daily_fills), n_daily_fills, last_day),
        "closes",
        collect_set("trade_date"),
    )
    calendar = _ValuationCalendar(sorted({*fill_days, *tick_days}), first_day)

    settlement_entries = settlements.filter("cash IS NOT NULL").selectExpr(
        *SETTLEMENT_KEY,
        f"'{DERIVATIVES_EXCHANGE}' AS exchange",
        "expiry AS trade_date",
        "-net_qty AS bought",
        "cash",
    )
    changes = calendar.numbered(
        daily_fills.unionByName(settlement_entries, allowMissingColumns=True)
    ).groupBy(*POSITION_KEY, "day")
    changes = changes.agg(
        F.sum("bought").alias("bought"),
        F.sum("cash").alias("cash"),
        F.max("fill").alias("fill"),
    )

    position_window = Window.partitionBy(*POSITION_KEY).orderBy("day")
    holdings = changes.withColumns(
        {
            "net": F.sum("bought").over(position_window),
            "fill": F.max("fill").over(position_window),
        }
    )
    # A closed position is not forward-filled: its row is only needed for that day's cash flow.
    holdings = _with_segment(
        calendar.carried_forward(
            holdings.withColumn("moved_on", col("day")), POSITION_KEY, "net != 0"
        )
    )
    prices = calendar.numbered(closing_prices.filter("price IS NOT NULL")).groupBy(
        *INSTRUMENT_KEY, "day"
    )
    prices = calendar.carried_forward(
        prices.agg(max_by("price", "trade_date").alias("price")), INSTRUMENT_KEY
    )
    active_days = (
        lookup_join(holdings, prices, [*INSTRUMENT_KEY, "day"], "left")
        .groupBy("account_id", "day")
        .agg(
            expr("count_if(net != 0) AS open_positions"),
            expr(f"cast(sum(if(day = moved_on, cash, 0)) AS {AMOUNT_TYPE}) AS cash"),
            expr(
                f"cast(sum(net * coalesce(price, fill.traded_price)) AS {AMOUNT_TYPE}) AS market_value"
            ),
        )
    )

    account_window = Window.partitionBy("account_id").orderBy("day")
    total_pnl = col("total_pnl")
    return (
        active_days.withColumn(
            "cash", F.sum("cash").over(account_window).cast(AMOUNT_TYPE)
        )
        .transform(calendar.carried_forward, ["account_id"])
        .withColumn("total_pnl", (col("cash") + col("market_value")).cast(AMOUNT_TYPE))
        .withColumn(
            "day_pnl",
            (total_pnl - lag(total_pnl, 1, 0).over(account_window)).cast(AMOUNT_TYPE),
        )
        .transform(calendar.dated)
        .select(
            "account_id",
            "trade_date",
            "open_positions",
            "cash",
            "market_value",
            total_pnl,
            "day_pnl",
        )
    )


class _ValuationCalendar:
    """Maps valuation dates to day indices. The preceding day, if any, is index 0 and represents all earlier history."""

    def __init__(self, days: Sequence[date], first_day: date | None):
        n_prior_days = sum(day < first_day for day in days) if first_day else 0
        self._first_shown, days = min(n_prior_days, 1), days[max(n_prior_days - 1, 0) :]
        self._length = len(days)
        # Use a single literal that Spark constant-folds into an array, rather than one expression per day.
        self._days = (
            f"try_cast(split('{','.join(map(str, days))}', ',') AS array<date>)"
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``day``, the index of the first date on or after ``trade_date``, and drop rows that have none."""
        day_index = expr(f"{last_offset_sql(self._days, '< trade_date')} + 1")
        return df.withColumn("day", day_index).filter(col("day") < self._length)

    def carried_forward(
        self, df: DataFrame, key: Sequence[str], condition: str = "true"
    ) -> DataFrame:
        """Forward-fill each row matching ``condition`` over every ``day`` before the next row with the same key."""
        next_row_day = lead("day", 1, self._length).over(
            Window.partitionBy(*key).orderBy("day")
        )
        intervals = df.withColumn(
            "until", when(expr(condition), next_row_day - 1).otherwise(col("day"))
        )
        return intervals.withColumn("day", explode(sequence("day", "until"))).drop(
            "until"
        )

    def dated(self, df: DataFrame) -> DataFrame:
        """Filter to the valuation days and add their ``trade_date``."""
        return df.filter(col("day") >= self._first_shown).withColumn(
            "trade_date", expr(f"{self._days}[day]")
        )


def _aggregate_daily_fills(positions: DataFrame, last_day: date | None) -> DataFrame:
    return (
        fills(positions.filter(in_date_range("entry_date", None, last_day)))
        .groupBy(*POSITION_KEY, to_date("entry_date").alias("trade_date"))
        .agg(
            expr("sum(sign * bigint(quantity)) AS bought"),
            expr(f"cast(sum(-sign * value) AS {AMOUNT_TYPE}) AS cash"),
            F.max(struct("entry_date", "id", "traded_price")).alias("fill"),
        )
    )


def _get_closing_prices(
    ticks: DataFrame, daily_fills: DataFrame, n_daily_fills: int, last_day: date | None
) -> DataFrame:
    """Return the last ``price`` per traded instrument and day. Other ticks collapse to one row per day to record the date."""
    flagged_ticks = with_bloom_filter_flag(
        ticks.filter(in_date_range("ts", None, last_day)),
        daily_fills,
        INSTRUMENT_KEY,
        "is_traded",
        n_daily_fills,
    )
    is_eligible = col("is_traded") & (col("price") > 0)
    instrument_cols = (
        when(is_eligible, col(name)).alias(name) for name in INSTRUMENT_KEY
    )
    last_price = F.max(when(is_eligible, struct("ts", "seq", "price")))["price"]
    return flagged_ticks.groupBy(
        *instrument_cols, to_date("ts").alias("trade_date")
    ).agg(last_price.alias("price"))


def _with_segment(positions: DataFrame) -> DataFrame:
    return positions.withColumn("segment", codes.segment_code(col("exchange")))
