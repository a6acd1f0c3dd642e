"""Schedule backtest runs, one per configuration, trading day and entry time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, size, struct, when

from tickloom.functions.arrays import last_offset_sql
from tickloom.functions.clock import combine_date_time, day_range_bounds
from tickloom.functions.money import PRICE_TYPE
from tickloom.operators.bars import COMPLETENESS_ORDER, has_prices
from tickloom.operators.instruments import get_watched_indices
from tickloom.relational.joins import (
    SALT_COUNT_COLUMN,
    join_with_salts,
    lookup_join,
    spread,
)
from tickloom.sources.periods import Source, read_all, read_periods

RUN_KEY = ("config_id", "trade_date", "entry_time")
VOLATILITY_INDEX = "VOL INDEX"

_SLOT_KEY = ("underlying", "spot_name", "step", "entry_time", "end_time")
_FROM_DATE = "coalesce(from_date, DATE '0001-01-01')"
_TO_DATE = "coalesce(to_date, DATE '9999-12-31')"

# Approximate maximum number of entry times that a single task expands across their sessions.
STARTS_PER_SALT = 200


def filter_index_bars(equity_bars: Source, watchlist: DataFrame) -> DataFrame:
    """Return the bars of the indices on the watchlist."""
    index_names = get_watched_indices(watchlist).selectExpr("spot_name AS name")
    return lookup_join(read_all(equity_bars), index_names, "name", "left_semi")


def collect_daily_closes(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect valid bars into time-ordered ``close_times`` and ``closes`` arrays for each name and day with any bar.

    Bars are deduplicated first, so array length is bounded by the session: 375 one-minute bars.
    ``extra_cols`` lists additional columns to keep, which must be functionally dependent on ``name``.
    """
    most_complete_bar = F.max(when(has_prices(), struct(*COMPLETENESS_ORDER)))
    return (
        bars.groupBy("datetime", "name", *extra_cols)
        .agg(
            most_complete_bar["close"].alias("close"),
            F.expr("to_date(datetime) AS trade_date"),
        )
        .transform(spread, "name", "trade_date")
        .groupBy("name", "trade_date", *extra_cols)
        .agg(
            F.expr(
                "sort_array(collect_list(if(close IS NULL, NULL, struct(datetime, close)))) AS day"
            )
        )
        .selectExpr(
            "name",
            "trade_date",
            *extra_cols,
            "day.datetime AS close_times",
            "day.close AS closes",
        )
    )


def trade_date_bounds() -> tuple[Column, Column]:
    """Return aggregate expressions for the first and last date on which any configuration may trade."""
    has_entry_times = size("entry_times") > 0
    return F.min(when(has_entry_times, F.expr(_FROM_DATE))), F.max(
        when(has_entry_times, F.expr(_TO_DATE))
    )


def build_market_slots(
    configs: DataFrame,
    equity_bars: Source,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Return one slot per index, session, entry time and end time that any configuration may trade.

    Market data is looked up once for all configurations that share a slot. ``sharers`` counts those
    configurations and determines the slot's salt count in downstream joins. A slot spans ``start_ts`` to ``end_ts``
    and holds the index's first bar in that interval (``entry_ts``, ``spot_entry``) and its last close (``spot_exit``).
    Pass ``first_day`` and ``last_day`` from :func:`trade_date_bounds` to limit the scan to that date range.
    """
    trade_date = col("trade_date")
    date_range_aggs = (
        F.min("from_date").alias("from_date"),
        F.max("to_date").alias("to_date"),
    )
    slot_times = (
        _explode_entry_times(configs)
        .groupBy(*_SLOT_KEY)
        .agg(count("*").alias("sharers"), *date_range_aggs)
    )
    by_index = configs.filter("size(entry_times) > 0").groupBy("spot_name")
    index_salt_counts = by_index.agg(_salt_count(F.sum(size("entry_times"))))
    bars = read_periods(
        equity_bars, "datetime", day_range_bounds(first_day, last_day)
    ).withColumnRenamed("name", "spot_name")
    spot_bars = lookup_join(bars, index_salt_counts, "spot_name").withColumnRenamed(
        "spot_name", "name"
    )
    sessions = collect_daily_closes(spot_bars, SALT_COUNT_COLUMN).withColumnRenamed(
        "name", "spot_name"
    )
    return (
        join_with_salts(
            lookup_join(slot_times, index_salt_counts, "spot_name"),
            sessions,
            ["spot_name"],
            struct(*_SLOT_KEY),
        )
        .filter("trade_date BETWEEN from_date AND to_date")
        .withColumns(
            {
                "start_ts": combine_date_time(trade_date, col("entry_time")),
                "end_ts": combine_date_time(trade_date, col("end_time")),
            }
        )
        .transform(_with_interval_closes, "spot")
        .withColumnRenamed("spot_entry_ts", "entry_ts")
        .drop("from_date", "to_date")
    )


def schedule_runs(configs: DataFrame, slots: DataFrame) -> DataFrame:
    """Join each configuration to the slots in its date range, giving one row per run. ``slots`` is scanned twice."""
    config_entries = _explode_entry_times(configs).drop("spot_name", "step")
    join_key = ["underlying", "entry_time", "end_time"]
    salted_slots = slots.select("*", _salt_count(col("sharers")))
    runs = join_with_salts(
        lookup_join(
            config_entries,
            salted_slots.select(*join_key, SALT_COUNT_COLUMN).distinct(),
            join_key,
        ),
        salted_slots,
        join_key,
        "config_id",
    )
    return runs.filter("trade_date BETWEEN from_date AND to_date").drop(
        "from_date", "to_date"
    )


def _salt_count(entry_count: Column) -> Column:
    return ceil(entry_count / STARTS_PER_SALT).alias(SALT_COUNT_COLUMN)


def _explode_entry_times(configs: DataFrame) -> DataFrame:
    return configs.selectExpr(
        "* EXCEPT (entry_times, from_date, to_date)",
        "explode(entry_times) AS entry_time",
        f"{_FROM_DATE} AS from_date",
        f"{_TO_DATE} AS to_date",
    )


def with_volatility(
    runs: DataFrame, equity_bars: Source, index_name: str = VOLATILITY_INDEX
) -> DataFrame:
    """Add the volatility index at each run's start and end: ``vol_entry``, ``vol_exit``, ``vol_change``."""
    closes = collect_daily_closes(
        read_all(equity_bars).filter(col("name") == index_name)
    ).drop("name")
    return _with_interval_closes(
        lookup_join(runs, closes, "trade_date", "left"), "vol"
    ).drop("vol_entry_ts")


def _with_interval_closes(runs: DataFrame, series: str) -> DataFrame:
    """Replace the daily close arrays with the first and last close from ``start_ts`` through ``end_ts``."""
    runs_with_offsets = runs.selectExpr(
        "*",
        f"{last_offset_sql('close_times', '< start_ts')} + 1 AS _first",
        f"{last_offset_sql('close_times', '<= end_ts')} AS _last",
    )
    exprs_by_suffix = {
        "entry_ts": "close_times[_first]",
        "entry": "closes[_first]",
        "exit": "closes[_last]",
        "change": f"cast(closes[_last] - closes[_first] AS {PRICE_TYPE})",
    }
    columns = (
        f"if(_first <= _last, {expr}, NULL) AS {series}_{suffix}"
        for suffix, expr in exprs_by_suffix.items()
    )
    return runs_with_offsets.selectExpr(
        "* EXCEPT (close_times, closes, _first, _last)", *columns
    )
