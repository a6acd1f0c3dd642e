"""Straddle strategy: sell or buy one lot each of the at-the-money call and put."""

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    from_json,
    lit,
    posexplode,
    rank,
)

from tickloom.backtest.configurations import LEG_ERROR_SQL
from tickloom.functions.clock import CLOCK_TIME_PATTERN
from tickloom.functions.money import AMOUNT_TYPE, PRICE_TYPE
from tickloom.operators.instruments import get_watched_indices
from tickloom.relational.screening import get_valid_rows

_SETTINGS_SCHEMA = f"""
    array<struct<entry_time: string, end_time: string, stop_pct: {PRICE_TYPE}, stop_points: {PRICE_TYPE},
                 side: string, target: {AMOUNT_TYPE}, stop_loss: {AMOUNT_TYPE}>>"""


@dataclass(frozen=True)
class StraddleSetting:
    """Parameters for one straddle. The per-leg stop is a percentage of the entry price or points, never both.

    ``target`` and ``stop_loss`` (negative) are limits on the combined P&L of both legs.
    """

    entry_time: str
    end_time: str
    stop_pct: Decimal | int | None = None
    stop_points: Decimal | int | None = None
    side: Literal["SELL", "BUY"] = "SELL"
    target: Decimal | None = None
    stop_loss: Decimal | None = None

    def __post_init__(self):
        if self.stop_pct is not None and self.stop_points is not None:
            raise ValueError("give the stop in percent or in points, not both")
        if any(
            stop is not None and stop <= 0 for stop in (self.stop_pct, self.stop_points)
        ):
            raise ValueError("a stop must be positive")
        if not all(
            re.fullmatch(CLOCK_TIME_PATTERN, time)
            for time in (self.entry_time, self.end_time)
        ):
            raise ValueError("times must be written as HH:mm:ss")
        if self.entry_time >= self.end_time:
            raise ValueError("the entry time must come before the end time")


def build_straddle_configurations(
    watchlist: DataFrame,
    settings: Sequence[StraddleSetting],
    tickers: Sequence[str] = (),
) -> DataFrame:
    """Build one configuration per setting and watchlist index, optionally filtered to ``tickers``."""
    indices = get_watched_indices(watchlist)
    if tickers:
        indices = indices.filter(
            col("underlying").isin(*tickers) | col("alias").isin(*tickers)
        )
    settings_array = from_json(
        lit(json.dumps([asdict(setting) for setting in settings], default=float)),
        _SETTINGS_SCHEMA,
    )
    legs_sql = f"""
        transform(array('CE', 'PE'), option_type -> named_struct(
            'side', setting.side, 'option_type', option_type, 'lots', 1, 'stop_pct', setting.stop_pct,
            'stop_points', setting.stop_points, 'target_pct', cast(NULL AS {PRICE_TYPE})
        ))"""
    return (
        indices.select("*", posexplode(settings_array).alias("config_id", "setting"))
        .selectExpr(
            "config_id",
            "underlying",
            "spot_name",
            "step",
            "lot_size",
            "date(NULL) AS from_date",
            "date(NULL) AS to_date",
            "array(setting.entry_time) AS entry_times",
            "setting.end_time",
            "setting.stop_pct",
            "setting.target",
            "setting.stop_loss",
            "false AS move_stop_to_cost",
            f"{legs_sql} AS legs",
        )
        .selectExpr("*", f"{LEG_ERROR_SQL} AS reason")
    )


def build_straddle_days(settled_runs: DataFrame) -> DataFrame:
    """Return one row per traded straddle, with the call and put legs flattened into columns."""
    return get_valid_rows(settled_runs).selectExpr(
        "underlying",
        "trade_date",
        "entry_ts",
        "strike",
        "expiry",
        "legs[0].entry_price AS ce_entry",
        "legs[0].exit_price AS ce_exit",
        "legs[1].entry_price AS pe_entry",
        "legs[1].exit_price AS pe_exit",
        "stops AS legs_stopped",
        "pnl",
    )


def rank_settings(settled_runs: DataFrame) -> DataFrame:
    """Aggregate results by index, entry time and stop percentage, and rank them by P&L within each index."""
    return (
        get_valid_rows(settled_runs)
        .groupBy("underlying", "entry_time", "stop_pct")
        .agg(
            count("*").alias("days"),
            count_if(col("pnl") > 0).alias("win_days"),
            F.sum("stops").alias("legs_stopped"),
            F.sum("pnl").cast(AMOUNT_TYPE).alias("pnl"),
            F.min("pnl").alias("worst_day"),
        )
        .withColumn(
            "pnl_rank",
            rank().over(Window.partitionBy("underlying").orderBy(desc("pnl"))),
        )
    )
