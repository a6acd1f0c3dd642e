"""Build a continuous price series per underlying from successive futures contracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lag,
    max_by,
    min_by,
    nullif,
    when,
    zeroifnull,
)

from tickloom.functions import codes
from tickloom.functions.money import AMOUNT_TYPE
from tickloom.operators.bars import PRICE_COLUMNS, get_listed_bars
from tickloom.relational.joins import lookup_join
from tickloom.relational.ordering import first_per_group
from tickloom.storage.workspace import materialize


def build_continuous_series(fo_bars: DataFrame, master: DataFrame) -> DataFrame:
    """Return each day's front-month futures bars, with closes back-adjusted for every roll.

    A roll occurs when the front contract differs from the previous day's. The roll gap is the new contract's
    close minus the old contract's at their last common bar. If they have no common bar, it is the new contract's
    first open minus the old contract's last close. A bar's ``adjustment`` is the sum of all later roll gaps.
    """
    futures = master.filter(col("instrument_type") == codes.FUTURE)
    bars = materialize(get_listed_bars(fo_bars, futures), "futures-bars")

    # These windows run on one row per underlying and day, so partition size is bounded by the number of days.
    date_window = Window.partitionBy("underlying").orderBy("trade_date")
    front_contracts = (
        bars.filter("expiry >= trade_date")
        .groupBy("underlying", "trade_date", "expiry", "contract")
        .agg(
            min_by("open", "datetime").alias("first_open"),
            max_by("close", "datetime").alias("last_close"),
        )
        .transform(
            first_per_group, ["underlying", "trade_date"], ["expiry", "contract"]
        )
        .withColumn(
            "rolled_from", nullif(lag("contract").over(date_window), "contract")
        )
        .withColumn("jump", col("first_open") - lag("last_close").over(date_window))
        .transform(materialize, "front-contracts")
    )
    roll_gap = when(isnotnull("rolled_from"), coalesce("spread", "jump"))
    date_desc_window = Window.partitionBy("underlying").orderBy(desc("trade_date"))
    later_days = date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    adjustments = front_contracts.join(
        _compute_roll_spreads(front_contracts, bars), ["contract", "trade_date"], "left"
    ).select(
        "contract",
        "trade_date",
        zeroifnull(F.sum(roll_gap).over(later_days))
        .cast(AMOUNT_TYPE)
        .alias("adjustment"),
    )
    return lookup_join(bars, adjustments, ["contract", "trade_date"]).selectExpr(
        "underlying",
        "datetime",
        "contract",
        "expiry",
        *PRICE_COLUMNS,
        "volume",
        "oi",
        "adjustment",
        f"cast(close + adjustment AS {AMOUNT_TYPE}) AS adjusted_close",
    )


def _compute_roll_spreads(front_contracts: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each roll's ``spread`` (new close minus old close) at the last common bar before the roll date."""
    roll_key = ["contract", "rolled_from"]
    rolls = front_contracts.filter("rolled_from IS NOT NULL")
    old_closes = bars.selectExpr(
        "contract AS rolled_from", "datetime", "close AS old_close"
    )
    daily_spreads = (
        lookup_join(bars, rolls.select(roll_key).distinct(), "contract")
        .join(old_closes, ["rolled_from", "datetime"])
        .groupBy(*roll_key, col("trade_date").alias("day"))
        .agg(expr("max_by(close - old_close, datetime) AS spread"))
    )
    pre_roll_spreads = rolls.join(daily_spreads, roll_key).filter("day < trade_date")
    return pre_roll_spreads.groupBy("contract", "trade_date").agg(
        max_by("spread", "day").alias("spread")
    )
