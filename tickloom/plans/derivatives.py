"""Market analytics derived from futures and options bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import futures, options
from tickloom.sources.tables import Tables


def continuous_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous nearest-expiry futures series per underlying, back-adjusted at every roll."""
    tables = Tables(spark, data_dir)
    return futures.build_continuous_series(
        tables["fo_bars"], tables["instrument_master"]
    )


def option_chain_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None
) -> DataFrame:
    """Compute open interest, volume, put-call ratio and max pain strike per index, expiry and day."""
    tables = Tables(spark, data_dir)
    fo_bars = tables.days("fo_bars", first_day, last_day)
    return options.summarize_option_chain(
        options.option_bars(fo_bars, tables["instrument_master"])
    )


def option_implied_volatility(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None
) -> DataFrame:
    """Compute the implied volatility and delta of every index option bar."""
    tables = Tables(spark, data_dir)
    fo_bars, equity_bars = (
        tables.days(name, first_day, last_day) for name in ("fo_bars", "equity_bars")
    )
    option_bars = options.option_bars(fo_bars, tables["instrument_master"])
    return options.compute_implied_volatility(
        option_bars, equity_bars, tables["watchlist"]
    )
