"""Backtest queries for the stored configurations and for straddles.

The statistics queries run the backtest themselves, unless ``results`` points to the output directory of an earlier
:func:`backtest_day_sheet` run. Legs trade the nearest expiry, unless ``leg_expiry_types`` specifies 'Weekly' or
'Monthly' for each leg, in leg order.
"""

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.backtest import marks, metrics, straddle, trades, variants
from tickloom.backtest.backtester import Backtester
from tickloom.backtest.configurations import (
    DEFAULT_END_TIME,
    build_configurations,
    with_expiry_types,
)
from tickloom.backtest.schedule import RUN_KEY
from tickloom.jobs import backtests as jobs
from tickloom.operators.contracts import EXPIRY_TYPES
from tickloom.relational.screening import get_rejected_rows
from tickloom.sources.tables import Tables
from tickloom.storage.store import replace_tables
from tickloom.storage.updates import KEY_BUCKETS
from tickloom.storage.workspace import materialize, new_scratch_path

STRADDLE_ENTRY = "13:00:00"
STRADDLE_END = "14:55:00"
STRADDLE_STOP_PCT = 30


def _create_backtester(tables: Tables) -> Backtester:
    bar_files = tables.files("equity_bars"), tables.files("fo_bars")
    return Backtester(tables["watchlist"], *bar_files, tables["instrument_master"])


def _load_backtester_and_configs(
    spark: SparkSession,
    data_dir: str,
    config_ids: Sequence[int] = (),
    leg_expiry_types: Sequence[str] = (),
) -> tuple[Backtester, DataFrame]:
    tables = Tables(spark, data_dir)
    params = (
        tables["strategy_params"].filter(col("id").isin(*config_ids))
        if config_ids
        else tables["strategy_params"]
    )
    configs = build_configurations(params, tables["watchlist"])
    return _create_backtester(tables), (
        with_expiry_types(configs, leg_expiry_types) if leg_expiry_types else configs
    )


def _days(spark: SparkSession, data_dir: str, results: str | None) -> DataFrame:
    if results:
        return jobs.get_result_table(spark, results, jobs.DAY_RESULTS_TABLE).read()
    backtester, configs = _load_backtester_and_configs(spark, data_dir)
    return metrics.aggregate_daily_results(backtester.settled(configs))


def entry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the stored configurations into one run per start time and trading day in their date range."""
    backtester, configs = _load_backtester_and_configs(spark, data_dir)
    return backtester.scheduled(configs).select(*RUN_KEY, "end_time", "underlying")


def session_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spot and volatility index levels at the start and end of each run."""
    backtester, configs = _load_backtester_and_configs(spark, data_dir)
    return backtester.scheduled(configs, with_moves=True).select(
        *RUN_KEY,
        "spot_entry",
        "spot_exit",
        "spot_change",
        "vol_entry",
        "vol_exit",
        "vol_change",
    )


def leg_entries(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Select each leg's at-the-money contract and entry price, and write skipped runs to a separate table."""
    backtester, configs = _load_backtester_and_configs(spark, data_dir)
    run_columns = (
        *RUN_KEY,
        "entry_ts",
        "spot_entry",
        "strike",
        "expiry",
        "legs",
        "reason",
    )
    runs = materialize(backtester.entered(configs).select(*run_columns), "entered-runs")
    replace_tables(
        output or new_scratch_path(spark, "leg-entries"),
        skipped_runs=get_rejected_rows(runs).select(*RUN_KEY, "reason"),
    )
    return trades.get_leg_entries(runs)


def leg_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit each leg at its first stop-loss or target hit, or at the end time if neither is hit."""
    backtester, configs = _load_backtester_and_configs(spark, data_dir)
    return trades.get_leg_exits(backtester.settled(configs))


def leg_reentries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enter the same contract after each stop-loss exit, until the target or end time is reached."""
    backtester, configs = _load_backtester_and_configs(spark, data_dir)
    return variants.simulate_reentries(backtester.entered(configs))


def hourly_scale_out_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enter two lots every hour, exit one at the stop-loss, and adjust the remainder at the repair time.

    Only configurations with both a repair time and a stop-loss are traded, subject to their P&L limits.
    """
    backtester, configs = _load_backtester_and_configs(spark, data_dir)
    return variants.scale_out(
        backtester.entered(variants.schedule_hourly_entries(configs))
    )


def intraday_excursion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum and minimum combined mark-to-market P&L within each run."""
    backtester, configs = _load_backtester_and_configs(spark, data_dir)
    return marks.compute_excursions(backtester.exited(configs))


def strategy_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each run's combined P&L first reaches its profit target or stop-loss amount."""
    backtester, configs = _load_backtester_and_configs(spark, data_dir)
    return marks.find_money_limit_exits(backtester.exited(configs))


def daily_pnl(
    spark: SparkSession, data_dir: str, *, results: str | None = None
) -> DataFrame:
    """Aggregate leg P&L by configuration and day, with counts of stop-loss and target hits."""
    return _days(spark, data_dir, results).drop("expiry", "lots")


def backtest_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    results: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each configuration's total and mean P&L, best and worst day, wins, losses and expectancy."""
    output_dir = output or new_scratch_path(spark, "backtest-summary")
    return replace_tables(
        output_dir, summary=metrics.summarize_results(_days(spark, data_dir, results))
    )["summary"]


def expiry_pnl(
    spark: SparkSession, data_dir: str, *, results: str | None = None
) -> DataFrame:
    """Aggregate P&L by configuration and weekly expiry, with the expiry count and mean P&L per expiry."""
    return metrics.summarize_by_expiry(_days(spark, data_dir, results))


def drawdown(
    spark: SparkSession, data_dir: str, *, results: str | None = None
) -> DataFrame:
    """Compute each configuration's cumulative P&L, drawdown and return-to-drawdown ratio."""
    return metrics.compute_drawdown(_days(spark, data_dir, results))


def streaks(
    spark: SparkSession, data_dir: str, *, results: str | None = None
) -> DataFrame:
    """Find each configuration's longest winning and losing streaks, in days."""
    return metrics.compute_streaks(_days(spark, data_dir, results))


def stop_hit_counts(
    spark: SparkSession, data_dir: str, *, results: str | None = None
) -> DataFrame:
    """Count the days on which zero, one, two or more legs hit a stop-loss or target."""
    return metrics.count_days_by_hits(_days(spark, data_dir, results))


def monthly_pivot(
    spark: SparkSession, data_dir: str, *, results: str | None = None
) -> DataFrame:
    """Pivot each configuration's P&L by year and month, with a yearly total."""
    return metrics.pivot_monthly_pnl(_days(spark, data_dir, results))


def backtest_day_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    config_ids: Sequence[int] = (),
    leg_expiry_types: Sequence[str] = (),
    buckets: int = KEY_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """Write each run's P&L and intraday excursions with the day's opening gap, volatility and index move."""
    backtester, configs = _load_backtester_and_configs(
        spark, data_dir, config_ids, leg_expiry_types
    )
    return jobs.write_day_sheet(
        backtester, configs, output or new_scratch_path(spark, "day-sheet"), buckets
    )


def money_limit_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    leg_expiry_types: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Write daily results and statistics under P&L limits, squaring off both per leg and all legs at the first hit."""
    backtester, configs = _load_backtester_and_configs(
        spark, data_dir, leg_expiry_types=leg_expiry_types
    )
    return jobs.write_money_limit_results(
        backtester, configs, output or new_scratch_path(spark, "money-limits")
    )


def leg_expiry_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    ce_expiry_types: Sequence[str] = EXPIRY_TYPES,
    pe_expiry_types: Sequence[str] = EXPIRY_TYPES,
    leg_expiry_types: Sequence[str] = (),
    config_ids: Sequence[int] = (),
    output: str | None = None,
) -> DataFrame:
    """Backtest every run with each combination of weekly and monthly calls and puts, and write the resulting legs.

    ``leg_expiry_types`` pins the expiry types of the first legs in every combination, as a calendar spread requires.
    A run is skipped for a combination if any leg's expiry is unlisted or has passed; there is no fallback expiry.
    """
    backtester, configs = _load_backtester_and_configs(spark, data_dir, config_ids)
    expiry_configs = with_expiry_types(
        configs, leg_expiry_types, ce_expiry_types, pe_expiry_types
    )
    return jobs.write_expiry_comparison(
        backtester, expiry_configs, output or new_scratch_path(spark, "leg-expiries")
    )


def backtest_report_export(
    spark: SparkSession,
    data_dir: str,
    *,
    config_ids: Sequence[int] = (),
    leg_expiry_types: Sequence[str] = (),
    square_off: str = "Leg",
    money_limits: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write a CSV report per configuration: settings, legs, summary, monthly P&L and daily results by expiry.

    ``square_off`` is 'Leg' or 'All'. ``money_limits`` enables each configuration's profit target and stop-loss amount.
    """
    backtester, configs = _load_backtester_and_configs(
        spark, data_dir, config_ids, leg_expiry_types
    )
    return jobs.export_reports(
        backtester,
        configs,
        output or new_scratch_path(spark, "reports"),
        square_off,
        money_limits,
    )


def short_straddle_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] = (),
    start_time: str = STRADDLE_ENTRY,
    end_time: str = STRADDLE_END,
    stop_pct: Decimal | None = None,
    stop_points: Decimal | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backtest a short at-the-money straddle for every index and day, and write the daily results.

    Set the per-leg stop-loss with either ``stop_pct`` or ``stop_points``, not both. It defaults to 30 percent.
    """
    if stop_pct is None and stop_points is None:
        stop_pct = STRADDLE_STOP_PCT
    setting = straddle.StraddleSetting(start_time, end_time, stop_pct, stop_points)
    tables = Tables(spark, data_dir)
    configs = straddle.build_straddle_configurations(
        tables["watchlist"], [setting], tickers
    )
    daily_results = straddle.build_straddle_days(
        _create_backtester(tables).settled(configs)
    )
    return replace_tables(
        output or new_scratch_path(spark, "straddle"), days=daily_results
    )["days"]


def long_straddle_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Sequence[str] = (),
    start_time: str = "09:45:00",
    end_time: str = DEFAULT_END_TIME,
    target: Decimal = Decimal(3000),
    stop_loss: Decimal = Decimal(-1500),
) -> DataFrame:
    """Backtest a long straddle for every index and day, exiting when its P&L reaches ``target`` or ``stop_loss``."""
    setting = straddle.StraddleSetting(
        start_time, end_time, side="BUY", target=target, stop_loss=stop_loss
    )
    tables = Tables(spark, data_dir)
    configs = straddle.build_straddle_configurations(
        tables["watchlist"], [setting], tickers
    )
    exited_runs = _create_backtester(tables).exited(
        configs.withColumn("config_id", col("underlying"))
    )
    return (
        marks.find_money_limit_exits(exited_runs)
        .withColumnRenamed("config_id", "underlying")
        .drop("entry_time")
    )


def straddle_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    start_times: Sequence[str] = ("10:00:00", "11:00:00", "12:00:00", "13:00:00"),
    stop_pcts: Sequence[int] = (10, 20, 30, 40, 50),
    end_time: str = STRADDLE_END,
) -> DataFrame:
    """Rank every combination of entry time and stop-loss percentage for the short straddle on each index."""
    tables = Tables(spark, data_dir)
    param_grid = sorted(set(product(start_times, stop_pcts)))
    settings = [
        straddle.StraddleSetting(start_time, end_time, stop_pct)
        for start_time, stop_pct in param_grid
    ]
    settled_runs = _create_backtester(tables).settled(
        straddle.build_straddle_configurations(tables["watchlist"], settings)
    )
    return straddle.rank_settings(settled_runs).withColumn(
        "stop_pct", col("stop_pct").cast("int")
    )
