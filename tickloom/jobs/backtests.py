"""Jobs that persist backtest results: the day sheet, money-limit results, expiry comparisons and report exports."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tickloom.backtest import metrics
from tickloom.backtest.backtester import Backtester
from tickloom.backtest.configurations import EXPIRY_SETTING_COLUMNS, with_expiry_types
from tickloom.backtest.marks import (
    close_at_first_hit,
    close_at_money_limits,
    apply_square_off,
    with_mark_changes,
)
from tickloom.backtest.report_text import build_report_days, render_reports
from tickloom.backtest.schedule import RUN_KEY
from tickloom.backtest.trades import get_leg_exits, get_leg_exits_by_setting, settle
from tickloom.functions.money import AMOUNT_TYPE, sum_where
from tickloom.relational.screening import get_valid_rows, get_rejected_rows
from tickloom.sources.reports import write_report_files
from tickloom.storage.store import StoredTable, replace_tables, run_concurrently
from tickloom.storage.updates import KEY_BUCKETS, BucketedTable
from tickloom.storage.workspace import materialize

DAY_RESULTS_TABLE = "day_results"


def get_result_table(
    spark: SparkSession, output_dir: str, name: str, num_buckets: int = KEY_BUCKETS
) -> BucketedTable:
    """Return one of the result tables maintained by :func:`write_day_sheet`."""
    return BucketedTable(spark, f"{output_dir}/{name}", "config_id", num_buckets)


def write_day_sheet(
    backtester: Backtester,
    configs: DataFrame,
    output_dir: str,
    num_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Backtest ``configs`` and return the stored day sheet, which has one row per traded run.

    Also writes the ``leg_results``, ``day_results``, ``skipped_runs`` and ``refused_configurations`` tables.
    In every table, existing rows for these configurations are replaced, or deleted if there are no new rows.
    The tables are bucketed by ``config_id``, and only the affected buckets are rewritten.
    """
    spark = configs.sparkSession
    runs = materialize(backtester.settled_with_extremes(configs), "settled-runs")
    day_sheet = backtester.with_market_context(get_valid_rows(runs)).select(
        *RUN_KEY,
        "expiry",
        col("pnl").cast("long").alias("profit"),
        "hits",
        "max_profit",
        "max_loss",
        "gap_points",
        "gap_pct",
        "breakout",
        "vol_entry",
        "vol_exit",
        "spot_entry",
        "spot_exit",
        "spot_change",
    )
    results = {
        "day_sheet": day_sheet,
        "leg_results": get_leg_exits(runs),
        DAY_RESULTS_TABLE: metrics.aggregate_daily_results(runs),
        "skipped_runs": get_rejected_rows(runs).select(*RUN_KEY, "reason"),
        "refused_configurations": get_rejected_rows(configs).select(
            "config_id", "reason"
        ),
    }
    tables = {
        name: get_result_table(spark, output_dir, name, num_buckets) for name in results
    }
    run_concurrently(
        spark,
        *(partial(tables[name].replace, df, configs) for name, df in results.items()),
    )
    return tables["day_sheet"].read()


def write_expiry_comparison(
    backtester: Backtester, configs: DataFrame, output_dir: str
) -> DataFrame:
    """Backtest ``configs`` under their expiry settings and return the stored legs.

    Also writes ``skipped_runs``, with a reason per setting, and ``comparison``, which holds per configuration and
    setting the total run count plus the count and P&L of the runs traded under every setting.
    """
    key_columns = (*RUN_KEY, *EXPIRY_SETTING_COLUMNS)
    runs = materialize(
        backtester.settled(configs).select(*key_columns, "strike", "legs", "reason"),
        "settled-runs",
    )
    skipped_runs = get_rejected_rows(runs).select(*key_columns, "reason")
    legs = replace_tables(
        output_dir, legs=get_leg_exits_by_setting(runs), skipped_runs=skipped_runs
    )["legs"]
    comparison = legs.groupBy("config_id", *EXPIRY_SETTING_COLUMNS).agg(
        expr("count_if(leg_no = 1) AS runs"),
        expr("count_if(leg_no = 1 AND comparable) AS comparable_runs"),
        sum_where(col("comparable"), col("pnl"))
        .cast(AMOUNT_TYPE)
        .alias("comparable_pnl"),
    )
    replace_tables(output_dir, comparison=comparison)
    return legs


def write_money_limit_results(
    backtester: Backtester, configs: DataFrame, output_dir: str
) -> DataFrame:
    """Backtest ``configs`` with their money limits under both square-off settings and return the stored daily results.

    Also writes ``summary``, including maximum drawdown and streaks, and ``month_grid``, per configuration and setting.
    """
    group_keys = ["config_id", "square_off"]
    daily_results = metrics.with_drawdown(
        metrics.aggregate_money_limit_days(
            apply_square_off(backtester.exited(configs))
        ),
        group_keys,
    ).drop("peak")
    daily_results = StoredTable(
        configs.sparkSession, f"{output_dir}/money_limit_days"
    ).replace(daily_results)
    max_drawdowns = (
        metrics.compute_drawdown(daily_results, group_keys)
        .select(*group_keys, "max_drawdown", "return_to_drawdown")
        .distinct()
    )
    total_lots = configs.selectExpr(
        "config_id", "aggregate(legs, 0L, (sum, leg) -> sum + leg.lots) AS lots"
    )
    summary = (
        metrics.summarize_results(
            daily_results.join(total_lots, "config_id"), group_keys
        )
        .join(max_drawdowns, group_keys)
        .join(metrics.compute_streaks(daily_results, group_keys), group_keys)
    )
    replace_tables(
        output_dir,
        summary=summary,
        month_grid=metrics.pivot_monthly_pnl(daily_results, group_keys),
    )
    return daily_results


def export_reports(
    backtester: Backtester,
    configs: DataFrame,
    output_dir: str,
    square_off: str = "Leg",
    money_limits: bool = False,
) -> DataFrame:
    """Write one report file per configuration, then record each file's path and content in the ``reports`` table.

    If ``square_off`` is 'All', all legs are closed as soon as one hits its stop or target. If ``money_limits``
    is set, each configuration's P&L target and stop loss are enforced. Reports show the settings that were applied.
    Each export is written to its own directory under ``files``, with one subdirectory per report.
    """
    if square_off not in ("Leg", "All"):
        raise ValueError("the square-off setting is Leg or All")
    exited_runs = backtester.exited(configs)
    report_configs = (
        configs if "expiry_types" in configs.columns else with_expiry_types(configs)
    )
    if square_off == "All":
        exited_runs = close_at_first_hit(exited_runs)
    if money_limits:
        exited_runs = close_at_money_limits(exited_runs)
    else:
        report_configs = report_configs.withColumns(
            dict.fromkeys(("target", "stop_loss"), lit(None).cast(AMOUNT_TYPE))
        )
    report_days = materialize(
        backtester.with_market_context(
            build_report_days(settle(with_mark_changes(exited_runs)))
        ),
        "report-days",
    )
    reports = materialize(
        render_reports(
            report_configs.withColumn("square_off", lit(square_off)), report_days
        ),
        "report-texts",
    )
    report_files = write_report_files(reports, f"{output_dir}/files/export={uuid4()}")
    return StoredTable(configs.sparkSession, f"{output_dir}/reports").replace(
        report_files.join(reports, "report_id")
    )
