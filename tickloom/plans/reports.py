"""Queries on reports exported by an external backtesting tool.

Each query reads the ``backtest_reports`` table, or the UTF-8 files under ``report_folder`` if given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from tickloom.backtest import report_analysis
from tickloom.jobs.loss_model import score_losing_days
from tickloom.relational.screening import get_valid_rows, get_rejected_rows
from tickloom.sources import reports
from tickloom.sources.tables import Tables
from tickloom.storage.store import replace_tables
from tickloom.storage.workspace import cached, materialize, new_scratch_path

FIRST_SCORED_DAY = date(2021, 1, 1)


def _read_reports(
    spark: SparkSession, data_dir: str, report_folder: str | None
) -> DataFrame:
    if report_folder:
        return reports.read_report_folder(spark, report_folder)
    return Tables(spark, data_dir).for_parsing("backtest_reports")


def report_days_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    report_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse the reports' daily result lines into typed rows, quarantining malformed and duplicate lines."""
    lines = materialize(
        reports.parse_day_lines(_read_reports(spark, data_dir, report_folder)),
        "day-lines",
    )
    return replace_tables(
        output or new_scratch_path(spark, "report-days"),
        days=reports.parse_report_days(lines),
        quarantine=get_rejected_rows(lines, "report_id", "line_no"),
    )["days"]


def report_legs_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    report_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse the reports' compound leg cells into typed rows, quarantining malformed cells."""
    legs = materialize(
        reports.parse_report_legs(
            reports.parse_day_lines(_read_reports(spark, data_dir, report_folder))
        ),
        "leg-cells",
    )
    return replace_tables(
        output or new_scratch_path(spark, "report-legs"),
        legs=get_valid_rows(legs).drop("line_no"),
        quarantine=get_rejected_rows(legs, "report_id", "line_no", "leg_no"),
    )["legs"]


def report_settings_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    report_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the reports' settings and leg definitions into two tables, and return them joined."""
    with cached(
        reports.parse_report_settings(_read_reports(spark, data_dir, report_folder))
    ) as parsed_settings:
        setting_columns = parsed_settings.drop("report_id", "legs").columns
        has_settings = expr(
            " OR ".join(f"{name} IS NOT NULL" for name in setting_columns)
        )
        output_tables = replace_tables(
            output or new_scratch_path(spark, "report-settings"),
            settings=parsed_settings.filter(has_settings).drop("legs"),
            leg_definitions=parsed_settings.select("report_id", inline("legs")),
            without_settings=parsed_settings.filter(~has_settings).select("report_id"),
        )
    return output_tables["leg_definitions"].join(
        output_tables["settings"], "report_id", "left"
    )


def report_summary_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    report_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the reports' summary metrics and monthly P&L tables in long format."""
    reported_metrics = materialize(
        reports.parse_report_figures(_read_reports(spark, data_dir, report_folder)),
        "figures",
    )
    output_tables = replace_tables(
        output or new_scratch_path(spark, "report-figures"),
        summary=reported_metrics.filter("section = 'summary'"),
        month_grid=reported_metrics.filter("section = 'grid'"),
    )
    return output_tables["summary"].unionByName(output_tables["month_grid"])


def report_pnl_by_condition(
    spark: SparkSession, data_dir: str, *, report_folder: str | None = None
) -> DataFrame:
    """Summarise daily P&L across all reports by weekday, opening breakout and volatility level."""
    return report_analysis.summarize_by_condition(
        _read_reports(spark, data_dir, report_folder)
    )


def report_summary_audit(
    spark: SparkSession, data_dir: str, *, report_folder: str | None = None
) -> DataFrame:
    """Recompute each report's summary, hit counts and monthly P&L, and flag missing or mismatched values."""
    return report_analysis.audit_summaries(
        _read_reports(spark, data_dir, report_folder)
    )


def losing_day_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first_scored_day: date = FIRST_SCORED_DAY,
    report_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train a model to predict losing days from entry conditions, and score days from ``first_scored_day`` onward."""
    output_dir = output or new_scratch_path(spark, "loss-model")
    return score_losing_days(
        _read_reports(spark, data_dir, report_folder), first_scored_day, output_dir
    )
