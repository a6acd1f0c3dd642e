"""Aggregate analysis and reconciliation of exported backtest reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    floor,
    isnotnull,
    lit,
    next_day,
    weekday,
    when,
)

from tickloom.backtest import metrics
from tickloom.functions.money import AMOUNT_TYPE, safe_divide
from tickloom.relational.screening import get_valid_rows
from tickloom.sources.reports import (
    HIT_COUNT_LABEL,
    SUMMARY_LABELS,
    parse_day_lines,
    deduplicate_reports,
    count_legs_hit,
    parse_report_days,
    parse_report_figures,
)
from tickloom.storage.workspace import materialize

VOLATILITY_BAND_WIDTH = 5

# Day lines do not include lots, and the exporting tool does not document how it calculates the two ratios.
_NON_RECOMPUTED_METRICS = ("lots", "return_to_drawdown", "expectancy")


def summarize_by_condition(reports: DataFrame) -> DataFrame:
    """Aggregate daily results by weekday (1 is Monday), breakout and volatility band, after deduplicating reports."""
    vol_band = (
        floor(col("vol_entry") / VOLATILITY_BAND_WIDTH) * VOLATILITY_BAND_WIDTH
    ).try_cast("int")
    return (
        parse_report_days(parse_day_lines(deduplicate_reports(reports)))
        .filter("breakout IS NOT NULL AND vol_entry IS NOT NULL")
        .groupBy(
            (weekday("trade_date") + 1).alias("weekday"),
            "breakout",
            vol_band.alias("vol_band"),
        )
        .agg(
            count("*").alias("days"),
            count_distinct("report_id").alias("reports"),
            count_if(col("profit") > 0).alias("win_days"),
            safe_divide(F.sum("profit"), count("*")).alias("avg_profit"),
            F.min("profit").alias("worst_day"),
        )
    )


def audit_summaries(reports: DataFrame) -> DataFrame:
    """Reconcile each report's summary, hit counts and monthly grid against values recomputed from its day lines.

    Returns a row for each summary label of each report, and for each hit count and grid cell that is either
    reported or derived from the day lines. ``agrees`` is true only if the value is reported and matches, so empty
    or truncated files fail the check, as do files with malformed day lines. Expiry weeks end on Thursday.
    """
    labels = {
        column: label
        for column, label in SUMMARY_LABELS.items()
        if column not in _NON_RECOMPUTED_METRICS
    }
    label = col("label")
    join_key = ["report_id", "label"]
    is_grid_or_hit_count = (col("section") == "grid") | label.endswith(HIT_COUNT_LABEL)
    reported_metrics = parse_report_figures(reports).filter(
        is_grid_or_hit_count | label.isin(*labels.values())
    )
    expected_labels = reports.select(
        "report_id", explode(lit(list(labels.values()))).alias("label")
    )
    recomputed = coalesce(
        "recomputed", when(is_grid_or_hit_count, lit(0).cast(AMOUNT_TYPE))
    )
    return (
        expected_labels.join(reported_metrics, join_key, "full")
        .join(_recompute_metrics(reports, labels), join_key, "full")
        .select(
            *join_key,
            col("figure").alias("printed"),
            recomputed.alias("recomputed"),
            (isnotnull("section") & col("figure").eqNullSafe(recomputed)).alias(
                "agrees"
            ),
        )
    )


def _recompute_metrics(reports: DataFrame, summary_labels: dict[str, str]) -> DataFrame:
    """Return (report_id, label, recomputed) rows for the reports that have day lines."""
    daily_results = get_valid_rows(parse_day_lines(reports)).select(
        col("report_id").alias("config_id"),
        "trade_date",
        col("profit").alias("pnl_whole"),
        next_day(date_sub("trade_date", 1), "THU").alias("expiry"),
        lit(None).cast("long").alias("lots"),
        count_legs_hit().alias("hits"),
    )
    daily_results = materialize(daily_results, "report-days")

    def unpivot_metrics(
        df: DataFrame, labels: dict[str, str], label_prefix: Column
    ) -> DataFrame:
        value_cols = [
            col(column).cast(AMOUNT_TYPE).alias(label)
            for column, label in labels.items()
        ]
        wide_df = df.select("config_id", label_prefix.alias("opening"), *value_cols)
        long_df = wide_df.unpivot(["config_id", "opening"], None, "label", "recomputed")
        return long_df.selectExpr(
            "config_id AS report_id", "concat(opening, label) AS label", "recomputed"
        )

    month_suffixes = {
        column: f"-{month:02d}"
        for month, column in enumerate(metrics.MONTH_COLUMNS, start=1)
    }
    return (
        unpivot_metrics(
            metrics.compute_summary_metrics(daily_results), summary_labels, lit("")
        )
        .union(
            unpivot_metrics(
                metrics.count_days_by_hits(daily_results),
                {"days": HIT_COUNT_LABEL},
                col("hits"),
            )
        )
        .union(
            unpivot_metrics(
                metrics.pivot_monthly_pnl(daily_results),
                {**month_suffixes, "total_pnl": "-total"},
                col("trade_year"),
            )
        )
    )
