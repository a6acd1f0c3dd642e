"""Render backtest results as multi-section CSV reports, in the format that ``sources.reports`` parses.

Report text is built with SQL expressions. ``concat`` returns null if any argument is null, which is rendered as NA.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tickloom.backtest import metrics
from tickloom.backtest.marks import combined_excursions
from tickloom.functions.money import AMOUNT_TYPE
from tickloom.functions.text import MONTHS
from tickloom.relational.screening import get_valid_rows
from tickloom.sources.reports import (
    BREAKOUTS_BY_LABEL,
    HIT_COUNT_LABEL,
    OPTION_TYPES_BY_LABEL,
    SUMMARY_LABELS,
)

# Header lines of the report format.
_LEG_HEADER = "Lot Size, Action Type, Segment, Option Type, Target Profit, Stop Loss, Index, Expiry Type"
_GRID_HEADER = ",".join(("Year", *MONTHS, "Total"))
_DAY_HEADER = "Date,Profit,Max Profit/Loss,Gap Up/Down,VIX,Prev Day H/L,Spot Change"


def _value_to_label_sql(value_expr: str, values_by_label: dict[str, str]) -> str:
    """Build a CASE expression that maps a value to its report label by inverting ``values_by_label``."""
    cases = " ".join(
        f"WHEN '{value}' THEN '{label}'" for label, value in values_by_label.items()
    )
    return f"CASE {value_expr} {cases} END"


def _coalesce_na_sql(text: str) -> str:
    return f"coalesce({text}, 'NA')"


_LEG_CELLS_SQL = """
    concat_ws(',', transform(legs, leg -> concat(
        leg.pnl, ' (', leg.entry_price, '-', leg.exit_price, ' = ', leg.exit_price - leg.entry_price, ') ',
        strike, leg.option_type, if(leg.reason IN ('stop', 'target'), substring(string(leg.exit_ts), 11, 9), '')
    )))"""

_DAY_CELL_EXPRS = (
    "date_format(trade_date, 'd MMM yyyy (EEE)')",
    "string(pnl_whole)",
    "concat(bigint(max_profit), '/', bigint(max_loss))",
    f"concat(gap_points, ' (', try_cast(gap_pct AS {AMOUNT_TYPE}), '%)')",
    "concat(vol_entry, ' - ', vol_exit)",
    _value_to_label_sql("breakout", BREAKOUTS_BY_LABEL),
    "concat(spot_change, ' (', spot_entry, '-', spot_exit, ')')",
)

_LEG_DEFINITIONS_SQL = f"""
    transform(legs, (leg, offset) -> concat_ws(',',
        leg.lots, leg.side, 'Options', {_value_to_label_sql("leg.option_type", OPTION_TYPES_BY_LABEL)},
        coalesce(concat(leg.target_pct, ' %'), ''),
        coalesce(concat(leg.stop_pct, ' %'), concat(leg.stop_points, ' pts'), ''),
        underlying, expiry_types[offset]
    ))"""

_SETTINGS_LINE_EXPRS = (
    "'POSITIONS'",
    "concat('Square Off,', square_off)",
    "concat('Move SL to Cost,', if(move_stop_to_cost, 'True', 'False'))",
    rf"concat_ws('\n', '{_LEG_HEADER}', {_LEG_DEFINITIONS_SQL})",
    """concat('From Date,', date_format(first_day, 'EEE MMM dd yyyy'),
              ',,To Date,', date_format(last_day, 'EEE MMM dd yyyy'))""",
    """concat('Entry Time,', regexp_replace(entry_times[0], ':00$', ''),
              ',,Exit Time,', regexp_replace(end_time, ':00$', ''))""",
    "concat_ws(',', 'All Entry Times', entry_times)",
    "concat_ws('', 'Target Profit, ', target, ',, Stop Loss, ', stop_loss)",
    "'Strategy Type, Intraday'",
)

# Format expressions for the summary metrics that are not currency amounts.
_METRIC_FORMAT_EXPRS = {
    "expiries": "string(expiries)",
    "win_pct": "concat(win_pct, '% (', win_days, ')')",
    "loss_pct": "concat(loss_pct, '% (', loss_days, ')')",
    "lots": "string(lots)",
    "return_to_drawdown": f"string(try_cast(return_to_drawdown AS {AMOUNT_TYPE}))",
    "max_win_streak": "concat(max_win_streak, ' Days')",
    "max_loss_streak": "concat(max_loss_streak, ' Days')",
    "expectancy": f"string(try_cast(expectancy AS {AMOUNT_TYPE}))",
}

_SUMMARY_LINES_SQL = ", ".join(
    f"""concat('{label}, ', {_coalesce_na_sql(_METRIC_FORMAT_EXPRS.get(column, f"concat('₹', {column})"))})"""
    for column, label in SUMMARY_LABELS.items()
)

# Each entry time has its own leg columns, which are filled with NA on days when that run was skipped.
_WEEK_BLOCKS_SQL = rf"""
    transform(array_distinct(day_lines.expiry), expiry -> concat_ws('\n',
        concat_ws(',', '{_DAY_HEADER}', flatten(transform(entry_times, (start, run) -> transform(legs, (leg, offset) ->
            format_string('(%d) %s %s %d Lot ATM %s',
                          run * size(legs) + offset + 1, start, initcap(leg.side), leg.lots, leg.option_type)
        )))),
        transform(filter(day_lines, line -> line.expiry = expiry), line -> concat_ws(',', line.cells,
            transform(entry_times, start -> coalesce(
                map_from_entries(line.run_cells)[start], concat_ws(',', array_repeat('NA', size(legs)))
            ))
        ))
    ))"""


def build_report_days(runs: DataFrame) -> DataFrame:
    """Aggregate settled runs, with their mark ``changes``, into one row per configuration and traded day.

    With multiple entry times, the day's maximum profit and loss are computed over all its runs combined. Market
    context comes from the earliest run, whose interval covers the others.
    """
    context_cols = (
        "spot_name",
        "start_ts",
        "end_ts",
        "spot_entry",
        "spot_exit",
        "spot_change",
    )
    daily_results = metrics.aggregate_daily_results(
        runs,
        combined_excursions().alias("extremes"),
        F.min(struct("entry_time", *context_cols)).alias("earliest"),
        expr(
            f"collect_list(struct(entry_time, {_LEG_CELLS_SQL} AS cells)) AS run_cells"
        ),
    )
    return daily_results.select("*", "extremes.*", "earliest.*").drop(
        "extremes", "earliest"
    )


def render_reports(configs: DataFrame, report_days: DataFrame) -> DataFrame:
    """Render one (report_id, content) row for each configuration that traded.

    ``configs`` must also include the ``square_off`` setting and ``expiry_types`` that were used. ``report_days``
    is the output of :func:`build_report_days` with market context added, and is scanned once per section. A
    report collects one line per trading day, so its size is bounded by the date range.
    """

    def collect_sorted_lines(
        df: DataFrame, sort_col: str, line_expr: str, output_col: str
    ) -> DataFrame:
        sorted_lines = expr(
            f"sort_array(collect_list(struct({sort_col}, {line_expr} AS line))).line"
        )
        return df.groupBy("config_id").agg(sorted_lines.alias(output_col))

    cells = f"concat_ws(',', {', '.join(map(_coalesce_na_sql, _DAY_CELL_EXPRS))})"
    day_lines = report_days.groupBy("config_id").agg(
        expr(
            f"sort_array(collect_list(struct(trade_date, expiry, {cells} AS cells, run_cells))) AS day_lines"
        ),
        F.min("trade_date").alias("first_day"),
        F.max("trade_date").alias("last_day"),
    )
    hit_line = f"concat(hits, '{HIT_COUNT_LABEL}, ', days, ' Days')"
    grid_line = (
        f"concat_ws(',', trade_year, {', '.join(metrics.MONTH_COLUMNS)}, total_pnl)"
    )
    sections = (
        *_SETTINGS_LINE_EXPRS,
        rf"concat_ws('\n', {_SUMMARY_LINES_SQL}, hit_lines)",
        rf"concat_ws('\n', '{_GRID_HEADER}', grid_lines)",
        _WEEK_BLOCKS_SQL,
    )
    return (
        day_lines.join(get_valid_rows(configs), "config_id")
        .join(metrics.compute_summary_metrics(report_days), "config_id")
        .join(
            collect_sorted_lines(
                metrics.count_days_by_hits(report_days), "hits", hit_line, "hit_lines"
            ),
            "config_id",
        )
        .join(
            collect_sorted_lines(
                metrics.pivot_monthly_pnl(report_days),
                "trade_year",
                grid_line,
                "grid_lines",
            ),
            "config_id",
        )
        .selectExpr(
            "config_id AS report_id",
            rf"concat_ws('\n\n', {', '.join(sections)}) AS content",
        )
    )
