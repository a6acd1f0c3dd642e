"""Performance metrics over daily results, grouped by configuration or by the given ``group_cols``.

Inputs have one row per group and ``trade_date``, so window sizes are bounded by the number of trading days.
To match exported reports, metrics use ``pnl_whole``, the daily P&L truncated to an integer.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    row_number,
    signum,
    struct,
    when,
    year,
    zeroifnull,
)

from tickloom.functions.money import (
    AMOUNT_TYPE,
    safe_int_divide,
    safe_divide,
    sum_where,
)
from tickloom.functions.text import MONTHS
from tickloom.relational.screening import get_valid_rows

MONTH_COLUMNS = tuple(f"{month.lower()}_pnl" for month in MONTHS)
CONFIG_KEY = ("config_id",)


def aggregate_daily_results(settled_runs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate traded runs by configuration and day, including any ``extra_aggs``."""
    return (
        get_valid_rows(settled_runs)
        .groupBy("config_id", "trade_date")
        .agg(
            count("*").cast("int").alias("runs"),
            F.sum("leg_count").cast("int").alias("legs"),
            F.sum("stops").cast("int").alias("stops"),
            F.sum("hits").cast("int").alias("hits"),
            F.sum("pnl").cast(AMOUNT_TYPE).alias("pnl"),
            F.sum("pnl").cast("long").alias("pnl_whole"),
            F.min("expiry").alias("expiry"),
            F.max("lots").alias("lots"),
            *extra_aggs,
        )
    )


def aggregate_money_limit_days(runs: DataFrame) -> DataFrame:
    """Aggregate the output of ``marks.apply_square_off`` by configuration, square-off setting and day."""
    reason_by_column = {
        "cut_runs": "cut",
        "money_stops": "stop",
        "money_targets": "target",
    }
    return runs.groupBy("config_id", "square_off", "trade_date").agg(
        count("*").cast("int").alias("runs"),
        *(
            count_if(col("reason") == reason).cast("int").alias(name)
            for name, reason in reason_by_column.items()
        ),
        F.sum("pnl").cast(AMOUNT_TYPE).alias("pnl"),
        F.sum("pnl").cast("long").alias("pnl_whole"),
    )


def summarize_results(
    daily_results: DataFrame, group_cols: Sequence[str] = CONFIG_KEY
) -> DataFrame:
    """Compute total, mean, best and worst daily P&L, wins, losses and expectancy. A breakeven day is not a win or a loss."""
    pnl, day_count = col("pnl_whole"), col("days")
    wins, losses, gross_profit, gross_loss = (
        col(name) for name in ("win_days", "loss_days", "won", "lost")
    )

    def to_rounded_percent(numerator: Column) -> Column:
        return safe_int_divide(numerator * 200 + day_count, day_count * 2).cast("int")

    expectancy = safe_divide(wins, day_count) * safe_divide(
        safe_divide(gross_profit, wins), safe_divide(-gross_loss, losses)
    ) - safe_divide(losses, day_count)
    return (
        daily_results.groupBy(*group_cols)
        .agg(
            count("*").alias("days"),
            F.sum(pnl).alias("total_pnl"),
            F.max(pnl).alias("best_day"),
            F.min(pnl).alias("worst_day"),
            count_if(pnl > 0).alias("win_days"),
            count_if(pnl < 0).alias("loss_days"),
            sum_where(pnl > 0, pnl).alias("won"),
            sum_where(pnl < 0, pnl).alias("lost"),
            F.max("lots").alias("lots"),
        )
        .select(
            *group_cols,
            "days",
            "total_pnl",
            safe_int_divide(col("total_pnl"), day_count).alias("avg_day"),
            "best_day",
            "worst_day",
            "win_days",
            "loss_days",
            to_rounded_percent(wins).alias("win_pct"),
            to_rounded_percent(losses).alias("loss_pct"),
            safe_int_divide(gross_profit, wins).alias("avg_win"),
            safe_int_divide(gross_loss, losses).alias("avg_loss"),
            "lots",
            expectancy.alias("expectancy"),
        )
    )


def summarize_by_expiry(daily_results: DataFrame) -> DataFrame:
    """Compute day count and P&L per expiry, plus each configuration's expiry count and mean P&L per expiry."""
    config_window = Window.partitionBy("config_id")
    return (
        daily_results.groupBy("config_id", "expiry")
        .agg(count("*").alias("days"), F.sum("pnl_whole").alias("pnl"))
        .withColumn("expiries", count("*").over(config_window))
        .withColumn(
            "avg_expiry_pnl",
            safe_int_divide(F.sum("pnl").over(config_window), col("expiries")),
        )
    )


def with_drawdown(
    daily_results: DataFrame, group_cols: Sequence[str] = CONFIG_KEY
) -> DataFrame:
    """Add cumulative P&L, its running peak and the drawdown. The peak starts at 0, so a first-day loss counts."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_results.withColumn("cum_pnl", F.sum("pnl_whole").over(running_window))
        .withColumn("peak", greatest(F.max("cum_pnl").over(running_window), lit(0)))
        .withColumn("drawdown", col("cum_pnl") - col("peak"))
    )


def compute_drawdown(
    daily_results: DataFrame, group_cols: Sequence[str] = CONFIG_KEY
) -> DataFrame:
    """Return the :func:`with_drawdown` metrics, plus the maximum drawdown and the ratio of total P&L to it."""
    group_window = Window.partitionBy(*group_cols)
    max_drawdown = F.min("drawdown").over(group_window)
    return with_drawdown(daily_results, group_cols).select(
        *group_cols,
        "trade_date",
        "cum_pnl",
        "peak",
        "drawdown",
        max_drawdown.alias("max_drawdown"),
        safe_divide(F.sum("pnl_whole").over(group_window), -max_drawdown).alias(
            "return_to_drawdown"
        ),
    )


def compute_streaks(
    daily_results: DataFrame, group_cols: Sequence[str] = CONFIG_KEY
) -> DataFrame:
    """Find the longest winning and losing streaks, taking the earliest on a tie. A breakeven day ends either streak."""
    row_num = row_number().over(Window.partitionBy(*group_cols).orderBy("trade_date"))
    outcome_row_num = row_number().over(
        Window.partitionBy(*group_cols, "outcome").orderBy("trade_date")
    )

    def longest_streak_aggs(outcome: int, name: str) -> list[Column]:
        longest = F.min(
            when(
                col("outcome") == outcome,
                struct((-col("length")).alias("minus_length"), "start"),
            )
        )
        return [
            zeroifnull(-longest.minus_length).alias(f"max_{name}_streak"),
            longest.start.alias(f"{name}_streak_start"),
        ]

    return (
        daily_results.withColumn("outcome", signum("pnl_whole").cast("int"))
        .withColumn("streak", row_num - outcome_row_num)
        .groupBy(*group_cols, "outcome", "streak")
        .agg(count("*").alias("length"), F.min("trade_date").alias("start"))
        .groupBy(*group_cols)
        .agg(*longest_streak_aggs(1, "win"), *longest_streak_aggs(-1, "loss"))
    )


def count_days_by_hits(daily_results: DataFrame) -> DataFrame:
    """Count each configuration's days by the number of legs that hit a stop or target."""
    return daily_results.groupBy("config_id", "hits").agg(count("*").alias("days"))


def pivot_monthly_pnl(
    daily_results: DataFrame, group_cols: Sequence[str] = CONFIG_KEY
) -> DataFrame:
    """Pivot P&L to one row per group and year, with twelve zero-filled month columns and a total."""
    month = F.month("trade_date")
    pnl = col("pnl_whole")
    monthly_aggs = [
        sum_where(month == month_num, pnl).alias(name)
        for month_num, name in enumerate(MONTH_COLUMNS, start=1)
    ]
    by_year = daily_results.groupBy(*group_cols, year("trade_date").alias("trade_year"))
    return by_year.agg(*monthly_aggs, F.sum(pnl).alias("total_pnl"))


def compute_summary_metrics(daily_results: DataFrame) -> DataFrame:
    """Return one row per configuration with its summary, streak, expiry and maximum drawdown metrics.

    ``daily_results`` is scanned once for each of the four, so materialize it first if it is expensive to compute.
    """
    metric_dfs = (
        compute_streaks(daily_results),
        summarize_by_expiry(daily_results)
        .select("config_id", "expiries", "avg_expiry_pnl")
        .distinct(),
        compute_drawdown(daily_results)
        .select("config_id", "max_drawdown", "return_to_drawdown")
        .distinct(),
    )
    return reduce(
        lambda acc, df: acc.join(df, "config_id"),
        metric_dfs,
        summarize_results(daily_results),
    )
