"""Leg management variants: re-entering after a stop, and scaling out one lot at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, flatten, lit, transform

from tickloom.backtest.marks import close_at_money_limits
from tickloom.backtest.rules import (
    LEG_BARS_SQL,
    to_amount_sql,
    to_price_sql,
    exit_struct_sql,
    first_exit_sql,
    leg_pnl_sql,
    stop_level_sql,
    target_level_sql,
)
from tickloom.backtest.schedule import RUN_KEY
from tickloom.backtest.trades import settle
from tickloom.functions.arrays import evaluate_once, last_offset_sql
from tickloom.functions.clock import combine_date_time, is_clock_time
from tickloom.relational.screening import get_valid_rows

_BARS_PER_BLOCK = 64


def simulate_reentries(entered_runs: DataFrame) -> DataFrame:
    """Return one row per leg and entry. A stopped leg re-enters at that bar's close unless it is the final bar.

    Each entry depends on the previous exit, so a single pass over the leg's bars tracks the current stop and target.
    The pass runs in blocks and records only the bars that hit a level; the round trips are derived from those.
    """

    def state_sql(entry_bar: str, stop_bars: str, target_bar: str = "int(NULL)") -> str:
        """Build the accumulator struct. Levels are multiplied by the leg's sign, so a stop is always a lower bound."""
        entry_price_sql = f"closes[{entry_bar}]"
        return f"""named_struct('stop', {stop_level_sql(entry_price_sql)} * leg.sign, 'target', {target_level_sql(entry_price_sql)} * leg.sign,
                                'stops', {stop_bars}, 'target_bar', {target_bar})"""

    empty_stops_sql = "cast(array() AS array<int>)"
    scan_block_sql = f"""
        aggregate(
            sequence(start, least(start + {_BARS_PER_BLOCK - 1}, final_bar)),
            named_struct('stop', done[0].stop, 'target', done[0].target, 'stops', {empty_stops_sql}, 'target_bar', int(NULL)),
            (now, bar) -> CASE
                WHEN worst[bar] * leg.sign <= now.stop THEN {state_sql("bar", "array_append(now.stops, bar)")}
                WHEN best[bar] * leg.sign >= now.target THEN {state_sql("int(NULL)", "now.stops", "bar")}
                ELSE now
            END)"""
    scan_all_blocks_sql = f"""
        aggregate(
            sequence(first_bar + 1, final_bar + 1, {_BARS_PER_BLOCK}),
            array({state_sql("first_bar", empty_stops_sql)}),
            (done, start) ->
                if(start > final_bar OR done[0].target_bar IS NOT NULL, done, concat(array({scan_block_sql}), done)),
            done -> named_struct('stops', flatten(reverse(done.stops)), 'target_bar', done[0].target_bar))"""
    exit_price_sql = f"""
        CASE reason WHEN 'stop' THEN {stop_level_sql("entry")} WHEN 'target' THEN {target_level_sql("entry")}
                    ELSE closes[final_bar] END"""
    return (
        get_valid_rows(entered_runs)
        .selectExpr("*", "explode_outer(legs) AS leg")
        .selectExpr(
            *RUN_KEY,
            "times",
            "leg",
            "first_bar",
            f"""stack(1, {LEG_BARS_SQL}.latest[last_bar], {LEG_BARS_SQL}.close, if(leg.sign > 0, {LEG_BARS_SQL}.low, {LEG_BARS_SQL}.high),
                      if(leg.sign > 0, {LEG_BARS_SQL}.high, {LEG_BARS_SQL}.low)) AS (final_bar, closes, worst, best)""",
        )
        .selectExpr("*", f"inline(array({scan_all_blocks_sql}))")
        .selectExpr(
            "*",
            "posexplode_outer(array_prepend(array_remove(stops, final_bar), first_bar)) AS (offset, bar)",
        )
        .selectExpr(
            "*",
            "closes[bar] AS entry",
            "if(offset < size(stops), 'stop', if(target_bar IS NULL, 'time', 'target')) AS reason",
            f"{exit_price_sql} AS exit",
        )
        .selectExpr(
            *RUN_KEY,
            "leg.leg_no",
            "offset + 1 AS round_no",
            "times[bar] AS entry_ts",
            f"{to_price_sql('entry')} AS entry_price",
            "times[coalesce(get(stops, offset), target_bar, final_bar)] AS exit_ts",
            f"{to_price_sql('exit')} AS exit_price",
            "reason",
            f"{to_amount_sql(leg_pnl_sql('entry', 'exit'))} AS pnl",
        )
    )


def schedule_hourly_entries(configs: DataFrame) -> DataFrame:
    """Schedule hourly entries for scale-out configurations, from the first entry time until the repair time.

    Keeps only configurations with a valid repair time before their end time and at least one leg with a stop.
    """
    hourly_times_sql = """
        transform(sequence(int(left(get(entry_times, 0), 2)), 23),
                  hour -> format_string('%02d%s', hour, substring(entry_times[0], 3)))"""
    return (
        configs.filter(
            is_clock_time(col("repair_time")) & (col("repair_time") < col("end_time"))
        )
        .filter(
            "exists(legs, leg -> leg.stop_pct IS NOT NULL OR leg.stop_points IS NOT NULL)"
        )
        .withColumn(
            "entry_times",
            expr(f"filter({hourly_times_sql}, start -> start < repair_time)"),
        )
    )


def scale_out(entered_runs: DataFrame) -> DataFrame:
    """Trade every leg as exactly two lots, ignoring its configured ``lots``, and return one row per lot.

    Lot 1 exits at the leg's stop while lot 2 stays open; both exit at the target. At the repair time,
    each open lot is closed if it is at a loss (reason 'repair'); otherwise its stop moves to the entry
    price. All lots of a run exit when their combined P&L reaches the run's stop loss or target.
    """
    repair_ts = combine_date_time(col("trade_date"), col("repair_time"))

    def split_into_lots(leg: Column) -> Column:
        lot = leg.withField("lots", lit(1)).withField(
            "signed_units", (leg.sign * col("lot_size")).cast("long")
        )
        return array(lot, lot)

    lot_stop_sql = f"if(offset % 2 = 0, {stop_level_sql()}, NULL)"
    pre_repair_exits_sql = f"transform(legs, (leg, offset) -> {first_exit_sql(lot_stop_sql, target_level_sql(), 'first_bar', 'repair_bar')})"
    exits_sql = f"""
        zip_with(legs, {pre_repair_exits_sql}, (leg, early) -> CASE
            WHEN early.reason != 'time' THEN early
            WHEN {leg_pnl_sql("leg.entry", "early.price")} < 0 THEN {exit_struct_sql("repair_bar", "repair", "early.price")}
            ELSE {first_exit_sql("leg.entry", target_level_sql(), "repair_bar", "last_bar")}
        END)"""
    output_fields = (
        "contract",
        "side",
        "units",
        "entry_price",
        "exit_ts",
        "exit_price",
        "reason",
        "pnl",
    )
    return (
        entered_runs.filter("reason IS NULL")
        .withColumn("repair_ts", evaluate_once(repair_ts))
        .withColumn(
            "repair_bar",
            expr(f"greatest({last_offset_sql('times', '<= repair_ts')}, first_bar)"),
        )
        .withColumn("legs", flatten(transform("legs", split_into_lots)))
        .withColumn("exits", expr(exits_sql))
        .transform(close_at_money_limits)
        .transform(settle)
        .selectExpr(*RUN_KEY, "entry_ts", "posexplode_outer(legs) AS (offset, lot)")
        .selectExpr(
            *RUN_KEY,
            "lot.leg_no",
            "offset % 2 + 1 AS lot_no",
            "entry_ts",
            *(f"lot.{name}" for name in output_fields),
        )
    )
