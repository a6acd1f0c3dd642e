"""Leg entry, exit and settlement. Each run is a single row, with its legs in an array column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, explode_outer, expr

from tickloom.backtest.configurations import EXPIRY_SETTING_COLUMNS
from tickloom.backtest.rules import (
    to_amount_sql,
    to_price_sql,
    first_exit_sql,
    leg_pnl_sql,
    stop_level_sql,
    sum_over_legs_sql,
    target_level_sql,
    bar_time_sql,
)
from tickloom.backtest.schedule import RUN_KEY
from tickloom.operators.contracts import MONTHLY

_TRADE_COLUMNS = (
    "leg.contract",
    "leg.entry_price",
    "leg.exit_ts",
    "leg.exit_price",
    "leg.reason",
    "leg.pnl",
)
_SIDE_SIGN_SQL = "if(leg.side = 'BUY', 1, -1)"

# Each leg's index into the slot's contracts array.
_LEG_SERIES_SQL = f"""
    transform(legs, (leg, offset) ->
        2 * int(get(expiry_types, offset) <=> '{MONTHLY}') + int(leg.option_type <=> 'PE'))"""

_SKIP_REASON_SQL = """
    CASE WHEN reason IS NOT NULL THEN reason
         WHEN entry_ts IS NULL THEN 'no_index_bar'
         WHEN strike IS NULL THEN 'no_strike_step'
         WHEN exists(leg_series, series -> expiries[series div 2] IS NULL) THEN 'no_listed_expiry'
         WHEN exists(leg_series, series -> contracts[series] IS NULL) THEN 'no_listed_contract'
         WHEN exists(leg_series, series -> get(bars[series].high, first_bar) IS NULL) THEN 'no_entry_price'
    END"""

_ENTERED_LEGS_SQL = f"""
    transform(legs, (leg, offset) -> named_struct(
        'leg_no', offset + 1,
        'side', leg.side,
        'sign', {_SIDE_SIGN_SQL},
        'option_type', leg.option_type,
        'series', leg_series[offset],
        'expiry', expiries[leg_series[offset] div 2],
        'contract', contracts[leg_series[offset]],
        'lots', leg.lots,
        'signed_units', {_SIDE_SIGN_SQL} * bigint(leg.lots) * lot_size,
        'entry', bars[leg_series[offset]].close[first_bar],
        'stop_distance', bigint(leg.stop_points * 100) * -{_SIDE_SIGN_SQL},
        'stop_factor', (100 - {_SIDE_SIGN_SQL} * leg.stop_pct) * 0.01,
        'target_factor', (100 + {_SIDE_SIGN_SQL} * leg.target_pct) * 0.01
    ))"""

_SETTLED_LEGS_SQL = f"""
    zip_with(legs, exits, (leg, leaving) -> named_struct(
        'leg_no', leg.leg_no,
        'side', leg.side,
        'option_type', leg.option_type,
        'expiry', leg.expiry,
        'contract', leg.contract,
        'units', abs(leg.signed_units),
        'entry_price', {to_price_sql("leg.entry")},
        'exit_ts', {bar_time_sql("leaving.bar")},
        'exit_price', {to_price_sql("leaving.price")},
        'reason', leaving.reason,
        'pnl', {to_amount_sql(leg_pnl_sql("leg.entry", "leaving.price"))}
    ))"""


def enter_legs(runs: DataFrame) -> DataFrame:
    """Resolve the contract and ``entry`` price of each leg.

    Entry is all-or-nothing: a skipped run has a ``reason`` and null ``legs``. A run's ``expiry`` is the
    earliest expiry among its legs.
    """
    earliest_expiry_sql = (
        "array_min(transform(leg_series, series -> expiries[series div 2]))"
    )
    return (
        runs.withColumn("leg_series", expr(_LEG_SERIES_SQL))
        .withColumns(
            {"reason": expr(_SKIP_REASON_SQL), "expiry": expr(earliest_expiry_sql)}
        )
        .withColumn("legs", expr(f"if(reason IS NULL, {_ENTERED_LEGS_SQL}, NULL)"))
        .drop("leg_series", "expiries", "contracts")
    )


def exit_legs(entered_runs: DataFrame) -> DataFrame:
    """Add an ``exits`` array with each leg's first stop or target hit, defaulting to the end of the run.

    With ``move_stop_to_cost``, legs still open after the run's first stop have their stop moved to the entry price.
    """
    initial_exits_sql = f"transform(legs, leg -> {first_exit_sql(stop_level_sql(), target_level_sql(), 'first_bar', 'last_bar')})"
    first_stop_sql = "array_min(filter(exits, leaving -> move_stop_to_cost AND leaving.reason = 'stop')).bar"
    breakeven_exit_sql = first_exit_sql(
        "leg.entry", target_level_sql(), "first_stop", "last_bar"
    )
    final_exits_sql = f"zip_with(legs, exits, (leg, own) -> if(own.bar > first_stop, {breakeven_exit_sql}, own))"
    return (
        entered_runs.withColumn("exits", expr(initial_exits_sql))
        .withColumn("first_stop", expr(first_stop_sql))
        .withColumn("exits", expr(final_exits_sql))
        .drop("first_stop")
    )


def settle(exited: DataFrame) -> DataFrame:
    """Convert the legs to timestamps, prices and P&L, add run-level totals, and drop the price arrays."""
    return exited.withColumns(
        {
            "legs": expr(_SETTLED_LEGS_SQL),
            "lots": expr("aggregate(legs, 0L, (sum, leg) -> sum + leg.lots)"),
            "leg_count": expr("size(exits)"),
            "stops": expr("size(filter(exits, leaving -> leaving.reason = 'stop'))"),
            "hits": expr(
                "size(filter(exits, leaving -> leaving.reason IN ('stop', 'target')))"
            ),
            "pnl": expr(
                to_amount_sql(
                    sum_over_legs_sql(leg_pnl_sql("leg.entry", "leaving.price"))
                )
            ),
        }
    ).drop("exits", "times", "bars", "first_bar", "last_bar")


def get_leg_entries(entered_runs: DataFrame) -> DataFrame:
    """Return one row per leg of each traded run, with its entry details."""
    return _explode_legs(entered_runs).selectExpr(
        *RUN_KEY,
        "leg.leg_no",
        "leg.side",
        "leg.option_type",
        "abs(leg.signed_units) AS units",
        "entry_ts",
        "spot_entry AS spot",
        "strike",
        "leg.expiry",
        "leg.contract",
        f"{to_price_sql('leg.entry')} AS entry_price",
    )


def get_leg_exits(settled_runs: DataFrame) -> DataFrame:
    """Return one row per leg of each traded run, with its exit details and P&L."""
    return _explode_legs(settled_runs).select(*RUN_KEY, "leg.leg_no", *_TRADE_COLUMNS)


def get_leg_exits_by_setting(settled_runs: DataFrame) -> DataFrame:
    """Like :func:`get_leg_exits` for runs under multiple expiry settings, adding each leg's ``expiry`` and ``strike``.

    A run is ``comparable`` if it was traded under every setting. Only those runs give a fair comparison, because
    far expiries are thinly traded and often have no price.
    """
    config_id, *time_columns = RUN_KEY
    flagged_runs = settled_runs.withColumn(
        "comparable", count("reason").over(Window.partitionBy(*RUN_KEY)) == 0
    )
    leg_columns = "leg.leg_no", "leg.expiry", "strike"
    return _explode_legs(flagged_runs).select(
        config_id,
        *EXPIRY_SETTING_COLUMNS,
        *time_columns,
        *leg_columns,
        *_TRADE_COLUMNS,
        "comparable",
    )


def _explode_legs(runs: DataFrame) -> DataFrame:
    # With a plain explode, Spark infers a non-empty-array filter that evaluates the legs two more times.
    return runs.filter("reason IS NULL").withColumn("leg", explode_outer("legs"))
