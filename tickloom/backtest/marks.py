"""Intraday mark-to-market P&L of each run, combined across its legs."""

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, expr, flatten

from tickloom.backtest.market import MAX_SERIES
from tickloom.backtest.rules import (
    LEG_BARS_SQL,
    to_amount_sql,
    exit_struct_sql,
    sum_over_legs_sql,
)
from tickloom.backtest.schedule import RUN_KEY
from tickloom.functions.arrays import evaluate_once
from tickloom.functions.money import AMOUNT_TYPE
from tickloom.relational.screening import get_valid_rows

# The set of open legs is constant between consecutive exits, so the mark is a fixed amount plus a multiple
# of each contract's close. This keeps the cost per bar independent of the number of legs.
_HOLDING_INTERVALS_SQL = f"""
    transform(sort_array(array_distinct(array_prepend(exits.bar, first_bar))), since -> named_struct(
        'since', since,
        'through', coalesce(array_min(filter(exits.bar, bar -> bar > since)) - 1, since),
        'fixed', {sum_over_legs_sql("(if(leaving.bar > since, 0, leaving.price) - leg.entry) * leg.signed_units")},
        'units', transform(bars, (prices, series) ->
            {sum_over_legs_sql("if(leaving.bar > since AND leg.series = series, leg.signed_units, 0)")})
    ))"""

_MARK_SQL = " + ".join(
    [
        "stretch.fixed",
        *(
            f"coalesce(get(stretch.units, {n}) * get(closes, {n})[bar], 0)"
            for n in range(MAX_SERIES)
        ),
    ]
)
_IS_MARK_BAR_SQL = " OR ".join(
    f"bar <= get(last_exits, {n}) AND get(latests, {n})[bar] = bar"
    for n in range(MAX_SERIES)
)

# The run's marks at every offset from ``first_bar`` through its last exit.
_MARKS_SQL = f"""
    transform(array(bars.close), closes ->
        flatten(transform({_HOLDING_INTERVALS_SQL}, stretch -> transform(sequence(stretch.since, stretch.through), bar -> {_MARK_SQL})))
    )[0]"""

_FIRST_HIT_BAR_SQL = (
    "array_min(filter(exits, leaving -> leaving.reason IN ('stop', 'target')).bar)"
)
_MONEY_LIMIT_EXPRS = (
    "bigint(stop_loss * 100) AS money_stop",
    "bigint(target * 100) AS money_target",
)

_MICROSECONDS_PER_DAY = 24 * 3600 * 10**6


def compute_run_marks(exited: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per traded run and timestamp, with its ``bar`` offset, ``time`` and ``mark`` in hundredths.

    A run is marked at entry and at every bar of each leg, up to and including that leg's exit. An open
    leg is valued at its latest close and a closed leg at its exit price. A run's rows stay in one
    partition, so aggregating them shuffles only one row per run.
    """
    last_exit = "array_max(zip_with(legs, exits, (leg, leaving) -> if(leg.series = series, leaving.bar, -1)))"
    runs_with_intervals = get_valid_rows(exited).selectExpr(
        *RUN_KEY,
        *passthrough_cols,
        "times",
        "bars.close AS closes",
        "bars.latest AS latests",
        f"transform(bars, (prices, series) -> {last_exit}) AS last_exits",
        f"{_HOLDING_INTERVALS_SQL} AS stretches",
    )
    return (
        runs_with_intervals.selectExpr("*", "explode_outer(stretches) AS stretch")
        .selectExpr("*", "explode(sequence(stretch.since, stretch.through)) AS bar")
        .filter(_IS_MARK_BAR_SQL)
        .selectExpr("*", "times[bar] AS time", f"{_MARK_SQL} AS mark")
    )


def compute_excursions(exited: DataFrame) -> DataFrame:
    """Return each run's highest and lowest mark (``max_profit``, ``max_loss``) and when each first occurred."""
    return _aggregate_per_run(
        compute_run_marks(exited),
        f"{to_amount_sql('max(mark)')} AS max_profit",
        "max_by(time, mark * size(times) - bar) AS max_profit_ts",
        f"{to_amount_sql('min(mark)')} AS max_loss",
        "min_by(time, mark * size(times) + bar) AS max_loss_ts",
    )


def with_excursions(exited: DataFrame) -> DataFrame:
    """Add ``max_profit`` and ``max_loss``, as defined in :func:`compute_excursions`, to each run's row.

    This is slower per bar, but avoids a second pass over the market data when the legs are also needed.
    """
    return _with_marks(exited).selectExpr(
        "* EXCEPT (marks)",
        f"{to_amount_sql('array_max(marks)')} AS max_profit",
        f"{to_amount_sql('array_min(marks)')} AS max_loss",
    )


def with_mark_changes(exited: DataFrame) -> DataFrame:
    """Add ``changes``, the price moves that each leg contributes to the run's mark while it is open.

    At each of its ``times``, a leg's ``units`` are revalued from one of its ``prices`` to the next, ending at its
    ``exit_price``. These are plain slices of the day's arrays, which avoids interpreting an expression per bar.
    """
    changes = f"""
        zip_with(legs, exits, (leg, leaving) -> named_struct(
            'units', leg.signed_units,
            'times', slice(times, first_bar + 2, leaving.bar - first_bar),
            'prices', slice({LEG_BARS_SQL}.close, first_bar + 1, leaving.bar - first_bar),
            'exit_price', leaving.price
        ))"""
    return exited.selectExpr(
        "*", f"filter({changes}, held -> size(held.times) > 0) AS changes"
    )


def combined_excursions() -> Column:
    """Aggregate the runs' ``changes`` into the ``max_profit`` and ``max_loss`` of their combined mark.

    Simultaneous changes are netted. The grouping key must include the date, as changes are ordered by time of day.
    """

    def to_amounts(hundredths: np.ndarray) -> pa.Array:
        return pc.multiply(pa.array(hundredths), Decimal("0.01")).cast(
            pa.decimal128(18, 2)
        )

    def compute_daily_excursions(daily_changes: pa.Array) -> pa.Array:
        legs = daily_changes.flatten()
        lengths = legs.field("times").value_lengths().to_numpy()
        prev_prices = legs.field("prices").flatten().to_numpy()
        next_prices = np.roll(prev_prices, -1)
        next_prices[np.cumsum(lengths) - 1] = legs.field("exit_price").to_numpy()
        changes = pc.multiply_checked(
            next_prices - prev_prices,
            np.repeat(legs.field("units").to_numpy(), lengths),
        ).to_numpy()

        # Sort the whole batch once, then reset the cumulative sum at each day's start by subtracting the previous day's total.
        day_index = np.repeat(
            np.repeat(
                np.arange(len(daily_changes), dtype=np.int64),
                daily_changes.value_lengths().to_numpy(),
            ),
            lengths,
        )
        time_of_day = (
            legs.field("times").flatten().cast(pa.int64()).to_numpy()
            % _MICROSECONDS_PER_DAY
        )
        sort_key = day_index * _MICROSECONDS_PER_DAY + time_of_day
        sort_order = np.argsort(sort_key, kind="stable")
        changes = changes[sort_order]
        day_starts = np.flatnonzero(np.diff(day_index, prepend=-1))
        changes[day_starts[1:]] -= np.add.reduceat(changes, day_starts)[:-1]
        is_last_at_timestamp = np.diff(sort_key[sort_order], append=-1) != 0
        marks = np.where(
            is_last_at_timestamp, pc.cumulative_sum_checked(changes).to_numpy(), 0
        )

        max_profit, max_loss = np.zeros((2, len(daily_changes)), np.int64)
        max_profit[day_index[day_starts]] = np.maximum.reduceat(marks, day_starts).clip(
            min=0
        )
        max_loss[day_index[day_starts]] = np.minimum.reduceat(marks, day_starts).clip(
            max=0
        )
        return pa.StructArray.from_arrays(
            [to_amounts(max_profit), to_amounts(max_loss)], ["max_profit", "max_loss"]
        )

    return arrow_udf(
        compute_daily_excursions, f"max_profit {AMOUNT_TYPE}, max_loss {AMOUNT_TYPE}"
    )(flatten(collect_list("changes")))


def find_money_limit_exits(exited: DataFrame) -> DataFrame:
    """Return the time and P&L at which each run's mark first reaches its money ``stop_loss`` or ``target``."""
    return _find_limit_exits_and_first_hits(exited).select(
        *RUN_KEY, "exit_ts", "reason", "pnl"
    )


def apply_square_off(exited: DataFrame) -> DataFrame:
    """Return each run's exit ``reason`` and ``pnl`` under its money limits, one row per ``square_off`` setting.

    With 'Leg', legs exit independently. With 'All', every leg is closed as soon as one hits its own stop or
    target; the reason is then 'cut', unless the run would have ended by that time anyway.
    """
    is_cut = "first_hit_ts < exit_ts"
    return _find_limit_exits_and_first_hits(exited).selectExpr(
        *RUN_KEY,
        f"""stack(2, 'Leg', reason, pnl, 'All', if({is_cut}, 'cut', reason), if({is_cut}, first_hit_pnl, pnl))
            AS (square_off, reason, pnl)""",
    )


def close_at_first_hit(exited: DataFrame) -> DataFrame:
    """Close the remaining open legs with reason 'cut' as soon as any leg hits its own stop or target."""
    forced_exit = exit_struct_sql(
        "first_hit", "cut", f"{LEG_BARS_SQL}.close[first_hit]"
    )
    return (
        exited.withColumn("first_hit", evaluate_once(expr(_FIRST_HIT_BAR_SQL)))
        .withColumn(
            "exits",
            expr(
                f"zip_with(legs, exits, (leg, own) -> if(own.bar > first_hit, {forced_exit}, own))"
            ),
        )
        .drop("first_hit")
    )


def close_at_money_limits(exited: DataFrame) -> DataFrame:
    """Close the remaining open legs at a run's first money limit breach, with reason 'money_stop' or 'money_target'."""
    is_mark_bar = f"exists(zip_with(legs, exits, (leg, own) -> bar <= own.bar AND {LEG_BARS_SQL}.latest[bar] = bar), yes -> yes)"
    is_breach = (
        "marks[bar - first_bar] <= money_stop OR marks[bar - first_bar] >= money_target"
    )
    held_bars = "sequence(first_bar, array_max(exits.bar))"
    breaches = f"filter({held_bars}, bar -> bar > first_bar AND ({is_breach}) AND {is_mark_bar})"
    forced_exit = f"""named_struct(
        'bar', breach,
        'reason', if(marks[breach - first_bar] <= money_stop, 'money_stop', 'money_target'),
        'price', {LEG_BARS_SQL}.close[breach])"""
    return (
        _with_marks(exited)
        .selectExpr("*", *_MONEY_LIMIT_EXPRS)
        .withColumn("breach", evaluate_once(expr(f"get({breaches}, 0)")))
        .withColumn(
            "exits",
            expr(
                f"zip_with(legs, exits, (leg, own) -> if(own.bar > breach, {forced_exit}, own))"
            ),
        )
        .select(exited.columns)
    )


def _with_marks(exited: DataFrame) -> DataFrame:
    return exited.selectExpr("*", f"if(reason IS NULL, {_MARKS_SQL}, NULL) AS marks")


def _find_limit_exits_and_first_hits(exited: DataFrame) -> DataFrame:
    """Like :func:`find_money_limit_exits`, plus the time and mark at which a leg first hit its own stop or target."""
    first_hit = f"{_FIRST_HIT_BAR_SQL} AS first_hit"
    breach_code = """
        CASE WHEN bar = first_bar THEN 0 WHEN mark <= money_stop THEN -1 WHEN mark >= money_target THEN 1 ELSE 0 END"""
    # Rank the earliest breach first, falling back to the latest bar if there is no breach.
    ranked_marks = compute_run_marks(
        exited, "first_bar", first_hit, *_MONEY_LIMIT_EXPRS
    ).selectExpr(
        "*",
        f"{breach_code} AS breach",
        "if(breach = 0, 2 * size(times) - bar, bar) AS rank",
    )
    return _aggregate_per_run(
        ranked_marks,
        "min_by(time, rank) AS exit_ts",
        "CASE min_by(breach, rank) WHEN -1 THEN 'stop' WHEN 1 THEN 'target' ELSE 'none' END AS reason",
        f"{to_amount_sql('min_by(mark, rank)')} AS pnl",
        "min(if(bar = first_hit, time, NULL)) AS first_hit_ts",
        f"{to_amount_sql('min(if(bar = first_hit, mark, NULL))')} AS first_hit_pnl",
    )


def _aggregate_per_run(marks: DataFrame, *aggregates: str) -> DataFrame:
    return marks.groupBy(*RUN_KEY).agg(*map(expr, aggregates))
