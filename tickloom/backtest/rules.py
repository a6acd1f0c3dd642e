"""SQL expression builders that compute a leg's exit time and price from a run's price arrays.

The expressions refer to a single ``leg``. Prices are integer hundredths, and a leg's ``sign`` is 1 if it
is long and -1 if it is short.
"""

from tickloom.backtest.market import LOOKAHEAD
from tickloom.functions.money import AMOUNT_TYPE, PRICE_TYPE

LEG_BARS_SQL = "bars[leg.series]"


def stop_level_sql(entry_price: str = "leg.entry") -> str:
    """Return SQL for the stop-loss level, in points or percent from ``entry_price``; null if the leg has no stop."""
    return f"coalesce({entry_price} + leg.stop_distance, try_cast(round({entry_price} * leg.stop_factor) AS long))"


def target_level_sql(entry_price: str = "leg.entry") -> str:
    """Return SQL for the profit target level, in percent from ``entry_price``; null if the leg has no target."""
    return f"try_cast(round({entry_price} * leg.target_factor) AS long)"


def exit_struct_sql(bar: str, reason: str, price: str) -> str:
    """Return SQL for an exit struct. Exits sort by bar and then by reason, so 'stop' < 'target' < 'time'."""
    return f"named_struct('bar', {bar}, 'reason', '{reason}', 'price', {price})"


def first_exit_sql(stop: str, target: str, after_bar: str, through_bar: str) -> str:
    """Return SQL for the leg's exit between offsets ``after_bar`` (exclusive) and ``through_bar`` (inclusive).

    The leg exits at ``stop`` or ``target`` on the first bar to reach that level, or otherwise at the last close.
    A level that is not reached within the range yields a later offset, so the time exit takes precedence.
    """

    def first_hit_bar_sql(price: str, comparison: str) -> str:
        """Skip ``LOOKAHEAD``-sized blocks that do not reach the level, then scan the final block bar by bar."""
        block_steps = f"array_repeat({LOOKAHEAD}, int(({through_bar} - {after_bar}) div {LOOKAHEAD}))"
        return let_sql(
            f"""aggregate(
                array_repeat(1, {LOOKAHEAD - 1}),
                aggregate({block_steps}, {after_bar} + 1, (bar, leap) -> if(get(ahead, bar) {comparison}, bar, bar + leap)),
                (bar, step) -> if(get(prices, bar) {comparison}, bar, bar + step)
            )""",
            prices=f"{LEG_BARS_SQL}.{price}",
            ahead=f"{LEG_BARS_SQL}.{price}_ahead",
        )

    def level_exit_sql(level: str, is_above: str) -> str:
        high_hit_bar = first_hit_bar_sql("high", f">= {level}")
        low_hit_bar = first_hit_bar_sql("low", f"<= {level}")
        bar = f"CASE WHEN {level} IS NULL THEN {through_bar} + 1 WHEN {is_above} THEN {high_hit_bar} ELSE {low_hit_bar} END"
        return exit_struct_sql(bar, level, level)

    time_exit = exit_struct_sql(
        through_bar, "time", f"{LEG_BARS_SQL}.close[{through_bar}]"
    )
    earliest_exit = f"least({level_exit_sql('stop', 'leg.sign < 0')}, {level_exit_sql('target', 'leg.sign > 0')}, {time_exit})"
    return let_sql(earliest_exit, stop=stop, target=target)


def let_sql(body: str, **bindings: str) -> str:
    """Bind exactly two named expressions in ``body``, so they are evaluated once rather than for every bar."""
    arrays = ", ".join(f"array({value})" for value in bindings.values())
    return f"zip_with({arrays}, ({', '.join(bindings)}) -> {body})[0]"


def bar_time_sql(bar: str) -> str:
    """Return SQL for the timestamp of the leg's latest bar at or before offset ``bar``."""
    return f"times[{LEG_BARS_SQL}.latest[{bar}]]"


def leg_pnl_sql(entry_price: str, exit_price: str) -> str:
    """Return SQL for the leg's P&L in hundredths."""
    return f"({exit_price} - {entry_price}) * leg.signed_units"


def sum_over_legs_sql(value_expr: str) -> str:
    """Return SQL that sums an integer expression over all legs. It may refer to ``leg`` and its exit, ``leaving``."""
    return f"aggregate(zip_with(legs, exits, (leg, leaving) -> {value_expr}), 0L, (sum, value) -> sum + value)"


def to_price_sql(hundredths: str) -> str:
    return f"cast(({hundredths}) * 0.01 AS {PRICE_TYPE})"


def to_amount_sql(hundredths: str) -> str:
    return f"cast(({hundredths}) * 0.01 AS {AMOUNT_TYPE})"
