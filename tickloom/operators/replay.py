"""Replay the price feed over booked runs to find when a profit target or stop loss was reached.

A run is evaluated at every whole minute. Fills and ticks are first aggregated to one row per minute, so the minutes
in a day bound the size of every window and array, even for skewed subscribers or instruments. The mark-to-market
(MTM) value is a running sum of deltas, so minutes without a change cost nothing. Minutes are counted from midnight.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    hour,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
    to_date,
    when,
)

from tickloom.functions import codes
from tickloom.functions.arrays import last_offset_sql
from tickloom.functions.clock import (
    SESSION_CLOSE_SECONDS,
    seconds_interval,
    day_range_bounds,
)
from tickloom.functions.money import AMOUNT_TYPE
from tickloom.operators.positions import POSITION_KEY, attribute_fills
from tickloom.operators.ticks import INSTRUMENT_KEY, MINUTE_SECONDS, filter_priced_ticks
from tickloom.relational.joins import lookup_join, possible_matches
from tickloom.relational.ordering import first_per_group
from tickloom.relational.screening import get_valid_rows
from tickloom.sources.periods import Source, read_periods
from tickloom.storage.workspace import materialize_with_metrics

RUN_DAY_KEY = ("subscriber_id", "run_counter", "trade_date")

_LAST_CHECK_MINUTE = SESSION_CLOSE_SECONDS // MINUTE_SECONDS
_INSTRUMENT_DAY_KEY = [*INSTRUMENT_KEY, "trade_date"]

# A holding interval adds its value when it starts and reverses it when the next one starts. In between, it emits a
# delta for each tick after offset ``seen`` through offset ``final``. Before the first tick, the latest fill price is used.
_MTM_CHANGES_SQL = """concat(
    array((minute, cash + net * coalesce(get(prices, seen), fill_price) AS change),
          (until AS minute, -cash - net * coalesce(get(prices, final), fill_price) AS change)),
    transform(slice(minutes, seen + 2, if(net = 0, 0, final - seen)), (minute, step) ->
        (minute, net * (prices[seen + step + 1] - coalesce(get(prices, seen + step), fill_price)) AS change))
)"""


def get_subscriber_limits(subscribers: DataFrame, params: DataFrame) -> DataFrame:
    """Return each subscriber's ``target`` and ``stop_loss`` amounts from its strategy's first parameter set."""
    first_params = first_per_group(
        params.select("strategy_id", "id", "target", "stop_loss"),
        ["strategy_id"],
        ["id"],
    )
    subscriptions = subscribers.selectExpr("id AS subscriber_id", "strategy_id")
    return lookup_join(subscriptions, first_params, "strategy_id").select(
        "subscriber_id", "target", "stop_loss"
    )


def replay_runs(
    positions: DataFrame, events: DataFrame, ticks: Source, limits: DataFrame
) -> DataFrame:
    """Return the max, min and last MTM value and the first limit breach per subscriber, run and day with fills.

    Checks run at each whole minute after the day's first fill through market close, using that day's fills and
    ticks up to that time. MTM is sell value minus buy value, plus open positions valued at the latest tick, falling
    back to the run's latest fill. ``hit_ts`` and ``hit_mark`` describe the first check at or beyond one of the
    ``limits``. ``reason`` is 'stop' (takes precedence), 'target' or 'none'. A run without checks has null marks.
    """
    metrics = count("*"), F.min("trade_date"), F.max("trade_date")
    holdings, (n_holdings, *date_range) = materialize_with_metrics(
        _build_holding_intervals(positions, events), "holdings", *metrics
    )
    priced_ticks = filter_priced_ticks(
        read_periods(ticks, "ts", day_range_bounds(*date_range))
    ).withColumn("trade_date", to_date("ts"))
    price_paths = _build_price_paths(
        possible_matches(priced_ticks, holdings, _INSTRUMENT_DAY_KEY, n_holdings)
    )

    offsets_sql = f"{last_offset_sql('minutes', '<= minute')} AS seen, {last_offset_sql('minutes', '< until')} AS final"
    mtm_changes = (
        lookup_join(holdings, price_paths, _INSTRUMENT_DAY_KEY, "left")
        .withColumn("minutes", coalesce("minutes", array()))
        .selectExpr("*", f"inline(array(({offsets_sql})))")
        .selectExpr(*RUN_DAY_KEY, "first_check", f"inline({_MTM_CHANGES_SQL})")
        .groupBy(*RUN_DAY_KEY, "minute")
        .agg(
            F.sum(col("change").cast(AMOUNT_TYPE)).alias("change"),
            F.min("first_check").alias("first_check"),
        )
    )

    # A first fill exactly on the minute changes the MTM before the first check, so move that change to the first check.
    run_window = Window.partitionBy(*RUN_DAY_KEY)
    checks = mtm_changes.withColumn(
        "minute", greatest("minute", F.min("first_check").over(run_window))
    )
    mark, minute = col("mark"), col("minute")
    running_total = F.sum("change").over(run_window.orderBy(minute)).cast(AMOUNT_TYPE)
    marks = checks.withColumn("mark", when(minute <= _LAST_CHECK_MINUTE, running_total))
    reason = (
        when(mark <= col("stop_loss"), "stop")
        .when(mark >= col("target"), "target")
        .alias("reason")
    )
    return (
        lookup_join(marks, limits, "subscriber_id", "left")
        .groupBy(*RUN_DAY_KEY)
        .agg(
            F.max(mark).alias("max_mark"),
            F.min(mark).alias("min_mark"),
            max_by(mark, when(mark.isNotNull(), minute)).alias("last_mark"),
            F.min(when(reason.isNotNull(), struct(minute, mark, reason))).alias("hit"),
        )
        .select(
            *RUN_DAY_KEY,
            "max_mark",
            "min_mark",
            "last_mark",
            coalesce("hit.reason", lit("none")).alias("reason"),
            (
                col("trade_date").cast("timestamp_ntz")
                + seconds_interval(col("hit.minute") * MINUTE_SECONDS)
            ).alias("hit_ts"),
            col("hit.mark").alias("hit_mark"),
        )
    )


def _build_holding_intervals(positions: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``net``, ``cash`` and ``fill_price`` per run and instrument for each interval [``minute``, ``until``)."""
    valid_fills = get_valid_rows(
        attribute_fills(positions, events, *POSITION_KEY, "entry_date")
    ).dropna()
    leg_key = (*RUN_DAY_KEY, "exchange", "instrument_id")
    leg_window = Window.partitionBy(*leg_key).orderBy("minute")
    return (
        valid_fills.withColumn("trade_date", to_date("entry_date"))
        .groupBy(*leg_key, _ceil_minute_of_day("entry_date").alias("minute"))
        .agg(
            expr("sum(sign * bigint(quantity)) AS bought"),
            expr("sum(-sign * value) AS received"),
            F.max(struct("entry_date", "id", "traded_price"))["traded_price"].alias(
                "fill_price"
            ),
            (F.min(_minute_of_day("entry_date")) + 1).alias("first_check"),
        )
        .withColumns(
            {
                "segment": codes.segment_code(col("exchange")),
                "net": F.sum("bought").over(leg_window),
                "cash": F.sum("received").over(leg_window).cast(AMOUNT_TYPE),
                "until": lead("minute", 1, 2 * _LAST_CHECK_MINUTE).over(leg_window),
            }
        )
        .drop("exchange", "bought", "received")
    )


def _build_price_paths(ticks: DataFrame) -> DataFrame:
    """Return parallel arrays per instrument and day: the check ``minutes`` with a new tick and their latest ``prices``."""
    return (
        ticks.groupBy(*_INSTRUMENT_DAY_KEY, _ceil_minute_of_day("ts").alias("minute"))
        .agg(F.max(struct("ts", "seq", "price"))["price"].alias("price"))
        .groupBy(_INSTRUMENT_DAY_KEY)
        .agg(sort_array(collect_list(struct("minute", "price"))).alias("path"))
        .selectExpr(
            *_INSTRUMENT_DAY_KEY, "path.minute AS minutes", "path.price AS prices"
        )
    )


def _minute_of_day(ts_col: str) -> Column:
    return hour(ts_col) * 60 + F.minute(ts_col)


def _ceil_minute_of_day(ts_col: str) -> Column:
    return _minute_of_day(ts_col) + expr(f"int(extract(SECOND FROM {ts_col}) > 0)")
