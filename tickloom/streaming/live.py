"""Low-latency, sink-agnostic transformations for feeds that arrive roughly in order.

State is kept in Spark's state store and bounded by a watermark, so rows older than the watermark
are dropped. Use the jobs in ``bars`` and ``fills`` for complete results.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickloom.operators.orders import FILL_TIMEOUT_MS, FILLED, clean_events
from tickloom.operators.ticks import (
    INSTRUMENT_KEY,
    MINUTE_SECONDS,
    bar_columns,
    partial_bars,
    filter_priced_ticks,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def _to_epoch_micros(timestamp_ntz: str) -> str:
    return f"bigint(cast({timestamp_ntz} - {_EPOCH} AS decimal(18,6)) * 1000000)"


def _from_epoch_micros(epoch_micros: str) -> str:
    return f"timestampadd(MICROSECOND, {epoch_micros}, {_EPOCH})"


def _with_watermark(
    stream: DataFrame, time_col: str, watermark_delay: str
) -> DataFrame:
    """Add a watermarked ``event_time``, interpreting ``time_col`` as UTC because watermarks need a zoned timestamp."""
    with_event_time = stream.withColumn(
        "event_time", expr(f"timestamp_micros({_to_epoch_micros(time_col)})")
    )
    return with_event_time.withWatermark("event_time", watermark_delay)


def build_live_bars(ticks: DataFrame, watermark_delay: str = "2 minutes") -> DataFrame:
    """Build one-minute bars, emitting each once the watermark passes its window end. Use append mode."""
    trades = _with_watermark(
        filter_priced_ticks(ticks), "ts", watermark_delay
    ).dropDuplicates(["seq", "event_time"])
    bars = partial_bars(
        trades, window("event_time", f"{MINUTE_SECONDS} seconds"), *INSTRUMENT_KEY
    )
    bar_start = expr(_from_epoch_micros("unix_micros(window.start)")).alias("bar_start")
    return bars.select(
        "segment", "instrument_id", bar_start, *bar_columns(), "tick_count"
    )


def detect_unfilled_orders(
    events: DataFrame,
    watermark_delay: str = "5 seconds",
    timeout_ms: int = FILL_TIMEOUT_MS,
    state_ttl_ms: int = 24 * 3600 * 1000,
) -> DataFrame:
    """Emit one (order_id, placed_at) row per order not filled within the timeout. Use append mode.

    An order is evaluated when the watermark passes its deadline. Its state is then retained for
    ``state_ttl_ms`` so that later events are not mistaken for a new order.
    """
    max_long = 2**63 - 1

    def update_order_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        placed_micros, filled_micros, is_evaluated = state.getOption or (
            max_long,
            max_long,
            False,
        )
        if is_evaluated and state.hasTimedOut:
            state.remove()
            return
        for batch in filter(len, batches):
            placed_micros = int(min(batch.at_micros.min(), placed_micros))
            filled_micros = int(min(batch.filled_micros.min(), filled_micros))
        deadline_micros = placed_micros + timeout_ms * 1000
        watermark_ms = state.getCurrentWatermarkMs()
        is_past_deadline = watermark_ms * 1000 > deadline_micros
        if is_past_deadline and not is_evaluated and filled_micros > deadline_micros:
            yield pd.DataFrame({"order_id": key, "placed_micros": [placed_micros]})
        state.update((placed_micros, filled_micros, is_past_deadline))
        state.setTimeoutTimestamp(
            watermark_ms + state_ttl_ms if is_past_deadline else deadline_micros // 1000
        )

    order_updates = _with_watermark(
        clean_events(events), "order_date", watermark_delay
    ).selectExpr(
        "order_id",
        "event_time",
        "unix_micros(event_time) AS at_micros",
        f"if(status = '{FILLED}', unix_micros(event_time), {max_long}) AS filled_micros",
    )
    alerts = order_updates.groupBy("order_id").applyInPandasWithState(
        update_order_state,
        outputStructType="order_id long, placed_micros long",
        stateStructType="placed long, filled long, is_judged boolean",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    return alerts.selectExpr(
        "order_id", f"{_from_epoch_micros('placed_micros')} AS placed_at"
    )
