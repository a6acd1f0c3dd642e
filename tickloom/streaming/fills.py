"""Monitor orders for fills and timeouts. This module never submits or cancels orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import timestamp_ntz_literal
from tickloom.operators.orders import FILL_TIMEOUT_MS, FILLED, clean_events
from tickloom.storage.store import StoredTable
from tickloom.streaming.feed_clock import advance_clock, read_batch_clock
from tickloom.streaming.journal import Journal
from tickloom.streaming.runner import start_batch_query


class FillMonitor:
    """Maintains one outcome per order: 'filled' within the timeout, or 'timed_out'.

    The outcome depends on two aggregates: the order's earliest event and its earliest fill. Each batch
    appends its partial aggregates, so pending orders survive a restart, and duplicate or arbitrarily
    late events produce the same outcome as in-order delivery.

    Timeouts are evaluated against the feed clock, which is committed with each batch. An isolated
    far-future event does not advance the clock, so it cannot time out pending orders.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout_ms: int = FILL_TIMEOUT_MS
    ):
        self.folder = folder
        self.limit_ms = timeout_ms
        self.orders = Journal(StoredTable(spark, f"{folder}/orders"), self._judge)

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on an order event stream; see :func:`start_batch_query` for ``trigger_interval``."""
        order_events = events.select(
            "id", "order_id", "order_date", "status", "trade_price"
        )
        return start_batch_query(
            order_events, self.add_batch, self.folder, trigger_interval
        )

    def add_batch(self, events: DataFrame, batch_id: int) -> None:
        """Update the outcomes of the orders in a micro-batch. Idempotent."""
        cleaned_events = clean_events(events)
        order_updates = cleaned_events.select(
            "order_id",
            col("order_date").alias("placed_at"),
            col("order_date").alias("last_seen_at"),
            when(
                col("status") == FILLED, struct("order_date", "id", "trade_price")
            ).alias("fill"),
        )
        batch_clock, metadata = read_batch_clock(
            cleaned_events, "order_date", self.orders.table.notes()
        )
        clock = advance_clock(self.clock(), batch_clock)
        self.orders.add(
            self._judge(order_updates),
            batch_id,
            clock=clock and clock.isoformat(),
            **metadata,
        )

    def clock(self) -> datetime | None:
        """Return the feed clock, or None until two distinct timestamps have been seen."""
        stored_clock = self.orders.table.notes().get("clock")
        return stored_clock and datetime.fromisoformat(stored_clock)

    def results(self, feed_ended: bool = False) -> DataFrame:
        """Return order outcomes. Unless ``feed_ended``, exclude unfilled orders that are still within the timeout."""
        clock, orders = self.clock(), self.orders.read()
        if not feed_ended:
            is_decided = (
                col("decided_at") < timestamp_ntz_literal(clock)
                if clock
                else lit(False)
            )
            orders = orders.filter((col("outcome") == "filled") | is_decided)
        return orders.select(
            "order_id", "placed_at", "outcome", "decided_at", "traded_price"
        )

    def _judge(self, order_updates: DataFrame) -> DataFrame:
        deadline = expr(f"placed_at + INTERVAL {self.limit_ms:d} MILLISECONDS")
        filled_on_time = col("fill.order_date") <= deadline
        return (
            order_updates.groupBy("order_id")
            .agg(
                F.min("placed_at").alias("placed_at"),
                F.max("last_seen_at").alias("last_seen_at"),
                F.min("fill").alias("fill"),
            )
            .withColumns(
                {
                    "outcome": when(filled_on_time, "filled").otherwise("timed_out"),
                    "decided_at": least("fill.order_date", deadline),
                    "traded_price": when(filled_on_time, col("fill.trade_price")),
                }
            )
        )
