"""Streaming jobs that ingest quotes for subscribed instruments and track each instrument's latest price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.ticks import INSTRUMENT_KEY, latest_prices
from tickloom.relational.joins import lookup_join, spread
from tickloom.relational.screening import get_valid_rows, get_rejected_rows
from tickloom.sources.quotes import TRADE_QUOTE, decode_quotes
from tickloom.sources.responses import filter_calls_by_route
from tickloom.storage.store import StoredTable, run_concurrently
from tickloom.storage.workspace import cached, materialize
from tickloom.streaming.journal import Journal, is_batch_committed
from tickloom.streaming.runner import start_batch_query


class QuoteFeed:
    """Decodes quotes from a stream of API calls and appends the traded prices of subscribed instruments."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.prices = Journal(StoredTable(spark, f"{folder}/prices"))
        self.quarantine = Journal(StoredTable(spark, f"{folder}/quarantine"))

    def start(
        self,
        calls: DataFrame,
        subscriptions: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query. ``subscriptions`` is materialized once rather than recomputed for every batch."""
        instruments = materialize(subscriptions, "subscriptions")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Repartition first: a live batch is often a single file, which would otherwise be parsed by one task.
            with cached(decode_quotes(spread(batch_df, "call_id"))) as quotes:
                trade_quotes = get_valid_rows(quotes).filter(
                    col("message_code") == TRADE_QUOTE
                )
                subscribed_quotes = lookup_join(
                    trade_quotes, instruments, INSTRUMENT_KEY, "left_semi"
                )
                prices = subscribed_quotes.select(
                    "call_id", "quote_no", "ts", "segment", "instrument_id", "price"
                )
                run_concurrently(
                    batch_df.sparkSession,
                    lambda: self.prices.add(prices, batch_id),
                    lambda: self.quarantine.add(
                        get_rejected_rows(quotes, "call_id", "quote_no"), batch_id
                    ),
                )

        return start_batch_query(
            filter_calls_by_route(calls, "quotes"),
            process_batch,
            self.folder,
            trigger_interval,
        )


class LastPriceTracker:
    """Maintains a table of the latest price per instrument. Each batch writes only the instruments it contains."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.prices = Journal(
            StoredTable(spark, f"{folder}/last_prices"), latest_prices
        )

    def start(
        self, ticks: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a tick stream; see :func:`start_batch_query` for ``trigger_interval``."""
        return start_batch_query(
            latest_prices(ticks),
            self._publish,
            self.folder,
            trigger_interval,
            output_mode="update",
        )

    def _publish(self, updated_prices: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.prices.table, batch_id):
            # Force evaluation of the replayed batch; otherwise Spark does not commit its state store.
            updated_prices.write.format("noop").mode("overwrite").save()
        self.prices.add(updated_prices, batch_id)
