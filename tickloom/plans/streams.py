"""Streaming jobs that process the files available in a table's directory and then stop.

Rerunning a job with the same ``output`` resumes from its checkpoint. Pass ``feed_ended=False`` for such incremental
runs: the job then writes only new data and does not finalise results that later rows could change. To run a job
continuously, start its class from ``tickloom.streaming`` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import TABLE_SCHEMAS
from tickloom.sources.quotes import get_subscribed_instruments
from tickloom.sources.tables import Tables
from tickloom.storage.workspace import new_scratch_path
from tickloom.streaming.bars import BarIngestor, MinuteBarBuilder
from tickloom.streaming.fills import FillMonitor
from tickloom.streaming.prices import LastPriceTracker, QuoteFeed
from tickloom.streaming.runner import read_stream


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None
) -> DataFrame:
    return read_stream(
        spark, Tables(spark, data_dir).path(name), TABLE_SCHEMAS[name], files_per_batch
    )


def stream_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Decode the stream of quote responses and emit the prices of subscribed instruments."""
    feed = QuoteFeed(spark, output or new_scratch_path(spark, "quote-feed"))
    subscribed_instruments = get_subscribed_instruments(
        Tables(spark, data_dir)["api_calls"]
    )
    feed.start(
        _read_table_stream(spark, data_dir, "api_calls", files_per_batch),
        subscribed_instruments,
    ).awaitTermination()
    return feed.prices.read()


def stream_last_price(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    feed_ended: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Track the latest price of each instrument from the tick stream."""
    tracker = LastPriceTracker(spark, output or new_scratch_path(spark, "last-prices"))
    tracker.start(
        _read_table_stream(spark, data_dir, "ticks", files_per_batch)
    ).awaitTermination()
    if feed_ended:
        tracker.prices.close()
    return tracker.prices.read()


def stream_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    feed_ended: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Build one-minute bars from the tick stream, quarantining late-arriving ticks."""
    builder = MinuteBarBuilder(
        spark, output or new_scratch_path(spark, "streamed-bars")
    )
    builder.start(
        _read_table_stream(spark, data_dir, "ticks", files_per_batch)
    ).awaitTermination()
    if feed_ended:
        builder.close(archive=Tables(spark, data_dir).files("ticks"))
    return builder.read()


def stream_bar_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    feed_ended: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Idempotently merge incoming derivative bars into a store keyed by name and timestamp."""
    ingestor = BarIngestor(spark, output or new_scratch_path(spark, "bar-ingest"))
    ingestor.start(
        _read_table_stream(spark, data_dir, "fo_bars", files_per_batch)
    ).awaitTermination()
    if feed_ended:
        ingestor.bars.close()
    return ingestor.read()


def stream_fill_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    feed_ended: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Monitor the order event stream and emit one result per order: its fill, or a timeout after 27.5 seconds."""
    monitor = FillMonitor(spark, output or new_scratch_path(spark, "fill-monitor"))
    monitor.start(
        _read_table_stream(spark, data_dir, "order_events", files_per_batch)
    ).awaitTermination()
    if feed_ended:
        monitor.orders.close()
    return monitor.results(feed_ended)
