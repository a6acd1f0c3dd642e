"""Order lifecycle queries, from trade signal to fill."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tickloom.operators import orders
from tickloom.plans.defaults import MIDDAY
from tickloom.relational.ordering import PAGE_SIZE, filter_odd_rows, paginate, get_page
from tickloom.relational.screening import get_valid_rows, get_rejected_rows
from tickloom.sources.responses import get_failed_responses
from tickloom.sources.tables import Tables
from tickloom.storage.store import replace_tables
from tickloom.storage.workspace import new_scratch_path


def order_tickets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Convert logged trade signals into normalised order tickets, quarantining those without a side."""
    tickets = orders.order_tickets(Tables(spark, data_dir)["api_calls"])
    replace_tables(
        output or new_scratch_path(spark, "tickets"),
        quarantine=get_rejected_rows(tickets, "call_id"),
    )
    return get_valid_rows(tickets)


def order_fills(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Confirm each placed order against the polled order books, quarantining failed API calls."""
    calls = Tables(spark, data_dir).for_parsing("api_calls")
    failed_calls = get_failed_responses(calls, "place_order", "order_book")
    replace_tables(output or new_scratch_path(spark, "fills"), quarantine=failed_calls)
    return orders.confirm_fills(calls)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history, with the previous status and the time spent in it."""
    return orders.build_order_history(Tables(spark, data_dir)["order_events"])


def order_book_state(
    spark: SparkSession, data_dir: str, *, moment: datetime = MIDDAY
) -> DataFrame:
    """Reconstruct the order book as of ``moment``."""
    return orders.get_order_book_asof(Tables(spark, data_dir)["order_events"], moment)


def trade_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each day's trades from order events, with the incremental quantity of each fill."""
    return orders.build_trade_book(Tables(spark, data_dir)["order_events"])


def fill_latency_quantiles(
    spark: SparkSession, data_dir: str, *, limit_ms: int = orders.FILL_TIMEOUT_MS
) -> DataFrame:
    """Estimate fill latency quantiles per broker and order type, to evaluate the fill timeout."""
    return orders.compute_fill_latencies(
        Tables(spark, data_dir)["order_events"], limit_ms
    )


def odd_sequence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order events with an odd ``id``."""
    return filter_odd_rows(Tables(spark, data_dir)["order_events"]).select(
        "id",
        "order_id",
        "subscriber_id",
        "instrument",
        "quantity",
        "trade_price",
        "status",
        "order_date",
    )


def paged_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    page: int | None = None,
    size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the order events chronologically; if ``page`` is given, return only that page."""
    order_events = Tables(spark, data_dir)["order_events"].selectExpr(
        "id", "order_id", "order_date", "rtrim(status) AS status"
    )
    sort_keys = [asc_nulls_last("order_date"), "id"]
    return (
        paginate(order_events, sort_keys, size)
        if page is None
        else get_page(order_events, sort_keys, page, size)
    )
