"""Order processing: tickets from logged signals, fill confirmations from polled order books, and status history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode_outer,
    rtrim,
    struct,
    substring,
    to_json,
    to_variant_object,
    upper,
    when,
    zeroifnull,
)

from tickloom.functions import codes
from tickloom.functions.clock import millis_between, timestamp_ntz_literal
from tickloom.functions.json_values import json_amount, json_number, json_text
from tickloom.functions.money import PRICE_TYPE
from tickloom.functions.text import parse_iso_timestamp
from tickloom.relational.ordering import first_per_group
from tickloom.relational.screening import first_rejection_reason
from tickloom.relational.timeline import RunningAggregate, with_preceding_aggregates
from tickloom.sources.responses import (
    filter_calls_by_route,
    get_successful_responses,
    parse_envelopes,
    cast_result,
    get_result_field,
)

# Order statuses reported by the broker.
FILLED = "Filled"
TRADED_STATES = ("Filled", "PartiallyFilled")
CLOSED_STATES = ("Filled", "Cancelled", "Rejected")

# How long the trading desk waits for a fill before treating an order as timed out.
FILL_TIMEOUT_MS = 27_500

LATENCY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def order_tickets(calls: DataFrame) -> DataFrame:
    """Convert each logged signal to a normalised intraday order ticket with its broker-assigned order id.

    Signals whose side is not 'buy' or 'sell' get a rejection ``reason``. No orders are submitted.
    """
    side = col("args.txn_type")
    stop_price = zeroifnull("args.sl").cast(PRICE_TYPE)
    is_derivative = upper(coalesce("args.xseg", lit("fo"))) == "FO"
    segment = when(is_derivative, codes.SEGMENTS[codes.DERIVATIVES]).otherwise(
        codes.SEGMENTS[codes.CASH]
    )
    reason = first_rejection_reason(
        no_side=side.isNull(), unknown_side=~side.isin("buy", "sell")
    )
    return parse_envelopes(filter_calls_by_route(calls, "place_order")).select(
        "call_id",
        "account_id",
        segment.alias("exchange_segment"),
        "instrument_id",
        lit("MIS").alias("product_type"),
        when(stop_price == 0, "MARKET").otherwise("StopMarket").alias("order_type"),
        upper(side).alias("side"),
        lit("DAY").alias("time_in_force"),
        lit(0).cast("long").alias("disclosed_quantity"),
        col("args.qty").alias("quantity"),
        lit(0).cast(PRICE_TYPE).alias("limit_price"),
        stop_price.alias("stop_price"),
        when(
            isnull("failure"), json_number(get_result_field("AppOrderID"), "$", "long")
        ).alias("order_id"),
        reason.alias("reason"),
        when(reason.isNotNull(), to_json("args")).alias("payload"),
    )


def confirm_fills(calls: DataFrame) -> DataFrame:
    """Return each placed order's status from the latest order book containing it, with price and time if filled."""
    entry = col("entry")
    is_poll = col("route") == "order_book"
    placed_entry = to_variant_object(
        struct(get_result_field("AppOrderID").alias("AppOrderID"))
    )
    entries = when(is_poll, cast_result("array<variant>")).otherwise(
        array(placed_entry)
    )
    polled_state = struct(
        "called_at",
        "call_id",
        -col("offset"),
        json_text(entry, "$.OrderStatus").alias("status"),
        json_amount(entry, "$.OrderAverageTradedPrice", PRICE_TYPE).alias("price"),
        json_text(entry, "$.LastUpdateDateTime").alias("updated"),
    )
    is_traded = (col("latest.status") == FILLED) & isnotnull("latest.price")
    return (
        get_successful_responses(calls, "place_order", "order_book")
        .select(
            "call_id",
            "called_at",
            "route",
            posexplode_outer(entries).alias("offset", "entry"),
        )
        .groupBy(json_number(entry, "$.AppOrderID", "long").alias("order_id"))
        .agg(
            bool_or(~is_poll).alias("placed"),
            F.max(when(is_poll, polled_state)).alias("latest"),
        )
        .filter("placed AND order_id IS NOT NULL")
        .select(
            "order_id",
            "latest.status",
            when(is_traded, col("latest.price")).alias("traded_price"),
            when(
                is_traded, parse_iso_timestamp(substring("latest.updated", 1, 19))
            ).alias("traded_at"),
        )
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Drop events with a null ``order_id`` or ``order_date`` and trim trailing spaces from string columns."""
    trimmed_cols = {
        name: rtrim(name) for name, dtype in events.dtypes if dtype == "string"
    }
    return events.filter("order_id IS NOT NULL AND order_date IS NOT NULL").withColumns(
        trimmed_cols
    )


def build_order_history(events: DataFrame) -> DataFrame:
    """Build each order's chronological status history, with the previous status and its duration."""
    deduplicated = (
        clean_events(events)
        .groupBy("order_id", "order_date", "status", "cum_qty")
        .agg(F.min("id").alias("event_id"))
    )
    history = with_preceding_aggregates(
        deduplicated,
        key=["order_id"],
        time="order_date",
        tie_break=["event_id"],
        earlier_steps=RunningAggregate(F.sum, lit(1)),
        previous=RunningAggregate(F.max, struct("order_date", "event_id", "status")),
    )
    return history.select(
        "order_id",
        (zeroifnull("earlier_steps") + 1).cast("int").alias("step_no"),
        "event_id",
        "order_date",
        "status",
        "cum_qty",
        col("previous.status").alias("previous_status"),
        millis_between(col("previous.order_date"), col("order_date")).alias(
            "previous_ms"
        ),
    )


def get_order_book_asof(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return each order's state at ``as_of`` by event time, so late-arriving events do not override newer ones."""
    state_cols = (
        "subscriber_id",
        "instrument",
        "side",
        "quantity",
        "cum_qty",
        "trade_price",
        "status",
    )
    return (
        clean_events(events)
        .filter(col("order_date") <= timestamp_ntz_literal(as_of))
        .groupBy("order_id")
        .agg(
            F.max(struct("order_date", "id", *state_cols)).alias("state"),
            F.min("order_date").alias("placed_at"),
        )
        .select(
            "order_id",
            *(f"state.{column}" for column in state_cols),
            "placed_at",
            col("state.order_date").alias("last_update"),
            coalesce(~col("state.status").isin(*CLOSED_STATES), lit(True)).alias(
                "is_open"
            ),
        )
    )


def build_trade_book(events: DataFrame) -> DataFrame:
    """Return one trade per event that increased an order's filled quantity, with the increment as ``fill_qty``."""
    execution_reports = (
        clean_events(events)
        .filter(col("status").isin(*TRADED_STATES) & isnotnull("cum_qty"))
        .drop("broker_id", "broker_order_id", "exchange", "quantity", "order_type")
    )
    fills = with_preceding_aggregates(
        first_per_group(
            execution_reports, ["order_id", "order_date", "cum_qty"], ["id"]
        ),
        key=["order_id"],
        time="order_date",
        tie_break=["cum_qty"],
        filled_before=RunningAggregate(F.max, col("cum_qty")),
    )
    return fills.selectExpr(
        "id AS event_id",
        "to_date(order_date) AS trade_date",
        "order_id",
        "subscriber_id",
        "instrument",
        "side",
        "order_date",
        "status",
        "cum_qty - coalesce(filled_before, 0) AS fill_qty",
        "cum_qty",
        "trade_price AS average_price",
    ).filter("fill_qty > 0")


def compute_fill_latencies(
    events: DataFrame, limit_ms: int = FILL_TIMEOUT_MS
) -> DataFrame:
    """Compute exact order counts and approximate quantiles of full-fill latency per broker and order type."""
    orders = (
        clean_events(events)
        .groupBy("order_id")
        .agg(
            F.min(struct("order_date", "id", "broker_id", "order_type")).alias("first"),
            F.min(when(col("status") == FILLED, col("order_date"))).alias("filled_at"),
        )
    )
    latency = millis_between(col("first.order_date"), col("filled_at")).alias("latency")
    quantiles = percentile_approx(
        "latency", list(LATENCY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        orders.select("first.broker_id", "first.order_type", latency)
        .dropna()
        .groupBy("broker_id", "order_type")
        .agg(
            count("*").alias("filled_orders"),
            count_if(col("latency") > limit_ms).alias("over_limit"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )
