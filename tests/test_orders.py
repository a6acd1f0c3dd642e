"""Tests for orders and positions. All accounts, orders and responses are synthetic."""

from datetime import date, datetime

from tests.support import make_call, make_fill, make_df, collect_sorted_rows
from tickloom.jobs.ledger import RunResultStore
from tickloom.operators import orders
from tickloom.plans.orders import fill_latency_quantiles


def make_order_event(
    event_id: int,
    time: str,
    status: str | None,
    cum_qty: int | None = 0,
    order_id: int = 1,
    **columns,
) -> dict:
    return {
        "id": event_id,
        "order_id": order_id,
        "order_date": f"2021-07-15 {time}",
        "status": status,
        "cum_qty": cum_qty,
        **columns,
    }


def make_position_call(call_id: int, route: str, **call_args) -> dict:
    return make_call(
        call_id,
        route,
        account_id=1,
        segment=2,
        instrument_id=7,
        args={"product": "NRML", **call_args},
    )


def test_builds_order_tickets_from_place_order_calls(spark):
    calls = [
        make_call(1, "place_order", {"AppOrderID": 11}, args={"txn_type": "buy"}),
        make_call(
            2,
            "place_order",
            {"AppOrderID": 12.5},
            args={"txn_type": "sell", "sl": 9.5, "xseg": "eq"},
        ),
        make_call(
            3,
            "place_order",
            {"AppOrderID": 13},
            args={"txn_type": "BUY", "xseg": "Fo"},
            content_type="text/plain",
        ),
    ]
    tickets = orders.order_tickets(make_df(spark, "api_calls", calls))
    assert collect_sorted_rows(
        tickets,
        "call_id",
        "exchange_segment",
        "order_type",
        "stop_price",
        "order_id",
        "reason",
    ) == [
        (1, "NSEFO", "MARKET", 0, 11, None),
        (2, "NSECM", "StopMarket", 9.5, None, None),
        (3, "NSEFO", "MARKET", 0, None, "unknown_side"),
    ]


def test_confirm_fills_uses_first_entry_in_latest_order_book(spark):
    def make_entry(
        order_id, status, price="1,234.50", time="2021-07-15T10:15:03.987+05:30"
    ):
        return {
            "AppOrderID": order_id,
            "OrderStatus": status,
            "OrderAverageTradedPrice": price,
            "LastUpdateDateTime": time,
        }

    latest_book = [
        make_entry(1, "Filled"),
        make_entry(1, "Open"),
        make_entry(2, "PartiallyFilled"),
        make_entry(3, "Filled", ""),
        make_entry(4, "Filled", time="2021"),
    ]
    calls = [
        *(
            make_call(order_id, "place_order", {"AppOrderID": order_id})
            for order_id in range(1, 6)
        ),
        make_call(10, "order_book", [make_entry(1, "New"), make_entry(9, "Filled")]),
        make_call(11, "order_book", latest_book),
        make_call(12, "order_book", []),
    ]
    assert collect_sorted_rows(
        orders.confirm_fills(make_df(spark, "api_calls", calls))
    ) == [
        (1, "Filled", 1234.5, "10:15:03"),
        (2, "PartiallyFilled", None, None),
        (3, "Filled", None, None),
        (4, "Filled", 1234.5, None),
        (5, None, None, None),
    ]


def test_events_are_deduplicated_and_ordered_by_event_time(spark):
    event_rows = [
        make_order_event(1, "10:14:59.250", "Open   "),
        make_order_event(2, "12:00:00", "Filled ", 50),
        make_order_event(3, "10:15:00", "PartiallyFilled", 20),
        make_order_event(4, "12:00:00", "Filled", 50),
    ]
    events = make_df(spark, "order_events", event_rows)
    assert collect_sorted_rows(
        orders.build_order_history(events),
        "step_no",
        "event_id",
        "previous_status",
        "previous_ms",
    ) == [
        (1, 1, None, None),
        (2, 3, "Open", 750),
        (3, 2, "PartiallyFilled", 6_300_000),
    ]
    assert collect_sorted_rows(
        orders.build_trade_book(events), "event_id", "fill_qty"
    ) == [(2, 30), (3, 20)]
    books = [
        collect_sorted_rows(
            orders.get_order_book_asof(events, datetime(2021, 7, 15, hour)),
            "status",
            "is_open",
        )
        for hour in (9, 11, 12)
    ]
    assert books == [[], [("PartiallyFilled", True)], [("Filled", False)]]


def test_post_upserts_run_and_preserves_other_runs(spark, folder):
    events = make_df(
        spark,
        "order_events",
        [make_order_event(n, "10:00:00", "New", subscriber_id=n) for n in (5, 6)],
    )
    store = RunResultStore(spark, folder)

    def post_fills(*fills):
        return collect_sorted_rows(
            store.post(make_df(spark, "positions", fills), events),
            "subscriber_id",
            "run_counter",
            "pnl",
        )

    opening_fill = make_fill(1, "10:00:00", "B", 10, order_id=1, run_counter=1)
    assert post_fills(
        opening_fill, make_fill(2, "10:00:00", "S", 1, order_id=1, run_counter=2)
    ) == [(5, 1, -100), (5, 2, 10)]
    closing_fill = make_fill(3, "11:00:00", "S", 10, 13, order_id=1, run_counter=1)
    unmatched_fill = make_fill(4, "11:00:00", "S", 1, order_id=9, run_counter=1)
    assert post_fills(opening_fill, closing_fill, unmatched_fill) == [
        (5, 1, 30),
        (5, 2, 10),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "id", "reason") == [
        (4, "no_subscriber")
    ]
    post_fills(make_fill(5, "12:00:00", "S", 1, order_id=1, run_counter=3))
    assert collect_sorted_rows(store.quarantine.read(), "id") == [(4,)]
    post_fills({**unmatched_fill, "order_id": 1, "run_counter": 4})
    assert store.quarantine.read().isEmpty()
