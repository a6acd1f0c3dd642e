"""Test queries on small synthetic datasets against hand-computed results."""

import json

import pytest

from tests.support import (
    make_bar,
    make_call,
    collect_sorted_rows,
    make_tick,
    write_tables,
)
from tickloom.plans.registry import discover_queries
from tickloom.storage.store import StoredTable

QUERIES = discover_queries()
INDEX = {
    "name": "IDX",
    "kind": "index",
    "spot_name": "SPOT",
    "step": 100,
    "low": 1000,
    "high": 1200,
}


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, *columns, **tables: collect_sorted_rows(
        QUERIES[query_name](spark, write_tables(tmp_path, **tables)), *columns
    )


def option(instrument_id: int, strike, option_type: int, **columns) -> dict:
    return {
        "exchange_segment": "NSEFO",
        "exchange_instrument_id": instrument_id,
        "name": "IDX",
        "description": f"IDX{instrument_id}",
        "series": "OPTIDX",
        "contract_expiration": "2021-07-22 14:30:00",
        "strike_price": strike,
        "option_type": option_type,
        "updated_at": "2021-07-15 08:00:00",
        **columns,
    }


def make_booked_fill(
    fill_id: int, side: str, quantity: int | None, price, **columns
) -> dict:
    position = {
        "account_id": 1,
        "exchange": "NSEFO ",
        "instrument_id": 7,
        "product_type": "MIS",
        "broker_id": 3,
    }
    trade = {
        "txn_type": side,
        "quantity": quantity,
        "traded_price": price,
        "entry_date": "2021-07-15 11:00:00",
    }
    return {
        "id": fill_id,
        "order_id": fill_id,
        "run_counter": 1,
        **position,
        **trade,
        **columns,
    }


def report(report_id: int, *day_lines: str) -> dict:
    return {
        "report_id": report_id,
        "file_name": "made-up.csv",
        "content": "\n".join(day_lines),
    }


def test_opening_gap(answer):
    bars = [
        make_bar("A", "2021-07-09 09:15:00", 190, high=210),
        make_bar("A", "2021-07-09 15:00:00", 200),
        make_bar("A", "2021-07-12 09:15:00", 250, open=210),
        make_bar("A", "2021-07-12 09:15:00", 1, volume=0),
        make_bar("A", "2021-07-13 09:15:00", 0, open=245),
        make_bar("A", "2021-07-14 09:15:00", 5),
    ]
    columns = ("day(trade_date)", "prev_close", "gap_points", "gap_pct", "breakout")
    assert answer("opening_gap", *columns, equity_bars=bars) == [
        (9, None, None, None, None),
        (12, 200, 10, 5, "none"),
        (13, 250, -5, -2, "below"),
        (14, 0, 5, None, "above"),
    ]


def test_strategy_scoreboard(answer):
    strategies = [
        {"id": strategy_id, "name": f"s{strategy_id}", "price_per_month": 500}
        for strategy_id in (1, 2, 3)
    ]
    subscribers = [
        {"id": 10, "strategy_id": 1, "is_active": "y", "start_date": "2021-06-15"},
        {"id": 11, "strategy_id": 1, "is_active": "Y", "start_date": "2021-06-14"},
        {"id": 12, "strategy_id": 9, "is_active": "Y", "start_date": "2021-07-01"},
    ]
    events = [
        {"order_id": order_id, "subscriber_id": subscriber_id}
        for order_id, subscriber_id in [(1, 10), (1, 10), (2, 10), (3, 11)]
    ]
    fills = [
        make_booked_fill(1, "B", 10, 5),
        make_booked_fill(2, "S", 10, 8),
        make_booked_fill(3, "B", 1, 40),
    ]
    tables = {
        "strategies": strategies,
        "subscribers": subscribers,
        "order_events": events,
        "positions": fills,
    }
    assert answer("strategy_scoreboard", **tables) == [
        (1, "s1", 2, 1, 500, 2, 1, -10, 3),
        (2, "s2", 0, 0, 0, 0, 0, 0, 1),
        (3, "s3", 0, 0, 0, 0, 0, 0, 1),
    ]


def test_atm_contract_selection(answer):
    index_levels = [("SPOT", 1050), ("SPOT", 1150), ("OTHER", 7)]
    quotes = [
        json.dumps({"MessageCode": 1504, "IndexName": name, "IndexValue": level})
        for name, level in index_levels
    ]
    master_rows = [
        option(5, 1000, 3),
        option(4, 1000, 3),
        option(6, 1200, 4),
        option(1, 1000, 4, contract_expiration="2021-07-14"),
    ]
    tables = {
        "api_calls": [make_call(1, "quotes", {"listQuotes": quotes})],
        "watchlist": [INDEX],
        "instrument_master": master_rows,
    }
    assert answer("atm_contract_selection", **tables) == [
        (1, 0, "IDX", 1050, 1000, "2021-07-22", 4, -1),
        (1, 1, "IDX", 1150, 1200, "2021-07-22", -1, 6),
        (1, 2, None, 7, None, None, -1, -1),
    ]


def test_index_option_listing(answer):
    included_rows = [option(1, 1000, 3), option(1, 1000, 3), option(2, 1200, 9)]
    excluded_rows = [
        option(3, 1050, 3),
        option(4, 1300, 4),
        option(5, 1100, 4, series="OPTSTK"),
    ]
    actual = answer(
        "index_option_listing",
        "strike_price",
        "option_type",
        instrument_master=included_rows + excluded_rows,
        watchlist=[INDEX],
    )
    assert actual == [(1000, "CE"), (1000, "CE"), (1200, None)]


def test_strike_grid_coverage(answer):
    master_rows = [
        option(1, 900, 3),
        option(1, 900, 3),
        option(2, 900, 3),
        option(3, 1100, 4),
        option(4, 1400, 4),
    ]
    master_rows += [
        option(5, 1000, 3, updated_at="2021-07-14"),
        option(6, 1200, 3, contract_expiration="2021-09-01 14:30:00"),
    ]
    bars = [
        make_bar("IDX1", "2021-07-31 23:59:59", 1),
        make_bar("IDX4", "2020-07-15 10:00:00", 1),
        make_bar("IDX4", "2021-08-01 00:00:00", 1),
    ]
    actual = answer(
        "strike_grid_coverage",
        "strike",
        "calls",
        "puts",
        instrument_master=master_rows,
        fo_bars=bars,
        watchlist=[INDEX],
    )
    assert actual == [(900, 2, 0), (1000, 0, 0), (1100, 0, 1), (1200, 0, 0)]


def test_master_facets(answer):
    master_rows = [
        option(1, 1000, 3, underlying_index_name="Index"),
        option(2, 1100, 9, underlying_index_name=""),
    ]
    assert answer(
        "master_facets",
        instrument_master=[*master_rows, option(3, 1000, 4, updated_at="2021-07-14")],
    ) == [
        ("expiry", "NSEFO", "OPTIDX", "IDX", None, "22Jul2021"),
        ("index", "NSEFO", None, None, None, "Index"),
        ("option_type", "NSEFO", "OPTIDX", "IDX", "2021-07-22", "CE"),
        ("series", "NSEFO", None, None, None, "OPTIDX"),
    ]


def test_orphan_rows(answer):
    assert answer(
        "orphan_rows",
        strategies=[{"id": 1}],
        strategy_params=[
            {"id": 1, "strategy_id": 1},
            {"id": 2, "strategy_id": 8},
            {"id": 3},
        ],
        subscribers=[{"id": 10, "strategy_id": 9}],
        order_events=[
            {"id": 1, "subscriber_id": 10, "order_id": 5},
            {"id": 2, "subscriber_id": 11},
        ],
        positions=[{"id": 1, "strategy_id": 1, "order_id": 6}] * 2
        + [{"id": 2, "strategy_id": 7, "order_id": 5}],
    ) == [
        ("order_events", "subscriber_id", 2, 11),
        ("positions", "order_id", 1, 6),
        ("positions", "strategy_id", 2, 7),
        ("strategy_params", "strategy_id", 2, 8),
        ("subscribers", "strategy_id", 10, 9),
    ]


def test_tick_bar_reconciliation(answer):
    ticks = [
        make_tick(seq, "10:00:00", price)
        for seq, price in [(1, 9), (1, 9), (2, 10), (3, 21), (4, 0)]
    ]
    ticks += [
        make_tick(5, "10:00:00", 3, instrument_id=8),
        make_tick(6, "10:00:00", 3, segment=1),
    ]
    bars = [
        make_bar("IDX7", "10:00:00", 15, low=10),
        make_bar("IDX7", "10:00:00", 15, high=20, low=None),
    ]
    assert answer(
        "tick_bar_reconciliation",
        ticks=ticks,
        fo_bars=bars,
        instrument_master=[option(7, 1000, 3)],
    ) == [
        (7, "2021-07-15", "IDX7", 3, 9, 21, 10, 20, 2),
        (8, "2021-07-15", None, 1, 3, 3, None, None, None),
    ]


def test_order_position_reconciliation(answer):
    events = [
        {"order_id": order_id, "cum_qty": filled_qty}
        for order_id, filled_qty in [(1, 5), (1, 10), (2, 10), (3, None), (4, 10)]
    ]
    fills = [
        make_booked_fill(1, "B", 10, 1),
        make_booked_fill(1, "B", 10, 1),
        make_booked_fill(2, "S", 4, 1),
        make_booked_fill(3, "B", 1, 1),
        make_booked_fill(5, "B", 2, 1),
    ]
    assert answer(
        "order_position_reconciliation", order_events=events, positions=fills
    ) == [
        (2, 10, 4, "under_booked"),
        (3, 0, 1, "over_booked"),
        (4, 10, 0, "not_booked"),
        (5, 0, 2, "no_order"),
    ]


def test_report_pnl_by_condition(answer):
    tuesday_lines = (
        "3 Mar 2020 (Tue),-140,NA,NA,24.9 - 21,-,NA",
        "10 Mar 2020 (Tue),50,NA,NA,20 - 26,-,NA",
    )
    mixed_lines = (
        tuesday_lines[1],
        "4 Mar 2020 (Wed),0,NA,NA,25 - 21,Day Open > PDH,NA",
        "5 Mar 2020 (Thu),9,NA,NA,NA,-,NA",
    )
    reports = [
        report(1, *tuesday_lines),
        report(2, *tuesday_lines),
        report(3, *mixed_lines),
    ]
    assert answer("report_pnl_by_condition", backtest_reports=reports) == [
        (2, "none", 20, 3, 2, 2, -40 / 3, -140),
        (3, "above", 25, 1, 1, 0, 0, 0),
    ]


# Deliberately malformed input: one invalid row per job, alongside a valid one.
MALFORMED_TABLES = {
    "api_calls": [
        make_call(1, "place_order", {"AppOrderID": 5}, args={"txn_type": "buy"}),
        make_call(2, "place_order", {"AppOrderID": 6}, args={"txn_type": "hold"}),
        make_call(3, "order_book", body='{"type": "succ'),
        make_call(
            4,
            "quotes",
            {
                "listQuotes": [
                    '{"MessageCode": 1501, "LastTradedPrice": 1}',
                    '{"MessageCode": 1501}',
                ]
            },
        ),
    ],
    "fo_bars": [make_bar("A", "10:00:00", 1), {"name": "(A,1)"}],
    "backtest_reports": [
        report(
            1,
            "3 Mar 2020 (Tue),1,NA,NA,NA,-,NA,oops",
            "31 Apr 2020 (Fri),5,NA,NA,NA,-,NA",
        )
    ],
    "watchlist": [{**INDEX, "lot_size": 25}],
    "equity_bars": [make_bar("SPOT", "10:00:00", 1000)],
    "strategy_params": [
        {
            "id": 1,
            "underlying": "IDX",
            "start_time": ["10:00:00"],
            "legs": [{"side": "BUY", "option_type": "CE", "lots": 1}],
        }
    ],
}


@pytest.mark.parametrize(
    ("name", "table", "locator", "expected"),
    [
        ("order_tickets", "quarantine", "call_id", (2, "unknown_side")),
        ("order_fills", "quarantine", "payload", ('{"type": "succ', "bad_json")),
        ("quote_ingest", "quarantine", "quote_no", (1, "no_price")),
        ("packed_row_repair", "quarantine", "payload", ("(A,1)", "wrong_field_count")),
        ("leg_entries", "skipped_runs", "config_id", (1, "no_listed_expiry")),
        ("report_days_ingest", "quarantine", "line_no", (2, "impossible_date")),
        ("report_legs_ingest", "quarantine", "payload", ("oops", "unreadable_leg")),
    ],
)
def test_rejected_rows_are_stored_with_reason(
    spark, tmp_path, folder, name, table, locator, expected
):
    QUERIES[name](spark, write_tables(tmp_path, **MALFORMED_TABLES), output=folder)
    assert collect_sorted_rows(
        StoredTable(spark, f"{folder}/{table}").read(), locator, "reason"
    ) == [expected]
