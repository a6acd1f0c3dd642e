import random
from collections import defaultdict, deque

import pytest

from tests.support import make_df, collect_sorted_rows
from tickloom.operators.lots import match_fifo_lots

RESULT_COLUMNS = (
    "buy_id",
    "sell_id",
    "direction",
    "quantity",
    "opened_at",
    "closed_at",
    "pnl",
)


def make_fill(
    fill_id: int, side: str, quantity: int, price, time: str, account_id: int = 1
) -> dict:
    position = {
        "account_id": account_id,
        "exchange": "NSEFO ",
        "instrument_id": 7,
        "product_type": "MIS",
    }
    trade = {
        "txn_type": side,
        "quantity": quantity,
        "traded_price": price,
        "entry_date": f"2021-07-15 {time}",
    }
    return {"id": fill_id, **position, **trade}


def test_sell_closes_two_buys_and_opens_short_position(spark):
    fills = [
        make_fill(2, "B", 10, 100, "10:00:00"),
        make_fill(2, "B", 10, 100, "10:00:00"),
        make_fill(1, "b", 5, 102, "11:00:00"),
        make_fill(3, "S", 22, 101.5, "11:00:00"),
        make_fill(4, "B", 0, 1, "11:30:00"),
        make_fill(5, "B", 3, 99, "12:00:00"),
    ]
    assert collect_sorted_rows(
        match_fifo_lots(make_df(spark, "positions", fills)), *RESULT_COLUMNS
    ) == [
        (None, 3, "SHORT", 4, "11:00:00", None, None),
        (1, 3, "LONG", 5, "11:00:00", "11:00:00", -2.5),
        (2, 3, "LONG", 10, "10:00:00", "11:00:00", 15),
        (5, 3, "SHORT", 3, "11:00:00", "12:00:00", 7.5),
    ]


@pytest.mark.parametrize("units_per_slice", [3, 1000])
def test_lots_match_reference_fifo_queue(spark, units_per_slice):
    rng = random.Random(1)
    fills = [
        make_fill(
            fill_id,
            rng.choice("BS"),
            rng.choice([1, 2, 5, 40]),
            rng.randrange(99),
            f"{rng.randint(10, 19)}:00:00",
            account_id,
        )
        for fill_id, account_id in enumerate(
            rng.choices([0] * 20 + list(range(40)), k=400)
        )
    ]
    queues, expected = defaultdict(deque), []
    for row in sorted(fills, key=lambda row: (row["entry_date"], row["id"])):
        queue, fill = queues[row["account_id"]], {**row, "time": row["entry_date"][11:]}
        while fill["quantity"] and queue and queue[0]["txn_type"] != fill["txn_type"]:
            lot = queue[0]
            matched_qty = min(lot["quantity"], fill["quantity"])
            buy, sell, direction = (
                (lot, fill, "LONG") if lot["txn_type"] == "B" else (fill, lot, "SHORT")
            )
            pnl = matched_qty * (sell["traded_price"] - buy["traded_price"])
            expected.append(
                (
                    buy["id"],
                    sell["id"],
                    direction,
                    matched_qty,
                    lot["time"],
                    fill["time"],
                    pnl,
                )
            )
            lot["quantity"] -= matched_qty
            fill["quantity"] -= matched_qty
            if not lot["quantity"]:
                queue.popleft()
        if fill["quantity"]:
            queue.append(fill)
    for open_lot in (open_lot for queue in queues.values() for open_lot in queue):
        side = (
            (open_lot["id"], None, "LONG")
            if open_lot["txn_type"] == "B"
            else (None, open_lot["id"], "SHORT")
        )
        expected.append((*side, open_lot["quantity"], open_lot["time"], None, None))
    actual = collect_sorted_rows(
        match_fifo_lots(make_df(spark, "positions", fills), units_per_slice),
        *RESULT_COLUMNS,
    )
    assert len(actual) == len(expected) and set(actual) == set(expected)
