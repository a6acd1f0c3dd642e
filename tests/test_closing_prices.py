"""Test that valuations from stored closing prices match the full tick feed without needing its history."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.support import make_df, collect_sorted_rows, stopped_before_commit, make_tick
from tickloom.jobs.closing_prices import ClosingPriceStore
from tickloom.operators.ticks import get_closing_ticks, latest_prices
from tickloom.plans.bars import last_price_asof
from tickloom.schemas import TABLE_SCHEMAS


def make_tick_on_day(
    day: int, seq: int, price, time: str = "10:00:00", **columns
) -> dict:
    return make_tick(seq, f"2021-07-{day} {time}", price, **columns)


def copy_with_ticks_since(start: datetime, data_dir: str, target_dir: Path) -> str:
    """Copy the tables in ``data_dir`` to ``target_dir``, keeping only ticks at or after ``start``."""
    target_dir.mkdir()
    for name in TABLE_SCHEMAS:
        row_filter = pc.field("ts") >= start if name == "ticks" else None
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet", filters=row_filter),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def test_close_is_last_priced_tick_or_null_for_unpriced_day(spark):
    tick_rows = [
        make_tick_on_day(12, 1, 5),
        make_tick_on_day(12, 2, 6),
        make_tick_on_day(12, 3, 0, "11:00:00"),
        make_tick_on_day(12, 4, 7, "09:30:00"),
        make_tick_on_day(13, 5, None),
    ]
    tick_rows += [make_tick_on_day(12, 6, 8, segment=1), *tick_rows]
    closes_df = get_closing_ticks(make_df(spark, "ticks", tick_rows))
    assert collect_sorted_rows(closes_df, "seq", "price", "day(trade_date)") == [
        (2, 6, 12),
        (5, None, 13),
        (6, 8, 12),
    ]


def test_update_backfills_gaps_handles_late_ticks_and_recovers_from_interruption(
    spark, folder
):
    store = ClosingPriceStore(spark, folder)
    tick_rows = [make_tick_on_day(day, day, day) for day in (12, 13, 14, 15, 16)]
    initial_df = store.update(
        make_df(spark, "ticks", tick_rows), date(2021, 7, 13), date(2021, 7, 13)
    )
    assert collect_sorted_rows(initial_df, "price") == [(12,), (13,)]
    (oldest_partition,) = (path for path in store.table.folders() if "07-12" in path)

    with_late_ticks_df = make_df(
        spark,
        "ticks",
        [*tick_rows, make_tick_on_day(12, 20, 120), make_tick_on_day(13, 21, 130)],
    )
    with stopped_before_commit("closing_prices"):
        store.update(with_late_ticks_df, date(2021, 7, 16))
    assert collect_sorted_rows(
        store.update(with_late_ticks_df, date(2021, 7, 16)), "price"
    ) == [(12,), (14,), (15,), (16,), (130,)]
    assert oldest_partition in store.table.folders()
    corrected_df = store.update(
        with_late_ticks_df, date(2021, 7, 12), date(2021, 7, 12)
    )
    assert collect_sorted_rows(corrected_df, "price") == [
        (14,),
        (15,),
        (16,),
        (120,),
        (130,),
    ]


def test_abridged_feed_gives_same_as_of_prices_with_or_without_stored_closes(
    spark, folder
):
    tick_rows = [
        make_tick_on_day(12, 1, 1, instrument_id=8),
        make_tick_on_day(13, 2, 2),
        make_tick_on_day(13, 3, 3, "14:00:00"),
        make_tick_on_day(14, 4, 4),
        make_tick_on_day(15, 5, 5),
    ]
    store = ClosingPriceStore(spark, folder)
    ticks_df = make_df(spark, "ticks", tick_rows)

    def get_prices_at_noon(day: int) -> list[tuple]:
        as_of = datetime(2021, 7, day, 12)
        return collect_sorted_rows(
            latest_prices(
                store.abridged_feed(ticks_df, as_of.date(), as_of.date()), as_of
            ),
            "price",
        )

    expected = {11: [], 13: [(1,), (2,)], 20: [(1,), (5,)]}
    assert {day: get_prices_at_noon(day) for day in expected} == expected
    store.update(ticks_df, last_day=date(2021, 7, 14))
    assert {day: get_prices_at_noon(day) for day in expected} == expected
