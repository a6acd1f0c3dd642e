import json
import random
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    make_bar,
    make_df,
    collect_sorted_rows,
    stopped_before_commit,
    make_tick,
)
from tickloom.jobs import bar_stores
from tickloom.operators import bars, reconciliation, ticks
from tickloom.plans.bars import ohlc_requests
from tickloom.relational.screening import get_valid_rows, get_rejected_rows
from tickloom.sources.tables import Tables
from tickloom.storage.store import StoredTable


def test_packed_rows_are_repaired_or_rejected(spark):
    # Synthetic rows; all but the first two are deliberately malformed.
    packed_rows = [
        '("A","2021-07-15 09:59:59.500",1.005,2,0.5,1.5,10,)',
        "(,2021-07-15 10:00:00.499,,,,,,)",
        "(A,2021-07-15 10:00:00,1,2,3,4)",
        "(A,2021-07-15 10:00:00,1,n/a,3,4,5,6)",
        "(A,2021-02-30 10:00:00,1,2,3,4,5,6)",
    ]
    regular_rows = [make_bar("(open", "11:00:00", 1), make_bar(None, "12:00:00", 1)]
    result_df = bars.repair_packed_rows(
        make_df(
            spark,
            "fo_bars",
            [*({"name": text, "oi": 9} for text in packed_rows), *regular_rows],
        )
    )
    assert collect_sorted_rows(
        get_valid_rows(result_df), "name", "datetime", "open", "oi", "repaired"
    ) == [
        (None, "10:00:00", None, None, True),
        (None, "12:00:00", 1, None, False),
        ("(open", "11:00:00", 1, None, False),
        ("A", "10:00:00", 1.01, None, True),
    ]
    assert collect_sorted_rows(get_rejected_rows(result_df), "reason") == [
        ("unreadable_datetime",),
        ("unreadable_high",),
        ("wrong_field_count",),
    ]


def test_contract_terms_use_master_and_fall_back_to_parsing_name(spark):
    names = [
        "BANKNIFTY21JUN35700CE",
        "NIFTY20APR9500PE",
        "NIFTY204099500PE",
        "OFFICE21JUN97.5PE",
        "NIFTYLISTED100CE",
    ]
    master_df = make_df(
        spark,
        "instrument_master",
        [{"description": "NIFTYLISTED100CE", "strike_price": 97.5}],
    )
    enriched_df = bars.enrich_option_bars(
        make_df(spark, "fo_bars", [make_bar(name, "10:00:00", 1) for name in names]),
        master_df,
    )
    assert collect_sorted_rows(
        enriched_df, "name", "underlying", "option_type", "strike"
    ) == [
        ("BANKNIFTY21JUN35700CE", "BANKNIFTY", "CE", 35700),
        ("NIFTY204099500PE", "NIFTY", "PE", 99500),
        ("NIFTY20APR9500PE", "NIFTY", "PE", 9500),
        ("NIFTYLISTED100CE", None, None, 97),
        ("OFFICE21JUN97.5PE", None, "CE", None),
    ]


def test_interrupted_deduplication_preserves_table_and_completes_on_rerun(
    spark, folder
):
    table = StoredTable(spark, f"{folder}/raw")
    table.replace(
        make_df(
            spark,
            "fo_bars",
            [make_bar("A", "10:00:00", 1)] * 2 + [make_bar("A", "10:00:00", 2), {}, {}],
        )
    )
    with stopped_before_commit("raw"):
        bar_stores.deduplicate_table(table)
    assert [bar_stores.deduplicate_table(table) for _ in range(2)] == [(5, 3), (3, 3)]
    assert json.loads(min(Path(table.path).glob("_reports/*.json")).read_text()) == {
        "rows_before": 5,
        "rows_after": 3,
    }


def test_append_skips_existing_keys(spark, folder):
    store = bar_stores.OptionBarStore(spark, folder)
    master_df = make_df(spark, "instrument_master", [])
    first_batch = [
        make_bar("ACE", "2021-06-30 10:00:00", 1),
        make_bar("ACE", "10:00:00", 2),
        make_bar("AFUT", "10:00:00", 3),
    ]
    assert store.append(
        make_df(spark, "fo_bars", first_batch), master_df, cutoff=date(2021, 7, 1)
    ) == (1, 0)
    second_batch_df = make_df(
        spark,
        "fo_bars",
        [
            make_bar("ACE", "10:00:00", 9),
            make_bar("ACE", "10:01:00", 4),
            make_bar("x" * 101, "10:00:00", 1),
        ],
    )
    with stopped_before_commit("option_bars"):
        store.append(second_batch_df, master_df)
    assert [store.append(second_batch_df, master_df) for _ in range(2)] == [
        (1, 1),
        (0, 2),
    ]
    assert collect_sorted_rows(store.read(), "time", "close") == [
        ("10:00:00", 2),
        ("10:01:00", 4),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "reason") == [
        ("name_too_long",)
    ]


@pytest.mark.parametrize("store_type", [bar_stores.OptionBarStore, bar_stores.BarStore])
def test_quarantine_persists_across_loads_and_is_idempotent(spark, folder, store_type):
    store = store_type(spark, folder)
    master_df = make_df(spark, "instrument_master", [])

    def load_and_get_reject_reasons(*rows):
        raw_df = make_df(spark, "fo_bars", rows)
        if store_type is bar_stores.BarStore:
            store.load(raw_df, make_df(spark, "equity_bars", []), master_df)
        else:
            store.append(raw_df, master_df)
        return collect_sorted_rows(store.quarantine.read(), "reason")

    null_datetime_rows = [{"name": "ACE"}] * 2
    assert (
        load_and_get_reject_reasons(*null_datetime_rows)
        == load_and_get_reject_reasons(make_bar("ACE", "10:00:00", 1))
        == [("no_datetime",)] * 2
    )
    assert load_and_get_reject_reasons(
        *null_datetime_rows, make_bar(None, "10:00:00", 1)
    ) == [("no_datetime",)] * 2 + [("no_name",)]


def test_month_reload_preserves_other_months(spark, folder):
    store = bar_stores.BarStore(spark, folder)

    def load(close, *months):
        derivatives_df = make_df(
            spark,
            "fo_bars",
            [
                make_bar("AFUT", "2021-06-30 23:30:00", close),
                make_bar("AFUT", "10:00:00", close),
            ],
        )
        equities_df = make_df(
            spark, "equity_bars", [make_bar("AFUT", "10:00:00", close)]
        )
        store.load(
            derivatives_df, equities_df, make_df(spark, "instrument_master", []), months
        )

    load(1)
    load(2, "2021-07")
    columns = ("instrument_type", "trade_month", "close")
    assert collect_sorted_rows(store.table.read(), *columns) == [
        (1, "2021-06", 1),
        (1, "2021-07", 2),
        (8, "2021-07", 2),
    ]
    assert collect_sorted_rows(
        store.scan([1], ["AFUT"], end=date(2021, 7, 1)), *columns
    ) == [(1, "2021-06", 1)]


def test_reprocessing_period_preserves_rest_of_month(spark, folder):
    listing = {
        "exchange_segment": "NSEFO",
        "exchange_instrument_id": 7,
        "instrument_type": 1,
    }
    universe_df = make_df(
        spark, "instrument_master", [listing, {**listing, "description": "AFUT"}]
    )
    tick_rows = [make_tick(1, "2021-07-14 10:00:05", 5), make_tick(2, "10:00:05", 6)]
    bar_stores.collect_universe_bars(
        make_df(spark, "ticks", tick_rows), universe_df, folder
    )
    tick_rows += [
        make_tick(3, "10:00:05", 8, None),
        make_tick(3, "10:00:05", 8, None),
        make_tick(4, "10:00:01", 7),
        make_tick(5, "10:00:59", 0),
    ]
    stored_df = bar_stores.collect_universe_bars(
        make_df(spark, "ticks", tick_rows), universe_df, folder, start=date(2021, 7, 15)
    )
    assert collect_sorted_rows(
        stored_df,
        "instrument_name",
        "datetime",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "tick_count",
    ) == [
        ("AFUT", "10:00:00", 7, 8, 6, 8, 2, 3),
        ("AFUT", "2021-07-14 10:00:00", 5, 5, 5, 5, 1, 1),
    ]


def test_resampling_twice_equals_resampling_once(spark, data_root):
    source_df = bars.get_valid_bars(Tables(spark, f"{data_root}/sf0.001")["fo_bars"])
    hourly_df = bars.resample(source_df, 3600).withColumnRenamed(
        "bar_start", "datetime"
    )
    assert collect_sorted_rows(
        bars.resample(hourly_df, 7200).drop("bars")
    ) == collect_sorted_rows(bars.resample(source_df, 7200).drop("bars"))


def test_long_request_with_nonstandard_interval_does_not_explode_idle_minutes(spark):
    ticks_df = make_df(
        spark,
        "ticks",
        [make_tick(1, "2021-06-03 09:16:29", 5), make_tick(2, "09:16:30", 6)],
    )
    request_df = spark.sql(
        """
        SELECT 1L AS call_id, 2 AS segment, 7L AS instrument_id, 90 AS seconds,
               TIMESTAMP_NTZ '2021-06-01' AS start_time, TIMESTAMP_NTZ '2021-08-01' AS end_time"""
    )
    assert (
        ticks.split_requests_into_spans(request_df, ticks_df).count()
        == (date(2021, 7, 16) - date(2021, 6, 3)).days
    )
    assert collect_sorted_rows(
        ticks.build_requested_bars(request_df, ticks_df), "close", "bar_start"
    ) == [(5, "2021-06-03 09:15:00"), (6, "09:16:30")]


def test_bar_gaps_include_start_and_end_of_day(spark):
    spot_bars = [make_bar("SPOT", f"10:0{minute}:00", 1) for minute in range(7)]
    contract_bars = [
        make_bar("ACE", time, 1)
        for time in (
            "10:01:00",
            "10:01:00",
            "10:03:00",
            "10:04:30",
            "2021-07-14 10:00:00",
        )
    ]
    gaps_df = reconciliation.find_bar_gaps(
        make_df(spark, "fo_bars", [*contract_bars, make_bar("ACE", "10:05:00", None)]),
        make_df(spark, "equity_bars", spot_bars),
        make_df(spark, "instrument_master", [{"name": "IDX", "description": "ACE"}]),
        make_df(
            spark, "watchlist", [{"name": "IDX", "kind": "index", "spot_name": "SPOT"}]
        ),
    )
    assert collect_sorted_rows(gaps_df.drop("contract", "underlying")) == [
        ("2021-07-14", 0, 0, 0, None),
        ("2021-07-15", 7, 5, 3, "10:00:00"),
    ]
