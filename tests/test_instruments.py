from datetime import date

import pytest

from tests.support import (
    make_bar,
    make_call,
    make_df,
    collect_sorted_rows,
    stopped_before_commit,
)
from tickloom.jobs.masters import CurrentMasterStore
from tickloom.operators import contracts, lookups, universe
from tickloom.operators.instruments import diff_snapshots
from tickloom.plans.instruments import instrument_universe

TODAY = date(2021, 7, 15)


def option(
    instrument_id: int,
    strike=100,
    expiry: str = "2021-07-29 14:30:00",
    name: str = "IDX",
    **columns,
) -> dict:
    return {
        "exchange_segment": "NSEFO",
        "exchange_instrument_id": instrument_id,
        "instrument_type": 2,
        "name": name,
        "description": f"{name}{strike}CE",
        "series": "OPTIDX",
        "contract_expiration": expiry,
        "strike_price": strike,
        "option_type": 3,
        "updated_at": "2021-07-15 08:00:00",
        **columns,
    }


def index(
    name: str, step: int | None = 50, low: int | None = None, high: int | None = None
) -> dict:
    return {
        "name": name,
        "kind": "index",
        "spot_name": f"{name} SPOT",
        "step": step,
        "low": low,
        "high": high,
    }


def test_atm_strike_rounds_half_to_even(spark):
    bars = [
        make_bar("IDX SPOT", "10:00:00", 15625),
        make_bar("IDX SPOT", "10:01:00", 15675),
        make_bar("IDX SPOT", "10:02:00", 15625.01),
    ]
    watchlist_df = make_df(spark, "watchlist", [index("IDX"), index("FLAT", step=0)])
    strikes_df = contracts.compute_atm_strikes(
        make_df(spark, "equity_bars", [*bars, make_bar("FLAT SPOT", "10:00:00", 1)]),
        watchlist_df,
    )
    assert collect_sorted_rows(strikes_df, "spot", "strike") == [
        (1, None),
        (15625, 15600),
        (15625.01, 15650),
        (15675, 15700),
    ]


def test_expiry_falls_back_to_wednesday_even_if_unlisted(spark):
    listed_expiries = ["2024-01-04", "2024-01-24", "2024-02-01", "2024-02-29"]
    master_df = make_df(
        spark,
        "instrument_master",
        [option(1, expiry=expiry) for expiry in listed_expiries],
    )
    bars_df = make_df(
        spark,
        "equity_bars",
        [
            make_bar("ANY", "2024-01-04 10:00:00", 1),
            make_bar("ANY", "2024-03-01 10:00:00", 1),
        ],
    )
    expiries_by_date = {
        row[1]: row[2:]
        for row in collect_sorted_rows(contracts.resolve_expiries(master_df, bars_df))
    }
    assert len(expiries_by_date) == 58
    assert expiries_by_date["2024-01-04"] == (
        "2024-01-04",
        True,
        "2024-01-24",
        True,
        "2024-01-04",
    )
    assert expiries_by_date["2024-01-22"] == (
        "2024-01-24",
        True,
        "2024-01-24",
        True,
        "2024-01-24",
    )
    assert expiries_by_date["2024-01-25"] == (
        "2024-01-31",
        False,
        "2024-01-24",
        True,
        "2024-02-01",
    )
    assert expiries_by_date["2024-01-26"] == (
        "2024-02-01",
        True,
        "2024-02-29",
        True,
        "2024-02-01",
    )
    assert expiries_by_date["2024-03-01"] == (
        "2024-03-06",
        False,
        "2024-03-27",
        False,
        None,
    )


def test_strike_grid_starts_at_lowest_strike_and_handles_empty_and_large_ranges(spark):
    bounds_df = spark.sql(
        """SELECT * FROM VALUES ('SHIFTED', 50, 10.5, 120), ('REVERSED', 50, 200, 100), ('NO STEP', 0, 0, 100),
               ('LONG', 1, 1, 25000) AS bounds(underlying, step, lowest, highest)"""
    )
    long_grid = [("LONG", strike) for strike in range(1, 25_001)]
    assert collect_sorted_rows(universe.build_strike_grid(bounds_df)) == [
        *long_grid,
        ("SHIFTED", 10.5),
        ("SHIFTED", 60.5),
        ("SHIFTED", 110.5),
    ]


@pytest.mark.parametrize(
    ("strict", "expected"), [(False, [1, 2, 4, 5, 7, 9]), (True, [1, 2, 7, 9])]
)
def test_universe_applies_all_selection_rules(spark, strict, expected):
    master_rows = [
        option(1),
        option(2, expiry="2021-09-01 00:00:00"),
        option(3, expiry="2021-09-01 14:30:00"),
        option(4, strike=300),
        option(5, strike=1010),
        option(6, updated_at="2021-07-14 08:00:00"),
        option(7, strike=None, instrument_type=1, series="FUTIDX"),
        option(8, name="FINNIFTY"),
        option(
            9, name="SHARE", instrument_type=8, series="BE", updated_at="2020-01-01"
        ),
        option(10, name="SHARE", instrument_type=8, series="SM"),
        option(11, strike=125),
    ]
    watchlist_rows = [
        index("IDX", low=100, high=200),
        index("OTHER", low=1010, high=1010),
        {"name": "SHARE", "kind": "equity"},
    ]
    prior_year_bars_df = make_df(
        spark, "fo_bars", [make_bar("IDX300CE", "2020-07-20 10:00:00", 1)]
    )
    universe_df = universe.build_instrument_universe(
        make_df(spark, "instrument_master", master_rows),
        prior_year_bars_df,
        make_df(spark, "watchlist", watchlist_rows),
        TODAY,
        strict,
    )
    assert collect_sorted_rows(universe_df, "exchange_instrument_id") == [
        (instrument_id,) for instrument_id in expected
    ]


def test_universe_is_sorted_by_name(spark, data_root):
    names = [
        row.name for row in instrument_universe(spark, f"{data_root}/sf0.001").collect()
    ]
    assert len(set(names)) > 1 and names == sorted(names)


def test_lookups_prefer_smallest_id_and_null_arguments_match_nothing(spark):
    master_rows = [
        option(5, lotsize=25, updated_at="2021-07-01"),
        option(5, lotsize=20),
        option(6, lotsize=99),
        option(7, strike=None),
    ]
    contract_terms = {
        "series": "OPTIDX",
        "expiry": "29JUL2021",
        "option_type": "CE",
        "strike": 100,
    }
    api_calls = [
        make_call(1, "option_symbol", segment=2, symbol="IDX", args=contract_terms),
        make_call(
            2,
            "option_symbol",
            segment=2,
            symbol="IDX",
            args={**contract_terms, "strike": None},
        ),
        make_call(
            3,
            "future_symbol",
            segment=2,
            symbol="IDX",
            args={**contract_terms, "expiry": "2021-07-29"},
        ),
        make_call(4, "search_id", segment=2, instrument_id=6, symbol="ignored"),
        make_call(5, "search_id", segment=1, instrument_id=6),
    ]
    resolved_df = lookups.resolve_contract_requests(
        make_df(spark, "api_calls", api_calls),
        make_df(spark, "instrument_master", master_rows),
    )
    assert collect_sorted_rows(
        resolved_df, "call_id", "exchange_instrument_id", "lotsize"
    ) == [
        (1, 5, 20),
        (2, None, None),
        (3, None, None),
        (4, 6, 99),
        (5, None, None),
    ]


def test_search_matches_literally_and_does_not_truncate_long_terms(spark):
    long_name = "The Very Long Name Of An Invented Company"
    master_rows = [
        option(1, description="Société 5%"),
        option(2, description=None, name="A_B"),
        option(3, description=long_name),
    ]
    search_terms = [
        " société ",
        "societe",
        "%",
        "_",
        "",
        None,
        long_name[1:],
        long_name + "!",
    ]
    searches_df = make_df(
        spark,
        "api_calls",
        [
            make_call(call_id, "search_text", symbol=term)
            for call_id, term in enumerate(search_terms)
        ],
    )
    matches_df = lookups.search_instruments(
        searches_df, make_df(spark, "instrument_master", master_rows)
    )
    assert collect_sorted_rows(matches_df, "term", "exchange_instrument_id") == [
        ("%", 1),
        (long_name[1:].upper(), 3),
        ("SOCIÉTÉ", 1),
        ("_", 2),
    ]


def test_instrument_missing_from_one_snapshot_is_removed_then_added(spark):
    master_rows = [
        option(1, updated_at="2021-07-01"),
        option(1, updated_at="2021-07-09"),
        option(2, updated_at="2021-07-05", lotsize=25),
        option(2, updated_at="2021-07-09 08:00:00", lotsize=25),
        option(2, updated_at="2021-07-09 09:00:00", series="OTHER"),
    ]
    changes_df = diff_snapshots(make_df(spark, "instrument_master", master_rows))
    assert collect_sorted_rows(
        changes_df,
        "snapshot_date",
        "exchange_instrument_id",
        "change",
        "changed_columns",
    ) == [
        ("2021-07-05", 1, "removed", None),
        ("2021-07-05", 2, "added", None),
        ("2021-07-09", 1, "added", None),
        ("2021-07-09", 2, "changed", "series,lotsize"),
    ]


def test_merge_resumes_after_interruption_and_reprocesses_changed_snapshots(
    spark, folder
):
    master_rows = [
        option(1, updated_at="2021-07-01", lotsize=25),
        option(1, updated_at="2021-07-05"),
        option(2, updated_at="2021-07-05"),
    ]
    store = CurrentMasterStore(spark, folder)

    def merge(*extra_rows):
        return store.merge_snapshots(
            make_df(spark, "instrument_master", [*master_rows, *extra_rows])
        )

    with stopped_before_commit("instruments", after=1):
        merge()
    assert merge() == {date(2021, 7, 5): (1, 1)}
    assert merge() == {}
    assert merge(option(3, updated_at="2021-07-01"), option(None)) == {
        date(2021, 7, 1): (1, 0)
    }
    assert collect_sorted_rows(
        store.table.read(),
        "exchange_instrument_id",
        "lotsize",
        "date(created_at)",
        "date(updated_at)",
    ) == [
        (1, None, "2021-07-01", "2021-07-05"),
        (2, None, "2021-07-05", "2021-07-05"),
        (3, None, "2021-07-01", "2021-07-01"),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "reason") == [
        ("no_instrument_id",)
    ]
