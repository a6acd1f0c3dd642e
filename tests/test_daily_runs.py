"""Test that date-filtered queries match full-history results for those dates and prune other row groups."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    make_arrow_table,
    make_bar,
    get_plan_metrics,
    collect_sorted_rows,
    make_tick,
    write_tables,
)
from tickloom.jobs.tick_store import TickStore
from tickloom.operators.instruments import get_snapshot
from tickloom.operators.universe import filter_current_month_bars
from tickloom.plans.bars import tick_store_load
from tickloom.sources.tables import Tables

DATE_RANGE = {"first_day": date(2021, 6, 23), "last_day": date(2021, 6, 28)}


def write_single_row_groups(
    spark, data_dir: Path, table_name: str, rows: list[dict]
) -> Tables:
    tables = Tables(spark, write_tables(data_dir))
    pq.write_table(
        make_arrow_table(table_name, rows), tables.path(table_name), row_group_size=1
    )
    return tables


def get_row_and_scan_counts(df: DataFrame) -> tuple[int, list[int]]:
    row_count = len(df.collect())
    return row_count, get_plan_metrics(
        df._jdf.queryExecution().executedPlan(), "Scan parquet", "numOutputRows"
    )


def test_date_range_read_prunes_row_groups(spark, tmp_path):
    timestamps = [
        "2021-06-22 23:59:59",
        "2021-06-23 00:00:00",
        "2021-06-28 23:59:59",
        "2021-06-29 00:00:01",
    ]
    tables = write_single_row_groups(
        spark,
        tmp_path,
        "fo_bars",
        [*(make_bar("ACE", ts, 5) for ts in timestamps), {"name": "ACE"}],
    )
    assert get_row_and_scan_counts(tables.days("fo_bars", **DATE_RANGE)) == (2, [2])
    assert get_row_and_scan_counts(tables.days("fo_bars", None, None)) == (5, [5])


def test_master_snapshot_scans_only_requested_date(spark, tmp_path):
    listings = [
        {"name": "ACE", "updated_at": f"2021-07-{day} 08:00:00"}
        for day in (13, 14, 14, 15)
    ]
    master_files = write_single_row_groups(
        spark, tmp_path, "instrument_master", listings
    ).files("instrument_master")
    assert get_row_and_scan_counts(get_snapshot(master_files, date(2021, 7, 14))) == (
        2,
        [2],
    )


def test_strike_grid_scans_only_current_month_for_recent_years(spark, tmp_path):
    months = [
        (year, month) for year in (1999, 2019, 2020, 2021, 2030) for month in (6, 7, 8)
    ]
    bars = [
        make_bar("ACE", f"{year}-0{month}-15 10:00:00", 5) for year, month in months
    ]
    bar_files = write_single_row_groups(spark, tmp_path, "fo_bars", bars).files(
        "fo_bars"
    )
    assert get_row_and_scan_counts(
        filter_current_month_bars(bar_files, date(2021, 7, 1), any_year=False)
    ) == (1, [1])
    assert get_row_and_scan_counts(
        filter_current_month_bars(bar_files, date(2021, 7, 1), any_year=True)
    ) == (5, [10])


def test_tick_load_scans_only_ticks_received_in_period(
    spark, tmp_path, folder, monkeypatch
):
    tick_rows = [
        make_tick(seq, f"2021-07-{seq} 10:00:00", 5) for seq in (12, 13, 14, 15)
    ]
    tick_rows.append(
        make_tick(16, "2021-07-14 15:00:00", 5, received_at="2021-07-15 11:00:00")
    )
    load_metrics, original_load = [], TickStore.load

    def load_with_metrics(store: TickStore, ticks_df: DataFrame) -> None:
        load_metrics.append(get_row_and_scan_counts(ticks_df))
        original_load(store, ticks_df)

    monkeypatch.setattr(TickStore, "load", load_with_metrics)
    data_dir = write_single_row_groups(spark, tmp_path, "ticks", tick_rows).folder
    stored_df = tick_store_load(
        spark, data_dir, start=datetime(2021, 7, 15), output=folder
    )
    assert collect_sorted_rows(stored_df, "seq") == [(15,), (16,)] and load_metrics == [
        (2, [2])
    ]
