"""Test that load and update costs scale with the changed data, measured in rows scanned and partitions rewritten."""

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    make_bar,
    make_fill,
    make_df,
    get_plan_metrics,
    collect_sorted_rows,
    stopped_before_commit,
    make_tick,
)
from tickloom.jobs import bar_intake
from tickloom.jobs.bar_stores import BarStore, OptionBarStore
from tickloom.jobs.ledger import RunResultStore
from tickloom.sources.periods import read_periods
from tickloom.sources.tables import Tables
from tickloom.storage.store import StoredTable, partition_of
from tickloom.storage.updates import BucketedTable
from tickloom.storage.workspace import cached

ROWS_PER_DAY = 21


def write_daily_row_groups(path: Path, table_name: str, *days: str) -> None:
    """Write a Parquet file with one row group per day, each including one bar with a null timestamp."""
    path.parent.mkdir(parents=True, exist_ok=True)
    row_groups = [
        [
            *(
                make_bar("ACE", f"2021-{day} 10:{minute:02d}:00", 5)
                for minute in range(ROWS_PER_DAY - 1)
            ),
            {"name": f"lost {day}"},
        ]
        for day in days
    ]
    pq.write_table(
        make_arrow_table(table_name, [row for rows in row_groups for row in rows]),
        path,
        row_group_size=ROWS_PER_DAY,
    )


@pytest.fixture
def rows_read(monkeypatch) -> list[list[int]]:
    """Record the row count of each non-empty raw bar scan, grouped by load."""
    scan_counts = []

    @contextmanager
    def cached_with_metrics(df):
        with cached(df):
            plan = df._jdf.queryExecution().withCachedData().cachedPlan()
            yield df
            scan_counts.append(
                [
                    count
                    for count in get_plan_metrics(plan, "Scan parquet", "numOutputRows")
                    if count
                ]
            )

    monkeypatch.setattr(bar_intake, "cached", cached_with_metrics)
    return scan_counts


@pytest.mark.parametrize(
    ("written_as", "scanned"),
    [
        ({}, 3),
        ({"coerce_timestamps": "ms"}, 3),
        ({"use_deprecated_int96_timestamps": True}, 6),
    ],
    ids=["microseconds", "milliseconds", "96_bits"],
)
def test_read_periods_prunes_row_groups_regardless_of_downstream_filters(
    spark, tmp_path, written_as, scanned
):
    timestamps = [
        "1969-12-31 23:59:59",
        "2021-06-30 23:59:59",
        "2021-07-01 00:00:00",
        "09:15:00",
        "10:00:00",
        "10:00:01",
    ]
    ticks_table = make_arrow_table(
        "ticks", [make_tick(seq, ts, 5) for seq, ts in enumerate(timestamps)]
    )
    pq.write_table(
        ticks_table, tmp_path / "ticks.parquet", row_group_size=1, **written_as
    )
    periods = (
        (None, date(1970, 1, 1)),
        (date(2021, 7, 1), date(2021, 7, 2)),
        (datetime(2021, 7, 15, 10, 0, 1), None),
    )
    result_df = (
        read_periods(Tables(spark, str(tmp_path)).files("ticks"), "ts", *periods)
        .filter("price > 0")
        .select("seq")
    )
    assert [row.seq for row in result_df.collect()] == [0, 2, 5]
    plan = result_df._jdf.queryExecution().executedPlan()
    assert (
        get_plan_metrics(plan, "Scan parquet", "numOutputRows") == [scanned]
        and "quantity" not in plan.toString()
    )


def test_append_prunes_known_files_by_date_and_fully_scans_new_files(
    spark, tmp_path, folder, rows_read
):
    store = OptionBarStore(spark, folder)
    master_df = make_df(spark, "instrument_master", [])
    source_dir = tmp_path / "raw bars" / "fo_bars.parquet"

    def append_day(day: int) -> tuple[int, list[int], int]:
        raw_files = Tables(spark, str(source_dir.parent)).files("fo_bars")
        report = store.append(
            raw_files, master_df, date(2021, 7, day), date(2021, 7, day + 1)
        )
        return report.added, rows_read[-1], store.quarantine.read().count()

    write_daily_row_groups(
        source_dir / "history.parquet",
        "fo_bars",
        *(f"07-0{day}" for day in range(1, 9)),
    )
    assert append_day(1) == (20, [8 * ROWS_PER_DAY], 8)
    assert append_day(2) == (20, [ROWS_PER_DAY], 8)

    write_daily_row_groups(source_dir / "late [1].parquet", "fo_bars", "06-29", "06-30")
    with stopped_before_commit("screened_files"):
        append_day(3)
    assert append_day(3) == (0, [2 * ROWS_PER_DAY, ROWS_PER_DAY], 10)
    assert append_day(4) == (20, [ROWS_PER_DAY], 10)

    write_daily_row_groups(
        source_dir / "late [1].parquet", "fo_bars", "06-28", "06-29", "06-30"
    )
    assert append_day(5) == (20, [3 * ROWS_PER_DAY, ROWS_PER_DAY], 11)
    assert (
        store.quarantine.read().filter("source_file LIKE '%history.parquet'").count()
        == 8
    )


def test_month_reload_scans_each_source_once(spark, tmp_path, folder, rows_read):
    for table_name in ("fo_bars", "equity_bars"):
        write_daily_row_groups(
            tmp_path / f"{table_name}.parquet",
            table_name,
            "05-31",
            "06-29",
            "06-30",
            "07-01",
        )
    tables = Tables(spark, str(tmp_path))
    store = BarStore(spark, folder)
    for months in ([], ["2021-06"]):
        store.load(
            tables.files("fo_bars"),
            tables.files("equity_bars"),
            make_df(spark, "instrument_master", []),
            months,
        )
    assert rows_read == [[4 * ROWS_PER_DAY] * 2, [2 * ROWS_PER_DAY] * 2]
    assert (store.table.read().count(), store.quarantine.read().count()) == (160, 8)


def test_dataframe_input_is_validated_on_every_load(spark, tmp_path, folder):
    write_daily_row_groups(tmp_path / "fo_bars.parquet", "fo_bars", "07-01")
    store = OptionBarStore(spark, folder)
    master_df = make_df(spark, "instrument_master", [])
    for name in ("one", "other"):
        store.append(
            Tables(spark, str(tmp_path))["fo_bars"].union(
                make_df(spark, "fo_bars", [{"name": name}])
            ),
            master_df,
        )
    assert collect_sorted_rows(store.quarantine.read(), "name") == [
        ("lost 07-01",),
        ("one",),
        ("other",),
    ]


def test_upserting_one_run_rewrites_one_bucket(spark, folder):
    store = RunResultStore(spark, folder, buckets=8)
    events_df = make_df(
        spark,
        "order_events",
        [{"id": n, "order_id": n, "subscriber_id": n % 50} for n in range(100)],
    )
    fills = [
        make_fill(n, "10:00:00", "S", 1, order_id=n, run_counter=n // 50)
        for n in range(100)
    ]
    store.post(make_df(spark, "positions", fills), events_df)
    dirs_before = set(store.table.table.folders())

    updated_df = RunResultStore(spark, folder).post(
        make_df(spark, "positions", [{**fills[57], "quantity": 3}]), events_df
    )
    assert collect_sorted_rows(
        updated_df.filter("pnl != 10"), "subscriber_id", "run_counter", "pnl"
    ) == [(7, 1, 30)]
    changed_dirs = dirs_before ^ set(store.table.table.folders())
    assert (
        updated_df.count(),
        len(dirs_before),
        len(changed_dirs),
        len(set(map(partition_of, changed_dirs))),
    ) == (100, 8, 2, 1)


def test_unbucketed_table_is_bucketed_on_next_update(spark, folder):
    StoredTable(spark, folder).replace(
        spark.range(20).selectExpr("id", "'old' AS state")
    )
    table = BucketedTable(spark, folder, "id", buckets=3)
    table.replace(
        spark.range(2).selectExpr("id", "'new' AS state"), replaced=spark.range(5)
    )
    assert collect_sorted_rows(table.read().groupBy("state").count()) == [
        ("new", 2),
        ("old", 15),
    ]
    assert len(table.table.folders()) == 3
