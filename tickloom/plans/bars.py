"""Bar and tick queries: loading and repairing stores, resampling, and resolving price requests."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tickloom.functions import codes
from tickloom.jobs import bar_stores
from tickloom.jobs.closing_prices import ClosingPriceStore
from tickloom.jobs.tick_store import TickStore
from tickloom.operators import bars, ticks
from tickloom.operators.lookups import resolve_price_requests
from tickloom.operators.tick_cleaning import SLICE_SECONDS
from tickloom.operators.universe import build_instrument_universe
from tickloom.plans.defaults import TODAY
from tickloom.relational.ordering import preview
from tickloom.relational.screening import get_valid_rows, get_rejected_rows
from tickloom.sources.periods import read_periods
from tickloom.sources.responses import filter_calls_by_route
from tickloom.sources.tables import Tables
from tickloom.storage.store import StoredTable, replace_tables
from tickloom.storage.workspace import new_scratch_path


def bar_table_dedup_rebuild(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild a working copy of the raw derivative bars without exact duplicates."""
    table = StoredTable(
        spark, f"{output or new_scratch_path(spark, 'bar-rebuild')}/fo_bars"
    )
    if not table.exists():
        table.replace(Tables(spark, data_dir)["fo_bars"])
    bar_stores.deduplicate_table(table)
    return table.read()


def packed_row_repair(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse bars that were loaded as a single bracketed string back into typed columns."""
    repaired_bars = bars.repair_packed_rows(Tables(spark, data_dir)["fo_bars"])
    output_dir = output or new_scratch_path(spark, "bar-repair")
    return replace_tables(
        output_dir,
        bars=get_valid_rows(repaired_bars),
        quarantine=get_rejected_rows(repaired_bars).select("reason", "payload"),
    )["bars"]


def option_bar_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2021, 6, 25),
    check_replay: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Enrich option bars and append those on or after ``cutoff`` to a store keyed by name and timestamp.

    A new store is first backfilled with the bars before the cutoff. ``check_replay`` verifies idempotency
    by repeating the append, which must add no rows.
    """
    tables = Tables(spark, data_dir)
    raw_bars = tables.files("fo_bars")
    master = tables["instrument_master"]
    store = bar_stores.OptionBarStore(
        spark, output or new_scratch_path(spark, "option-bars")
    )
    if not store.table.exists():
        store.append(raw_bars, master, until=cutoff)
    store.append(raw_bars, master, cutoff)
    if check_replay and store.append(raw_bars, master, cutoff).added:
        raise RuntimeError(f"appending the same bars again changed {store.table.path}")
    return store.read()


def bar_store_load(
    spark: SparkSession,
    data_dir: str,
    *,
    months: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Load option, future and equity bars into one store partitioned by instrument type and month."""
    tables = Tables(spark, data_dir)
    store = bar_stores.BarStore(spark, output or new_scratch_path(spark, "bar-store"))
    store.load(
        tables.files("fo_bars"),
        tables.files("equity_bars"),
        tables["instrument_master"],
        months,
    )
    return store.table.read()


def bars_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    types: Sequence[int] = (codes.FUTURE, codes.OPTION),
    names: Sequence[str] = (),
    start: datetime = datetime(2021, 6, 25),
    end: datetime = datetime(2021, 7, 2),
    store: str | None = None,
) -> DataFrame:
    """Scan the bar store by type, name and time range; defaults to one week of the derivatives in ``positions``.

    ``store`` is the output directory of :func:`bar_store_load`. If omitted, a new store is loaded first.
    """
    if store is None:
        store = new_scratch_path(spark, "bar-store")
        bar_store_load(spark, data_dir, output=store)
    instrument_names = names or Tables(spark, data_dir)["positions"].selectExpr(
        "rtrim(instrument) AS instrument_name"
    )
    matched_bars = bar_stores.BarStore(spark, store).scan(
        types, instrument_names, start, end
    )
    return matched_bars.select(
        "instrument_type",
        "instrument_name",
        "datetime",
        "underlying",
        "expiry",
        *bars.PRICE_COLUMNS,
        "volume",
        "oi",
    )


def universe_bar_collection(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    start: date | None = None,
    end: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build and store one-minute bars from ticks for every instrument in today's universe."""
    tables = Tables(spark, data_dir)
    universe = build_instrument_universe(
        tables["instrument_master"], tables.files("fo_bars"), tables["watchlist"], today
    )
    return bar_stores.collect_universe_bars(
        tables.files("ticks"),
        universe,
        output or new_scratch_path(spark, "minute-bars"),
        start,
        end,
    )


def tick_store_load(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    slice_seconds: int = SLICE_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Load deduplicated ticks into a store partitioned by day, quarantining unpriced ticks and price spikes.

    ``start`` and ``end`` filter the load on ``received_at``. The result includes both valid and quarantined ticks.
    """
    store = TickStore(
        spark, output or new_scratch_path(spark, "tick-store"), slice_seconds
    )
    store.load(
        read_periods(
            Tables(spark, data_dir).files("ticks"), "received_at", (start, end)
        )
    )
    return store.table.read().drop("trade_date")


def bar_resample(
    spark: SparkSession, data_dir: str, *, seconds: int = 3600
) -> DataFrame:
    """Resample the derivative bars to a longer interval, aligned to the session open."""
    return bars.resample(
        bars.get_valid_bars(Tables(spark, data_dir)["fo_bars"]), seconds
    )


def opening_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily opening gap per index and equity, flagging opens outside the previous day's range."""
    return bars.compute_opening_gaps(
        bars.get_valid_bars(Tables(spark, data_dir)["equity_bars"].drop("symbol"))
    )


def latest_bars_preview(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the latest raw derivative bars, as a sanity check after a load."""
    raw_bars = Tables(spark, data_dir)["fo_bars"]
    tiebreakers = [
        asc_nulls_last(column) for column in raw_bars.columns if column != "datetime"
    ]
    return preview(raw_bars, [desc_nulls_last("datetime"), *tiebreakers], count)


def ohlc_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars from ticks for each logged OHLC request, using its instrument, time range and bar interval."""
    tables = Tables(spark, data_dir)
    requests = filter_calls_by_route(tables["api_calls"], "ohlc").select(
        "call_id",
        *ticks.INSTRUMENT_KEY,
        "args.start_time",
        "args.end_time",
        "args.seconds",
    )
    return ticks.build_requested_bars(requests, tables.files("ticks"))


def last_price_asof(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    books: str | None = None,
) -> DataFrame:
    """Resolve each last-price request to the latest tick as of the request time, or the caller's default.

    ``books`` is the output directory of ``account_daily_statement``. If given, its closing prices replace the
    ticks before ``first_day``.
    """
    tables = Tables(spark, data_dir)
    tick_files = tables.files("ticks")
    price_history = (
        ClosingPriceStore(spark, books).abridged_feed(tick_files, first_day, last_day)
        if books
        else tick_files.read()
    )
    return resolve_price_requests(
        tables.days("api_calls", first_day, last_day),
        tables["instrument_master"],
        price_history,
    )


def active_instrument_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of traded instruments and one-minute bars, for sizing the bar store."""
    return ticks.estimate_activity(Tables(spark, data_dir)["ticks"])
