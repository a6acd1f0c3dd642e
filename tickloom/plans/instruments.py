"""Instrument master queries: loading, contract selection and search."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.jobs.masters import CurrentMasterStore, load_daily_snapshots
from tickloom.operators import contracts, instruments, lookups, universe
from tickloom.plans.defaults import TODAY
from tickloom.relational.screening import get_valid_rows
from tickloom.sources.master_dumps import CASH_DUMP, DERIVATIVES_DUMP
from tickloom.sources.quotes import INDEX_QUOTE, decode_quotes
from tickloom.sources.responses import filter_calls_by_route
from tickloom.sources.tables import Tables
from tickloom.storage.workspace import new_scratch_path


def fo_master_daily_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load saved futures-and-options master dumps into one typed CSV snapshot per day."""
    calls = Tables(spark, data_dir)["api_calls"]
    return load_daily_snapshots(
        calls, DERIVATIVES_DUMP, output or new_scratch_path(spark, "fo-master")
    )


def eq_master_daily_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the tradable series of saved cash-market master dumps into one CSV snapshot per day."""
    calls = Tables(spark, data_dir)["api_calls"]
    return load_daily_snapshots(
        calls, CASH_DUMP, output or new_scratch_path(spark, "eq-master")
    )


def master_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    check_replay: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Upsert the master snapshots into a table with one current row per instrument.

    ``check_replay`` verifies idempotency by replaying the oldest newly merged batch. This must be a no-op,
    because older records never overwrite newer ones.
    """
    master = Tables(spark, data_dir)["instrument_master"]
    store = CurrentMasterStore(
        spark, output or new_scratch_path(spark, "current-master")
    )
    merged_days = store.merge_snapshots(master)
    if (
        check_replay
        and merged_days
        and any(store.merge_batch(instruments.get_snapshot(master, min(merged_days))))
    ):
        raise RuntimeError(f"merging an old batch again changed {store.table.path}")
    return store.table.read()


def master_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the instruments added, removed or changed between consecutive master snapshots."""
    return instruments.diff_snapshots(Tables(spark, data_dir)["instrument_master"])


def master_facets(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """List today's series and indices per segment, expiries per symbol and option types per expiry."""
    return instruments.compute_facets(
        instruments.get_snapshot(
            Tables(spark, data_dir).files("instrument_master"), today
        )
    )


def index_option_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the index options at the strikes specified by the watchlist."""
    tables = Tables(spark, data_dir)
    return instruments.index_option_listing(
        tables["instrument_master"], tables["watchlist"]
    )


def instrument_universe(
    spark: SparkSession, data_dir: str, *, today: date = TODAY, strict: bool = False
) -> DataFrame:
    """List the instruments to collect bars for, sorted by name: futures, options on the strike grid, and equities."""
    tables = Tables(spark, data_dir)
    universe_df = universe.build_instrument_universe(
        tables["instrument_master"],
        tables.files("fo_bars"),
        tables["watchlist"],
        today,
        strict,
    )
    return universe_df.orderBy("name", "exchange_instrument_id")


def strike_grid_coverage(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Count the active calls and puts at every strike in each index's strike grid for the current month."""
    tables = Tables(spark, data_dir)
    return universe.compute_grid_coverage(
        tables["instrument_master"], tables.files("fo_bars"), tables["watchlist"], today
    )


def expiry_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the weekly and monthly expiry for every index and date, falling back to Wednesday."""
    tables = Tables(spark, data_dir)
    return contracts.resolve_expiries(
        tables["instrument_master"], tables["equity_bars"]
    )


def atm_strike(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute the at-the-money strike for every index bar."""
    tables = Tables(spark, data_dir)
    return contracts.compute_atm_strikes(
        tables.days("equity_bars", first_day, last_day), tables["watchlist"]
    )


def atm_contract_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the at-the-money strike, nearest expiry, and call and put IDs for each saved index quote."""
    tables = Tables(spark, data_dir)
    quotes = get_valid_rows(decode_quotes(tables.for_parsing("api_calls"))).filter(
        col("message_code") == INDEX_QUOTE
    )
    return contracts.resolve_atm_contracts(
        quotes, tables["watchlist"], tables["instrument_master"]
    )


def symbol_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the contract and equity names in last-price requests to instrument IDs, or -1 if unknown."""
    tables = Tables(spark, data_dir)
    return lookups.resolve_symbols(tables["api_calls"], tables["instrument_master"])


def contract_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve logged requests that look up an equity, future or option by its attributes or ID."""
    tables = Tables(spark, data_dir)
    return lookups.resolve_contract_requests(
        tables["api_calls"], tables["instrument_master"]
    )


def instrument_search(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Match each logged search string against the names and descriptions in today's master snapshot."""
    tables = Tables(spark, data_dir)
    searches = filter_calls_by_route(tables["api_calls"], "search_text")
    return lookups.search_instruments(
        searches, instruments.get_snapshot(tables.files("instrument_master"), today)
    )
