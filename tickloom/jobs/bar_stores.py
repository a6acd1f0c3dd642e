"""Load, rebuild and read the bar tables."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, localtimestamp, to_date

from tickloom.functions.clock import (
    in_period,
    format_month,
    timestamp_ntz_literal,
    month_bounds,
)
from tickloom.jobs.bar_intake import BarIngestor
from tickloom.operators import bars
from tickloom.operators.ticks import INSTRUMENT_KEY, build_tick_bars
from tickloom.operators.universe import get_feed_names
from tickloom.relational.joins import lookup_join, possible_matches
from tickloom.sources.periods import Source, read_periods
from tickloom.storage.store import StoredTable
from tickloom.storage.workspace import materialize, materialize_with_metrics

PARTITION_COLUMNS = ("instrument_type", "trade_month")
NUM_BUCKETS = 8


class RebuildReport(NamedTuple):
    rows_before: int
    rows_after: int


class AppendReport(NamedTuple):
    added: int
    skipped: int


def deduplicate_table(table: StoredTable) -> RebuildReport:
    """Overwrite a table with its distinct rows. Readers see the old version until the new one is committed."""
    existing_df = table.read()
    report = RebuildReport(
        existing_df.count(), table.replace(existing_df.distinct()).count()
    )
    table.report(**report._asdict())
    return report


def _read_period(table: StoredTable, start: date | None, end: date | None) -> DataFrame:
    """Read a date range with explicit partition pruning, as Spark cannot infer the month from the timestamp filter."""
    df = table.read().filter(in_period("datetime", start, end))
    if start is not None:
        df = df.filter(col("trade_month") >= f"{start:%Y-%m}")
    if end is not None:
        inclusive_end = datetime.fromisoformat(end.isoformat()) - timedelta(
            microseconds=1
        )
        df = df.filter(col("trade_month") <= f"{inclusive_end:%Y-%m}")
    return df


class OptionBarStore:
    """Append-only table of enriched option bars, unique on name and timestamp."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = StoredTable(
            spark,
            f"{base_path}/option_bars",
            ["trade_month"],
            ["name", "datetime"],
            NUM_BUCKETS,
        )
        self._intake = BarIngestor(spark, base_path)
        self.quarantine = self._intake.quarantine

    def read(self) -> DataFrame:
        return self.table.read().drop("trade_month")

    def append(
        self,
        fo_bars: Source,
        master_df: DataFrame,
        cutoff: date | None = None,
        until: date | None = None,
    ) -> AppendReport:
        """Append the option bars in ``[cutoff, until)`` that are not already stored.

        For previously ingested files, only that range is read. Existing bars, duplicates and incomplete versions
        count as skipped. Rows without a timestamp or a valid name go to the ``quarantine`` table.
        """

        def append_new_bars(options_df: DataFrame) -> DataFrame:
            new_df = bars.deduplicate_bars(options_df)
            if self.table.exists():
                # Parquet row group skipping works on dates, but not on TIMESTAMP_NTZ.
                date_bounds = (
                    to_date(timestamp_ntz_literal(day))
                    for day in (cutoff or date.min, until or date.max)
                )
                existing_df = _read_period(self.table, cutoff, until).filter(
                    col("date").between(*date_bounds)
                )
                new_df = new_df.join(existing_df, list(bars.BAR_KEY), "left_anti")
            return self.table.append(
                bars.enrich_option_bars(new_df, master_df).withColumn(
                    "trade_month", format_month("date")
                )
            )

        written_df, input_count = self._intake.admit(
            [fo_bars], [(cutoff, until)], append_new_bars, ~bars.is_future(col("name"))
        )
        added_count = written_df.count()
        report = AppendReport(added_count, skipped=input_count - added_count)
        self.table.report(**report._asdict())
        return report


class BarStore:
    """Option, future and equity bars in a unified schema, partitioned by instrument type and month."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = StoredTable(
            spark,
            f"{base_path}/bars",
            PARTITION_COLUMNS,
            ["instrument_name", "datetime"],
            NUM_BUCKETS,
        )
        self._intake = BarIngestor(spark, base_path)
        self.quarantine = self._intake.quarantine

    def load(
        self,
        fo_bars: Source,
        equity_bars: Source,
        master_df: DataFrame,
        months: Sequence[str] = (),
    ) -> None:
        """Load all months, or only the given yyyy-MM ``months``, overwriting only the loaded partitions."""
        self._intake.admit(
            [fo_bars, equity_bars],
            [month_bounds(date.fromisoformat(f"{month}-01")) for month in months]
            or [(None, None)],
            lambda valid_df: self.table.replace_partitions(
                bars.unify_bars(valid_df, master_df, localtimestamp())
            ),
            combine=bars.stack_bars,
        )

    def scan(
        self,
        instrument_types: Sequence[int],
        names: DataFrame | Sequence[str] | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Return the bars in ``[start, end)`` for the given types and names, reading only the matching partitions.

        ``names`` is a list, or a DataFrame with an ``instrument_name`` column.
        """
        bars_df = _read_period(self.table, start, end).filter(
            col("instrument_type").isin(*instrument_types)
        )
        if isinstance(names, DataFrame):
            names_df = materialize(
                names.select("instrument_name").distinct(), "scanned-names"
            )
            return lookup_join(bars_df, names_df, "instrument_name", "left_semi")
        return (
            bars_df
            if names is None
            else bars_df.filter(col("instrument_name").isin(*names))
        )


def collect_universe_bars(
    ticks: Source,
    universe_df: DataFrame,
    base_path: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build and upsert the universe's one-minute bars for a date range, and return the full table.

    Recomputed bars replace their earlier versions; all other stored bars are unchanged.
    """
    key_columns = [*INSTRUMENT_KEY, "datetime"]
    table = StoredTable(
        universe_df.sparkSession,
        f"{base_path}/minute_bars",
        PARTITION_COLUMNS,
        key_columns,
        NUM_BUCKETS,
    )
    names_df, (name_count,) = materialize_with_metrics(
        get_feed_names(universe_df), "universe", count("*")
    )
    tick_bars_df = build_tick_bars(
        possible_matches(
            read_periods(ticks, "ts", (start, end)),
            names_df,
            INSTRUMENT_KEY,
            name_count,
        )
    )
    universe_bars_df = lookup_join(tick_bars_df, names_df, INSTRUMENT_KEY).select(
        *names_df.columns,
        col("bar_start").alias("datetime"),
        *bars.PRICE_COLUMNS,
        "volume",
        "tick_count",
        format_month("bar_start").alias("trade_month"),
    )
    table.upsert(universe_bars_df, key_columns)
    return table.read().drop("trade_month")
