"""Persist each instrument's last tick per day, so that valuations avoid scanning the full feed history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.clock import day_range_bounds
from tickloom.operators.ticks import INSTRUMENT_KEY, PRICE_COLUMNS, get_closing_ticks
from tickloom.sources.periods import Source, read_periods
from tickloom.storage.store import StoredTable
from tickloom.storage.updates import replace_days


class ClosingPriceStore:
    """The ``closing_prices`` table, partitioned by day, with no gaps from the start of the feed to the last stored day.

    The last stored day may have been written before all its ticks arrived, so it is always re-read from the feed.
    Late-arriving ticks for earlier days take effect once their day is updated.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = StoredTable(
            spark, f"{base_path}/closing_prices", ["trade_date"], INSTRUMENT_KEY
        )

    def update(
        self, ticks: Source, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Recompute the date range, backfill any missing earlier days, and return all closing ticks."""
        start = self._start(first_day)
        replace_days(
            self.table,
            get_closing_ticks(
                read_periods(ticks, "ts", day_range_bounds(start, last_day))
            ),
            start,
            last_day,
        )
        return self.table.read()

    def abridged_feed(
        self, ticks: Source, first_day: date | None, last_day: date | None
    ) -> DataFrame:
        """Return a reduced feed with the same as-of prices as the full feed throughout the date range. Read-only."""
        start = self._start(first_day)
        recent_df = read_periods(ticks, "ts", day_range_bounds(start, last_day)).select(
            *PRICE_COLUMNS
        )
        if start is None:
            return recent_df
        return recent_df.union(
            self.table.read().filter(col("trade_date") < start).select(*PRICE_COLUMNS)
        )

    def _start(self, first_day: date | None) -> date | None:
        """Return the first day to read from the feed, or None if a full scan is needed."""
        stored_days = [
            date.fromisoformat(day) for day in self.table.partition_values("trade_date")
        ]
        return min(first_day, max(stored_days)) if first_day and stored_days else None
