"""Store the cleaned tick feed in a table partitioned by day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tickloom.operators.tick_cleaning import (
    KEPT,
    SLICE_SECONDS,
    TICK_COLUMNS,
    classify_ticks,
)
from tickloom.operators.ticks import INSTRUMENT_KEY
from tickloom.storage.store import StoredTable
from tickloom.storage.updates import rewrite_partitions


class TickStore:
    """Valid ticks partitioned by day, alongside one quarantine partition per rejection reason.

    Both live in one table. A late-arriving tick can change whether a neighbouring tick is a spike. A single commit
    then moves that tick between partitions atomically, so an interrupted job cannot lose or duplicate it.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, slice_seconds: int = SLICE_SECONDS
    ):
        self.table = StoredTable(
            spark,
            f"{base_path}/ticks",
            ["outcome", "trade_date"],
            [*INSTRUMENT_KEY, "ts", "seq"],
        )
        self.slice_seconds = slice_seconds

    def load(self, ticks_df: DataFrame) -> None:
        """Add ``ticks_df`` and reclassify the affected days, including their stored ticks. Other days are unchanged.

        Loads are idempotent, and the feed may be split into arbitrary batches that arrive in any order.
        """

        def classify(df: DataFrame) -> DataFrame:
            return classify_ticks(df, slice_seconds=self.slice_seconds).withColumn(
                "trade_date", to_date("ts")
            )

        new_df = ticks_df.select(*TICK_COLUMNS)
        if self.table.exists():
            affected_days = [
                day for (day,) in new_df.select(to_date("ts")).distinct().collect()
            ]
            rewrite_partitions(
                self.table,
                "trade_date",
                affected_days,
                lambda existing_df: classify(
                    new_df.union(existing_df.select(new_df.columns))
                ),
            )
        else:
            self.table.replace(classify(new_df))

    def read(self, first_day: date = date.min, last_day: date = date.max) -> DataFrame:
        """Return the valid ticks in the date range, reading only the matching partitions."""
        return self._days(first_day, last_day).filter(col("outcome") == KEPT)

    def quarantined(
        self, first_day: date = date.min, last_day: date = date.max
    ) -> DataFrame:
        """Return the rejected ticks in the date range, with the rejection reason in ``outcome``."""
        return self._days(first_day, last_day).filter(col("outcome") != KEPT)

    def _days(self, first_day: date, last_day: date) -> DataFrame:
        date_filter = f"trade_date BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
        return self.table.read().filter(date_filter).drop("trade_date")
