"""Streaming jobs that aggregate ticks into bars or ingest pre-aggregated bars."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import (
    bucket_start,
    format_month,
    seconds_interval,
    timestamp_ntz_literal,
)
from tickloom.operators.bars import BAR_KEY, deduplicate_bars, validate_bar_keys
from tickloom.operators.ticks import (
    INSTRUMENT_KEY,
    MINUTE_SECONDS,
    filter_priced_ticks,
    build_tick_bars,
)
from tickloom.relational.joins import lookup_join
from tickloom.relational.screening import get_valid_rows, get_rejected_rows
from tickloom.sources.periods import Source, read_periods
from tickloom.storage.store import StoredTable, run_concurrently
from tickloom.storage.workspace import materialize
from tickloom.streaming.feed_clock import read_batch_clock
from tickloom.streaming.journal import Journal, is_batch_committed
from tickloom.streaming.runner import start_batch_query

GRACE_SECONDS = 120

_MINUTE_KEY = (*INSTRUMENT_KEY, "bar_start")


class MinuteBarBuilder:
    """Aggregates ticks into one-minute bars and appends each bar once its window closes.

    A window's *deadline* is its end plus the grace period. Ticks received after the deadline go to
    ``late_ticks``. The rest are buffered in ``pending`` until the feed clock passes their deadline.
    The clock is recomputed per batch, so a bad timestamp or an out-of-order backlog cannot skew it permanently.

    A watermark would silently drop a tick that was received on time but is processed after its window
    was written, as happens when files land out of order. Such ticks go to ``stragglers`` instead, and
    :meth:`close` corrects their bars, so the final output does not depend on micro-batch boundaries.
    """

    def __init__(
        self, spark: SparkSession, folder: str, grace_seconds: int = GRACE_SECONDS
    ):
        self.folder = folder
        self.grace_seconds = grace_seconds
        self.bars = Journal(
            StoredTable(spark, f"{folder}/bars", ["trade_date"], _MINUTE_KEY)
        )
        self.late_ticks = Journal(StoredTable(spark, f"{folder}/late_ticks"))
        self.stragglers = Journal(StoredTable(spark, f"{folder}/stragglers"))
        self.pending = StoredTable(spark, f"{folder}/pending")
        self._written_minutes = Journal(StoredTable(spark, f"{folder}/written_minutes"))

    def start(
        self, ticks: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a tick stream; see :func:`start_batch_query` for ``trigger_interval``."""
        return start_batch_query(
            filter_priced_ticks(ticks), self.add_batch, self.folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the bars finalized so far."""
        return self.bars.read().drop("trade_date")

    def add_batch(self, ticks: DataFrame, batch_id: int) -> None:
        """Compute the feed clock for a micro-batch and write bars for the windows it closes. Idempotent."""
        if is_batch_committed(self.pending, batch_id):
            return
        clock, clock_metadata = read_batch_clock(
            ticks, "received_at", self.pending.notes()
        )
        incoming = self._with_deadline(ticks)
        on_time = incoming.filter("received_at <= deadline")
        if self.pending.exists():
            on_time = on_time.unionByName(self.pending.read())
        unwritten, stragglers = self._by_whether_written(on_time, batch_id)
        is_closed = (
            col("deadline") < timestamp_ntz_literal(clock) if clock else lit(False)
        )
        run_concurrently(
            ticks.sparkSession,
            lambda: self.bars.add(
                _build_dated_bars(unwritten.filter(is_closed)), batch_id
            ),
            lambda: self._written_minutes.add(
                _get_batch_deadlines(unwritten.filter(is_closed), batch_id), batch_id
            ),
            lambda: self.late_ticks.add(
                incoming.filter("received_at > deadline").drop("deadline"), batch_id
            ),
            lambda: self.stragglers.add(stragglers, batch_id),
        )
        # Commit this last so that a retried batch starts from the same pending ticks and clock.
        self.pending.replace(
            unwritten.filter(~is_closed), {"batch_id": batch_id, **clock_metadata}
        )

    def close(self, archive: Source) -> None:
        """Flush open windows and recompute bars affected by stragglers. Call after the feed has ended.

        ``archive`` is the feed as a batch table. Only the time range spanned by the stragglers is read from it.
        """
        if not self.pending.exists():
            return
        pending_ticks = self.pending.read()
        stragglers = self.stragglers.read()
        ticks = pending_ticks
        if not stragglers.isEmpty():
            on_time = self._archived_minutes(archive, stragglers).filter(
                "received_at <= deadline"
            )
            ticks = ticks.unionByName(on_time.select(pending_ticks.columns))
        elif pending_ticks.isEmpty():
            return
        # Mark the windows as written first: if the stream resumes after a failure here, these ticks become stragglers.
        self._written_minutes.table.append(
            _get_batch_deadlines(pending_ticks, self.pending.notes()["batch_id"])
        )
        self.bars.table.upsert(_build_dated_bars(ticks), _MINUTE_KEY)
        self.pending.replace(pending_ticks.limit(0))
        self.stragglers.table.replace(stragglers.limit(0))

    def recover_late_ticks(self, archive: Source) -> None:
        """Recompute the affected bars from ``archive`` to include their late ticks. Run after :meth:`close`."""
        late_ticks = self._with_deadline(self.late_ticks.read())
        if not late_ticks.isEmpty():
            self.bars.table.upsert(
                _build_dated_bars(self._archived_minutes(archive, late_ticks)),
                _MINUTE_KEY,
            )

    def _archived_minutes(self, archive: Source, ticks: DataFrame) -> DataFrame:
        """Materialize all archived ticks that share an instrument and minute with ``ticks``, using one range scan."""
        first, last = (
            ticks.select(bucket_start(col("ts"), MINUTE_SECONDS).alias("at"))
            .agg(F.min("at"), F.max("at"))
            .first()
        )
        in_range = self._with_deadline(
            read_periods(
                archive, "ts", (first, last + timedelta(seconds=MINUTE_SECONDS))
            )
        )
        join_keys = [*INSTRUMENT_KEY, "deadline"]
        return materialize(
            lookup_join(
                in_range, ticks.select(join_keys).distinct(), join_keys, "left_semi"
            ),
            "archived-ticks",
        )

    def _by_whether_written(
        self, ticks: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split ticks into (unwritten, stragglers) by whether an earlier batch wrote their window."""
        if not self._written_minutes.table.exists():
            return ticks, ticks.limit(0)
        # Small enough to broadcast: one row per traded minute.
        written = broadcast(
            self._written_minutes.read().filter(col("batch_id") < batch_id)
        )
        return tuple(
            ticks.join(written, "deadline", how).select(ticks.columns)
            for how in ("left_anti", "left_semi")
        )

    def _with_deadline(self, ticks: DataFrame) -> DataFrame:
        deadline = bucket_start(col("ts"), MINUTE_SECONDS) + seconds_interval(
            MINUTE_SECONDS + self.grace_seconds
        )
        return filter_priced_ticks(ticks).withColumn("deadline", deadline)


def _get_batch_deadlines(ticks: DataFrame, batch_id: int) -> DataFrame:
    return ticks.select(
        "deadline", lit(batch_id).cast("long").alias("batch_id")
    ).distinct()


def _build_dated_bars(ticks: DataFrame) -> DataFrame:
    return build_tick_bars(ticks).withColumn("trade_date", to_date("bar_start"))


class BarIngestor:
    """Merges incoming bars into a table keyed on name and datetime.

    The most complete version of each bar is kept, so replays and late bars need no special handling.
    Each batch appends its versions, which are deduplicated on read. The table is partitioned by month
    and day, so the final compaction rewrites only the days that received new versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        table = StoredTable(
            spark, f"{folder}/bars", ["trade_month", "trade_date"], ["name", "datetime"]
        )
        self.bars = Journal(table, _resolve_bar_versions)
        self.quarantine = Journal(StoredTable(spark, f"{folder}/quarantine"))

    def start(
        self, bars: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a bar stream; see :func:`start_batch_query` for ``trigger_interval``."""
        return start_batch_query(bars, self.add_batch, self.folder, trigger_interval)

    def read(self) -> DataFrame:
        return self.bars.read().drop("trade_date")

    def add_batch(self, bars: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table and quarantine rows with invalid keys. Idempotent."""
        validated = validate_bar_keys(bars)
        partition_cols = {
            "trade_month": format_month("datetime"),
            "trade_date": to_date("datetime"),
        }
        run_concurrently(
            bars.sparkSession,
            lambda: self.bars.add(
                _resolve_bar_versions(
                    get_valid_rows(validated).withColumns(partition_cols)
                ),
                batch_id,
            ),
            lambda: self.quarantine.add(get_rejected_rows(validated), batch_id),
        )


def _resolve_bar_versions(versions: DataFrame) -> DataFrame:
    # Include the partition columns in the key so that downstream filters on them still prune partitions.
    return deduplicate_bars(versions, [*BAR_KEY, "trade_month", "trade_date"])
