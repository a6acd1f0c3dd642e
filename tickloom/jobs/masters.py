"""Maintain the instrument master: daily snapshots, and one current row per instrument."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, to_date, xxhash64

from tickloom.operators.instruments import MASTER_KEY
from tickloom.relational.screening import (
    get_valid_rows,
    first_rejection_reason,
    get_rejected_rows,
)
from tickloom.schemas import INSTRUMENT_MASTER
from tickloom.sources.master_dumps import (
    DumpLayout,
    build_daily_snapshots,
    decode_dump_lines,
)
from tickloom.storage.store import StoredTable, run_concurrently
from tickloom.storage.workspace import cached, materialize

_ATTRIBUTE_COLUMNS = [
    name for name in INSTRUMENT_MASTER.names if name not in (*MASTER_KEY, "updated_at")
]


class MergeReport(NamedTuple):
    inserted: int
    updated: int


def load_daily_snapshots(
    calls_df: DataFrame, layout: DumpLayout, base_path: str
) -> DataFrame:
    """Write a CSV snapshot for each dump date that has none yet, and return all snapshots.

    Dumps for days already stored are not parsed again. Failed responses and rejected lines go to
    the ``quarantine`` table.
    """
    spark = calls_df.sparkSession
    snapshots = StoredTable(
        spark, f"{base_path}/snapshots", ["snapshot_date"], file_format="csv"
    )
    quarantine = StoredTable(spark, f"{base_path}/quarantine", ["snapshot_date"])
    stored_days = [
        date.fromisoformat(day) for day in snapshots.partition_values("snapshot_date")
    ]
    with cached(
        decode_dump_lines(
            calls_df.filter(~to_date("called_at").isin(stored_days)), layout
        )
    ) as lines_df:
        # Write the snapshot last, because its commit marks the day as processed.
        quarantine.replace_partitions(
            get_rejected_rows(lines_df, "snapshot_date", "call_id", "line_no")
        )
        snapshots.append(build_daily_snapshots(lines_df, layout))
    return snapshots.read()


class CurrentMasterStore:
    """Table of each instrument's latest master row and its first-seen timestamp."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = StoredTable(spark, f"{base_path}/instruments")
        self.quarantine = StoredTable(spark, f"{base_path}/quarantine")

    def merge_snapshots(self, master_df: DataFrame) -> dict[date, MergeReport]:
        """Merge ``master_df`` in daily batches, oldest first, and return a report for each merged batch.

        Each merge commits its batch's checksum, so a later run resumes where this one stopped
        and reprocesses a day only if its rows have changed.
        """
        spark = master_df.sparkSession
        validated_df = _with_reject_reason(master_df)
        batches_df = get_valid_rows(validated_df).withColumn(
            "day", to_date("updated_at")
        )
        checksum_col = F.sum(xxhash64(*INSTRUMENT_MASTER.names).cast("decimal(38,0)"))
        checksums, _ = run_concurrently(
            spark,
            batches_df.groupBy("day").agg(checksum_col.cast("string")).collect,
            lambda: self.quarantine.append_missing(get_rejected_rows(validated_df)),
        )
        committed_checksums = self.table.notes()
        pending = {
            day: checksum
            for day, checksum in sorted(checksums)
            if committed_checksums.get(str(day)) != checksum
        }
        if not pending and not self.table.exists():
            # Create a readable table even when the master is empty.
            self.merge_batch(batches_df)
        if len(pending) > 1:
            # Partition the backlog by day once, so that each merge avoids a full scan.
            batches_df = materialize(
                batches_df.filter(col("day").isin(*pending)), "master-backlog", ["day"]
            )
        return {
            day: self.merge_batch(
                batches_df.filter(col("day") == day), {str(day): checksum}
            )
            for day, checksum in pending.items()
        }

    def merge_batch(
        self, batch_df: DataFrame, metadata: dict | None = None
    ) -> MergeReport:
        """Upsert a batch of instruments. An older row never overwrites a newer one."""
        version_sql = f"struct(updated_at, {', '.join(_ATTRIBUTE_COLUMNS)})"
        combined_df = get_valid_rows(_with_reject_reason(batch_df)).selectExpr(
            "*", "updated_at AS created_at", "false AS is_stored"
        )
        if self.table.exists():
            combined_df = combined_df.unionByName(
                self.table.read().selectExpr("*", "true AS is_stored"),
                allowMissingColumns=True,
            )
        observation = Observation()
        inserted_sql = "count_if(stored IS NULL) AS inserted"
        updated_sql = "count_if(stored != latest) AS updated"
        merged_df = self.table.replace(
            combined_df.groupBy(*MASTER_KEY)
            .agg(
                expr(f"max({version_sql}) AS latest"),
                expr(f"max(if(is_stored, {version_sql}, NULL)) AS stored"),
                F.min("created_at").alias("created_at"),
            )
            .observe(observation, expr(inserted_sql), expr(updated_sql))
            .selectExpr(
                "exchange_segment",
                "exchange_instrument_id",
                *(f"latest.{column}" for column in _ATTRIBUTE_COLUMNS),
                "created_at",
                "latest.updated_at",
            ),
            metadata,
        )
        # Spark optimises the observation out of a plan that turns out to be empty.
        report = (
            MergeReport(0, 0) if merged_df.isEmpty() else MergeReport(**observation.get)
        )
        self.table.report(**report._asdict())
        return report


def _with_reject_reason(master_df: DataFrame) -> DataFrame:
    reason = first_rejection_reason(
        no_segment=isnull("exchange_segment"),
        no_instrument_id=isnull("exchange_instrument_id"),
        no_update_time=isnull("updated_at"),
    )
    return master_df.withColumn("reason", reason)
