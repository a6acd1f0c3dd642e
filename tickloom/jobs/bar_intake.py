"""Incremental ingestion and validation of raw bars, with cost proportional to the load rather than the full history.

A load targets one period, but bars with a null timestamp belong to no period and must still be quarantined. Filtering
every load on ``period OR datetime IS NULL`` would scan the full history, since nearly every row group contains such a
bar. The ingestor therefore tracks the source files already checked for nulls and reads only the period from those.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from tickloom.operators.bars import validate_bar_keys
from tickloom.relational.screening import get_rejected_rows
from tickloom.sources.periods import (
    Period,
    Source,
    TableFiles,
    in_periods,
    read_periods,
)
from tickloom.storage.store import StoredTable, run_concurrently
from tickloom.storage.workspace import cached, compute_metrics

# Include size and modification time so that a file overwritten at the same path is treated as new.
_FILE_VERSION_EXPRS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "unix_micros(_metadata.file_modification_time) AS at",
)


class _SourceBatch(NamedTuple):
    """A source's selected ``bars``, the versions of its ``new_files``, and a predicate for a possibly new ``source_file``."""

    bars: DataFrame
    new_files: DataFrame | None
    may_be_new: Column


class BarIngestor:
    """Maintains the ``quarantine`` table (rejected rows with ``reason`` and ``source_file``) and ``screened_files``.

    A source passed as a DataFrame rather than as files is fully scanned on every load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self.screened_files = StoredTable(spark, f"{folder}/screened_files")

    def admit(
        self,
        sources: Sequence[Source],
        periods: Sequence[Period],
        write_bars: Callable[[DataFrame], DataFrame],
        row_filter: Column | bool = True,
        combine: Callable[..., DataFrame] = lambda df: df,
    ) -> tuple[DataFrame, int]:
        """Pass the periods' valid bars matching ``row_filter`` to ``write_bars``; return its result and the bar count.

        Each file is scanned once, and ``combine`` merges multiple sources into one DataFrame. A file is marked as
        screened only after its rejected rows are committed, so a rerun after a failure neither loses nor duplicates them.
        """
        batches = [self._read(source, periods) for source in sources]
        with cached(
            validate_bar_keys(combine(*(batch.bars for batch in batches)))
        ) as validated_bars:
            is_accepted = isnull("reason") & row_filter
            rejected_date = when(isnotnull("reason"), to_date("datetime"))
            count_exprs = count_if(is_accepted), count("reason")
            accepted_count, rejected_count, *rejected_date_range = compute_metrics(
                validated_bars, *count_exprs, F.min(rejected_date), F.max(rejected_date)
            )

            def quarantine_and_record_files() -> None:
                if rejected_count or not self.quarantine.exists():
                    is_undated_in_new_files = isnull("trade_date") & reduce(
                        or_, (batch.may_be_new for batch in batches)
                    )
                    rejected_bars = get_rejected_rows(validated_bars).withColumn(
                        "trade_date", rejected_date
                    )
                    self.quarantine.append_missing(
                        rejected_bars,
                        among=is_undated_in_new_files
                        | col("trade_date").between(*rejected_date_range),
                    )
                if new_files := [
                    batch.new_files for batch in batches if batch.new_files is not None
                ]:
                    self.screened_files.append(
                        reduce(DataFrame.union, new_files).coalesce(1)
                    )

            accepted_bars = validated_bars.filter(is_accepted).drop(
                "reason", "source_file"
            )
            return (
                run_concurrently(
                    self.spark,
                    partial(write_bars, accepted_bars),
                    quarantine_and_record_files,
                )[0],
                accepted_count,
            )

    def _read(self, source: Source, periods: Sequence[Period]) -> _SourceBatch:
        in_period_or_null = in_periods("datetime", periods) | isnull("datetime")
        if not isinstance(source, TableFiles):
            bars = source.filter(in_period_or_null).withColumn(
                "source_file", lit(None).cast("string")
            )
            return _SourceBatch(bars, None, isnull("source_file"))

        all_bars = source.read()
        file_path = col("_metadata.file_path")
        # This collects only file names, which Spark has already listed on the driver.
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path))
            for path in all_bars.inputFiles()
        ]
        file_versions = (
            self.spark.read.format("binaryFile")
            .load(escaped_paths)
            .selectExpr(*_FILE_VERSION_EXPRS)
        )
        if self.screened_files.exists():
            file_versions = file_versions.join(
                self.screened_files.read(), file_versions.columns, "left_anti"
            )
        new_versions = file_versions.toArrow()
        new_paths = new_versions["file_path"].to_pylist()
        if not new_paths:
            return _SourceBatch(
                read_periods(source, "datetime", *periods).withColumn(
                    "source_file", file_path
                ),
                None,
                lit(False),
            )
        bars = all_bars.filter(in_period_or_null).withColumn("source_file", file_path)
        if len(new_paths) < len(escaped_paths):
            known_file_bars = read_periods(
                source, "datetime", *periods, of_files=~file_path.isin(new_paths)
            )
            bars = bars.filter(col("source_file").isin(new_paths)).union(
                known_file_bars.withColumn("source_file", file_path)
            )
        return _SourceBatch(
            bars,
            self.spark.createDataFrame(new_versions),
            col("source_file").between(min(new_paths), max(new_paths)),
        )
