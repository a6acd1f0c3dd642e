"""Helpers for reading landing directories as streams and running ``foreachBatch`` queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.storage.files import FileSystem

# Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
BATCH_BYTES = 64 * 1024**3


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single Parquet file, as a stream."""
    if FileSystem(spark, path).is_file(path):
        # The file source accepts only directories and globs, so build a glob that matches just this file.
        parent_dir, _, filename = path.rpartition("/")
        path = f"{parent_dir}/{{{filename}}}"
    rate_limit = (
        {"maxFilesPerTrigger": max_files_per_trigger}
        if max_files_per_trigger
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


def start_batch_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, checkpointing to ``<folder>/checkpoint``.

    With a ``trigger_interval`` such as "10 seconds", the query runs until stopped. Otherwise it processes
    all available data and terminates. After a failure, the last batch is replayed with the same batch ID.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
