"""Scratch directories and intermediate results, kept on storage shared by all executors."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import struct

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = _get_process_temp_dir()
    return f"{root.rstrip('/')}/{label}-{uuid4().hex}"


@cache
def _get_process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tickloom-")


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back.

    The result is computed once and survives executor loss. Spark also gets accurate size
    statistics, so it can broadcast a small result instead of shuffling the large side of a join.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Run :func:`materialize` and also return ``aggregates``, which are observed during the write without an extra job."""
    return _run_with_observation(rows, aggregates, partial(materialize, label=label))


def compute_metrics(rows: DataFrame, *aggregates: Column) -> tuple:
    """Compute ``aggregates`` in a single pass without a shuffle. Also populates the cache if ``rows`` is persisted."""
    return _run_with_observation(
        rows,
        aggregates,
        lambda df: df.select().write.save(format="noop", mode="overwrite"),
    )[1]


def _run_with_observation(
    rows: DataFrame, aggregates: Sequence[Column], action: Callable[[DataFrame], object]
) -> tuple:
    observation = Observation()
    result = action(rows.observe(observation, struct(*aggregates).alias("values")))
    return result, tuple(observation.get["values"])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several outputs, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
