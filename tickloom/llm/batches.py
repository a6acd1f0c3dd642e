"""Helpers for vectorised batch processing with Arrow and NumPy inside Spark tasks."""

from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from threading import Event

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024**2
READ_AHEAD_INTERVAL_SECONDS = 3.0
MAX_READ_AHEAD = 8


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a batch size.

    Splitting text into words takes about 20x its size in memory, so the 64 MB default is too large.
    """
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, str(BATCH_BYTES))


def batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func``, which maps Arrow arrays to an Arrow array, as a UDF that runs on small batches."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in prefetch_batches(batches):
            yield func(*columns) if isinstance(columns, tuple) else func(columns)
            release_memory()

    limit_batch_size(spark)
    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of small Arrow record batches."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(prefetch_batches(batches))
        release_memory()

    limit_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def prefetch_batches(
    batches: Iterator, patience: float = READ_AHEAD_INTERVAL_SECONDS
) -> Iterator:
    """Yield ``batches`` unchanged, prefetching one more every ``patience`` seconds while the consumer is busy.

    A Python worker and its executor share one socket. If the buffers fill in both directions and a packet is
    dropped, Linux can block the worker's write indefinitely unless the worker also reads. At most
    ``MAX_READ_AHEAD`` batches are queued, which is more than the socket buffers hold.
    """
    batches, buffer = iter(batches), deque()

    def prefetch_until(resumed: Event) -> None:
        while (
            len(buffer) < MAX_READ_AHEAD
            and not resumed.wait(patience)
            and (next_batches := list(islice(batches, 1)))
        ):
            buffer.extend(next_batches)

    with ThreadPoolExecutor(1) as pool:
        while (
            batch := buffer.popleft() if buffer else next(batches, None)
        ) is not None:
            resumed = Event()
            future = pool.submit(prefetch_until, resumed)
            try:
                yield batch
            finally:
                resumed.set()
            future.result()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Otherwise the Python worker retains it, even after the task ends."""
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and values of non-null lists; the inverse of :func:`build_list_array`."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], lists.flatten()


def flat_map(
    lists: pa.ListArray, func: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Replace each element of each list with the values that ``func`` returns for it.

    ``func`` processes each distinct element only once, which skips about 90% of the words in typical text.
    """
    offsets, items = flatten_list_array(lists)
    encoded = items.dictionary_encode()
    item_offsets, values = flatten_list_array(
        func(encoded.dictionary).take(encoded.indices)
    )
    return build_list_array(item_offsets[offsets], values)
