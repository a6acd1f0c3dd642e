"""Shared helpers for the embedding operators."""

from collections import defaultdict
from collections.abc import Hashable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall

_BLOCK_ROWS = 128


def is_valid_embedding(embedding: Column | str = "embedding") -> Column:
    """Check that a vector is non-null and non-zero, with no null or non-finite components. Never returns null."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    return (is_finite & exists(embedding, lambda value: value != 0)).eqNullSafe(True)


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(lists)
        .to_numpy()
        .astype(dtype, copy=False)
        .reshape(len(lists), -1)
    )


def iter_matrices_by_key(
    keys: pa.Array, lists: pa.Array
) -> Iterator[tuple[Hashable, np.ndarray, np.ndarray]]:
    """Yield a batch as small (key, row indices, matrix) blocks. Lists with the same key must have the same length."""
    indices_by_key = defaultdict(list)
    for idx, key in enumerate(keys.to_pylist()):
        indices_by_key[key].append(idx)
    for key, indices in indices_by_key.items():
        for block_indices in map(np.array, batched(indices, _BLOCK_ROWS)):
            yield key, block_indices, to_matrix(lists.take(block_indices))


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, even when its square would overflow or underflow."""
    return np.hypot.reduce(vectors, axis=1, initial=0)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Normalize non-zero rows to unit length. Scaling by a power of two first is exact and prevents overflow."""
    scaled = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
