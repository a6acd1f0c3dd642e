"""Spatial partitioning of vectors into shards, so that a query can prune shards that contain no near neighbours.

Each vector is assigned to a cell: its nearest sampled centre, and a distance ring around that centre. Cells are
concatenated and split into equal-sized shards, so a large cell spans several shards. In a cell of radius ``r``
around ``c``, every inner product with a query ``q`` is within ``|q| * r`` of ``q . c``. The best cells that together
contain ``k`` vectors therefore give a lower bound on the k-th best score, and cells whose upper bound is below it
are pruned. Pruning is exact: it never drops a true neighbour.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode_outer

from tickloom.llm.batches import batch_udf, lengths_to_offsets, concat_ranges
from tickloom.llm.documents import bounded_sample
from tickloom.llm.vectors import row_norms, iter_matrices_by_key
from tickloom.storage.workspace import materialize

# Sampling ratio and cap for the centres. These affect performance only, not results.
VECTORS_PER_CENTRE, MAX_CENTRES = 32, 4_096

# The radius doubles from one ring to the next. The outermost ring starts at half the centre's norm.
_NUM_RINGS = 5
_CELL_KEY = ("dimensions", "ring", "centre")
_ROUNDING_TOLERANCE = 1e-9


class _CellIndex(NamedTuple):
    """Cell metadata for one dimensionality, as parallel arrays, plus the centres that the cells reference."""

    centres: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    size: np.ndarray
    first_shard: np.ndarray
    n_shards: np.ndarray

    def shards_to_ask(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        centre_scores = (queries @ self.centres.T)[:, self.centre]
        padded_radius = self.radius + _ROUNDING_TOLERANCE * (
            self.radius + row_norms(self.centres)[self.centre]
        )
        margins = np.outer(row_norms(queries), padded_radius)
        return [
            self._shards_above_floor(*bounds, k)
            for bounds in zip(centre_scores - margins, centre_scores + margins)
        ]

    def _shards_above_floor(
        self, lower_bounds: np.ndarray, upper_bounds: np.ndarray, k: int
    ) -> np.ndarray:
        top_cells = np.argpartition(-lower_bounds, min(k, len(lower_bounds)) - 1)[:k]
        top_cells = top_cells[np.argsort(-lower_bounds[top_cells])]
        threshold = lower_bounds[top_cells][np.cumsum(self.size[top_cells]) >= k].max(
            initial=-np.inf
        )
        is_candidate = ~(upper_bounds < threshold)
        return np.flatnonzero(
            np.bincount(
                concat_ranges(
                    self.first_shard[is_candidate], self.n_shards[is_candidate]
                )
            )
        )


def route_to_shards(
    vectors: DataFrame, queries: DataFrame, k: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each vector a ``shard``, and replicate each query to every shard that it must search.

    ``vectors`` should be materialized. Both DataFrames have ``vec_id``, ``embedding`` and ``dimensions`` (the
    embedding length). Shards are numbered separately for each value of ``dimensions``. Only the centres and
    one row per cell are collected to the driver.
    """
    spark = vectors.sparkSession
    samples_by_dim = defaultdict(list)
    n_centres = min(vectors.count() // VECTORS_PER_CENTRE + 1, MAX_CENTRES)
    for row in sorted(bounded_sample(vectors, n_centres).collect()):
        samples_by_dim[row.dimensions].append(row.embedding)
    centres = {
        dimensions: _order_by_greedy_tour(np.array(samples, np.float64))
        for dimensions, samples in samples_by_dim.items()
    }
    cell_column = batch_udf(
        spark, partial(_places, centres), "centre long, ring long, radius double"
    )("embedding")
    assigned = materialize(
        vectors.select("*", cell_column.alias("cell")).select(
            *vectors.columns, "cell.*"
        ),
        "cells",
    )

    cells, layout_rows = {}, []
    cell_stats = assigned.groupBy(*_CELL_KEY).agg(F.max("radius"), count("*")).collect()
    # Most queries must search the outermost rings, so sort those last to group them into their own shards.
    cell_stats.sort(
        key=lambda row: (
            row.dimensions,
            row.ring == _NUM_RINGS - 1,
            row.centre,
            row.ring,
        )
    )
    for dimensions, rows in groupby(cell_stats, key=lambda row: row.dimensions):
        _, ring, centre, radius, size = map(np.array, zip(*rows))
        offsets = lengths_to_offsets(size)
        # Balance the shard sizes so that the last shard is not nearly empty.
        rows_per_shard = -(-offsets[-1] // -(-offsets[-1] // shard_size))
        first_shard = offsets[:-1] // rows_per_shard
        last_shard = (offsets[1:] - 1) // rows_per_shard
        cells[dimensions] = _CellIndex(
            _get_centres(centres, dimensions),
            centre,
            radius,
            size,
            first_shard,
            last_shard - first_shard + 1,
        )
        layout_rows += [
            (dimensions, *cell, rows_per_shard)
            for cell in zip(ring, centre, offsets, size)
        ]

    layout_columns = dict(
        zip(
            [*_CELL_KEY, "start", "size", "filling"],
            np.array(layout_rows, np.int64).reshape(-1, 6).T,
        )
    )
    with_layout = assigned.join(
        broadcast(spark.createDataFrame(pa.table(layout_columns))), list(_CELL_KEY)
    )
    query_shards = batch_udf(
        spark, partial(_select_query_shards, cells, k), "array<long>"
    )("embedding")
    return (
        with_layout.selectExpr(
            *vectors.columns,
            "(start + pmod(xxhash64(vec_id, 1), size)) div filling AS shard",
        ),
        queries.withColumn("shard", explode_outer(query_shards)).filter(
            "shard IS NOT NULL"
        ),
    )


def _order_by_greedy_tour(points: np.ndarray) -> np.ndarray:
    """Order the points by a greedy nearest-neighbour tour, so that neighbouring cells share shards."""
    order = [0]
    penalties = np.square(points).sum(axis=1) / 2
    while len(order) < len(points):
        penalties[order[-1]] = np.inf
        order.append(np.argmax(points @ points[order[-1]] - penalties))
    return points[order]


def _get_centres(centres: Mapping[int, np.ndarray], dimensions: int) -> np.ndarray:
    """Return the centres for a dimensionality, falling back to the origin if none were sampled."""
    return centres.get(dimensions, np.zeros((1, dimensions)))


def _places(centres: Mapping[int, np.ndarray], embeddings: pa.Array) -> pa.Array:
    centre, ring, radius = (
        np.zeros(len(embeddings), dtype) for dtype in (np.int64, np.int64, np.float64)
    )
    for dimensions, indices, vectors in iter_matrices_by_key(
        pc.list_value_length(embeddings), embeddings
    ):
        points = _get_centres(centres, dimensions)
        centre[indices] = np.argmax(
            vectors @ points.T - np.square(points).sum(axis=1) / 2, axis=1
        )
        radius[indices] = row_norms(vectors - points[centre[indices]])
        ring[indices] = (
            np.outer(radius[indices], 2.0 ** np.arange(1, _NUM_RINGS)).T
            > row_norms(points[centre[indices]])
        ).sum(axis=0)
    return pa.StructArray.from_arrays(
        [centre, ring, radius], ["centre", "ring", "radius"]
    )


def _select_query_shards(
    cells: Mapping[int, _CellIndex], k: int, embeddings: pa.Array
) -> pa.Array:
    shards_by_query = {}
    for dimensions, indices, queries in iter_matrices_by_key(
        pc.list_value_length(embeddings), embeddings
    ):
        if dimensions in cells:
            shards_by_query.update(
                zip(indices, cells[dimensions].shards_to_ask(queries, k))
            )
    return pa.array(
        map(shards_by_query.get, range(len(embeddings))), pa.list_(pa.int64())
    )
