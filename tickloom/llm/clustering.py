"""k-means over embeddings in integer arithmetic, so results do not depend on row or summation order.

The vectors are materialized once with their distances to a few fixed pivots (:mod:`tickloom.llm.ptolemy`). Each
iteration is one scan of that table: tasks assign their vectors and emit one partial sum per cluster and
component, regardless of cluster skew. Only the centroids are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    floor,
    forall,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from tickloom.llm.batches import (
    batch_udf,
    map_batches,
    build_list_array,
    lengths_to_offsets,
)
from tickloom.llm.documents import original_column, stash_columns, restore_columns
from tickloom.llm.ptolemy import COMPONENT_LIMIT, PivotPairs, find_nearest_centroids
from tickloom.llm.vectors import to_matrix
from tickloom.storage.workspace import materialize

# Centroids are serialized with every task at 8 bytes per component, so cap the total number of components.
MAX_CENTROID_COMPONENTS = 2**23

_CELLS_PER_CHUNK = 2**17
_WIDE_DECIMAL_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class KMeansConfig:
    """k-means settings. A component ``x`` is quantized to ``floor(scale * x)``; ``pivots`` only affects performance."""

    k: int = 8
    rounds: int = 10
    dimensions: int = 64
    scale: int = 1024
    seed: int = 3
    pivots: int = 8

    def __post_init__(self):
        if min(self.k, self.dimensions, self.scale, self.pivots) < 1 or self.rounds < 0:
            raise ValueError(
                "k, dimensions, scale and pivots must be at least 1, and rounds at least 0"
            )
        if max(self.k, self.pivots) * self.dimensions > MAX_CENTROID_COMPONENTS:
            raise ValueError(
                f"centroids and pivots may have {MAX_CENTROID_COMPONENTS} components each"
            )


def cluster_vectors(
    vectors: DataFrame, config: KMeansConfig = KMeansConfig()
) -> DataFrame:
    """Add each row's ``cluster``, that cluster's final ``centroid`` and the squared ``distance`` to it.

    Centroids 0, 1, ... are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, or to all
    vectors if there are fewer than ``k``. Each iteration assigns every vector to its nearest centroid, breaking
    ties by lowest index, and updates each non-empty cluster's centroid to its mean, rounded down. A final
    assignment step follows. ``cluster_inertia`` and ``inertia`` are the per-cluster and overall sums of the
    distances, and ``n_measured`` counts the centroids that the lower bounds could not prune.

    A row is dropped if its ``embedding`` is null, has the wrong length, or has a component that is null,
    non-finite or at least 2^62 in magnitude after scaling. Distances and sums that overflow 64 bits are null, but
    cluster assignments remain exact. Duplicate rows are each counted, rows with a null ID are chosen last as
    initial centroids, other columns pass through, and empty input gives empty output.
    """
    spark = vectors.sparkSession
    points_df = _quantize_vectors(vectors, config)
    sample_hash = sha2(
        concat(lit(f"{config.seed}:"), original_column("vec_id").cast("string")), 256
    )
    sampled_rows = (
        points_df.orderBy(sample_hash.asc_nulls_last(), "point")
        .select("point")
        .take(max(config.k, config.pivots))
    )
    points = np.array(
        [row.point for row in sampled_rows] or [[0] * config.dimensions], np.int64
    )
    pivots = PivotPairs(points[: config.pivots])
    centroids = points[: config.k]

    pivot_distances_udf = batch_udf(
        spark, partial(_compute_pivot_distances, pivots), "array<float>"
    )
    points_df = materialize(
        points_df.withColumn("cached", pivot_distances_udf("point")), "points"
    )
    for _ in range(config.rounds):
        new_centroids = _update_centroids(points_df, pivots, centroids)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids

    assign_udf = batch_udf(
        spark,
        partial(_assign_clusters, pivots, centroids),
        "cluster int, distance long, n_measured int",
    )
    assignments = points_df.withColumn("found", assign_udf("point", "cached")).select(
        "*", "found.*"
    )
    assignments = materialize(
        assignments.drop("point", "cached", "found"), "assignments"
    )
    result_cols = (
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid",
        "n_measured",
    )
    joined = assignments.join(
        broadcast(_summarize_clusters(assignments, centroids)), "cluster"
    )
    return restore_columns(joined, **{name: col(name) for name in result_cols})


def _quantize_vectors(vectors: DataFrame, config: KMeansConfig) -> DataFrame:
    """Filter to valid rows, stash their columns, and add the quantized vector as ``point``."""
    scaled = transform("embedding", lambda value: value.cast("double") * config.scale)
    # Spark orders NaN above all numbers, so this also rejects NaN.
    is_in_range = forall(scaled, lambda value: F.abs(value) < float(COMPONENT_LIMIT))
    valid_df = vectors.filter((size("embedding") == config.dimensions) & is_in_range)
    return stash_columns(
        valid_df, transform(scaled, lambda value: floor(value)).alias("point")
    )


def _compute_pivot_distances(pivots: PivotPairs, points: pa.Array) -> pa.Array:
    distances = pivots.distances(to_matrix(points, np.int64))
    return build_list_array(
        np.arange(len(points) + 1) * distances.shape[1], distances.ravel()
    )


def _find_nearest_in_chunks(
    pivots: PivotPairs, centroids: np.ndarray, points: np.ndarray, cached: pa.Array
) -> list[np.ndarray]:
    """Run :func:`find_nearest_centroids` on a batch in chunks, to cap the size of the lower-bound matrix."""
    point_pivot_distances = to_matrix(cached)
    centroid_pivot_distances = pivots.distances(centroids)
    chunk_size = _CELLS_PER_CHUNK // len(centroids) + 1
    chunks = (
        slice(start, start + chunk_size) for start in range(0, len(points), chunk_size)
    )
    chunk_results = (
        find_nearest_centroids(
            points[chunk],
            centroids,
            pivots.lower_bounds(point_pivot_distances[chunk], centroid_pivot_distances),
        )
        for chunk in chunks
    )
    return [np.concatenate(parts) for parts in zip(*chunk_results)]


def _update_centroids(
    points_df: DataFrame, pivots: PivotPairs, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Sum the high and low bits separately, so that neither sum overflows within a task.
        sizes = np.zeros(len(centroids), np.int64)
        split_sums = np.zeros((2, *centroids.shape), np.int64)
        for batch in batches:
            points = to_matrix(batch["point"], np.int64)
            clusters = _find_nearest_in_chunks(
                pivots, centroids, points, batch["cached"]
            )[0]
            cluster_ids, counts = np.unique_counts(clusters)
            sizes[cluster_ids] += counts
            sorted_points = points[np.argsort(clusters)]
            for sums, bits in zip(
                split_sums, (sorted_points >> 31, sorted_points & (2**31 - 1))
            ):
                sums[cluster_ids] += np.add.reduceat(
                    bits, lengths_to_offsets(counts)[:-1]
                )
        for cluster in np.flatnonzero(sizes):
            high, low = split_sums[:, cluster].astype(object)
            totals = pa.array(
                [list(high * 2**31 + low)], pa.list_(pa.decimal128(38, 0))
            )
            yield pa.record_batch(
                {"cluster": [cluster], "size": [sizes[cluster]], "totals": totals}
            )

    partial_sums = map_batches(
        points_df.select("point", "cached"),
        compute_partial_sums,
        f"cluster long, size long, totals array<{_WIDE_DECIMAL_TYPE}>",
    )
    components = partial_sums.select(
        "cluster", "size", posexplode("totals").alias("component", "total")
    )
    totals = components.groupBy("cluster", "component").agg(
        F.sum("total").alias("total"), F.sum("size").alias("size")
    )
    means = totals.selectExpr(
        "cluster", "component", "(total - pmod(total, size)) div size AS mean"
    ).toArrow()
    new_centroids = centroids.copy()
    new_centroids[means["cluster"].to_numpy(), means["component"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return new_centroids


def _assign_clusters(
    pivots: PivotPairs, centroids: np.ndarray, points: pa.Array, cached: pa.Array
) -> pa.Array:
    clusters, distances, n_measured = _find_nearest_in_chunks(
        pivots, centroids, to_matrix(points, np.int64), cached
    )
    fits_int64 = distances <= np.iinfo(np.int64).max
    nullable_distances = pa.array(
        np.where(fits_int64, distances, 0).astype(np.int64), mask=~fits_int64
    )
    columns = {
        "cluster": clusters.astype(np.int32),
        "distance": nullable_distances,
        "n_measured": n_measured,
    }
    return pa.record_batch(columns).to_struct_array()


def _summarize_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per non-empty cluster with its index, ``centroid``, ``cluster_inertia`` and overall ``inertia``."""
    inertia_expr = f"if(count(distance) = count(*), try_cast(sum(cast(distance AS {_WIDE_DECIMAL_TYPE})) AS long), NULL)"
    inertia_by_cluster = dict(
        assignments.rollup("cluster").agg(expr(inertia_expr)).collect()
    )
    inertia = inertia_by_cluster.pop(None, None)
    columns = {
        "cluster": pa.array(list(inertia_by_cluster), pa.int32()),
        "cluster_inertia": pa.array(list(inertia_by_cluster.values()), pa.int64()),
        "inertia": pa.array([inertia] * len(inertia_by_cluster), pa.int64()),
        "centroid": pa.array(
            [centroids[cluster] for cluster in inertia_by_cluster], pa.list_(pa.int64())
        ),
    }
    return assignments.sparkSession.createDataFrame(pa.table(columns))
