"""Test k-means against a brute-force reference implementation that uses arbitrary-precision Python integers."""

from hashlib import sha256
from math import floor

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import table
from tests.support import collect_sorted_rows
from tickloom.llm import queries
from tickloom.llm.clustering import KMeansConfig, cluster_vectors
from tickloom.llm.corpus import Corpus
from tickloom.llm.ptolemy import PivotPairs

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = (
    "vec_id",
    "cluster",
    "distance",
    "cluster_inertia",
    "inertia",
    "centroid",
)


def squared_distance(point, other) -> int:
    return sum((a - b) ** 2 for a, b in zip(point, other))


def reference_k_means(rows: list[tuple], config: KMeansConfig) -> list[tuple]:
    points = [
        (vec_id, [floor(config.scale * value) for value in vector])
        for vec_id, vector in rows
    ]
    shuffled = sorted(
        points,
        key=lambda row: (
            sha256(f"{config.seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        ),
    )
    centroids = [point for _, point in shuffled[: config.k]]

    def assign_clusters() -> list[tuple[int, int]]:
        return [
            min(
                (squared_distance(point, centroid), i)
                for i, centroid in enumerate(centroids)
            )
            for _, point in points
        ]

    def null_on_overflow(value: int) -> int | None:
        return value if value < 2**63 else None

    for _ in range(config.rounds):
        clusters = [cluster for _, cluster in assign_clusters()]
        for cluster in set(clusters):
            members = [
                point for (_, point), label in zip(points, clusters) if label == cluster
            ]
            centroids[cluster] = [
                sum(component) // len(members) for component in zip(*members)
            ]
    assignments = assign_clusters()
    inertias = [
        sum(distance for distance, label in assignments if label == cluster)
        for cluster in range(len(centroids))
    ]
    return sorted(
        (
            vec_id,
            cluster,
            null_on_overflow(distance),
            null_on_overflow(inertias[cluster]),
            null_on_overflow(sum(inertias)),
            centroids[cluster],
        )
        for (vec_id, _), (distance, cluster) in zip(points, assignments)
    )


@given(st.data(), st.sampled_from([3, 10**4, 2**61]), st.integers(1, 3))
def test_lower_bounds_never_exceed_true_distances(data, max_magnitude, dimensions):
    point_strategy = st.lists(
        st.integers(-max_magnitude, max_magnitude),
        min_size=dimensions,
        max_size=dimensions,
    )
    pivots, vectors, centroids = (
        data.draw(st.lists(point_strategy, min_size=1, max_size=6)) for _ in range(3)
    )
    pairs = PivotPairs(np.array(pivots))
    bounds = pairs.lower_bounds(
        pairs.distances(np.array(vectors)),
        pairs.distances(np.array(centroids + pivots)),
    )
    assert (
        bounds
        <= [
            [
                float(squared_distance(vector, centroid))
                for centroid in centroids + pivots
            ]
            for vector in vectors
        ]
    ).all()


def test_matches_reference_and_prunes_most_centroids(spark):
    rng = np.random.default_rng(1)
    config = KMeansConfig(k=12, rounds=4, dimensions=16)
    vectors = (
        rng.normal(size=(12, 16))[rng.integers(12, size=600)]
        + rng.normal(size=(600, 16)) * 0.1
    )
    rows = list(enumerate(vectors.tolist()))
    result_df = cluster_vectors(
        table(spark, VECTOR_SCHEMA, rows).repartition(5), config
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == reference_k_means(
        rows, config
    )
    assert result_df.selectExpr("avg(n_measured)").first()[0] < config.k / 3


@pytest.mark.parametrize("rounds", [0, 3])
def test_handles_ties_empty_clusters_and_negative_means(spark, rounds):
    config = KMeansConfig(k=10, rounds=rounds, dimensions=2, scale=1)
    rows = list(
        enumerate(
            np.random.default_rng(2).integers(-3, 1, (200, 2)).astype(float).tolist()
        )
    )
    actual = collect_sorted_rows(
        cluster_vectors(table(spark, VECTOR_SCHEMA, rows + rows[:70]), config),
        *RESULT_COLUMNS,
    )
    assert actual == reference_k_means(rows + rows[:70], config)
    assert len({cluster for _, cluster, *_ in actual}) < config.k


def test_clusters_large_magnitude_vectors_exactly(spark):
    rng = np.random.default_rng(3)
    config = KMeansConfig(k=3, rounds=3, dimensions=2)
    rows = list(
        enumerate(
            [
                *(rng.uniform(1, 4, (20, 2)) * 1e15).tolist(),
                *rng.normal(size=(20, 2)).tolist(),
            ]
        )
    )
    actual = collect_sorted_rows(
        cluster_vectors(table(spark, VECTOR_SCHEMA, rows), config), *RESULT_COLUMNS
    )
    assert actual == reference_k_means(rows, config)
    assert {distance is None for _, _, distance, *_ in actual} == {True, False}


def test_handles_invalid_rows_fewer_vectors_than_clusters_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1e300, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (1, [0.0, 0.0], "mine", "mine"),
        (None, [-0.0001, 2.0], "mine", "mine"),
    ]
    vectors_df = table(spark, f"{VECTOR_SCHEMA}, point string, cluster string", rows)
    result_df = cluster_vectors(vectors_df, KMeansConfig(dimensions=2))
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS, "point") == [
        (None, 1, 0, 0, 0, [-1, 2048], "mine"),
        (1, 0, 0, 0, 0, [0, 0], "mine"),
    ]
    empty_df = cluster_vectors(vectors_df.limit(0), KMeansConfig(dimensions=2))
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


def test_sample_data_clusters_match_reference(spark, data_root):
    rows = (
        Corpus(spark, f"{data_root}/sf0.01")
        .table("embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = [
        (*row, sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for *row, centroid in reference_k_means(rows, KMeansConfig())
    ]
    assert (
        collect_sorted_rows(
            queries.embedding_clusters(spark, f"{data_root}/sf0.01").drop("n_measured")
        )
        == expected
    )
