"""Test the similarity range join against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tests.llm.support import table
from tests.support import collect_sorted_rows
from tickloom.llm import embedding_dedup
from tickloom.llm.embedding_dedup import THRESHOLD, find_duplicate_vectors
from tickloom.llm.pivot_cells import Pivots
from tickloom.llm.vectors import normalize_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & (
        labels[:, None] == labels
    )
    roots = np.arange(len(vectors))
    while not np.array_equal(
        new_roots := np.where(adjacency, roots, len(vectors)).min(axis=1), roots
    ):
        roots = new_roots
    return [
        (vec_id, degree - 1, root, vec_id == root)
        for vec_id, (degree, root) in enumerate(zip(adjacency.sum(axis=1), roots))
    ]


def make_vectors_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return table(
        spark,
        VECTOR_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    ).repartition(3)


@pytest.mark.parametrize(
    "dimensions, threshold, cell_size",
    [(3, 0.995, 4096), (6, THRESHOLD, 20), (64, 0.4, 150)],
)
def test_link_counts_and_groups_match_brute_force(
    spark, dimensions, threshold, cell_size
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(1200, dimensions))
    labels = rng.choice(4, 1200, p=[0.6, 0.3, 0.095, 0.005])
    # A third of the rows are exact duplicates or increasingly noisy near-duplicates of one vector.
    noise_scale = np.maximum(np.linspace(-0.1, 0.5, 400), 0)[:, None]
    vectors[::3], labels[::3] = (
        vectors[0] + rng.normal(size=(400, dimensions)) * noise_scale,
        0,
    )
    vectors *= rng.uniform(0.1, 10, (1200, 1))
    expected = brute_force_dedup(vectors, labels, threshold)
    assert (
        collect_sorted_rows(
            find_duplicate_vectors(
                make_vectors_df(spark, vectors, labels), threshold, cell_size
            )
        )
        == expected
    )
    assert len({root for vec_id, _, root, _ in expected if root != vec_id}) > 10


def test_replication_is_low_and_similar_pairs_are_colocated_exactly_once():
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(3000, 3)))
    home_cells, replica_ids, replica_cells, *_ = Pivots(unit_vectors[:60], 0.998).place(
        unit_vectors
    )
    replicas = set(zip(replica_ids, replica_cells))
    pairs = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.998, 1))
    colocation_counts = {
        int(home_cells[a] == home_cells[b])
        + ((a, home_cells[b]) in replicas)
        + ((b, home_cells[a]) in replicas)
        for a, b in pairs
    }
    assert colocation_counts == {1} and 0 < len(replicas) < len(unit_vectors)


def test_dense_group_is_assigned_to_one_core_cell_without_replication(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 64))
    vectors[:1000] = vectors[0] + rng.normal(size=(1000, 64)) * 0.05
    deduped_df = embedding_dedup._deduplicate_by_id(
        make_vectors_df(spark, vectors, np.zeros(3000, int))
    )
    assigned_df = embedding_dedup._assign_cells(deduped_df, THRESHOLD, 100)
    ((core_cell, num_replicas),) = set(
        collect_sorted_rows(assigned_df.filter("vec_id < 1000"), "home", "size(visits)")
    )
    assert (
        core_cell < 0
        and num_replicas == 0
        and assigned_df.filter(f"array_contains(visits, {core_cell})").isEmpty()
    )


def unit_vector_with_cosine(cosine: float, axis: int) -> np.ndarray:
    """Return a unit vector with the given cosine similarity to the first axis."""
    return cosine * np.eye(64)[0] + np.sqrt(1 - cosine**2) * np.eye(64)[axis]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the ids of the vectors sent to tiles for comparison, once per tile."""
    vec_ids = []
    original_tiles = embedding_dedup._tiles

    def spy_tiles(members):
        vec_ids.extend(
            row.vec_id for row in original_tiles(members).select("vec_id").collect()
        )
        return original_tiles(members)

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    return vec_ids


def test_exact_duplicates_are_compared_once_but_counted_individually(spark, compared):
    rng = np.random.default_rng(3)
    sampled_indices = np.concatenate([np.arange(300), rng.zipf(1.3, 1200) % 300])
    vectors = rng.normal(size=(300, 5))[sampled_indices]
    labels = sampled_indices % 2
    result_df = find_duplicate_vectors(
        make_vectors_df(spark, vectors, labels), cell_size=5
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(
        vectors, labels, THRESHOLD
    )
    assert max(compared) < 300


@pytest.mark.parametrize(
    "cosine, needs_comparing", [(0.95, False), (0.9, False), (THRESHOLD, True)]
)
def test_adjacent_dense_groups_are_compared_only_near_threshold(
    spark, compared, cosine, needs_comparing
):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 64))
    labels = np.zeros(900, int)
    vectors[:600] = (
        np.repeat(
            [unit_vector_with_cosine(1, 1), unit_vector_with_cosine(cosine, 1)],
            300,
            axis=0,
        )
        + vectors[:600] * 0.002
    )
    result_df = find_duplicate_vectors(
        make_vectors_df(spark, vectors, labels), cell_size=50
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(
        vectors, labels, THRESHOLD
    )
    assert (min(compared) < 600) == needs_comparing


def test_handles_edge_case_rows_and_empty_input(spark):
    unit_vector = [1.0, 0.0]
    nan = float("nan")
    inf = float("inf")
    invalid_rows = [
        (unit_vector, None),
        (None, 1),
        ([], 1),
        ([0.0, 0.0], 1),
        ([1.0, None], 1),
        ([1.0, nan], 1),
        ([inf, 0.0], 1),
    ]
    rows = [(10 + i, *row) for i, row in enumerate(invalid_rows * 2)]
    rows += [
        (1, unit_vector, 1),
        (1, unit_vector, 1),
        (1, None, 1),
        (2, [1e300, 0.0], 1),
        (3, [1e-300, 0.0], 1),
        (None, unit_vector, 1),
    ]
    rows += [
        (4, unit_vector, 2),
        (5, [1.0, 0.0, 0.0, 0.0, 0.0, 0.0], 1),
        (6, [93.0, 36.0, 7.0, 2.0, 1.0, 1.0], 1),
    ]
    vectors_df = table(
        spark, f"{VECTOR_SCHEMA}, space string, cell string, n_links string", rows
    )
    result_df = find_duplicate_vectors(vectors_df)
    expected_valid = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    assert collect_sorted_rows(result_df) == expected_valid + [
        (10 + i, 0, 10 + i, True) for i in range(14)
    ]
    empty_df = find_duplicate_vectors(vectors_df.limit(0))
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
