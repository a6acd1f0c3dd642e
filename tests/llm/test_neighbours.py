from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import table
from tests.support import collect_sorted_rows
from tickloom.llm.collisions import CollisionIndex
from tickloom.llm.neighbours import find_nearest_neighbours
from tickloom.llm.routing import route_to_shards

VECTOR_SCHEMA = "vec_id long, embedding array<float>, score string, shard string"


def sample(kind: str, count: int = 3000) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((count, 32))
    return (
        {
            "unit": noise / np.linalg.norm(noise, axis=1, keepdims=True),
            "uneven_norms": noise * rng.lognormal(0, 1, (count, 1)),
            "one_giant": noise * np.where(np.arange(count) == 7, 1e6, 1)[:, None],
            "clusters": noise * 0.1
            + rng.standard_normal((30, 32))[np.arange(count) % 30],
        }[kind]
        .astype(np.float32)
        .astype(np.float64)
    )


@pytest.mark.parametrize("kind", ["unit", "uneven_norms", "one_giant", "clusters"])
def test_recall_against_brute_force(spark, kind):
    matrix = sample(kind)
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    neighbours = defaultdict(list)
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        shard_size=2000,
        block_size=100,
    )
    for query_id, rank, vec_id, score in collect_sorted_rows(result_df):
        neighbours[query_id].append(vec_id)
        assert rank == len(neighbours[query_id]) and score == pytest.approx(
            matrix[query_id] @ matrix[vec_id], rel=1e-12
        )
    hits = 0
    for query_id in range(0, len(matrix), 20):
        ranking = [
            other_id
            for other_id in np.argsort(-matrix @ matrix[query_id]).tolist()
            if other_id != query_id
        ]
        assert len(neighbours[query_id]) == 20 and neighbours[query_id] == sorted(
            neighbours[query_id], key=ranking.index
        )
        hits += len(set(ranking[:20]) & set(neighbours[query_id]))
    assert hits / (20 * len(neighbours)) >= 0.9


@pytest.mark.parametrize(("kind", "share"), [("clusters", 0.05), ("unit", 0.25)])
def test_median_query_verifies_small_fraction_of_vectors(kind, share):
    matrix = sample(kind)
    index = CollisionIndex(matrix, 20, 128, 0.95, seed=0)
    assert np.median(
        [len(positions) for positions, _ in index.verified(matrix[:50])]
    ) < share * len(matrix)


@pytest.mark.parametrize(("kind", "share"), [("clusters", 0.15), ("uneven_norms", 1)])
def test_routing_prunes_only_shards_without_true_neighbours(spark, kind, share):
    matrix = sample(kind)
    vectors_df = table(
        spark, "vec_id long, embedding array<float>", enumerate(matrix.tolist())
    ).selectExpr("*", "size(embedding) AS dimensions")
    indexed_df, routed_queries_df = route_to_shards(
        vectors_df, vectors_df.filter("vec_id < 100"), 21, shard_size=150
    )
    shard_by_id = dict(collect_sorted_rows(indexed_df, "vec_id", "shard"))
    probes = set(collect_sorted_rows(routed_queries_df, "vec_id", "shard"))
    assert {
        (query_id, shard_by_id[vec_id])
        for query_id in range(100)
        for vec_id in np.argsort(-matrix @ matrix[query_id])[:21]
    } <= probes
    assert (
        len(probes) <= share * 100 * 20
        and len(shard_by_id) == 3000
        and max(np.bincount([*shard_by_id.values()])) < 190
    )


def test_breaks_ties_by_smallest_id_with_many_duplicates(spark):
    matrix = sample("unit", 600)
    matrix[::3] = matrix[0]
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(matrix.tolist()))
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 6"), k=4, shard_size=100
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (0, [1, 0]),
        (1, [-2, 1]),
        (1, [-2, 1]),
        (2, [3, 0]),
        (3, [1, 1, 1]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, 4),
    ]
    vectors_df = table(spark, VECTOR_SCHEMA, rows)
    assert collect_sorted_rows(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id != 1"))
    ) == [
        (0, 1, 2, 3),
        (0, 2, 1, -2),
        (2, 1, 0, 3),
        (2, 2, 1, -6),
    ]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
