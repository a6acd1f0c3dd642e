import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.support import collect_sorted_by_id, documents, random_text, table
from tests.support import collect_sorted_rows
from tickloom.llm import simhash
from tickloom.llm.components import connected_components
from tickloom.llm.gray_index import GrayIndex, gray_rank


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints(seed: int, count: int) -> np.ndarray:
    """Generate fingerprints by random walks that flip a few bits per step, producing chains and dense clusters."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    while len(set(fingerprints)) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.array(sorted(set(fingerprints)), np.uint64)


def is_within_hamming_distance(left: int, right: int, max_distance: int = 3) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= max_distance


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aBÉé \t\n\v\f\r\x1c\xa0\0", max_size=30), min_size=1, max_size=8),
    st.integers(1, 4),
)
def test_fingerprints_match_reference_implementation(texts, shingle_size):
    actual = (
        simhash.fingerprints_of(pa.array(texts), shingle_size)
        .to_numpy()
        .view(np.uint64)
    )
    assert actual.tolist() == [
        reference_fingerprint(text, shingle_size) for text in texts
    ]


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 2**40 + 5, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> np.uint64(1))).tolist() == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_index_matches_brute_force_pairs_within_each_shard(distance):
    fingerprints = make_clustered_fingerprints(distance, 400)
    index = GrayIndex(fingerprints, (fingerprints % np.uint64(3)).astype(np.int64))
    actual = [
        tuple(sorted(index.fingerprints[list(pair)].tolist()))
        for batch in index.close_pairs(distance)
        for pair in zip(*batch)
    ]
    all_pairs = combinations(fingerprints.tolist(), 2)
    assert sorted(actual) == [
        (a, b)
        for a, b in all_pairs
        if a % 3 == b % 3 and is_within_hamming_distance(a, b, distance)
    ]


@pytest.mark.parametrize(
    "max_shard_size", [1_000, 30], ids=["whole_shards", "divided_shards"]
)
def test_hamming_links_yield_same_components_as_brute_force(spark, max_shard_size):
    fingerprints = make_clustered_fingerprints(9, 300).view(np.int64).tolist()
    edges = simhash.find_hamming_links(
        table(spark, "fingerprint long", zip(fingerprints)), 3, max_shard_size
    ).collect()
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair)
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs)


def test_connected_components_handles_long_chain_star_and_duplicate_edges(spark):
    chain = random.Random(2).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(table(spark, "node long, other long", edges))
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_duplicate_groups_match_brute_force_and_lowest_id_is_kept(spark):
    rng = random.Random(3)
    texts = [random_text(rng, 40) for _ in range(6)]
    for _ in range(60):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0], texts[1].replace("a", "A"), None, "", " \n", "two words"]
    rng.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    doc_ids = range(len(texts))
    expected = reference_connected_components(
        doc_ids,
        [
            (a, b)
            for a, b in combinations(doc_ids, 2)
            if is_within_hamming_distance(fingerprints[a], fingerprints[b])
        ],
    )
    assert len(set(expected.values())) < len(set(fingerprints)) - 10

    docs_df = documents(spark, texts)
    actual = collect_sorted_by_id(simhash.find_duplicate_groups(docs_df))
    assert [(row.fingerprint % 2**64, row.component_id) for row in actual] == list(
        zip(fingerprints, expected.values())
    )
    assert collect_sorted_rows(simhash.drop_near_duplicates(docs_df)) == [
        (doc_id, texts[doc_id]) for doc_id in sorted(set(expected.values()))
    ]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (7, "a b c"),
        (7, "a b c"),
        (None, "a b c"),
        (None, "d e f"),
        (None, "d e f"),
        (7, "g h i"),
    ]
    docs_df = table(spark, "doc_id long, text string", rows)
    groups = collect_sorted_rows(
        simhash.find_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups == [(None, None), (None, None), (None, 7), (7, 7), (7, 7), (7, 7)]
    assert collect_sorted_rows(simhash.drop_near_duplicates(docs_df)) == [
        (None, "d e f"),
        (7, "a b c"),
        (7, "g h i"),
    ]


def test_returns_no_groups_for_empty_input(spark):
    groups_df = simhash.find_duplicate_groups(
        table(spark, "doc_id long, text string", [])
    )
    assert groups_df.collect() == [] and groups_df.columns == [
        "doc_id",
        "fingerprint",
        "component_id",
    ]
