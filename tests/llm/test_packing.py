import random
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import table
from tests.support import collect_sorted_rows
from tickloom.llm import packing
from tickloom.llm.genetic import Island, bin_count_lower_bound
from tickloom.llm.packing import (
    GeneticConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)


def make_exact_fit_lengths(num_bins: int, capacity: int = 100) -> list[int]:
    """Generate three lengths per bin that fill it exactly. Best-fit decreasing pairs the long ones and wastes space."""
    rng = random.Random(num_bins)
    pairs = [(rng.randint(38, 48), rng.randint(26, 27)) for _ in range(num_bins)]
    return [
        length
        for first, second in pairs
        for length in (first, second, capacity - first - second)
    ]


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        ends = list(accumulate(length for _, length in pieces))
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(sequences)


@settings(deadline=None, database=None, derandomize=True, max_examples=40)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=6))
def test_small_inputs_match_brute_force_optimum(lengths):
    lengths = np.array(lengths)
    assignments = product(*(range(item + 1) for item in range(len(lengths))))
    min_bins = min(
        len(set(bins)) for bins in assignments if np.bincount(bins, lengths).max() <= 12
    )
    best = Island(lengths, 12, [0]).evolve([], 4, 50)[0]
    assert bin_count_lower_bound(lengths, 12) <= min_bins == best.max() + 1


def test_crossover_assigns_each_item_once_within_capacity():
    lengths = np.array(make_exact_fit_lengths(30))
    island = Island(lengths, 100, [1])
    child, donor = island.evolve([], 2, 0)
    for _ in range(100):
        child, donor = island.crossover(donor, child), child
        loads = np.bincount(child, lengths)
        assert len(child) == len(lengths) and 0 < loads.min() and loads.max() <= 100


def test_genetic_algorithm_beats_best_fit_decreasing_and_is_deterministic(spark):
    pieces_df = table(
        spark, "doc_id long, length long", enumerate(make_exact_fit_lengths(40))
    )
    greedy_count = validate_and_count_sequences(
        pack_pieces(
            pieces_df,
            100,
            GeneticConfig(islands=1, epochs=1, population=1, generations=0),
        ),
        100,
    )
    packed_df, rerun_df = (
        pack_pieces(pieces_df, 100, GeneticConfig(generations=400)) for _ in range(2)
    )
    assert validate_and_count_sequences(packed_df, 100) <= 42 < greedy_count
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(rerun_df)


def test_only_elites_migrate_to_next_island_in_ring(spark):
    packings_df = table(
        spark,
        "name string, island int, is_elite boolean",
        [("a", 0, True), ("b", 0, False), ("c", 2, True)],
    )
    assert collect_sorted_rows(
        packing._migrate_elites(packings_df, 3), "name", "island"
    ) == [("a", 0), ("a", 1), ("b", 0), ("c", 0), ("c", 2)]


def test_splits_only_documents_exceeding_capacity(spark):
    docs = table(
        spark,
        "doc_id long, ids array<int>",
        enumerate([None, [], [7, 8, 9], [5, 6, 7, 8]]),
    )
    assert collect_sorted_rows(
        split_into_pieces(docs, capacity=4), "doc_id", "piece", "start", "length", "ids"
    ) == [
        (0, 0, 0, 1, [1]),
        (1, 0, 0, 1, [1]),
        (2, 0, 0, 4, [7, 8, 9, 1]),
        (3, 0, 0, 4, [5, 6, 7, 8]),
        (3, 1, 4, 1, [1]),
    ]


def test_sharded_packing_preserves_every_token_exactly_once(spark):
    rng = random.Random(4)
    tokens = [
        [doc_id + 2] * (31 if doc_id % 3 == 0 else rng.randrange(150))
        for doc_id in range(300)
    ]
    pieces_df = split_into_pieces(
        table(spark, "doc_id long, ids array<int>", enumerate(tokens)), capacity=64
    )
    packed_df = pack_pieces(pieces_df, 64, GeneticConfig(shard_pieces=80))
    assert (
        validate_and_count_sequences(packed_df, 64)
        < 1.05 * sum(len(ids) + 1 for ids in tokens) / 64
    )
    unpacked = defaultdict(list)
    for row in assemble_sequences(packed_df).collect():
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        ):
            unpacked[doc_id] += row.ids[start:end]
    assert [sorted(unpacked[doc_id]) for doc_id in range(300)] == [
        [1, *ids] for ids in tokens
    ]


def test_packs_duplicate_rows_and_leaves_invalid_lengths_unassigned(spark):
    packed_df = pack_pieces(
        table(spark, "length long", zip([4, 4, 8, 8, None, 0, 9])), 8
    )
    assert validate_and_count_sequences(packed_df.dropna(), 8) == 3
    assert collect_sorted_rows(
        packed_df.filter("sequence_id IS NULL"), "length", "offset"
    ) == [(None, None), (0, None), (9, None)]
