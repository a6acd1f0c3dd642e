"""Test spelling groups against a brute-force comparison of all word pairs. The misspellings are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import documents, table
from tests.support import collect_sorted_rows
from tickloom.llm import sorted_scan, spelling
from tickloom.llm.spelling import group_spellings, extract_word_occurrences


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_spelling_groups(
    counts: dict[str, int], neighbors: dict[str, list[str]]
) -> list[tuple]:
    corrections = {}
    for word, count in counts.items():
        top_neighbor = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        corrections[word] = (
            top_neighbor if top_neighbor and counts[top_neighbor] >= 2 * count else None
        )

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(correction),
        )
        for word, correction in sorted(corrections.items())
    ]


def make_occurrences_df(spark, counts: dict[str, int]):
    return table(spark, "word string", [(word,) for word in Counter(counts).elements()])


@given(st.sets(st.text("abé🙂", max_size=6), max_size=40))
def test_scan_finds_exactly_the_pairs_at_edit_distance_one(words):
    words = sorted(words)
    expected = [
        (a, b)
        for a, b in combinations(range(len(words)), 2)
        if edit_distance(words[a], words[b]) == 1
    ]
    assert list(sorted_scan.find_one_edit_pairs(words)) == expected


def test_scan_reuses_dp_rows_and_prunes_ranges(monkeypatch):
    words = ["".join(letters) for letters in product("abcd", repeat=5)]
    original_extend = sorted_scan._extend
    rows_per_call = []

    def extend_spy(rows, candidate, query):
        initial_row_count = len(rows)
        can_match = original_extend(rows, candidate, query)
        rows_per_call.append(len(rows) - initial_row_count + (not can_match))
        return can_match

    monkeypatch.setattr(sorted_scan, "_extend", extend_spy)
    assert len(list(sorted_scan.find_one_edit_pairs(words))) == len(words) * 15 // 2
    assert len(rows_per_call) < len(words) ** 2 // 2 // 5 and sum(
        rows_per_call
    ) < 1.5 * len(rows_per_call)


@pytest.mark.parametrize("max_shard_size", [spelling.MAX_SHARD_SIZE, 4])
def test_spelling_groups_match_brute_force(spark, max_shard_size):
    rng = random.Random(1)
    raw_counts = {
        "".join(rng.choices("abß", k=rng.randint(4, 7))): rng.choice(
            [2, 3, 3, 6, 12, 25]
        )
        for _ in range(500)
    }
    counts = {
        word: count
        for word, count in raw_counts.items()
        if len(word) >= 5 and count >= 3
    }
    neighbors = {
        word: [other for other in counts if edit_distance(word, other) == 1]
        for word in counts
    }
    actual = collect_sorted_rows(
        group_spellings(
            make_occurrences_df(spark, raw_counts).repartition(3),
            max_shard_size=max_shard_size,
        )
    )
    assert actual == reference_spelling_groups(counts, neighbors)
    assert any(correction not in (None, root) for _, correction, root, *_ in actual)


def test_handles_ties_chains_and_minimum_frequency_ratio(spark):
    chain = {"a" * length: 3 * 2 ** (length - 5) for length in range(5, 12)}
    actual = collect_sorted_rows(
        group_spellings(
            make_occurrences_df(
                spark, {**chain, "house": 3, "mouse": 6, "horse": 6, "hoarse": 11}
            )
        )
    )
    assert {root for word, _, root, *_ in actual if word in chain} == {"a" * 11}
    assert actual[len(chain) :] == [
        ("hoarse", None, "hoarse", 11, 1, None),
        ("horse", None, "horse", 6, 2, None),
        ("house", "horse", "horse", 3, 2, 6),
        ("mouse", None, "mouse", 6, 1, None),
    ]


def test_words_with_long_common_prefix_are_split_across_shards(spark):
    words = ["x" * 40 + "".join(letters) for letters in product("abcdef", repeat=4)]
    shards_df = spelling._assign_shards(
        table(spark, "word string, n long", [(word, 3) for word in words]), 100
    )
    assert (
        max(size for _, size in collect_sorted_rows(shards_df.groupBy("shard").count()))
        <= 100
    )


def test_lowercases_only_ascii_and_splits_on_non_latin1_letters(spark):
    occurrences_df = extract_word_occurrences(
        documents(spark, ["ÉCOLE Straße, naïve×2 żółw x1y", None, ""])
    )
    assert [row.word for row in occurrences_df.collect()] == [
        "École",
        "straße",
        "naïve×",
        "ó",
        "w",
        "x",
        "y",
    ]


def test_handles_nulls_duplicate_rows_long_words_and_empty_input(spark):
    long_word = "x" * 100_000
    rows = [(1, f"{long_word} {long_word} {long_word}y", "mine")] * 3 + [
        (None, None),
        (None, "", "mine"),
        (2, "word " * 50_000, ""),
    ]
    docs_df = table(spark, "doc_id long, text string, word string", rows)
    groups_df = group_spellings(
        extract_word_occurrences(docs_df).union(
            table(spark, "n long, word string", [(1, None)] * 3)
        )
    )
    assert collect_sorted_rows(groups_df) == [
        (long_word, None, long_word, 6, 1, None),
        (f"{long_word}y", long_word, long_word, 3, 1, 6),
    ]
    empty_df = group_spellings(
        extract_word_occurrences(docs_df.limit(0)).withColumnRenamed("doc_id", "n")
    )
    assert empty_df.collect() == [] and empty_df.dtypes == groups_df.dtypes
