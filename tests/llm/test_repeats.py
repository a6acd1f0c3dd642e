"""Test line and sentence deduplication against sequential references that share no code with the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from textwrap import fill

import pytest
from pyspark.sql.functions import length
from xxhash import xxh64_intdigest

from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    random_text,
    random_sentence,
    table,
    words,
)
from tests.support import collect_sorted_rows, session_settings
from tickloom.llm import line_dedup
from tickloom.llm.line_dedup import (
    MAX_LINES,
    split_into_line_chunks,
    remove_repeated_lines,
)
from tickloom.llm.sentences import hashed, find_word_offsets
from tickloom.llm.substring_dedup import remove_repeated_sentences, sentence_spans

# (pass name, deduplication key, character range to remove if the passage is a duplicate)
Passage = tuple[str, object, range]


def plain_line_passages(text: str) -> Iterator[Passage]:
    lines = [
        line for line in re.finditer(r"(.+)\n*", text) if any(map(str.isalnum, line[1]))
    ]
    hashes = [0, *(xxh64_intdigest(line[1].encode(), 42) for line in lines)]
    rolling_hashes = [
        current ^ (previous << 1 | previous >> 63) % 2**64 ^ 2**63
        for previous, current in pairwise(hashes)
    ]
    boundaries = [
        i
        for i in range(2, len(lines) - 1)
        if rolling_hashes[i - 2] > rolling_hashes[i - 1] < rolling_hashes[i]
    ]
    chunks = pairwise([0, *boundaries, len(lines)]) if len(lines) > 1 else []
    for pass_name, spans in (
        ("chunk", chunks),
        ("lines", enumerate(range(2, len(lines) + 1))),
    ):
        for first, last in ((lines[start], lines[end - 1]) for start, end in spans):
            yield pass_name, text[first.start() : last.end(1)], range(
                first.start(), last.end()
            )


def plain_sentence_passages(text: str) -> Iterator[Passage]:
    tokens = list(re.finditer(r"(\S+)(\s*)", text))
    boundaries = [
        0,
        *(
            i
            for i, token in enumerate(tokens[:-1], 1)
            if token[1].endswith(".") or "\n" in token[2]
        ),
        len(tokens),
    ]
    valid_ends = [
        [end for end in boundaries[i + 2 :] if end - start >= 20]
        for i, start in enumerate(boundaries)
    ]
    windows = [(start, ends[0]) for start, ends in zip(boundaries, valid_ends) if ends]
    windows = sorted({*windows, *((start, len(tokens)) for start, _ in windows[-1:])})
    for pass_name, spans in (
        ("sentences", windows),
        ("words", enumerate(range(51, len(tokens) + 1))),
    ):
        for start, end in spans:
            yield pass_name, tuple(token[1] for token in tokens[start:end]), range(
                tokens[start].start(), tokens[end - 1].end()
            )


parametrize_operators = pytest.mark.parametrize(
    ("remove", "find", "method"),
    [
        (remove_repeated_lines, plain_line_passages, "chunk"),
        (remove_repeated_sentences, plain_sentence_passages, "sentences"),
    ],
    ids=["lines", "sentences"],
)


def collect_chunks(spark, *texts: str, **options) -> list[list[str]]:
    chunks = collect_sorted_rows(
        split_into_line_chunks(documents(spark, texts), **options),
        "sort_id",
        "start",
        "content",
    )
    return [
        [content for sort_id, _, content in chunks if sort_id == doc_id]
        for doc_id in range(len(texts))
    ]


def get_span_texts(text: str, **options) -> list[str]:
    offsets = find_word_offsets(text)
    return [
        text[offsets[start] : offsets[end]]
        for start, end in sentence_spans(hashed(text).words_before, **options)
    ]


@parametrize_operators
def test_deduplication_matches_sequential_reference_in_id_order(
    spark, remove, find, method
):
    rng = random.Random(1)
    shared_blocks = [
        *(random_text(rng, 14) for _ in range(5)),
        f"{random_text(rng, 3)}\n---\n{random_sentence(rng, 70)}\n{random_text(rng, 2)}",
    ]

    def random_fragment() -> str:
        text = rng.choice([*shared_blocks, random_text(rng), random_text(rng, 1)])
        return rng.choice(
            [text] * 4 + [text[rng.randrange(300) :], text.replace("\n", " ")[:-90]]
        )

    texts = [
        rng.choice(["\n", "\n\n", " 🙂 "]).join(random_fragment() for _ in range(3))
        for _ in range(80)
    ]
    seen, expected = set(), []
    for text in texts:
        removed = {}
        for pass_name, dedup_key, char_range in find(text):
            overlaps_removed_sentence = pass_name == "words" and any(
                removed.get(pos) == "sentences" for pos in char_range
            )
            if (pass_name, dedup_key) in seen and not overlaps_removed_sentence:
                removed = dict.fromkeys(char_range, pass_name) | removed
            seen.add((pass_name, dedup_key))
        expected.append(
            (
                "".join(char for pos, char in enumerate(text) if pos not in removed),
                len(removed),
                removed,
            )
        )
    assert sum(removed_count > 0 for _, removed_count, _ in expected) > 40
    counts_by_pass = Counter(
        pass_name for _, _, removed in expected for pass_name in removed.values()
    )
    assert (
        0.7 * counts_by_pass.total() < counts_by_pass[method] < counts_by_pass.total()
    )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_by_id(remove(documents(spark, texts).repartition(5)))
    actual_removed = [
        {
            pos: pass_name
            for span, pass_name in zip(row.removed_spans, row.removed_by)
            for pos in range(*span)
        }
        for row in actual
    ]
    assert [
        (row.text, row.removed_chars, removed)
        for row, removed in zip(actual, actual_removed)
    ] == expected


@parametrize_operators
def test_empties_later_duplicates_but_keeps_identical_rows_with_same_id(
    spark, remove, find, method
):
    text = random_text(random.Random(2), 9) + " The end."
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (None, text),
        (8, None),
        (9, "Short."),
        (10, "Short."),
    ]
    assert collect_sorted_rows(
        remove(table(spark, "doc_id long, text string", rows)), "doc_id", "text"
    ) == [
        (None, ""),
        (3, text),
        (3, text),
        (5, ""),
        (8, None),
        (9, "Short."),
        (10, "Short."),
    ]


def test_hash_collisions_are_resolved_by_content(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_hash_of", length)
    result_df = remove_repeated_lines(documents(spark, ["a\none", "a\ntwo", "a\ntwo"]))
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (0, "a\none"),
        (1, "a\ntwo"),
        (2, ""),
    ]


def test_unrelated_functions_keep_their_closing_braces(spark):
    texts = [
        f"int {name}(int n) {{\n  while (n > {name}) {{\n    n--;\n  }}\n}}\n"
        for name in ("low", "high")
    ]
    assert [
        row.text
        for row in collect_sorted_by_id(remove_repeated_lines(documents(spark, texts)))
    ] == texts


@pytest.mark.parametrize("min_lines", [2, 3])
def test_removes_entire_duplicate_block_regardless_of_surrounding_lines(
    spark, min_lines
):
    rng = random.Random(5)
    texts, expected = [], []
    for line_count in (1, 2, 3, 4, 5, 20):
        block = random_text(rng, line_count)
        for copy_index in range(12):
            prefix = random_text(rng, rng.randint(1, 5))
            suffix = random_text(rng, rng.randint(1, 5))
            texts.append(f"{prefix}\n{block}\n{suffix}")
            expected.append(
                f"{prefix}\n{suffix}"
                if copy_index and line_count >= min_lines
                else texts[-1]
            )
    actual = collect_sorted_by_id(
        remove_repeated_lines(documents(spark, texts), min_lines=min_lines)
    )
    assert [row.text for row in actual] == expected


def test_chunks_cover_text_and_are_shift_resistant(spark):
    rng = random.Random(3)
    block = random_text(rng, 200)
    chunks, *shifted = collect_chunks(
        spark, block, *(f"{random_text(rng, shift)}\n{block}" for shift in range(1, 6))
    )
    assert "\n".join(chunks) == block and all(
        2 <= len(chunk.splitlines()) <= MAX_LINES for chunk in chunks
    )
    assert all(set(chunks[2:]) <= set(shifted_chunks) for shifted_chunks in shifted)


def test_chunking_ignores_blank_lines_and_splits_identical_lines(spark):
    actual = collect_chunks(
        spark, "\nonly line\n\n \n", "\na\n\nb\n\n", "x\n" * 9, max_lines=3
    )
    assert actual == [[], ["a\n\nb"], ["x\nx\nx"] * 3]


def test_span_extends_to_min_sentences_and_min_words():
    text = ' Yes. No 3.14 "here!" One two three?\nA line\nEnd'
    assert get_span_texts(text, min_sentences=2, min_words=5) == [
        'Yes. No 3.14 "here!" One two three?\n',
        'No 3.14 "here!" One two three?\n',
        "One two three?\nA line\n",
        "One two three?\nA line\nEnd",
    ]
    assert get_span_texts("晴れです。雨です。雪。", min_sentences=2, min_words=5) == [
        "晴れです。雨です。",
        "雨です。雪。",
    ]


def test_removes_only_complete_sentences_from_embedded_duplicate(spark):
    rng = random.Random(4)
    first, *middle, last = (random_sentence(rng) for _ in range(6))
    texts = [
        f"Before {first} {' '.join(middle)} {last[:-1]} after.",
        f"Other {first}  {'\n'.join(middle)} {last[:-1]} too.",
    ]
    actual = collect_sorted_by_id(remove_repeated_sentences(documents(spark, texts)))
    assert [row.text for row in actual] == [
        texts[0],
        f"Other {first}  {last[:-1]} too.",
    ]


def test_removes_duplicates_over_fifty_words_regardless_of_sentence_boundaries(spark):
    rng = random.Random(6)
    long_text, at_threshold, over_threshold = (
        " ".join(words(rng, count)) for count in (101, 50, 51)
    )
    few_complete_sentences = f"{random_sentence(rng, 25)} {random_sentence(rng, 4)} {random_sentence(rng, 4)} {random_sentence(rng, 25)[:-1]}"
    cjk_text = "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(60))
    paragraph = " ".join(random_sentence(rng, 15) for _ in range(4))
    cases = [
        (long_text, long_text),
        (long_text, ""),
        (paragraph, paragraph),
        (fill(paragraph, 17, break_long_words=False), ""),
    ]
    for i, passage in enumerate(
        [at_threshold, over_threshold, few_complete_sentences, cjk_text]
    ):
        for marker in "abc":
            text = f"{marker}{i} {passage} {i}{marker}"
            cases.append(
                (
                    text,
                    (
                        text
                        if marker == "a" or passage == at_threshold
                        else f"{marker}{i} {i}{marker}"
                    ),
                )
            )
    actual = collect_sorted_by_id(
        remove_repeated_sentences(documents(spark, [text for text, _ in cases]))
    )
    assert [row.text for row in actual] == [expected for _, expected in cases]


def test_word_window_deduplication_matches_brute_force(spark):
    rng = random.Random(7)
    source_words = [*words(rng, 300), *["la", "di"] * 50, *words(rng, 300)]
    word_lists = [
        [
            word
            for start in rng.sample(range(650), 3)
            for word in source_words[start : start + rng.randint(30, 130)]
        ]
        for _ in range(60)
    ]
    seen, expected = set(), []
    for doc_words in word_lists:
        removed = set()
        for start in range(len(doc_words) - 50):
            if tuple(doc_words[start : start + 51]) in seen:
                removed.update(range(start, start + 51))
            seen.add(tuple(doc_words[start : start + 51]))
        expected.append(
            [word for pos, word in enumerate(doc_words) if pos not in removed]
        )
    actual = collect_sorted_by_id(
        remove_repeated_sentences(
            documents(spark, map(" ".join, word_lists)).repartition(3)
        )
    )
    assert [row.text.split() for row in actual] == expected != word_lists
