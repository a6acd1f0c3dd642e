import random
import re
from collections import Counter

import numpy as np

from tests.llm.support import collect_sorted_by_id, documents, random_text, table
from tests.support import collect_sorted_rows
from tickloom.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules
from tickloom.llm.quality import (
    BASE_STATISTICS,
    WORD,
    apply_quality_rules,
    learn_quality_rules,
)


def reference_statistics(text: str) -> tuple:
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def random_examples(seed: int, count: int) -> np.ndarray:
    return np.rec.fromarrays(
        np.random.default_rng(seed).random((3, count)), names="a,b,c"
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    tokens = ["a", "a", "b🙂", "#", "\xa0"]
    texts = [
        "".join(
            rng.choice(tokens[: rng.randint(2, 5)])
            + rng.choice([" ", " ", "\n", "\r\n", "\v "])
            for _ in range(size)
        )
        for size in [*range(25), *range(25, 400, 7)]
    ]
    unique_words = [str(i) for i in range(70)]
    text_at_threshold = " ".join([*"abcdefghijklmno" * 2, *unique_words])
    texts += [
        None,
        "\n \n \n",
        text_at_threshold,
        text_at_threshold.rpartition(" ")[0],
        random_text(rng, 3000) + " x" * 9,
    ]
    actual = collect_sorted_by_id(apply_quality_rules(documents(spark, texts), []))
    assert [
        tuple(row[name] for name in (*BASE_STATISTICS, "base_failed")) for row in actual
    ] == [reference_statistics(text or "") for text in texts]
    assert all(row.kept != row.base_failed for row in actual)


def test_learns_conjunction_and_disjunction_from_noisy_labels(spark):
    def true_labels(examples):
        return (examples["a"] > 0.7) & (examples["b"] <= 0.4) | (examples["c"] > 0.9)

    training = random_examples(1, 3000)
    held_out = random_examples(2, 1000)
    rules = learn_rules(training, true_labels(training) ^ (np.arange(3000) % 50 == 0))
    predictions_df = table(
        spark, "a double, b double, c double", held_out.tolist()
    ).select(first_matching_rule(rules).isNotNull())
    assert (
        np.mean(np.array(predictions_df.collect()).ravel() == true_labels(held_out))
        > 0.98
    )
    assert 2 <= len(rules) <= 4


def test_learns_no_rules_from_uncorrelated_labels():
    assert learn_rules(random_examples(3, 2000), np.arange(2000) % 10 == 0) == []


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("a", True, 1.5), Condition("b", False, 0))),
        Rule((Condition("a", True, 0.5),)),
    ]
    result_df = table(spark, "a int, b int", [(0, 0), (1, 0), (2, 0), (3, 1)]).select(
        "a", first_matching_rule(rules)
    )
    assert collect_sorted_rows(result_df) == [
        (0, None),
        (1, "a > 0.5"),
        (2, "a > 1.5 AND b <= 0"),
        (3, "a > 0.5"),
    ]


def test_rules_learned_from_sample_reject_unseen_corrupted_text_and_keep_clean_text(
    spark,
):
    rng = random.Random(2)
    # These corruptions are chosen so that the base rules do not catch them.
    corruptions = {0: str.upper, 1: lambda text: text.replace(" ", " | ")}
    texts = [
        corruptions.get(doc_id % 6, str)(random_text(rng)) for doc_id in range(600)
    ]
    label_rows = [(doc_id, int(doc_id % 6 > 1)) for doc_id in range(400)]
    labels_df = table(
        spark,
        "doc_id long, quality int",
        [*label_rows, *label_rows[:9], (None, 0), (450, None)],
    )
    docs_df = documents(spark, texts)
    rules = learn_quality_rules(docs_df, labels_df, max_examples=200)
    assert sum(rule.support for rule in rules) < 100
    assert [
        (row.kept, row.rule is None)
        for row in collect_sorted_by_id(apply_quality_rules(docs_df, rules))
    ] == [(doc_id % 6 > 1,) * 2 for doc_id in range(600)]
    assert learn_quality_rules(docs_df, labels_df.limit(0)) == []


def test_distinct_word_share_rule_keeps_long_texts(spark):
    texts = [
        random_text(random.Random(3), 5000),
        " ".join(word for word in "abcde" for _ in range(5)),
    ]
    result_df = apply_quality_rules(
        documents(spark, texts),
        [Rule((Condition("distinct_word_share", False, 0.45),))],
    )
    assert collect_sorted_rows(result_df, "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, False, False),
    ]
