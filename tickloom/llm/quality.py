"""Quality filtering: text statistics, two fixed rules, and a decision list learned from labels.

Statistics and rules are built-in column expressions, so evaluating a corpus takes a single scan in the JVM.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickloom.functions.arrays import bind, evaluate_fields_once
from tickloom.llm.decision_list import (
    MIN_PRECISION,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tickloom.llm.documents import (
    bounded_sample,
    sample_labelled_texts,
    restore_columns,
    wrap_documents,
)
from tickloom.storage.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
SEGMENT_WORDS = 100
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_EXAMPLES = 20_000

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Ratio features available to learned rules, as (numerator, denominator) count columns.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = MIN_PRECISION,
) -> list[Rule]:
    """Learn rules that reject texts whose ``labels.quality`` is 0, training on texts that pass the fixed rules.

    Rules are fitted to the statistics of at most ``max_examples`` deduplicated labelled texts.
    Returns no rules unless both classes are present.
    """
    examples = _with_statistics(
        sample_labelled_texts(docs, labels, "quality", max_examples)
    ).filter("NOT base_failed")
    feature_names = ["n_words", *FEATURES]
    distinct_examples = materialize(
        examples.select(
            xxhash64("text").alias("draw"), "label", *feature_names
        ).distinct(),
        "examples",
    )
    rows = sorted(bounded_sample(distinct_examples, max_examples).collect())
    features = np.array(
        [row[2:] for row in rows], [(name, float) for name in feature_names]
    )
    return learn_rules(
        features, np.array([not row.label for row in rows], bool), min_precision
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``BASE_STATISTICS``, ``base_failed``, ``kept`` and ``rule``, the first learned rule that rejects the text.

    The fixed rules reject a text with fewer than 20 words, or with over 30% of its words in repeated windows;
    learned rules are skipped for such texts. A null or blank text has zero for every count, so it is rejected.
    Each row is evaluated independently.
    """
    evaluated = _with_statistics(wrap_documents(docs)).withColumn(
        "rule", when(~col("base_failed"), first_matching_rule(rules))
    )
    return restore_columns(
        evaluated,
        **{name: col(name) for name in (*BASE_STATISTICS, "base_failed")},
        kept=~col("base_failed") & isnull("rule"),
        rule=col("rule"),
    )


def _with_statistics(df: DataFrame) -> DataFrame:
    with_counts = df.select("*", evaluate_fields_once(_text_counts(col("text"))))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    ratios = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }
    return with_counts.withColumns({"base_failed": base_failed, **ratios})


def _text_counts(text: Column) -> Column:
    """Return a struct of all text counts. Only lines containing a word are counted."""

    def build_counts(words: Column, hashes: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "n_distinct_words": size(
                array_distinct(transform(hashes, _segment_scoped_hash))
            ),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_sentence_marks": regexp_count(text, lit("[.!?]")),
            "n_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": when(
                _may_have_repeated_window(hashes),
                _count_words_in_repeated_windows(words),
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind(
        all_words,
        lambda words: bind(
            transform(words, lambda word: xxhash64(word)),
            lambda hashes: bind(
                all_lines, lambda lines: build_counts(words, hashes, lines)
            ),
        ),
    )


def _segment_scoped_hash(word_hash: Column, at: Column) -> Column:
    """Salt a word hash with its segment index. Without per-segment distinct counts, any long text would look repetitive."""
    return word_hash.bitwiseXOR(floor(at / SEGMENT_WORDS))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _may_have_repeated_window(hashes: Column, width: int = 1) -> Column:
    """Check for duplicate window hashes, built by doubling the width. This lets most texts skip the exact count."""
    if 2 * width > REPEAT_WINDOW:
        return _count_duplicates(hashes) > 0
    doubled_hashes = zip_with(
        hashes,
        F.slice(hashes, width + 1, size(hashes)),
        lambda left, right: xxhash64(left, right),
    )
    return (size(hashes) > REPEAT_WINDOW) & bind(
        doubled_hashes,
        lambda window_hashes: _may_have_repeated_window(window_hashes, 2 * width),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows, sorting the windows so that duplicates are adjacent."""

    def build_window(start: Column) -> Column:
        window_text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(window_text.alias("words"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.words == get(windows, i - 1).words) | (
                window.words == get(windows, i + 1).words
            )

        return sort_array(F.filter(windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(lit(REPEAT_WINDOW), start - get(starts, i - 1)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    windows = sort_array(
        transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_window)
    )
    return bind(bind(windows, find_duplicate_starts), count_covered_words)
