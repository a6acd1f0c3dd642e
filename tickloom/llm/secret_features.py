"""Features that distinguish credentials from false positives, implemented as built-in column expressions."""

import json
import re
from collections.abc import Sequence
from pathlib import Path
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
)

from tickloom.functions.arrays import bind

# Documented prefixes of cloud, code-hosting, chat and payment service keys, JWTs and key files.
ISSUER_PREFIX_PATTERN = (
    r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}$|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-"
    r"|[sr]k_(?:live|test)_|sk-|hf_|npm_|eyJ|----[- ]BEGIN)"
)
PASSWORD_WORDS = "password|passwd|passphrase|pwd|secret"
SECRET_WORDS = f"{PASSWORD_WORDS}|pass|token|key|credentials?|bearer|basic|auth"
HARMLESS_WORDS = r"commit|revision|sha\d*|md5|hash|checksum|digest|etag|uuid|guid|id|version|integrity|base64"
PLACEHOLDER_WORDS = "example|sample|dummy|fake|your|changeme|placeholder|redacted|xxxx"
SAMPLE_PATH_PATTERN = (
    r"(?:^|[/_.-])(?:tests?|docs?|examples?|samples?|fixtures?|readme|lock)(?:$|[/_.-])"
)
CONFIG_PATH_PATTERN = r"\.env|config|settings|secret|credential|deploy|\.(?:pem|key|ini|properties|ya?ml)$"

_DICTIONARY_BUCKETS = 1024


def load_dictionary_words(vocabulary_file: str) -> list[str]:
    """Load the whole lowercase words from a BPE vocabulary with end-of-word suffixes, as an approximate dictionary."""
    model = json.loads(Path(vocabulary_file).read_text(encoding="utf-8"))["model"]
    word_pattern = re.compile(
        f"([a-z]{{3,}}){re.escape(model['end_of_word_suffix'] or '')}"
    )
    return [match[1] for match in map(word_pattern.fullmatch, model["vocab"]) if match]


def extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build a feature array from a non-empty candidate, its surrounding text and its path. No feature is null."""

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length(value)

    def preceded_by(keywords: str) -> Column:
        return before.rlike(
            rf"(?i)(?:{keywords})(?:[ \t]+is)?(?:[ \t]*+[^\p{{L}}\p{{N}}.]){{0,6}}[ \t]*\z"
        )

    length_features = [length(value), size(array_distinct(split(value, "")))]
    transition_features = [
        match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        _count_sequential_chars(value) / length(value),
    ]
    char_features = [
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[-_./:]"),
        match_ratio(r"[^\w\s./:-]"),
        match_ratio(" "),
    ]
    format_features = [
        value.rlike(r"^\p{XDigit}+$"),
        value.rlike(ISSUER_PREFIX_PATTERN),
        value.rlike(r"^[$%{\[*]"),
    ]
    keyword_flags = [
        value.rlike(f"(?i){keywords}")
        for keywords in (PLACEHOLDER_WORDS, PASSWORD_WORDS)
    ]
    word_features = [_dictionary_coverage(value, dictionary), *keyword_flags]
    path_features = [
        path.rlike(f"(?i){SAMPLE_PATH_PATTERN}"),
        path.rlike(f"(?i){CONFIG_PATH_PATTERN}"),
    ]
    context_features = [
        preceded_by(SECRET_WORDS),
        preceded_by(PASSWORD_WORDS),
        preceded_by(HARMLESS_WORDS),
        before.rlike(r"""[:=] ?["']?\z"""),
        before.rlike(r"://[^\s:/]*:\z") & after.startswith("@"),
        concat(before, after).rlike(f"(?i){PLACEHOLDER_WORDS}"),
    ]
    groups = (
        length_features,
        transition_features,
        char_features,
        format_features,
        word_features,
        path_features,
        context_features,
    )
    return array(*(feature.cast("double") for group in groups for feature in group))


def _count_sequential_chars(value: Column) -> Column:
    """Count the characters that repeat or increment the previous one, as in 'xxxx' and '1234'."""

    def count_sequential(codes: Column) -> Column:
        return size(
            F.filter(codes, lambda code, i: (code - get(codes, i - 1)).isin(0, 1))
        )

    return bind(
        transform(split(value, ""), lambda char: F.ascii(char)), count_sequential
    )


def _dictionary_coverage(value: Column, dictionary: Sequence[str]) -> Column:
    """Return the fraction of characters that belong to dictionary words, also splitting on camelCase boundaries."""
    buckets = [" "] * _DICTIONARY_BUCKETS
    for word in filter(str.isalpha, map(str.lower, dictionary)):
        buckets[crc32(word.encode()) % _DICTIONARY_BUCKETS] += f"{word} "
    # Spark constant-folds this single literal into the hash table, which avoids one expression per word.
    hash_table = split(lit(",".join(buckets)), ",")

    def matched_length(word: Column) -> Column:
        bucket = hash_table[(F.crc32(word) % _DICTIONARY_BUCKETS).cast("int")]
        return when(
            bucket.contains(concat(lit(" "), word, lit(" "))), length(word)
        ).otherwise(0)

    words = regexp_extract_all(value, lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0)
    return aggregate(
        words, lit(0), lambda acc, word: acc + matched_length(lower(word))
    ) / length(value)
