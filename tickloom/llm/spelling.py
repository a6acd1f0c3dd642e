"""Group the words of a corpus with their spelling variants, using the most frequent forms as canonical.

Words at edit distance 1 share the prefix before the edit and the suffix after it. A *shard* holds the
candidate words for one range of edit positions: they share a prefix and a suffix, and differ in length by
at most one. Spark sorts each shard, and a task scans it (:mod:`tickloom.llm.sorted_scan`). An oversized
shard's range is bisected until the shard is small enough or covers a single position, where the alphabet
bounds its size. Each pair belongs to exactly one shard, so tasks return a neighbour count and a best match
per word instead of the pairs themselves.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, chain, groupby
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
    zeroifnull,
)

from tickloom.llm.batches import map_batches
from tickloom.llm.documents import clean_text
from tickloom.llm.sorted_scan import find_one_edit_pairs, common_prefix_length
from tickloom.relational.joins import lookup_join, spread
from tickloom.storage.workspace import materialize

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE_RATIO = 2
MAX_SHARD_SIZE = 10_000

# A shard covers edit positions in [``low``, ``high``) for pairs whose shorter word has length ``shorter``.
_SHARD_KEY = ("shard", "shorter", "low", "high")
_MATCH_ARROW_TYPE = pa.struct(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "partner": pa.string(),
        "partner_n": pa.int64(),
    }
)
_BATCH_ROWS = 10_000


def extract_word_occurrences(docs: DataFrame, pattern: str = WORD) -> DataFrame:
    """Return a (doc_id, word) row for every match of ``pattern`` in the full texts, lower-casing only A-Z.

    Null and empty texts produce no rows. Duplicate documents are not deduplicated.
    """
    token = col("run")
    tokens = regexp_extract_all(clean_text(), lit(pattern), 0)
    # Spark's lower() would also lower-case non-ASCII letters.
    is_ascii = octet_length(token) == length(token)
    word = when(is_ascii, lower(token)).otherwise(
        translate(token, ascii_uppercase, ascii_lowercase)
    )
    tokens_df = docs.select("doc_id", explode_outer(tokens).alias("run"))
    return tokens_df.filter(token.isNotNull()).select("doc_id", word.alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
    max_shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Map each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences to its canonical form.

    Returns one row per word, with its frequency as ``n``. ``n_near`` counts its neighbours: the words that differ
    by one inserted, deleted or substituted code point. The most frequent neighbour, with ties broken by code-point
    order, is its ``form`` if that neighbour's count ``form_n`` is at least ``dominance`` times ``n``; otherwise
    both are null. ``root`` is the end of the chain of forms, which may be the word itself. Null words and other
    columns are ignored, there is no maximum word length, and empty input gives empty output.
    """
    if dominance <= 1 or min_length < 1:
        raise ValueError(
            "a form must be more frequent than its variants, and a word has at least one code point"
        )
    counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = materialize(counts.filter(col("n") >= min_count), "vocabulary")

    shards = spread(
        _assign_shards(vocabulary, max_shard_size), "shard"
    ).sortWithinPartitions(*_SHARD_KEY, "word")
    matches = map_batches(
        shards, _scan_shards, "word string, n_near long, partner string, partner_n long"
    )
    best_match = F.min(
        struct((-col("partner_n")).alias("rarity"), "partner", "partner_n")
    ).alias("best")
    neighbour_stats = vocabulary.join(
        matches.groupBy("word").agg(F.sum("n_near").alias("n_near"), best_match),
        "word",
        "left",
    )
    form = when(col("best.partner_n") >= dominance * col("n"), col("best"))
    forms = neighbour_stats.select(
        "word",
        form["partner"].alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        form["partner_n"].alias("form_n"),
    ).transform(materialize, "forms")
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _assign_shards(vocabulary: DataFrame, max_shard_size: int) -> DataFrame:
    """Assign each word to shards covering all edit positions, as both the shorter and the longer word of a pair."""
    midpoint_sql = "int((low + high) div 2)"
    shard_hash = expr(
        "xxhash64(shorter, low, high, left(word, low), right(word, shorter - high))"
    )
    lengths = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS shorter"
    )
    finished = []
    pending = lengths.selectExpr("*", "0 AS low", "shorter + 1 AS high")
    while True:
        bisected = pending.selectExpr(
            "word",
            "n",
            "shorter",
            f"stack(2, low, {midpoint_sql}, {midpoint_sql}, high) AS (low, high)",
        )
        assigned = (
            bisected.filter("low < high")
            .withColumn("shard", shard_hash)
            .select(*_SHARD_KEY, "word", "n")
        )
        shard_sizes = assigned.filter("high - low > 1").groupBy(*_SHARD_KEY).count()
        oversized = materialize(
            shard_sizes.filter(col("count") > max_shard_size), "large-shards"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, finished, assigned)
        flagged = materialize(
            lookup_join(assigned, oversized, _SHARD_KEY, "left"), "shards"
        )
        finished.append(flagged.filter("count IS NULL").drop("count"))
        pending = flagged.filter("count IS NOT NULL")


def _scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the matches within each sorted shard. Shards arrive contiguously, so only one is in memory at a time."""
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )
    shards = groupby(rows, key=lambda row: row[: len(_SHARD_KEY)])
    matches = (
        _find_shard_matches(
            [row[len(_SHARD_KEY) :] for row in shard_rows],
            shorter_length,
            range(low, high),
        )
        for (_, shorter_length, low, high), shard_rows in shards
    )
    for chunk in batched(chain.from_iterable(matches), _BATCH_ROWS):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _MATCH_ARROW_TYPE))


def _find_shard_matches(
    word_counts: Sequence[tuple[str, int]], shorter_length: int, edit_positions: range
) -> Iterator[tuple]:
    """Yield (word, neighbour count, best match, best match's count) for each word with neighbours in this shard."""
    if len(word_counts) < 2:
        return
    words, counts = zip(*word_counts)
    n_near, best_ranks = [0] * len(words), {}
    for pair in find_one_edit_pairs(words):
        word, other = (words[idx] for idx in pair)
        if (
            min(len(word), len(other)) == shorter_length
            and common_prefix_length(word, other) in edit_positions
        ):
            for idx, match_idx in (pair, pair[::-1]):
                rank = -counts[match_idx], match_idx
                n_near[idx], best_ranks[idx] = n_near[idx] + 1, min(
                    rank, best_ranks.get(idx, rank)
                )
    for idx, (_, match_idx) in best_ranks.items():
        yield words[idx], n_near[idx], *word_counts[match_idx]


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Counts increase along a chain, so there are no cycles, and each iteration halves the remaining path.
    """
    pointers = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = pointers.selectExpr("word AS root", "root AS further")
        joined = materialize(lookup_join(pointers, next_hops, "root", "left"), "roots")
        pointers = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return pointers
