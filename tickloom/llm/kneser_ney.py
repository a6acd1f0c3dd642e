"""Interpolated Kneser-Ney bigram models for toxic and ordinary text, with shared back-off counts.

Both orders use continuation counts: an n-gram is counted once per distinct preceding word, so duplicates
and boilerplate have no effect. For class ``c``::

    P(w | v) = ((count(v w) - D) * lift_c(v w) + freed(v) * Q(w)) / total_c(v)
    Q(w)     = ((count(w) - D) * lift_c(w) + freed * U(w)) / total_c

``freed`` is the count mass removed by discounting. The lift is the class's share of the n-gram's count
divided by its share of all counts. Independent models would differ on every rare word by chance, and that
noise would outweigh the few informative words. An n-gram therefore keeps its observed share only when it
differs significantly from its back-off share. Otherwise a bigram backs off to its last word, a word to its
stem, and a stem to the class prior. ``U`` is a distribution over all word ids weighted by stem lift, which
generalizes to unseen inflections.

The output is a single table of log weights. A text's log-likelihood is a constant per word plus the
weights of all its stems, words and bigrams.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    exp,
    greatest,
    inline,
    least,
    lit,
    log1p,
    zeroifnull,
)

from tickloom.llm.batches import (
    flat_map,
    map_batches,
    build_list_array,
    lengths_to_offsets,
    release_memory,
    flatten_list_array,
)
from tickloom.relational.joins import lookup_join
from tickloom.storage.workspace import materialize

CLASSES = ("toxic", "ordinary")
DISCOUNT = 0.75
STEM_LENGTH = 5

# Bigrams below this count are pruned, and their entire count goes to the back-off distribution.
MIN_BIGRAM_COUNT = 3

# An n-gram keeps its observed share if odds ODDS_RATIO times higher or lower than its back-off odds
# fit the counts better, by a log-likelihood ratio of EVIDENCE.
ODDS_RATIO = 20.0
EVIDENCE = 8.0

# A word id packs a 22-bit stem hash and a 10-bit word hash, both nonzero. A stem id has the low bits
# cleared, and a bigram packs two word ids into 64 bits, so all three share one key column.
_STEMS, _FORMS = 2**22, 2**10
_BOUNDARY_TOKEN = 1
_MIN_SHARE = 1e-3
_NUM_BUCKETS = 1021


@dataclass(frozen=True)
class ClassModels:
    """``weights`` has ``key``, ``count`` and a log weight per class; ``per_word`` holds each class's constant."""

    weights: DataFrame
    per_word: tuple[float, float]
    toxic_share: float


@dataclass(frozen=True)
class _ClassModel:
    """Column expressions for one class's model, over rows with ``count``, the toxic ``share`` and ``stem_share``."""

    name: str
    prior: float
    # The back-off mass assigned to an unseen word with a lift of 1, and the sum of all word counts.
    floor: float = 0.0
    total: float = 1.0

    def normalised(self, stems: DataFrame, words: DataFrame) -> "_ClassModel":
        (extra_lift,) = _collect_sums(stems, self.lift("stem_share") - 1)
        n_words, discounted_total = _collect_sums(words, lit(1), self.discounted())
        back_off_mass = DISCOUNT * max(n_words, 1)
        return replace(
            self,
            floor=back_off_mass / (_FORMS * (_STEMS + extra_lift)),
            total=discounted_total + back_off_mass,
        )

    def lift(self, share_col: str = "share") -> Column:
        return (
            col(share_col) / self.prior
            if self.name == "toxic"
            else (1 - col(share_col)) / (1 - self.prior)
        )

    def discounted(self) -> Column:
        return (col("count") - DISCOUNT) * self.lift()

    def unigram(self) -> Column:
        return (self.discounted() + self.floor * self.lift("stem_share")) / self.total

    def word_weight(self) -> Column:
        """Return a word's log weight, including its back-off weight since each occurrence is also a context."""
        back_off = -log1p(zeroifnull(f"{self.name}_followers") / col("freed"))
        return (
            log1p(self.discounted() / (self.floor * self.lift("stem_share"))) + back_off
        )

    def pair_weight(self) -> Column:
        return log1p(self.discounted() / (col("freed") * col(f"{self.name}_unigram")))


def fit_class_models(examples: DataFrame) -> ClassModels:
    """Fit both class models on ``text``, where a true ``label`` means toxic. Only totals are collected to the driver."""
    counts = materialize(_continuation_counts(examples), "ngram-counts")
    is_word = col("key").between(0, _STEMS * _FORMS - 1)
    total_count, toxic_count = _collect_sums(
        counts.filter(is_word), col("count"), col("toxic")
    )
    prior = (toxic_count + _MIN_SHARE) / (total_count + 1)

    stems, words = _compute_stem_and_word_shares(counts.filter(is_word), prior)
    models = [_ClassModel(name, prior).normalised(stems, words) for name in CLASSES]
    bigrams = _compute_bigram_shares(counts.filter(~is_word), words, models)
    context_totals = bigrams.groupBy(col("first").alias("key")).agg(
        *(
            F.sum(model.discounted()).alias(f"{model.name}_followers")
            for model in models
        )
    )

    def select_weights(
        df: DataFrame, weight_fn: Callable[[_ClassModel], Column]
    ) -> DataFrame:
        return df.select(
            "key",
            "count",
            *(weight_fn(model).cast("float").alias(model.name) for model in models),
        )

    weights = (
        select_weights(
            stems.withColumnRenamed("stem", "key"),
            lambda model: F.log(model.lift("stem_share")),
        )
        .union(
            select_weights(
                words.join(context_totals, "key", "left"), _ClassModel.word_weight
            )
        )
        .union(select_weights(bigrams, _ClassModel.pair_weight))
    )
    per_word = tuple(log(model.floor / model.total) for model in models)
    return ClassModels(materialize(weights, "ngram-weights"), per_word, prior)


def _compute_stem_and_word_shares(
    words: DataFrame, prior: float
) -> tuple[DataFrame, DataFrame]:
    words = words.withColumn("stem", col("key") - col("key") % _FORMS)
    stems = words.groupBy("stem").agg(
        F.sum("count").alias("count"), F.sum("toxic").alias("toxic")
    )
    stems = materialize(
        stems.select(
            "stem", "count", _smoothed_toxic_share(lit(prior)).alias("stem_share")
        ),
        "stems",
    )
    words = lookup_join(words, stems.drop("count"), "stem").withColumn(
        "share", _smoothed_toxic_share(col("stem_share"))
    )
    return stems, materialize(words, "words")


def _compute_bigram_shares(
    bigrams: DataFrame, words: DataFrame, models: Sequence[_ClassModel]
) -> DataFrame:
    """Add each bigram's toxic share, its first word's back-off mass, and its last word's unigram probabilities."""
    unigrams = (model.unigram().alias(f"{model.name}_unigram") for model in models)
    first_words = words.selectExpr("key AS first", "freed")
    last_words = words.select(
        col("key").alias("last"), col("share").alias("word_share"), *unigrams
    )
    unpacked = bigrams.selectExpr(
        "key",
        "count",
        "toxic",
        f"{_first_word_sql('key')} AS first",
        f"{_last_word_sql('key')} AS last",
    )
    joined = lookup_join(
        lookup_join(unpacked, last_words, "last"), first_words, "first"
    )
    return materialize(
        joined.withColumn("share", _smoothed_toxic_share(col("word_share"))), "pairs"
    )


def _first_word_sql(bigram_col: str) -> str:
    return f"shiftrightunsigned({bigram_col}, 32)"


def _last_word_sql(bigram_col: str) -> str:
    return f"{bigram_col} & {2**32 - 1}"


def compute_ngram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text offsets and one row of (stem, word, bigram) keys per word and per end-of-text token."""
    offsets, word_ids = _word_ids(texts)
    release_memory()
    return offsets, np.column_stack(
        [word_ids - word_ids % _FORMS, word_ids, np.roll(word_ids, 1) << 32 | word_ids]
    )


def _word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text offsets and lowercased word ids. A boundary token ends each text and also starts the next."""

    def hash_words(words: pa.Array) -> pa.ListArray:
        is_word = pc.not_equal(words, "")
        words = words.filter(is_word)
        stem_hashes = _crc32_hashes(pc.utf8_slice_codeunits(words, 0, STEM_LENGTH))
        word_hashes = _crc32_hashes(words)
        ids = (stem_hashes % (_STEMS - 1) + 1) * _FORMS + word_hashes % (_FORMS - 1) + 1
        return build_list_array(
            lengths_to_offsets(is_word.to_numpy(zero_copy_only=False)), ids
        )

    def tokenize(chunks: pa.Array) -> pa.ListArray:
        return flat_map(
            pc.split_pattern_regex(pc.utf8_lower(chunks), r"[^\pL\pM\pN]+"), hash_words
        )

    offsets, word_ids = flatten_list_array(
        flat_map(pc.ascii_split_whitespace(texts), tokenize)
    )
    return offsets + np.arange(len(offsets)), np.insert(
        word_ids.to_numpy(), offsets[1:], _BOUNDARY_TOKEN
    )


def _crc32_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(crc32, words.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.int64,
        len(words),
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch by (bigram, preceding word) and pack the counts into one row per bigram bucket."""
    for batch in batches:
        offsets, word_ids = _word_ids(batch["text"])
        first_ids = np.roll(word_ids, 1)
        bigram_keys = first_ids << 32 | word_ids
        context_ids = np.where(
            first_ids == _BOUNDARY_TOKEN, _BOUNDARY_TOKEN, np.roll(word_ids, 2)
        )
        is_toxic = np.repeat(
            batch["label"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        trigrams = pa.table(
            {
                "bucket": bigram_keys % _NUM_BUCKETS,
                "pair": bigram_keys,
                "before": context_ids.astype(np.int32),
                "toxic": is_toxic,
            }
        )
        counts = trigrams.group_by(["bucket", "pair", "before"], use_threads=False)
        counts = counts.aggregate([("toxic", "count"), ("toxic", "sum")]).sort_by(
            "bucket"
        )
        buckets, sizes = np.unique_counts(counts["bucket"].to_numpy())
        columns = {
            "pair": counts["pair"],
            "before": counts["before"],
            "count": counts["toxic_count"].cast(pa.int32()),
            "toxic": counts["toxic_sum"].cast(pa.int32()),
        }
        list_columns = {
            name: build_list_array(lengths_to_offsets(sizes), column.combine_chunks())
            for name, column in columns.items()
        }
        yield pa.record_batch({"bucket": buckets, **list_columns})


def _continuation_counts(examples: DataFrame) -> DataFrame:
    """Return the continuation ``count`` and its ``toxic`` portion for each word and each frequent bigram.

    Each context is split between the classes in proportion to its occurrences. For words, ``freed`` is the
    back-off mass from discounting the bigrams that start with that word.
    """
    schema = "bucket long, pair array<long>, before array<int>, count array<int>, toxic array<int>"
    # Each batch emits a bigram once per context, regardless of its frequency. Both aggregations share one shuffle.
    bigrams = (
        map_batches(examples, _count_trigrams, schema)
        .repartition("bucket")
        .select("bucket", inline(arrays_zip("pair", "before", "count", "toxic")))
        .groupBy("bucket", "pair", "before")
        .agg((F.sum("toxic") / F.sum("count")).alias("toxic"))
        .groupBy("bucket", "pair")
        .agg(F.count("*").alias("count"), F.sum("toxic").alias("toxic"))
    )
    unpivot_sql = f"""stack(3,
        {_last_word_sql("pair")}, 1L, toxic / count, 0D,
        {_first_word_sql("pair")}, 0L, 0D, if(count >= {MIN_BIGRAM_COUNT}, {DISCOUNT}D, count),
        if(count >= {MIN_BIGRAM_COUNT}, pair, NULL), count, toxic, 0D
    ) AS (key, count, toxic, freed)"""
    sums = (F.sum(name).alias(name) for name in ("count", "toxic", "freed"))
    return (
        bigrams.selectExpr(unpivot_sql)
        .filter("key IS NOT NULL")
        .groupBy("key")
        .agg(*sums)
    )


def _smoothed_toxic_share(back_off_share: Column) -> Column:
    """Interpolate between ``back_off_share`` and the observed toxic share of ``count``, weighted by the evidence."""
    count, toxic = col("count"), col("toxic")
    odds_ratios = (ODDS_RATIO, 1 / ODDS_RATIO)
    evidence = greatest(
        *(
            toxic * log(ratio) - count * log1p(back_off_share * (ratio - 1))
            for ratio in odds_ratios
        )
    )
    confidence = 1 / (1 + exp(EVIDENCE - evidence))
    share = back_off_share + confidence * (
        (toxic + back_off_share) / (count + 1) - back_off_share
    )
    # Clamp away from 0 and 1 so that no single n-gram can determine the classification with certainty.
    low = least(back_off_share, lit(_MIN_SHARE))
    high = greatest(back_off_share, lit(1 - _MIN_SHARE))
    return least(greatest(share, low), high)


def _collect_sums(df: DataFrame, *columns: Column) -> tuple[float, ...]:
    return tuple(df.agg(*(zeroifnull(F.sum(column)) for column in columns)).first())
