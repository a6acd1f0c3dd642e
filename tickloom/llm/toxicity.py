"""Score toxicity from the length-normalised log-likelihoods of a toxic and a non-toxic language model.

The score is a logistic function of the difference between the two per-word log-likelihoods. The calibration
curve is fitted to the training labels and does not depend on text length.

The most frequent n-grams are broadcast and looked up during the scan. Any remaining n-grams are joined,
so every text is scored against the full model.
"""

from dataclasses import dataclass, field, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    posexplode,
    tanh,
    when,
    zeroifnull,
)

from tickloom.functions.arrays import evaluate_fields_once
from tickloom.llm.batches import (
    batch_udf,
    build_list_array,
    lengths_to_offsets,
    release_memory,
)
from tickloom.llm.calibration import fit_logistic_curve
from tickloom.llm.documents import (
    DOCUMENT_KEY,
    sample_labelled_texts,
    original_column,
    stash_columns,
    restore_columns,
    wrap_documents,
)
from tickloom.llm.kneser_ney import (
    CLASSES,
    ClassModels,
    compute_ngram_keys,
    fit_class_models,
)
from tickloom.relational.joins import lookup_join, possible_matches

THRESHOLD = 0.3

# A model trained on this many 500-word texts can still be broadcast in full. Larger models are also
# scored exactly, but their join shuffles several times the size of the corpus.
MAX_EXAMPLES = 100_000

# Each n-gram takes 16 bytes in every Python worker.
MAX_BROADCAST_NGRAMS = 3_000_000

# Enough examples to fit the two parameters of the calibration curve.
MAX_CALIBRATION_EXAMPLES = 10_000


@dataclass(frozen=True)
class ToxicityModel(ClassModels):
    """Both language models, plus a linear map from their per-word log-likelihood ratio to the log odds of toxicity."""

    intercept: float = 0.0
    slope: float = 0.0
    # Broadcast cache keyed by ``max_broadcast``, so repeated scoring does not broadcast the weights again.
    sent: dict[int, tuple[int, Broadcast]] = field(
        default_factory=dict, repr=False, compare=False
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_calibration_examples: int = MAX_CALIBRATION_EXAMPLES,
) -> ToxicityModel:
    """Fit both models on the full texts of at most ``max_examples`` ids whose ``labels.toxic`` is 0 or 1.

    The calibration curve is fitted on at most ``max_calibration_examples`` of those. With no examples, or only
    non-toxic ones, every text will score close to 0.
    """
    models = fit_class_models(
        sample_labelled_texts(docs, labels, "toxic", max_examples)
    )
    uncalibrated = ToxicityModel(
        **vars(models), intercept=log(models.toxic_share / (1 - models.toxic_share))
    )
    examples = sample_labelled_texts(
        docs, labels, "toxic", min(max_examples, max_calibration_examples)
    )
    likelihoods = _with_likelihoods(
        wrap_documents(examples.withColumn("doc_id", lit(0))),
        uncalibrated,
        MAX_BROADCAST_NGRAMS,
    )
    curve = fit_logistic_curve(
        likelihoods.filter("n_words > 0"), col("ratio"), original_column("label")
    )
    return replace(uncalibrated, **curve._asdict()) if curve else uncalibrated


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    max_broadcast: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Add ``score`` in [0, 1], ``predicted`` (1 at or above ``threshold``) and both per-word log-likelihoods.

    The score depends only on the text, so identical texts get the same score, and no rows are dropped. It measures
    the density of toxic language, regardless of text length. A null text, or one with no words, gets the prior:
    the toxic share of the training text.
    """
    probability = (1 + tanh((model.intercept + model.slope * col("ratio")) / 2)) / 2
    score = when(col("n_words") > 0, probability).otherwise(model.toxic_share)
    return restore_columns(
        _with_likelihoods(wrap_documents(docs), model, max_broadcast),
        score=score,
        predicted=(score >= threshold).cast("int"),
        toxic_log_likelihood=col("toxic"),
        ordinary_log_likelihood=col("ordinary"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return restore_columns(
        score_toxicity(stash_columns(docs, "doc_id", "text"), model, threshold).filter(
            "predicted = 0"
        )
    )


def _with_likelihoods(
    wrapped_docs: DataFrame, model: ToxicityModel, max_broadcast: int
) -> DataFrame:
    """Add ``n_words``, each class's per-word log-likelihood, and their difference as ``ratio``."""
    # The + 1 accounts for the end-of-text token, which is also predicted.
    means = {
        name: col(name) / (col("n_words") + 1) + constant
        for name, constant in zip(CLASSES, model.per_word)
    }
    averaged = _with_weight_sums(wrapped_docs, model, max_broadcast).withColumns(means)
    return averaged.withColumn("ratio", col("toxic") - col("ordinary"))


def _broadcast_frequent_weights(
    weights: DataFrame, max_broadcast: int
) -> tuple[int, Broadcast]:
    """Broadcast the sorted keys and weights of the most frequent n-grams; return the count cutoff and the broadcast."""
    min_count = _min_broadcast_count(weights, max_broadcast)
    frequent = (
        weights.filter(col("count") >= min_count)
        .select("key", *CLASSES)
        .toArrow()
        .sort_by("key")
    )
    # Missing keys resolve to index -1, so append a zero weight as a sentinel.
    weight_tables = [
        np.append(frequent[name].to_numpy(), np.float32(0)) for name in CLASSES
    ]
    return min_count, weights.sparkSession.sparkContext.broadcast(
        (frequent["key"].to_numpy(), weight_tables)
    )


def _with_weight_sums(
    wrapped_docs: DataFrame, model: ToxicityModel, max_broadcast: int
) -> DataFrame:
    """Add ``n_words`` and, for each class, the sum of the text's n-gram weights."""
    spark = wrapped_docs.sparkSession
    if max_broadcast not in model.sent:
        model.sent[max_broadcast] = _broadcast_frequent_weights(
            model.weights, max_broadcast
        )
        release_memory()
    min_count, broadcast_weights = model.sent[max_broadcast]

    def sum_frequent_weights(texts: pa.Array) -> pa.Array:
        (frequent_keys, weight_tables), (offsets, keys) = (
            broadcast_weights.value,
            compute_ngram_keys(texts),
        )
        sums = np.zeros((len(CLASSES), len(texts)))
        for key_column in keys.T:
            indices = _lookup_indices(frequent_keys, key_column)
            sums += [
                np.add.reduceat(table[indices], offsets[:-1], dtype=np.float64)
                for table in weight_tables
            ]
        return pa.StructArray.from_arrays(
            [np.diff(offsets) - 1, *sums], ["n_words", *CLASSES]
        )

    def find_missing_keys(texts: pa.Array) -> pa.Array:
        offsets, keys = compute_ngram_keys(texts)
        is_missing = np.column_stack(
            [
                _lookup_indices(broadcast_weights.value[0], key_column) < 0
                for key_column in keys.T
            ]
        )
        return build_list_array(
            lengths_to_offsets(is_missing.sum(axis=1))[offsets], keys[is_missing]
        )

    sums = batch_udf(
        spark, sum_frequent_weights, "n_words long, toxic double, ordinary double"
    )("text")
    scored = wrapped_docs.select("*", evaluate_fields_once(sums))
    if not min_count:
        return scored

    missing_keys = wrapped_docs.select(
        *DOCUMENT_KEY,
        posexplode(batch_udf(spark, find_missing_keys, "array<long>")("text")).alias(
            "at", "key"
        ),
    )
    rare_weights = model.weights.filter(col("count") < min_count)
    # Duplicate rows share a document key, so deduplicate to avoid double-counting their n-grams.
    matched = lookup_join(
        possible_matches(missing_keys, rare_weights, ["key"]), rare_weights, "key"
    ).distinct()
    rare_sums = matched.groupBy(*DOCUMENT_KEY).agg(
        *(F.sum(name).alias(f"{name}_rest") for name in CLASSES)
    )
    totals = {name: col(name) + zeroifnull(f"{name}_rest") for name in CLASSES}
    return lookup_join(scored, rare_sums, DOCUMENT_KEY, "left").withColumns(totals)


def _lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``, or -1 if it is missing.

    Binary search with sorted queries is as fast as a hash table and avoids building one.
    """
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    indices = np.searchsorted(sorted_keys, unique_keys, "right") - 1
    is_found = indices >= 0
    is_found[is_found] = sorted_keys[indices[is_found]] == unique_keys[is_found]
    return np.where(is_found, indices, -1)[inverse]


def _min_broadcast_count(weights: DataFrame, max_broadcast: int) -> int:
    """Return the smallest power-of-two count cutoff that keeps at most ``max_broadcast`` n-grams, or 0 if all fit."""
    histogram = (
        weights.groupBy(length(F.bin("count")).alias("bits")).agg(count("*")).collect()
    )
    total = 0
    for bits, bucket_size in sorted(histogram, reverse=True):
        total += bucket_size
        if total > max_broadcast:
            return 2**bits
    return 0
