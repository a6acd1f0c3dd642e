"""Shared conventions and helpers for text operators on a documents table with ``doc_id`` and ``text``.

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Other columns pass through, regardless of name. A result column replaces an input column with the same name.
- Documents are ordered by ID, nulls last. Rows with the same ID and text are treated as one document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from tickloom.relational.joins import with_bloom_filter_flag

# Composite key that identifies and orders documents even when IDs are null or duplicated. Neither column is ever null.
DOCUMENT_KEY = ("sort_id", "text_hash")

_ORIGINAL_PREFIX = "own:"
_MAX_ID = 2**63 - 1
_SAMPLE_HASH_RANGE = 2**40


def clean_text(text: Column | str = "text") -> Column:
    """Return ``text`` as valid, non-null UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def stash_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Prefix all input columns to avoid name collisions, and append ``working_cols``."""
    return df.select(
        *(_quoted_column(name).alias(_ORIGINAL_PREFIX + name) for name in df.columns),
        *working_cols,
    )


def original_column(name: str) -> Column:
    """Return an input column stashed by :func:`stash_columns`."""
    return _quoted_column(_ORIGINAL_PREFIX + name)


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Stash the columns of ``docs``, and add the cleaned ``text`` and the ``DOCUMENT_KEY`` columns."""
    return stash_columns(
        docs,
        clean_text().alias("text"),
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("sort_id"),
        xxhash64("text").alias("text_hash"),
    )


def restore_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the stashed columns. Each of ``results`` replaces the column with the same name or is appended."""
    names = [
        name.removeprefix(_ORIGINAL_PREFIX)
        for name in df.columns
        if name.startswith(_ORIGINAL_PREFIX)
    ]
    restored = [
        results.pop(name.lower(), original_column(name)).alias(name) for name in names
    ]
    return df.select(*restored, *(value.alias(name) for name, value in results.items()))


def split_join_candidates(
    df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split wrapped documents into possible and definite non-matches of ``lookup_df``.

    The possible matches are returned first. Only they need a join, so the rest of the corpus is not shuffled.
    """
    flagged = with_bloom_filter_flag(
        df.drop("text"), lookup_df, DOCUMENT_KEY, "may_be_listed"
    )
    return flagged.filter("may_be_listed"), flagged.filter("NOT may_be_listed")


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by a hash of their values."""
    row_count = df.count()
    if row_count <= limit:
        return df
    sample_hash = pmod(xxhash64(*df.columns), lit(_SAMPLE_HASH_RANGE))
    # Pre-filter to keep the final sort and limit small, regardless of the number of partitions.
    return (
        df.filter(sample_hash < _SAMPLE_HASH_RANGE * 2 * limit // row_count)
        .orderBy(sample_hash)
        .limit(limit)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Return the ``text`` and boolean ``label`` of the documents for a sample of at most ``max_examples`` labelled IDs.

    Labels with a null ID or value are ignored. An ID with conflicting labels is treated as positive.
    """
    valid_labels = labels.select(
        "doc_id", (col(label).cast("int") == 1).alias("label")
    ).dropna()
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), max_examples
    )
    joined = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return joined.select(clean_text().alias("text"), "label")


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
