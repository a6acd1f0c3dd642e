"""Shared logic for operators that deduplicate passages, keeping only the first occurrence in the corpus.

An *occurrence* is a row with the ``DOCUMENT_KEY`` columns, a ``start`` and an ``end``. The first occurrence has
the lowest offset in the earliest document. First occurrences are computed by aggregation and looked up with
skew-aware joins, so a passage may appear in any fraction of the documents. Only documents with spans to
remove are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from tickloom.llm.batches import batch_udf, flatten_list_array
from tickloom.llm.documents import (
    DOCUMENT_KEY,
    original_column,
    split_join_candidates,
    restore_columns,
)
from tickloom.relational.joins import lookup_join, possible_matches
from tickloom.storage.workspace import materialize, materialize_with_metrics

Span = tuple[int, int]

# Maps a text and the spans from two passes, each in its own units, to the character spans that each pass removes.
SpanLocator = Callable[[str, list[Span], list[Span]], tuple[list[Span], list[Span]]]

_EDIT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "passes": pa.list_(pa.string()),
    }
)
_EDIT_SCHEMA = (
    "text string, spans array<struct<start: int, end: int>>, passes array<string>"
)


def find_duplicate_occurrences(occurrences: DataFrame, key: list[str]) -> DataFrame:
    """Return all but the first occurrence of each ``key``.

    ``occurrences`` should be materialized. Rows with a unique key are shuffled once and skip the join.
    """
    position = struct(*DOCUMENT_KEY, "start")
    key_stats = occurrences.groupBy(key).agg(
        F.min(position).alias("first"), count("*").alias("count")
    )
    first_occurrences, (n_keys,) = materialize_with_metrics(
        key_stats.filter("count > 1").drop("count"), "firsts", count("*")
    )
    joined = lookup_join(
        possible_matches(occurrences, first_occurrences, key, n_keys),
        first_occurrences,
        key,
    )
    return joined.filter(position > col("first")).select(*DOCUMENT_KEY, "start", "end")


def flag_duplicate_occurrences(occurrences: DataFrame, key: list[str]) -> DataFrame:
    """Add ``is_later``: whether the same ``key`` occurs in an earlier document, or at an earlier ``start``."""
    position = struct(*DOCUMENT_KEY, "start")
    first_occurrences = occurrences.groupBy(key).agg(F.min(position).alias("first"))
    return (
        lookup_join(occurrences, first_occurrences, key)
        .withColumn("is_later", position > col("first"))
        .drop("first")
    )


def collect_spans_by_document(occurrences: DataFrame, name: str) -> DataFrame:
    """Materialize one row per document, with its sorted, distinct (start, end) spans in column ``name``."""
    spans = sort_array(collect_set(struct("start", "end")))
    return materialize(occurrences.groupBy(*DOCUMENT_KEY).agg(spans.alias(name)), name)


def remove_spans(
    wrapped_docs: DataFrame,
    first_pass: DataFrame,
    second_pass: DataFrame,
    locate: SpanLocator,
) -> DataFrame:
    """Remove the spans in two :func:`collect_spans_by_document` results from the ``text`` of wrapped documents.

    Adds ``removed_chars`` and ``removed_spans``. The spans are sorted, non-overlapping [start, end) character
    offsets into the original text. ``removed_by`` names the pass that produced each span; the first pass takes
    precedence on overlaps. No rows are dropped, and texts with nothing to remove, including nulls, are unchanged.
    """
    passes = first_pass.columns[-1], second_pass.columns[-1]
    spans_by_doc = first_pass.join(second_pass, list(DOCUMENT_KEY), "full")
    candidates, unaffected = split_join_candidates(
        wrapped_docs,
        first_pass.select(*DOCUMENT_KEY).union(second_pass.select(*DOCUMENT_KEY)),
    )
    edit_udf = batch_udf(
        wrapped_docs.sparkSession, partial(_compute_edits, locate, passes), _EDIT_SCHEMA
    )
    text = when(coalesce(*passes).isNotNull(), make_valid_utf8(original_column("text")))
    span_columns = (coalesce(name, array()) for name in passes)
    edited = lookup_join(candidates, spans_by_doc, DOCUMENT_KEY, "left").withColumn(
        "edit", edit_udf(text, *span_columns)
    )
    removed_spans = coalesce("edit.spans", array())
    return restore_columns(
        edited.unionByName(unaffected, allowMissingColumns=True),
        text=coalesce("edit.text", original_column("text")),
        removed_spans=removed_spans,
        removed_chars=aggregate(
            removed_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
        removed_by=coalesce("edit.passes", array()),
    )


def span_lists(lists: pa.Array) -> Iterator[list[Span]]:
    """Iterate over an Arrow list array, converting each row to a list of (start, end) tuples."""
    offsets, spans = flatten_list_array(lists)
    starts, ends = (spans.field(name).to_numpy().tolist() for name in ("start", "end"))
    return (list(zip(starts[lo:hi], ends[lo:hi])) for lo, hi in pairwise(offsets))


def merge_spans(sorted_spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged: list[Span] = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def subtract_spans(
    sorted_spans: Iterable[Span], excluded: Sequence[Span]
) -> Iterator[Span]:
    """Yield the parts of each span not covered by ``excluded``, which must be sorted and merged."""
    cursor = 0
    for start, end in sorted_spans:
        while cursor < len(excluded) and excluded[cursor][1] <= start:
            cursor += 1
        i = cursor
        while i < len(excluded) and excluded[i][0] < end:
            if start < excluded[i][0]:
                yield start, excluded[i][0]
            start, i = excluded[i][1], i + 1
        if start < end:
            yield start, end


def _compute_edits(
    locate: SpanLocator, passes: Sequence[str], texts: pa.Array, *lists: pa.Array
) -> pa.Array:
    def edit_text(text: str, *pass_spans: list[Span]) -> tuple:
        first_spans, second_spans = (
            merge_spans(sorted(spans)) for spans in locate(text, *pass_spans)
        )
        spans_by_pass = zip(
            passes, (first_spans, subtract_spans(second_spans, first_spans))
        )
        removed = sorted(
            (span, name) for name, spans in spans_by_pass for span in spans
        )
        boundaries = [0, *(offset for span, _ in removed for offset in span), None]
        remaining_text = "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return (
            remaining_text,
            [span for span, _ in removed],
            [name for _, name in removed],
        )

    rows = zip(texts.to_pylist(), *map(span_lists, lists))
    return pa.array(
        [
            None if text is None else edit_text(text, *pass_spans)
            for text, *pass_spans in rows
        ],
        _EDIT_ARROW_TYPE,
    )
