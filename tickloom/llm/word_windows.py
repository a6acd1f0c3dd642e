"""Find duplicate windows of more than fifty words without shuffling one row per word.

A window's *anchor* is its minimizer: the minimum hash of the shorter word n-grams inside it, so identical
windows have the same anchor. Consecutive windows usually share an anchor and together form a *stretch*. An
anchor is a candidate only if it occurs before a stretch that survived earlier removals. A candidate's stretch
that equals an earlier one is a duplicate in full; only the remaining stretches are compared window by window.
All positions are word offsets.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, inline

from tickloom.functions.arrays import last_offset_sql
from tickloom.llm.batches import (
    batch_udf,
    build_list_array,
    lengths_to_offsets,
    flatten_list_array,
)
from tickloom.llm.documents import DOCUMENT_KEY, split_join_candidates
from tickloom.llm.repeats import (
    Span,
    find_duplicate_occurrences,
    flag_duplicate_occurrences,
    span_lists,
    collect_spans_by_document,
)
from tickloom.llm.sentences import HashedText, hashed
from tickloom.relational.joins import lookup_join, possible_matches
from tickloom.storage.workspace import materialize

WINDOW_WORDS = 51

# Affects performance only, not the results.
_ANCHOR_WORDS = 16
_POSITION_MASK = np.uint64(2**20 - 1)
_WINDOWS_PER_BLOCK = 2**19

# Flags each stretch that has a full window between two removed spans. All windows in a stretch overlap, so the
# only gap to check is the one after the last span that starts before the first window ends.
_SURVIVING_FLAGS_SQL = f"""transform(stretches, stretch -> named_struct('anchor', stretch.anchor, 'is_standing', exists(
    array({last_offset_sql("starts", f"< stretch.start + {WINDOW_WORDS}")}),
    at -> least(stretch.end, get(starts, at + 1)) - greatest(stretch.start, get(ends, at)) >= {WINDOW_WORDS}
)))"""


def build_passage_lists(
    texts: Sequence[HashedText], spans: Sequence[list[Span]]
) -> pa.ListArray:
    """Return each text's spans as (start, end, hash, check), where hash and check are the two halves of the digest."""
    digests = b"".join(
        text.digest(*span)
        for text, text_spans in zip(texts, spans)
        for span in text_spans
    )
    bounds = np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int32)
    fields = [*bounds.reshape(-1, 2).T, *np.frombuffer(digests, "<i8").reshape(-1, 2).T]
    passages = pa.StructArray.from_arrays(fields, ["start", "end", "hash", "check"])
    return build_list_array(lengths_to_offsets(list(map(len, spans))), passages)


def build_stretch_lists(texts: Sequence[HashedText]) -> pa.ListArray:
    """Return each text's stretches as (start, end, anchor, check). Anchor and check together identify the content."""
    stretches_per_text = [dict(_iter_stretches(text)) for text in texts]
    offsets, passages = flatten_list_array(
        build_passage_lists(texts, list(map(list, stretches_per_text)))
    )
    start, end, _, check = passages.flatten()
    anchor = pa.array(
        [anchor for stretches in stretches_per_text for anchor in stretches.values()],
        pa.int64(),
    )
    return build_list_array(
        offsets,
        pa.StructArray.from_arrays(
            [start, end, anchor, check], ["start", "end", "anchor", "check"]
        ),
    )


def find_repeated_windows(
    wrapped_docs: DataFrame, outline: DataFrame, removed_spans: DataFrame
) -> DataFrame:
    """Return spans made up of duplicate windows, covering at least those that do not overlap ``removed_spans``.

    First occurrences do not count as duplicates. ``outline`` must be materialized and hold the output of
    :func:`build_stretch_lists` for ``wrapped_docs`` as ``stretches``. Each document's ``removed`` array must be
    in ascending order of both start and end.
    """
    candidate_anchors = materialize(
        _find_candidate_anchors(outline, removed_spans), "anchors"
    )
    stretches = possible_matches(
        outline.selectExpr(*DOCUMENT_KEY, "inline(stretches)"),
        candidate_anchors,
        ["anchor"],
    )
    candidates = (
        lookup_join(stretches, candidate_anchors, "anchor")
        .filter("sort_id <= last_standing")
        .drop("last_standing")
    )
    flagged = materialize(
        flag_duplicate_occurrences(
            materialize(candidates, "suspects"), ["anchor", "check"]
        ),
        "marked",
    )

    first_occurrences = flagged.filter("NOT is_later")
    shared_anchors = (
        first_occurrences.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    windows = materialize(
        _explode_windows(
            wrapped_docs,
            lookup_join(first_occurrences, shared_anchors, "anchor", "left_semi"),
        ),
        "windows",
    )
    duplicate_stretches = flagged.filter("is_later").select(
        *DOCUMENT_KEY, "start", "end"
    )
    return duplicate_stretches.union(
        find_duplicate_occurrences(windows, ["hash", "check"])
    )


def _find_candidate_anchors(outline: DataFrame, removed_spans: DataFrame) -> DataFrame:
    """Return anchors that may occur before a surviving stretch, with the last one's sort id as ``last_standing``."""
    maybe_affected, unaffected = split_join_candidates(outline, removed_spans)
    removed_bounds = removed_spans.selectExpr(
        *DOCUMENT_KEY, "removed.start AS starts", "removed.end AS ends"
    )
    flagged = lookup_join(
        maybe_affected, removed_bounds, DOCUMENT_KEY, "left"
    ).selectExpr("sort_id", f"inline({_SURVIVING_FLAGS_SQL})")
    return (
        flagged.union(
            unaffected.selectExpr("sort_id", "explode(stretches.anchor)", "true")
        )
        .groupBy("anchor")
        .agg(
            count_if("is_standing").alias("n_standing"),
            expr("max(if(is_standing, sort_id, NULL)) AS last_standing"),
            expr("min(if(is_standing, NULL, sort_id)) AS first_gone"),
        )
        .filter("n_standing > 1 OR first_gone <= last_standing")
        .select("anchor", "last_standing")
    )


def _explode_windows(wrapped_docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """Return one row per window in the given stretches, with its digest."""

    def hash_windows(texts: pa.Array, stretch_spans: pa.Array) -> pa.Array:
        windows = [
            [
                (pos, pos + WINDOW_WORDS)
                for start, end in spans
                for pos in range(start, end - WINDOW_WORDS + 1)
            ]
            for spans in span_lists(stretch_spans)
        ]
        return build_passage_lists(list(map(hashed, texts.to_pylist())), windows)

    spans_by_doc = collect_spans_by_document(stretches, "undecided")
    texts = lookup_join(
        possible_matches(
            wrapped_docs.select(*DOCUMENT_KEY, "text"), spans_by_doc, DOCUMENT_KEY
        ),
        spans_by_doc,
        DOCUMENT_KEY,
    )
    windows_udf = batch_udf(
        wrapped_docs.sparkSession,
        hash_windows,
        "array<struct<start: int, end: int, hash: long, check: long>>",
    )
    return texts.select(*DOCUMENT_KEY, inline(windows_udf("text", "undecided")))


def _iter_stretches(text: HashedText) -> Iterator[tuple[Span, int]]:
    word_hashes = np.frombuffer(text.hashes, "<u8")
    for offset in range(0, len(word_hashes) - WINDOW_WORDS + 1, _WINDOWS_PER_BLOCK):
        for (start, stop), anchor in _iter_anchor_ranges(
            word_hashes[offset : offset + _WINDOWS_PER_BLOCK + WINDOW_WORDS - 1]
        ):
            yield (offset + start, offset + stop + WINDOW_WORDS - 1), anchor


def _iter_anchor_ranges(word_hashes: np.ndarray) -> Iterator[tuple[Span, int]]:
    """Yield each range of windows anchored at the same n-gram, with its hash. Ties go to the leftmost n-gram."""
    prefix_sums = np.cumsum(word_hashes)
    ngram_hashes = prefix_sums[_ANCHOR_WORDS - 1 :].copy()
    ngram_hashes[1:] -= prefix_sums[:-_ANCHOR_WORDS]
    minima = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = WINDOW_WORDS - _ANCHOR_WORDS + 1
    while step := min(width, ngrams_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    boundaries = [
        0,
        *(np.flatnonzero(minima[1:] != minima[:-1]) + 1).tolist(),
        len(minima),
    ]
    return zip(
        pairwise(boundaries),
        ngram_hashes[minima[boundaries[:-1]] & _POSITION_MASK].view(np.int64).tolist(),
    )
