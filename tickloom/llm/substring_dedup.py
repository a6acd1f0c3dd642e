"""Remove duplicate passages from otherwise distinct documents, using sliding spans of sentences.

Each text is split once into an outline of digests, which is materialized and joined instead of the corpus.
"""

from bisect import bisect_left
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.batches import batch_udf
from tickloom.llm.documents import DOCUMENT_KEY, wrap_documents
from tickloom.llm.repeats import (
    Span,
    find_duplicate_occurrences,
    merge_spans,
    remove_spans,
    collect_spans_by_document,
    subtract_spans,
)
from tickloom.llm.sentences import hashed, find_word_offsets
from tickloom.llm.word_windows import (
    WINDOW_WORDS,
    build_passage_lists,
    find_repeated_windows,
    build_stretch_lists,
)
from tickloom.storage.workspace import materialize

MIN_SENTENCES = 2
MIN_WORDS = 20

_OUTLINE_SCHEMA = """spans array<struct<start: int, end: int, hash: long, check: long>>,
    stretches array<struct<start: int, end: int, anchor: long, check: long>>"""


def remove_repeated_sentences(
    docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove sentences covered by a span that already occurred in the same document or an earlier one.

    This is the 'sentences' pass; see :func:`sentence_spans`. The 'words' pass then removes any 51 consecutive words
    that occurred earlier and survived the first pass, regardless of sentence and line boundaries. Passages are
    compared by a 128-bit digest of their words, ignoring the whitespace between them.

    See :func:`remove_spans` for the output. Null, blank and short texts have no spans and are unchanged, and very
    long texts are searched in full. A later duplicate of a text long enough to have spans becomes blank. Rows with
    the same id and text are treated as one document and get the same result.
    """
    if min_sentences < 1:
        raise ValueError("a span has at least one sentence")
    wrapped_docs = wrap_documents(docs)
    outline_col = batch_udf(
        docs.sparkSession,
        partial(_build_outlines, min_sentences, min_words),
        _OUTLINE_SCHEMA,
    )("text")
    outline = materialize(
        wrapped_docs.select(*DOCUMENT_KEY, outline_col.alias("found")).select(
            *DOCUMENT_KEY, "found.*"
        ),
        "outline",
    )
    spans = outline.selectExpr(*DOCUMENT_KEY, "inline(spans)")
    sentence_duplicates = collect_spans_by_document(
        find_duplicate_occurrences(spans, ["hash", "check"]), "sentences"
    )
    removed_spans = sentence_duplicates.withColumnRenamed("sentences", "removed")
    window_duplicates = collect_spans_by_document(
        find_repeated_windows(wrapped_docs, outline.drop("spans"), removed_spans),
        "words",
    )
    return remove_spans(
        wrapped_docs, sentence_duplicates, window_duplicates, _to_char_spans
    )


def sentence_spans(
    word_offsets: list[int], min_sentences: int, min_words: int
) -> list[Span]:
    """Return the shortest word span starting at each sentence that meets both ``min_sentences`` and ``min_words``.

    If needed, an extra span extends to the end of the text so that every sentence is covered. The word
    minimum prevents stock phrases like "Yes. Thank you. Bye." from being flagged as duplicates.
    """
    ends = (
        bisect_left(word_offsets, start + min_words, idx + min_sentences)
        for idx, start in enumerate(word_offsets)
    )
    spans = [
        (start, word_offsets[end])
        for start, end in zip(word_offsets, ends)
        if end < len(word_offsets)
    ]
    if spans and spans[-1][1] < word_offsets[-1]:
        spans.append((spans[-1][0], word_offsets[-1]))
    return spans


def _build_outlines(min_sentences: int, min_words: int, batch: pa.Array) -> pa.Array:
    texts = list(map(hashed, batch.to_pylist()))
    spans = [
        sentence_spans(text.words_before, min_sentences, min_words) for text in texts
    ]
    return pa.StructArray.from_arrays(
        [build_passage_lists(texts, spans), build_stretch_lists(texts)],
        ["spans", "stretches"],
    )


def _to_char_spans(
    text: str, sentences: list[Span], windows: list[Span]
) -> tuple[list[Span], ...]:
    """Return character spans for the duplicate sentences and for the duplicate windows that do not overlap them."""
    sentences, char_offsets = merge_spans(sentences), find_word_offsets(text)
    surviving = [
        (start, end)
        for start, end in subtract_spans(windows, sentences)
        if end - start >= WINDOW_WORDS
    ]
    return tuple(
        [(char_offsets[start], char_offsets[end]) for start, end in spans]
        for spans in (sentences, surviving)
    )
