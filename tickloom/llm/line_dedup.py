"""Deduplicate blocks of lines, such as menus, licence headers and quoted mail, using content-defined chunking.

A chunk boundary is placed after each line where a rolling hash over the last few lines has a local minimum.
Boundaries depend only on nearby lines, so a repeated block produces the same chunks wherever it appears.
Only the edges of a block, and very short blocks, are chunked differently depending on context. To catch these,
a second pass checks short runs of the lines that remain after duplicate chunks are removed.

Lines are split and hashed with built-in functions. Block content is fetched only for duplicate hashes.
"""

import re
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline_outer, size, split, xxhash64

from tickloom.functions.arrays import evaluate_once
from tickloom.llm.documents import DOCUMENT_KEY, wrap_documents
from tickloom.llm.repeats import (
    Span,
    flag_duplicate_occurrences,
    remove_spans,
    collect_spans_by_document,
)
from tickloom.relational.joins import apply_bloom_filter, lookup_join
from tickloom.storage.workspace import materialize, materialize_with_metrics

WINDOW_LINES = 2
MIN_LINES = 2
MAX_LINES = 16

_POSITION_KEY = [*DOCUMENT_KEY, "start"]
# A minimum-length chunk is also a run, so the key includes is_chunk to keep it from matching itself.
_HASH_KEY = ["is_chunk", "hash"]
_BLANK_LINES = re.compile(r"\s*(?:\Z|\n)|")


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    min_lines: int = MIN_LINES,
    max_lines: int = MAX_LINES,
) -> DataFrame:
    """Remove every block of ``min_lines`` or more lines that is byte-identical to an earlier one in the corpus.

    The 'chunk' pass removes duplicate chunks (see :func:`split_into_line_chunks`). The 'lines' pass then removes
    duplicate runs of ``min_lines`` from the remaining lines. See :func:`remove_spans` for the output columns.

    Only lines containing a letter or digit are counted. Other lines are removed if they fall inside a block, as are
    blank lines that follow it, so trailing braces and horizontal rules are preserved. A single line is never
    removed, so null, blank and one-line texts of any length are unchanged. Rows with the same id and text are
    treated as one document and get the same result.
    """
    wrapped_docs = wrap_documents(docs)
    boundaries = _find_chunk_boundaries(
        wrapped_docs, window_lines, min_lines, max_lines
    )
    runs_sql = _line_runs_sql(min_lines)
    block_hashes = materialize(
        _explode_blocks(boundaries, f"concat({_CHUNKS_SQL}, {runs_sql})").drop(
            "content", "end"
        ),
        "line-hashes",
    )
    duplicate_hashes, (n_hashes,) = materialize_with_metrics(
        _find_duplicate_hashes(block_hashes), "recurring", count("*")
    )
    chunk_spans = _find_duplicate_block_spans(
        apply_bloom_filter(
            _explode_blocks(boundaries, _CHUNKS_SQL),
            duplicate_hashes,
            _HASH_KEY,
            n_hashes,
        ),
        "chunk",
    )

    # A run inside a removed chunk also appears in that chunk's first occurrence, so skipping it misses no duplicates.
    removed_chunks = chunk_spans.selectExpr(
        *DOCUMENT_KEY, "explode(chunk.start) AS within"
    )
    candidate_runs = apply_bloom_filter(
        block_hashes.filter("NOT is_chunk"), duplicate_hashes, _HASH_KEY, n_hashes
    )
    remaining_runs = materialize(
        lookup_join(
            candidate_runs, removed_chunks, [*DOCUMENT_KEY, "within"], "left_anti"
        ),
        "remaining-runs",
    )
    runs_to_verify = lookup_join(
        remaining_runs, _find_duplicate_hashes(remaining_runs), _HASH_KEY, "left_semi"
    ).select(_POSITION_KEY)
    runs_to_verify, (n_runs,) = materialize_with_metrics(
        runs_to_verify, "undecided-runs", count("*")
    )
    run_spans = _find_duplicate_block_spans(
        apply_bloom_filter(
            _explode_blocks(boundaries, runs_sql), runs_to_verify, _POSITION_KEY, n_runs
        ),
        "lines",
    )
    return remove_spans(wrapped_docs, chunk_spans, run_spans, _to_char_spans)


def split_into_line_chunks(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    min_lines: int = MIN_LINES,
    max_lines: int = MAX_LINES,
) -> DataFrame:
    """Return one row per chunk with the document key, the line range [``start``, ``end``) and its ``content``.

    The rolling hash spans ``window_lines``. Chunks have at least ``min_lines`` lines and about twice as many on
    average. A longer range with no local minimum is split every ``max_lines``.
    """
    chunks = _explode_blocks(
        _find_chunk_boundaries(
            wrap_documents(docs), window_lines, min_lines, max_lines
        ),
        _CHUNKS_SQL,
    )
    return chunks.select(*_POSITION_KEY, "end", "content")


def _find_chunk_boundaries(
    wrapped_docs: DataFrame, window_lines: int, min_lines: int, max_lines: int
) -> DataFrame:
    """Return each document's ``lines``, the indices of its ``counted`` lines, and ``cuts`` as offsets into ``counted``."""
    if not 1 <= window_lines <= 64 or not 2 <= min_lines <= max_lines:
        raise ValueError(
            "the window needs 1 to 64 lines, and a chunk from two lines up to max_lines"
        )
    # Cyclic polynomial hash (Buzhash): each step rotates the hashes in the window by one more bit.
    lagged_hashes = (
        f"coalesce(get(hashes, at - {lag}), 0)" for lag in range(window_lines)
    )
    rolling_hash = " ^ ".join(
        f"({line_hash} << {lag} | {line_hash} >>> {64 - lag})"
        for lag, line_hash in enumerate(lagged_hashes)
    )
    neighbour_offsets = (offset for offset in range(1 - min_lines, min_lines) if offset)
    is_minimum = " AND ".join(
        f"get(rolling, cut - 1) < get(rolling, cut - 1 + {offset})"
        for offset in neighbour_offsets
    )
    is_boundary = f"cut IN (0, size(rolling)) OR cut <= size(rolling) - {min_lines} AND {is_minimum}"
    split_limit = f"coalesce(get(minima, at + 1) - {min_lines}, cut)"
    column_exprs = {
        "hashes": "transform(counted, line -> xxhash64(lines[line]))",
        "rolling": f"transform(hashes, (hash, at) -> {rolling_hash})",
        "minima": f"filter(sequence(0, size(rolling)), cut -> {is_boundary})",
        "cuts": f"flatten(transform(minima, (cut, at) -> sequence(cut, {split_limit}, {max_lines})))",
    }
    counted_sql = r"filter(sequence(0, size(lines) - 1), line -> lines[line] RLIKE r'[\p{L}\p{N}]')"
    df = wrapped_docs.select(
        *DOCUMENT_KEY, evaluate_once(split("text", "\n")).alias("lines")
    )
    df = df.withColumn("counted", evaluate_once(F.expr(counted_sql))).filter(
        size("counted") >= min_lines
    )
    for name, expr in column_exprs.items():
        df = df.withColumn(name, evaluate_once(F.expr(expr)))
    return df


def _block_sql(first: str, stop: str, is_chunk: bool, chunk_start: str = "NULL") -> str:
    """Build SQL for the block of counted lines [``first``, ``stop``), tagged with the start of its enclosing chunk."""
    start = f"counted[{first}]"
    end = f"counted[{stop} - 1] + 1"
    return f"""named_struct('start', {start}, 'end', {end}, 'is_chunk', {is_chunk}, 'within', int({chunk_start}),
        'content', array_join(slice(lines, {start} + 1, {end} - {start}), '\\n'))"""


_CHUNKS_SQL = f"transform(slice(cuts, 2, size(cuts)), (stop, at) -> {_block_sql('cuts[at]', 'stop', True)})"


def _line_runs_sql(length: int) -> str:
    """Build SQL for all runs of ``length`` counted lines, ordered by the chunk they start in."""
    run_sql = _block_sql(
        "head",
        f"head + {length}",
        False,
        f"if(head + {length} <= stop, counted[cuts[at]], NULL)",
    )
    starts_sql = f"sequence(cuts[at], least(stop - 1, size(counted) - {length}))"
    return f"flatten(transform(slice(cuts, 2, size(cuts)), (stop, at) -> transform({starts_sql}, head -> {run_sql})))"


def _explode_blocks(boundaries: DataFrame, blocks_sql: str) -> DataFrame:
    return boundaries.select(
        *DOCUMENT_KEY, inline_outer(F.expr(blocks_sql))
    ).withColumn("hash", _hash_of("content"))


def _hash_of(content: str) -> Column:
    return xxhash64(content)


def _find_duplicate_hashes(block_hashes: DataFrame) -> DataFrame:
    return block_hashes.groupBy(_HASH_KEY).count().filter("count > 1").select(_HASH_KEY)


def _find_duplicate_block_spans(blocks: DataFrame, name: str) -> DataFrame:
    """Return, per document, the spans of the ``blocks`` whose content duplicates an earlier block."""
    flagged = flag_duplicate_occurrences(
        materialize(blocks.drop("is_chunk", "within"), "contents"), ["hash", "content"]
    )
    return collect_spans_by_document(flagged.filter("is_later"), name)


def _to_char_spans(text: str, *passes: list[Span]) -> tuple[list[Span], ...]:
    """Convert line spans to character spans, extending each over any trailing blank lines."""
    line_offsets = [0, *accumulate(len(line) + 1 for line in text.split("\n"))]
    return tuple(
        [
            (line_offsets[start], _BLANK_LINES.match(text, line_offsets[end]).end())
            for start, end in spans
        ]
        for spans in passes
    )
