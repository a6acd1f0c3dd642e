"""Vectorised byte-pair encoding (BPE) merges on contiguous rank arrays.

Each word is stored as a row of tokens, with a parallel row of merge ranks for adjacent pairs. Each step
finds the lowest rank, merges that pair and updates the two neighbouring ranks. Words with the same
number of tokens are batched into one matrix and processed together.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import build_list_array, lengths_to_offsets, concat_ranges

# Scanning takes quadratic time, so longer words use a heap instead, which gives the same result.
SHORT_WORD_BYTES = 128

_NO_MERGE = 2**31 - 1


class MergeTable:
    """BPE merges as (left id, right id, merged id) in rank order, plus the initial token id of each byte.

    ``final_byte_ids`` are used for the last byte of a word.
    """

    def __init__(
        self,
        merges: Sequence[tuple[int, int, int]],
        byte_ids: Sequence[int],
        final_byte_ids: Sequence[int],
    ):
        rank_by_pair = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = pd.Index(list(rank_by_pair), dtype=np.int64)
        # get_indexer returns -1 for an unknown pair, which selects the trailing _NO_MERGE.
        self._pair_ranks = np.array([*rank_by_pair.values(), _NO_MERGE], np.int32)
        self._merged = np.array([merged for _, _, merged in merges], np.int32)
        self._byte_ids = np.array(byte_ids, np.int32)
        self._final_byte_ids = np.array(final_byte_ids, np.int32)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        joined = pc.binary_join(
            build_list_array(np.array([0, len(words)]), words.cast(pa.binary())), b""
        )[0]
        data = np.frombuffer(joined.as_py(), np.uint8)
        # Merged tokens are written in place, at the start of each word's range in the buffer.
        buffer = self._byte_ids[data]
        buffer[offsets[1:] - 1] = self._final_byte_ids[data[offsets[1:] - 1]]
        counts = self._merge_short_words(buffer, offsets, lengths)
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            tokens = self._merge_long_word(
                buffer[offsets[word_idx] : offsets[word_idx + 1]]
            )
            counts[word_idx] = len(tokens)
            buffer[offsets[word_idx] : offsets[word_idx] + len(tokens)] = tokens
        return build_list_array(
            lengths_to_offsets(counts), buffer[concat_ranges(offsets[:-1], counts)]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _merge_short_words(
        self, buffer: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge the short words in place, longest first, and return the token count of each."""
        counts = np.zeros(len(lengths), np.int64)
        max_width = lengths[lengths <= SHORT_WORD_BYTES].max(initial=0)
        active_words = np.empty(0, np.int64)
        # The last rank in each row is an end-of-word sentinel that never merges.
        tokens = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_tokens = buffer[offsets[new_words, None] + np.arange(width)]
            new_ranks = np.full_like(new_tokens, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            active_words = np.append(active_words, new_words)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack([ranks, new_ranks])

            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(active_words)), merge_pos] == _NO_MERGE
            counts[active_words[done]] = width
            buffer[offsets[active_words[done], None] + np.arange(width)] = tokens[done]
            active_words = active_words[~done]
            tokens, ranks = self._delete_boundaries(
                tokens[~done], ranks[~done], merge_pos[~done]
            )
        return counts

    def _delete_boundaries(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the token at ``merge_pos`` in each row with the next one, and update the ranks on both sides."""
        rows = np.arange(len(merge_pos))
        width = tokens.shape[1] - 1
        tokens[rows, merge_pos] = self._merged[ranks[rows, merge_pos]]
        keep_mask = np.ones(tokens.shape, bool)
        keep_mask[rows, merge_pos + 1] = False
        tokens = tokens[keep_mask].reshape(len(merge_pos), width)
        ranks = ranks[keep_mask].reshape(len(merge_pos), width)
        ranks[rows, merge_pos] = _NO_MERGE
        for left in (merge_pos - 1, merge_pos):
            row = np.flatnonzero((left >= 0) & (left < width - 1))
            column = left[row]
            ranks[row, column] = self._ranks(
                tokens[row, column], tokens[row, column + 1]
            )
        return tokens, ranks

    def _merge_long_word(self, symbols: np.ndarray) -> list[int]:
        """Merge one word using a linked list and a heap, in the same order as the scan: lowest rank, then leftmost."""
        end, tokens = len(symbols), symbols.tolist()
        ranks = [*self._ranks(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = int(self._merged[rank]), None
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            ranks[pos] = ranks[removed_pos] = _NO_MERGE
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = _NO_MERGE
                    if pair in self._pairs:
                        ranks[left] = int(self._pair_ranks[self._pairs.get_loc(pair)])
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]
