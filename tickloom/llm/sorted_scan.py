"""Find word pairs at edit distance one in a sorted list, using dynamic programming over shared prefixes.

The edit distance matrix of a candidate against a query has one row per code point of the candidate. Adjacent
words in a sorted list share a prefix, so the rows for that prefix are reused and only the rest are computed. Once
every cell in a row exceeds one edit, the whole range of words with that prefix is skipped.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, product

# With a maximum distance of one, only three cells per row matter: the distances from the candidate prefix to the
# query prefixes that are one shorter, equal in length and one longer. Capping distances at two gives 27 possible bands.
_BANDS = list(product(range(3), repeat=3))
_EQUAL_PREFIXES = _BANDS.index((1, 0, 1))
_OUT_OF_REACH = _BANDS.index((2, 2, 2))


def _next_band(band: tuple[int, int, int], mismatches: tuple[bool, bool, bool]) -> int:
    """Return the next row's band index, given whether the new code point differs from the last of each query prefix."""
    shorter = min(band[0] + mismatches[0], band[1] + 1, 2)
    same_length = min(band[1] + mismatches[1], band[2] + 1, shorter + 1, 2)
    return _BANDS.index(
        (shorter, same_length, min(band[2] + mismatches[2], same_length + 1, 2))
    )


_BAND_TRANSITIONS = [
    {
        mismatches: _next_band(band, mismatches)
        for mismatches in product((False, True), repeat=3)
    }
    for band in _BANDS
]


def find_one_edit_pairs(words: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Yield the index pairs (i, j), with i < j, of sorted, distinct ``words`` that differ by exactly one edit."""
    prefix_lengths = [0, *(common_prefix_length(*pair) for pair in pairwise(words))]
    range_ends = _next_smaller_indices(prefix_lengths)
    for i, query in enumerate(words):
        padded = ("", *query, "", "", "")
        rows = [_EQUAL_PREFIXES] * (len(query) + 1)
        j = i + 1
        while j < len(words):
            if prefix_lengths[j] >= len(rows):
                j = range_ends[j]
                continue
            del rows[prefix_lengths[j] + 1 :]
            if _extend(rows, words[j], padded):
                length_diff = len(query) - len(words[j])
                if abs(length_diff) <= 1 and _BANDS[rows[-1]][length_diff + 1] == 1:
                    yield i, j
            j += 1


def common_prefix_length(word: str, other: str) -> int:
    """Return the length of the longest common prefix."""
    for i, (char, other_char) in enumerate(zip(word, other)):
        if char != other_char:
            return i
    return min(len(word), len(other))


def _extend(rows: list[int], candidate: str, padded: Sequence[str]) -> bool:
    """Append the candidate's remaining rows while they stay within one edit, and return whether all of them do."""
    band, depth = rows[-1], len(rows) - 1
    while depth < len(candidate):
        char = candidate[depth]
        band = _BAND_TRANSITIONS[band][
            char != padded[depth], char != padded[depth + 1], char != padded[depth + 2]
        ]
        if band == _OUT_OF_REACH:
            return False
        rows.append(band)
        depth += 1
    return True


def _next_smaller_indices(values: Sequence[int]) -> list[int]:
    """Return the index of the next smaller value for each position, or ``len(values)`` if there is none."""
    next_smaller = [len(values)] * len(values)
    stack = []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            next_smaller[stack.pop()] = i
        stack.append(i)
    return next_smaller
