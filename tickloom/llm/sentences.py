"""Sentence and word tokenization. Passages are addressed by word index and compared by a digest of their words."""

import re
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

from xxhash import xxh3_64_digest, xxh3_128_digest

HASH_BYTES = 8

# Kana and ideographs, each of which counts as a word.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
_CJK_PATTERN = re.compile(f"[{_CJK_RANGES}]")
_WORD_PATTERN = re.compile(rf"[^\s{_CJK_RANGES}]+|\S")

# Matches a newline, or terminal punctuation with any closing quotes and brackets, plus the trailing whitespace.
# Full-width punctuation needs no trailing whitespace, since those scripts do not use spaces.
_SENTENCE_END_PATTERN = re.compile(
    r"""[\n.!?…。！？](?:(?<=\n)|["'”’»)\]]*+(?=\s)|(?<=[。！？])[」』”’）]*+)\s*"""
)


class HashedText(NamedTuple):
    """A text's concatenated word ``hashes``, and the word offset of each sentence followed by the total word count."""

    hashes: bytes
    words_before: list[int]

    def digest(self, start: int, end: int) -> bytes:
        """Return a 128-bit digest of the words in [start, end), ignoring the whitespace between them."""
        return xxh3_128_digest(self.hashes[start * HASH_BYTES : end * HASH_BYTES])


def hashed(text: str) -> HashedText:
    tokenize = (
        str.split
        if text.isascii() or not _CJK_PATTERN.search(text)
        else _WORD_PATTERN.findall
    )
    sentences = [
        tokenize(text[start:end])
        for start, end in pairwise(_find_sentence_boundaries(text))
    ]
    hashes = b"".join(
        map(xxh3_64_digest, map(str.encode, chain.from_iterable(sentences)))
    )
    return HashedText(hashes, [0, *accumulate(map(len, sentences))])


def find_word_offsets(text: str) -> list[int]:
    """Return the character offset of each word, followed by the length of the text."""
    word_matches = chain.from_iterable(
        _WORD_PATTERN.finditer(text, *span)
        for span in pairwise(_find_sentence_boundaries(text))
    )
    return [*map(re.Match.start, word_matches), len(text)]


def _find_sentence_boundaries(text: str) -> list[int]:
    start = len(text) - len(text.lstrip())
    boundaries = [
        start,
        *map(re.Match.end, _SENTENCE_END_PATTERN.finditer(text, start)),
    ]
    return boundaries if boundaries[-1] == len(text) else [*boundaries, len(text)]
