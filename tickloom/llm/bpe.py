"""Encode and decode documents with a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

The file defines normalisation and pre-tokenisation; BPE merges are then applied to each word using rank arrays
(:mod:`tickloom.llm.merges`). Encoding and decoding each take a single scan with no shuffle.
"""

import json
import os
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, make_valid_utf8
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    batch_udf,
    flat_map,
    build_list_array,
    lengths_to_offsets,
    flatten_list_array,
)
from tickloom.llm.documents import clean_text
from tickloom.llm.merges import MergeTable

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "word_bpe_49k.json"

# In the byte-level alphabet, printable Latin-1 bytes map to themselves and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_SYMBOL = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _UNPRINTABLE_BYTES.index(byte))
    for byte in range(256)
]
_SYMBOL_TO_BYTE = {ord(symbol): byte for byte, symbol in enumerate(_BYTE_TO_SYMBOL)}

# Preprocessing used by vocabularies with an end-of-word suffix: lowercase the text and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_MAX_LATIN_CODE_POINT = 0x24F

# This byte never occurs in valid UTF-8, so it distinguishes a special token from a word with the same text.
_SPECIAL_TOKEN_MARKER = b"\xff"


def resolve_vocabulary_path(path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the path of the default vocabulary in ``TOKENIZER_DIR``."""
    if not path and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_VOCABULARY}"
        )
    return path or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY)


class Vocabulary:
    """A BPE vocabulary that encodes and decodes batches. The file is read once, on the driver."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        _check_supported(config)
        model = config["model"]
        token_to_id = config["model"]["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in merge_pairs
            ],
            [token_to_id[symbol] for symbol in _BYTE_TO_SYMBOL],
            [token_to_id[symbol + self._word_end] for symbol in _BYTE_TO_SYMBOL],
        )

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_words = pa.array(
            [_SPECIAL_TOKEN_MARKER + token.encode() for token in special_tokens],
            pa.binary(),
        )
        self._special_ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], pa.list_(pa.int32())
        )
        self._splitter = _PreTokenizer(config, list(special_tokens))

        # Without a decoder, tokens are emitted verbatim and joined with spaces.
        self._separator = b"" if config["decoder"] else b" "
        id_to_bytes = {
            token_id: _symbols_to_bytes(token) if config["decoder"] else token.encode()
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._spelling = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Special tokens are recognised, but none are added."""
        return flat_map(
            self._splitter.runs(texts),
            lambda segments: flat_map(self._splitter.words(segments), self._word_ids),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null and unknown ids are skipped."""
        offsets, ids = flatten_list_array(id_lists)
        is_in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._spelling))
        )
        tokens = self._spelling.take(pc.if_else(is_in_range, ids, None))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        return pc.binary_join(build_list_array(offsets, tokens), self._separator)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        special_indices = pc.index_in(words, self._special_words)
        indices = pc.coalesce(
            special_indices,
            pa.array(np.arange(len(words), dtype=np.int32) + len(self._special_ids)),
        )
        return pa.concat_arrays([self._special_ids, self._merges.encode(words)]).take(
            indices
        )


def encode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the untruncated token ids of ``text`` (empty for null or empty text). All rows are preserved."""
    return docs_df.withColumn(
        "ids",
        batch_udf(docs_df.sparkSession, vocabulary.encode, "array<int>")(clean_text()),
    )


def decode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids`` (empty for null). Invalid UTF-8 is replaced with U+FFFD."""
    decoded_bytes = batch_udf(docs_df.sparkSession, vocabulary.decode, "binary")(
        coalesce("ids", array())
    )
    return docs_df.withColumn("decoded", make_valid_utf8(decoded_bytes.cast("string")))


class _PreTokenizer:
    """Splits texts into UTF-8 encoded words. BPE merges never cross word boundaries."""

    def __init__(self, config: dict, special_tokens: list[str]):
        # Only the normaliser and pre-tokeniser are needed; loading the full model would retain tens of megabytes.
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model_config))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._specials = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        )
        self._drops_white_space = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not any(re.search(r"\s", token) for token in special_tokens)
        )

    def runs(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into segments that can be encoded independently."""
        if self._drops_white_space:
            return pc.ascii_split_whitespace(texts)
        return build_list_array(np.arange(len(texts) + 1), texts)

    def words(self, segments: pa.Array) -> pa.ListArray:
        """Split each segment from :meth:`runs` into words."""
        if not self._drops_white_space:
            return self._any_words(segments)
        is_latin = pc.match_substring_regex(
            segments, f"^[!-~¡-{chr(_MAX_LATIN_CODE_POINT)}]*$"
        )
        for token in self._specials:
            is_latin = pc.and_not(is_latin, pc.match_substring(segments, token))
        needs_fallback = pc.invert(is_latin)
        words = pa.concat_arrays(
            [
                self._latin_words(segments.filter(is_latin)),
                self._any_words(segments.filter(needs_fallback)),
            ]
        )
        return words.take(pc.sort_indices(pc.sort_indices(needs_fallback)))

    def _latin_words(self, segments: pa.Array) -> pa.ListArray:
        """Fast path for Latin script, which is already in NFC and is stable across Unicode versions."""
        joined_text = "\n".join([*segments.to_numpy(zero_copy_only=False), ""]).lower()
        matches = pa.array(
            re.findall(rf"\n|{_to_latin_pattern(_WORD_PATTERN)}", joined_text),
            pa.binary(),
        )
        is_word = pc.not_equal(matches, b"\n")
        line_ends = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
        return build_list_array(
            np.append(0, line_ends - np.arange(len(segments))), matches.filter(is_word)
        )

    def _any_words(self, segments: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._split(segment) for segment in segments.to_pylist()],
            pa.list_(pa.binary()),
        )

    def _split(self, segment: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._special.split(segment)):
            if index % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words.extend(
                    _symbols_to_bytes(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                )
        return words


def _to_latin_pattern(pattern: str) -> str:
    """Adapt ``pattern`` for :mod:`re` by expanding each Unicode category to the characters in lowercased Latin text."""
    latin_chars = "".join(map(chr, range(_MAX_LATIN_CODE_POINT + 1))).lower()

    def expand_category(match: re.Match) -> str:
        return "".join(
            char
            for char in latin_chars
            if unicodedata.category(char).startswith(match[1])
        )

    return re.sub(r"\\p\{(\w)\}", expand_category, pattern)


def _symbols_to_bytes(symbols: str) -> bytes:
    return symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")


def _check_supported(config: dict) -> None:
    model = config["model"]
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "symbols that are not bytes": "ByteLevel"
        not in json.dumps(config["pre_tokenizer"]),
        "a decoder other than ByteLevel": config["decoder"]
        and config["decoder"]["type"] != "ByteLevel",
        "added tokens that are not matched as they stand": any(
            any(map(token.get, token_options))
            or token["normalized"]
            and config["normalizer"]
            for token in config["added_tokens"]
        ),
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
    }
    if any(unsupported.values()):
        raise ValueError(
            f"the vocabulary uses {', '.join(name for name, used in unsupported.items() if used)}"
        )
