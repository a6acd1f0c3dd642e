import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import collect_sorted_by_id, documents, random_text, table
from tests.support import collect_sorted_rows
from tickloom.llm.bpe import (
    Vocabulary,
    decode_documents,
    encode_documents,
    resolve_vocabulary_path,
)
from tickloom.llm.merges import SHORT_WORD_BYTES

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's THEY'LL 'S ''s ?'t don't",
    "ΟΔΟΣ İstanbul STRAẞE ǅ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}",
    "a\x1cb\x85c\xa0d\N{MONGOLIAN VOWEL SEPARATOR}e\N{LINE SEPARATOR}f\0g",
    "12345 ½ ² 3.14 x86_64",
    "日本語のテキスト。 한국어 🙂🙂",
    "a<|endoftext|>b <|startoftext|><|endoftext|>. <|ENDOFTEXT|> <|endoftext",
    "a" * SHORT_WORD_BYTES + " " + "a" * (SHORT_WORD_BYTES + 1) + " " + "!" * 1001,
    "".join(random.Random(1).choices("etaoinsré", k=20_000)),
]


def reference_token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.fixture(scope="module")
def byte_level() -> str:
    return str(Path(resolve_vocabulary_path()).with_name("byte_bpe_50k.json"))


def test_encode_and_decode_match_reference_tokenizer(spark, vocabulary, tokenizer):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(2), 300)]
    actual = collect_sorted_by_id(
        decode_documents(
            encode_documents(documents(spark, [*texts, None]), vocabulary), vocabulary
        )
    )
    expected = reference_token_ids(tokenizer, [*texts, ""])
    assert [row.ids for row in actual] == expected
    assert [row.decoded for row in actual] == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_common_script_characters_match_reference_tokenizer(vocabulary, tokenizer):
    texts = [
        f"{character} a{character}b.{character}'{character}1"
        for character in map(chr, range(0x3100))
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        tokenizer, texts
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("aeinrst' .É"), max_size=5))
def test_arbitrary_batches_match_reference_tokenizer(vocabulary, tokenizer, texts):
    assert vocabulary.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(tokenizer, texts)


def test_byte_level_vocabulary_round_trips_text(spark, byte_level):
    byte_vocab = Vocabulary(byte_level)
    actual = collect_sorted_by_id(
        decode_documents(
            encode_documents(documents(spark, EDGE_CASE_TEXTS), byte_vocab), byte_vocab
        )
    )
    assert [row.ids for row in actual] == reference_token_ids(
        Tokenizer.from_file(byte_level), EDGE_CASE_TEXTS
    )
    assert [row.decoded for row in actual] == EDGE_CASE_TEXTS


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = table(
        spark, "doc_id long, ids array<int>", enumerate([None, [0, None, -1, 10**6, 1]])
    )
    assert collect_sorted_rows(
        decode_documents(ids_df, vocabulary), "doc_id", "decoded"
    ) == [(0, ""), (1, '! "')]


def test_rejects_vocabulary_with_unsupported_options(tmp_path):
    spec = json.loads(Path(resolve_vocabulary_path()).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(str(tmp_path / "random.json"))
