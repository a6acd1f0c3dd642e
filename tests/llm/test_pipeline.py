"""Tests for the corpus pipeline and predefined queries. The injected texts and the access key are synthetic."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import (
    inject_toxic_words,
    collect_sorted_by_id,
    documents,
    random_text,
    table,
)
from tests.support import collect_sorted_rows
from tickloom.llm import queries
from tickloom.llm.corpus import Corpus
from tickloom.storage.workspace import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, secrets string, row string"
FAKE_ACCESS_KEY = "AKIA" + "Q7ZT2MXK4WB9RD3H"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> Corpus:
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: (
            inject_toxic_words(rng, random_text(rng))
            if doc_id % 8 == 0
            else random_text(rng)
        )
        for doc_id in range(400)
    }
    shared_block = random_text(rng, 30)
    single_line = random_text(rng, 100).replace("\n", " ")
    texts |= {
        400: texts[1],
        401: f"{random_text(rng)}\n{shared_block}",
        402: f"{random_text(rng, 40)}\n{shared_block}",
        403: single_line,
        404: single_line + " more",
        405: f"{random_text(rng)} {FAKE_ACCESS_KEY} {random_text(rng)}",
        406: None,
        407: "",
        None: random_text(rng, 400),
    }
    rows = [
        (
            doc_id,
            text,
            None,
            None,
            None if text is None else len(text),
            "mine",
            "mine",
            "mine",
        )
        for doc_id, text in texts.items()
    ]
    table(spark, DOCUMENT_SCHEMA, rows + rows[:3]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(300)]
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return Corpus(spark, str(corpus_dir))


def test_each_stage_transforms_documents_and_run_chains_all_stages(
    spark, corpus, tokenizer
):
    docs_df, texts_by_stage = corpus.documents(), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus.folder), name)
        assert docs_df.dtypes == corpus.documents().dtypes
        assert set(
            collect_sorted_rows(
                docs_df, "n_chars <=> length(text)", "score", "secrets", "row"
            )
        ) == {(True, *["mine"] * 3)}
        texts_by_stage[name] = dict(collect_sorted_rows(docs_df, "doc_id", "text"))

    non_toxic, line_deduped, near_deduped, redacted = texts_by_stage.values()
    assert set(range(408)) - set(non_toxic) == set(range(0, 400, 8))
    assert {
        doc_id for doc_id, text in non_toxic.items() if line_deduped.get(doc_id) != text
    } == {400, 402}
    assert 400 not in line_deduped
    assert set(line_deduped) - set(near_deduped) == {
        404,
        407,
    } and docs_df.count() == len(near_deduped)
    assert redacted == {
        **near_deduped,
        405: near_deduped[405].replace(FAKE_ACCESS_KEY, "[REDACTED]"),
    }

    expected = set()
    for doc_id, text in redacted.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected |= {
            (doc_id, start, zlib.crc32(token_ids[start : start + 4096]))
            for start in range(0, len(token_ids), 4096)
        }
    pieces = collect_sorted_rows(
        corpus_pipeline.run(spark, corpus.folder), "doc_id", "start", "ids_crc32"
    )
    assert set(pieces) == expected and len(pieces) == len(expected) > len(redacted)


def test_sequences_can_be_rebuilt_from_exported_tables(
    spark, corpus, tokenizer, folder
):
    corpus_pipeline.export(spark, corpus.folder, folder)
    output = Corpus(spark, folder)
    texts = dict(collect_sorted_rows(output.documents(), "doc_id", "text"))
    rebuilt = defaultdict(list)
    assert (
        not any(FAKE_ACCESS_KEY in (text or "") for text in texts.values())
        and "[REDACTED]" in texts[405]
    )

    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    pieces = collect_sorted_rows(
        output.table("pieces"),
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    for sequence_id, offset, doc_id, start, length, checksum in pieces:
        piece = token_ids[doc_id][start : start + length]
        assert (
            offset == len(rebuilt[sequence_id])
            and zlib.crc32(np.array(piece, "<u4")) == checksum
        )
        rebuilt[sequence_id] += piece
    assert (
        dict(collect_sorted_rows(output.table("sequences"), "sequence_id", "ids"))
        == rebuilt
    )
    assert sum(map(len, rebuilt.values())) == sum(map(len, token_ids.values()))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, corpus, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, corpus.documents().limit(0), corpus.folder
        ).collect()
        == []
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_processes_long_text_without_truncation(spark, corpus, tokenizer, stage):
    rng = random.Random(2)
    long_text = random_text(rng, 10_000)
    block = random_text(rng, 8)
    texts, expected = {
        "toxicity": (
            [
                long_text,
                long_text
                + "".join(
                    inject_toxic_words(rng, random_text(rng, 1)) for _ in range(10_000)
                ),
            ],
            [long_text],
        ),
        "line_dedup": ([block, f"{long_text}\n{block}"], [block, f"{long_text}\n"]),
        "simhash_near_dedup": (
            [long_text, f"{long_text} more", long_text + block * 999],
            [long_text, long_text + block * 999],
        ),
        "secret_scans": (
            [f"{long_text} {FAKE_ACCESS_KEY}"],
            [f"{long_text} [REDACTED]"],
        ),
        "best_fit_packing": ([long_text], None),
    }[stage]
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, documents(spark, texts), corpus.folder
    )
    if expected:
        assert [row.text for row in collect_sorted_by_id(result_df)] == expected
    else:
        assert collect_sorted_rows(result_df, "sum(length)") == [
            (len(tokenizer.encode(long_text, add_special_tokens=False)) + 1,)
        ]


def test_sample_token_digests_match_tokenizer_library(spark, data_root, tokenizer):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in collect_sorted_by_id(Corpus(spark, f"{data_root}/sf0.001").documents()):
        token_ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                row.doc_id,
                len(token_ids),
                sha256_hex(" ".join(map(str, token_ids))),
                sha256_hex(decoded),
            )
        )
    assert (
        collect_sorted_rows(queries.token_digests(spark, f"{data_root}/sf0.001"))
        == expected
    )


def test_sample_toxicity_recall_and_false_positive_rate_on_held_out_labels(
    spark, data_root
):
    scores_df = queries.toxicity_scores(spark, f"{data_root}/sf0.1")
    labeled_rows = scores_df.join(
        Corpus(spark, f"{data_root}/sf0.1").table("labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in labeled_rows
    )
    toxic_predictions = [
        row.predicted for row in labeled_rows if row.held_out and row.toxic
    ]
    non_toxic_predictions = [
        row.predicted for row in labeled_rows if row.held_out and not row.toxic
    ]
    assert np.mean(toxic_predictions) > 0.85 and np.mean(non_toxic_predictions) < 0.01


def test_sample_quality_verdicts_match_labels(spark, data_root):
    verdicts_df = queries.quality_verdicts(spark, f"{data_root}/sf0.01").filter(
        "NOT base_failed"
    )
    labeled_rows = verdicts_df.join(
        Corpus(spark, f"{data_root}/sf0.01").table("labels"), "doc_id"
    ).collect()
    assert np.mean([row.kept == bool(row.quality) for row in labeled_rows]) > 0.98
