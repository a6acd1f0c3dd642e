"""Contract tests for all document operators: nulls, duplicates, extreme texts and pass-through columns."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.support import table
from tests.support import collect_sorted_rows
from tickloom.llm.bpe import decode_documents, encode_documents
from tickloom.llm.chat import format_chats
from tickloom.llm.documents import bounded_sample
from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.packing import split_into_pieces, pack_pieces
from tickloom.llm.quality import apply_quality_rules
from tickloom.llm.secret_scan import scan_secrets
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.substring_dedup import remove_repeated_sentences
from tickloom.llm.toxicity import score_toxicity
from tickloom.storage.workspace import materialize

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "own:text",
    "sort_id",
    "text_hash",
    "fingerprint",
    "spans",
    "values",
    "item",
    "label",
    "n_lines",
    "a.`b",
)


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [
        None,
        "",
        " \n\t",
        "x" * 300_000,
        "word. " * 100_000,
        "a=" * 50_000,
        "\n" * 100_000,
        "twice\nover",
    ]
    docs = table(
        spark,
        "doc_id long, text string",
        [*enumerate(texts), (7, texts[7]), (None, "no id"), (None, None)],
    )
    invalid_utf8_df = spark.sql("SELECT 9L, cast(X'61FF62' AS string)")
    return materialize(
        docs.union(invalid_utf8_df).select(
            "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
        ),
        "odd",
    )


@pytest.fixture(scope="module")
def operators(vocabulary, toxicity_models, secret_model):
    def pack_documents(docs):
        return pack_pieces(
            split_into_pieces(encode_documents(docs, vocabulary).drop("text"))
        ).where("piece = 0")

    return {
        "simhash": drop_near_duplicates,
        "packing": pack_documents,
        "quality": lambda docs: apply_quality_rules(
            docs.withColumn("KEPT", lit("replaced")), []
        ),
        "lines": remove_repeated_lines,
        "tokens": lambda docs: decode_documents(
            encode_documents(docs, vocabulary), vocabulary
        ),
        "toxicity": lambda docs: score_toxicity(
            docs.withColumn("score", lit("replaced")), toxicity_models
        ),
        "sentences": remove_repeated_sentences,
        "secrets": lambda docs: scan_secrets(docs, secret_model),
    }


@pytest.mark.parametrize(
    "name",
    [
        "simhash",
        "packing",
        "quality",
        "lines",
        "tokens",
        "toxicity",
        "sentences",
        "secrets",
    ],
)
def test_handles_edge_case_rows_and_empty_input(operators, odd_docs, name):
    result_df = materialize(operators[name](odd_docs), "result")
    # SimHash keeps one of the five blank texts and one of the duplicate rows.
    expected_count = 7 if name == "simhash" else 12
    assert (
        collect_sorted_rows(
            result_df,
            *(f"`{column.replace('`', '``')}`" for column in CONFLICTING_COLUMNS),
        )
        == [("mine",) * len(CONFLICTING_COLUMNS)] * expected_count
    )
    empty_df = operators[name](odd_docs.limit(0))
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize("name", ["quality", "toxicity", "secrets"])
def test_nested_struct_fields_are_selectable_after_scan(operators, odd_docs, name):
    docs = materialize(
        odd_docs.where("doc_id = 1").withColumn(
            "meta", expr("(1 AS a, 2 AS b, 3 AS c)")
        ),
        "nested",
    )
    result_df = operators[name](docs)
    assert result_df.select("meta.a", "meta.c", result_df.columns[-1]).first()[:2] == (
        1,
        3,
    )


def test_quality_secrets_and_chats_avoid_python_udfs_and_scans_avoid_shuffles(
    operators, odd_docs
):
    def get_physical_plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    turns_df = odd_docs.selectExpr(
        "doc_id AS conv_id", "0 AS turn", "'user' AS role", "text"
    )
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(format_chats(turns_df, {}))
    )
    for name in ("quality", "secrets"):
        assert not re.search(
            "Python|Pandas|Arrow|Exchange", get_physical_plan(operators[name](odd_docs))
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sampled_rows = collect_sorted_rows(bounded_sample(spark.range(5000), 100))
    assert len(sampled_rows) == 100 and sampled_rows == collect_sorted_rows(
        bounded_sample(spark.range(5000).repartition(7), 100)
    )
