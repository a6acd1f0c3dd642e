"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Each stage consumes the previous stage's output, which is materialized before the next stage starts.
All stages except the last preserve the input columns. Null texts are treated as empty, null and duplicate
ids are allowed, extra columns pass through, and empty input yields empty output. No stage truncates
a text, regardless of its length.

The output folder contains the cleaned ``documents``, the packing manifest (``pieces``) and the token ``sequences``.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tickloom.llm.corpus import Corpus, build_packing_manifest, write_training_data
from tickloom.llm.documents import original_column, stash_columns, restore_columns
from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.secret_scan import scan_secrets
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.toxicity import drop_toxic
from tickloom.session import build_session
from tickloom.storage.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the models trained on the labels in ``sf_dir``.

    Scores are normalized per word, so a very long text is dropped only if its toxic content is dense. A text with
    no words scores the toxic fraction of the training text, and identical texts get the same prediction.
    If there are no labels, all documents are kept.
    """
    return drop_toxic(docs, Corpus(spark, sf_dir).toxicity_models())


def remove_repeated_chunks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove chunks of lines that duplicate an earlier occurrence, and drop documents left blank as a result.

    Null, blank and single-line texts of any length are kept. Rows with the same id and text get the same edits.
    """
    deduped_df = remove_repeated_lines(stash_columns(docs, "doc_id", "text"))
    return _with_updated_text(
        docs, deduped_df.filter((col("removed_chars") == 0) | col("text").rlike(r"\S"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Null and blank texts form one group.

    Duplicate rows are kept once. Every shingle contributes to the fingerprint, even in very long texts.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, using the ``source`` column as the document path if present. No documents are dropped.

    Null texts and texts without secrets are unchanged. There is no limit on the number of secrets per text.
    """
    path = col("source") if "source" in docs.columns else lit("")
    stashed_df = stash_columns(docs, "doc_id", "text", path.alias("path"))
    return _with_updated_text(
        docs, scan_secrets(stashed_df, Corpus(spark, sf_dir).secret_model(), "path")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a training sequence.

    A null or empty text becomes one piece containing only the EOS token. A very long text is split into full
    sequences plus a remainder. Duplicate rows are packed separately.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_chunks),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest."""
    return _apply_stages(STAGES, spark, sf_dir)


def export(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Like :func:`run`, but retain token ids and write the documents, manifest and sequences to ``output_dir``."""
    write_training_data(_apply_stages(STAGES[:-1], spark, sf_dir), output_dir)


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_updated_text(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` with the text from ``result_df``, recomputing ``n_chars`` where it changed."""
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(
            col("text") != original_column("text"), length
        ).otherwise(original_column("n_chars"))
    return restore_columns(result_df, **updates)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="new folder for the cleaned documents, their pieces and the sequences",
    )
    arguments = parser.parse_args()
    export(build_session(), arguments.data_dir, arguments.output)
