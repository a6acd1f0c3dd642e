"""Access to a training text corpus, plus the standard models and outputs shared by queries and the pipeline."""

from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.functions.arrays import evaluate_fields_once
from tickloom.llm.batches import batch_udf, flatten_list_array
from tickloom.llm.bpe import Vocabulary, resolve_vocabulary_path
from tickloom.llm.documents import clean_text
from tickloom.llm.packing import (
    CAPACITY,
    END_OF_DOCUMENT,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tickloom.llm.secret_features import load_dictionary_words
from tickloom.llm.secret_scan import SecretModel, train_secret_model
from tickloom.llm.seed_findings import generate_seed_findings
from tickloom.llm.toxicity import ToxicityModel, train_toxicity
from tickloom.sources.tables import Tables, repartition_for_parallelism
from tickloom.storage.files import FileSystem
from tickloom.storage.workspace import materialize

FOLDS, HELD_OUT_FOLD = 4, 2


@dataclass(frozen=True)
class Corpus:
    """The tables in ``folder``, each stored as a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def documents(self) -> DataFrame:
        return repartition_for_parallelism(
            self.table("documents"), self._path("documents")
        )

    def toxicity_models(self) -> ToxicityModel:
        """Train the toxicity language models on the labelled documents, excluding the held-out fold."""
        return train_toxicity(
            self.documents(), self.table("labels").filter(~is_held_out())
        )

    def secret_model(self, vocabulary: str | None = None) -> SecretModel:
        """Train the secret detection forest on the seed findings, plus the reviewed ``secret_findings`` if present."""
        dictionary = load_dictionary_words(resolve_vocabulary_path(vocabulary))
        findings = generate_seed_findings(self.spark, dictionary)
        if FileSystem(self.spark, self.folder).glob(self._path("secret_findings")):
            findings = findings.unionByName(
                self.table("secret_findings").select(findings.columns)
            )
        return train_secret_model(findings, dictionary)

    def _path(self, name: str) -> str:
        return Tables(self.spark, self.folder).path(name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fold (25%) held out for evaluation. Null IDs are never held out."""
    return (F.crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def build_packed_pieces(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per document piece: doc_id, piece, start, length, ids_crc32, ``ids``, sequence_id and offset.

    Null or empty text yields one piece containing only the end-of-document token. Text of any length is split
    into as many pieces as needed, and duplicate rows are packed separately.
    """
    return pack_pieces(_build_checksummed_pieces(docs, vocabulary, capacity), capacity)


def build_packing_manifest(
    docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Like :func:`build_packed_pieces`, but drop the token IDs before any shuffle and keep only their checksum."""
    return pack_pieces(
        _build_checksummed_pieces(docs, vocabulary, capacity).drop("ids"), capacity
    )


def write_training_data(
    docs: DataFrame,
    output_dir: str,
    vocabulary: str | None = None,
    capacity: int = CAPACITY,
) -> None:
    """Write the complete training dataset to a new directory as three Parquet tables.

    ``documents`` holds the texts that were tokenized, ``pieces`` maps each piece to its position in a sequence,
    and ``sequences`` holds the token IDs.
    """
    docs.write.parquet(f"{output_dir}/documents.parquet")
    pieces = materialize(
        build_packed_pieces(docs, vocabulary, capacity), "packed-pieces"
    )
    pieces.drop("ids").write.parquet(f"{output_dir}/pieces.parquet")
    assemble_sequences(pieces).write.parquet(f"{output_dir}/sequences.parquet")


def _build_checksummed_pieces(
    docs: DataFrame, vocabulary: str | None, capacity: int
) -> DataFrame:
    tokenizer = Vocabulary(resolve_vocabulary_path(vocabulary))

    # Tokenize and checksum in one UDF: a second UDF in the same scan would double the Python workers per executor.
    def encode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _compute_checksums(ids, capacity)], ["ids", "checksums"]
        )

    encoded = batch_udf(
        docs.sparkSession, encode, "ids array<int>, checksums array<long>"
    )(clean_text())
    pieces = split_into_pieces(
        docs.select("doc_id", evaluate_fields_once(encoded)), capacity
    )
    return pieces.selectExpr(
        "doc_id", "piece", "start", "length", "checksums[piece] AS ids_crc32", "ids"
    )


def _compute_checksums(id_lists: pa.ListArray, capacity: int) -> pa.Array:
    """Return the CRC-32 of each piece of each document, with token IDs encoded as little-endian uint32."""
    offsets, ids = flatten_list_array(id_lists)
    terminated_ids = np.insert(ids.to_numpy(), offsets[1:], END_OF_DOCUMENT).astype(
        "<u4"
    )
    documents = (
        terminated_ids[start:end]
        for start, end in pairwise(offsets + np.arange(len(offsets)))
    )
    checksums = [
        [
            crc32(tokens[start : start + capacity])
            for start in range(0, len(tokens), capacity)
        ]
        for tokens in documents
    ]
    return pa.array(checksums, pa.list_(pa.int64()))
