"""Queries that run the operators on a data directory of ``documents``, ``labels``, ``embeddings`` and ``conversations``."""

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lower, lpad, sha2, size

from tickloom.llm import (
    embedding_dedup,
    neighbours,
    packing,
    simhash,
    spelling,
    substring_dedup,
    toxicity,
)
from tickloom.llm.bpe import (
    Vocabulary,
    decode_documents,
    encode_documents,
    resolve_vocabulary_path,
)
from tickloom.llm.chat import format_chats
from tickloom.llm.clustering import KMeansConfig, cluster_vectors
from tickloom.llm.corpus import Corpus, is_held_out, build_packing_manifest
from tickloom.llm.line_dedup import remove_repeated_lines
from tickloom.llm.quality import (
    BASE_STATISTICS,
    apply_quality_rules,
    learn_quality_rules,
)
from tickloom.llm.secret_scan import scan_secrets


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = simhash.find_duplicate_groups(
        Corpus(spark, data_dir).documents(), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str | None = None,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Tokenise all documents, pack them into as few training sequences as possible, and return each piece's position."""
    return build_packing_manifest(
        Corpus(spark, data_dir).documents(), vocabulary, capacity
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels, and return each document's statistics and filter result."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, corpus.table("labels"))
    )
    return evaluated.select("doc_id", *BASE_STATISTICS, "base_failed", "kept", "rule")


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the blocks of lines that occur earlier in the corpus."""
    return remove_repeated_lines(
        Corpus(spark, data_dir).documents().select("doc_id", "text")
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the token ids and decoded text."""
    vocab = Vocabulary(resolve_vocabulary_path(vocabulary))
    docs = Corpus(spark, data_dir).documents()
    return decode_documents(encode_documents(docs, vocab), vocab).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Score each document for toxicity, flagging those whose labels were held out of training."""
    corpus = Corpus(spark, data_dir)
    scored = toxicity.score_toxicity(
        corpus.documents(), corpus.toxicity_models(), threshold
    )
    held_out = is_held_out().alias("held_out")
    return scored.select(
        "doc_id",
        held_out,
        "score",
        "predicted",
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def chat_records(
    spark: SparkSession, data_dir: str, *, tools: str | None = None
) -> DataFrame:
    """Serialise each conversation, validating its tool calls against a JSON file of schemas keyed by tool name."""
    schemas = json.loads(Path(tools).read_text(encoding="utf-8")) if tools else {}
    return format_chats(Corpus(spark, data_dir).table("conversations"), schemas)


def without_repeated_sentences(
    spark: SparkSession,
    data_dir: str,
    *,
    min_sentences: int = substring_dedup.MIN_SENTENCES,
    min_words: int = substring_dedup.MIN_WORDS,
) -> DataFrame:
    """Return each document's text without the runs of sentences that occur earlier in the corpus."""
    docs = Corpus(spark, data_dir).documents().select("doc_id", "text")
    return substring_dedup.remove_repeated_sentences(docs, min_sentences, min_words)


def redacted_secrets(
    spark: SparkSession, data_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's text with credentials redacted, along with their positions."""
    corpus = Corpus(spark, data_dir)
    scanned = scan_secrets(
        corpus.documents(), corpus.secret_model(vocabulary), path="source"
    )
    return scanned.select("doc_id", "text", "n_candidates", "n_secrets", "secrets")


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    query_every: int = 20,
    k: int = neighbours.NUM_NEIGHBOURS,
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of ``query_every``."""
    vectors = Corpus(spark, data_dir).table("embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )


def spelling_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_length: int = spelling.MIN_LENGTH,
    min_count: int = spelling.MIN_COUNT,
) -> DataFrame:
    """Return each word in the documents with its count, its number of similar words and its canonical spelling."""
    occurrences = spelling.extract_word_occurrences(Corpus(spark, data_dir).documents())
    return spelling.group_spellings(occurrences, min_length, min_count)


def duplicate_embeddings(
    spark: SparkSession, data_dir: str, *, threshold: float = embedding_dedup.THRESHOLD
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity, and keep the smallest id in each group."""
    return embedding_dedup.find_duplicate_vectors(
        Corpus(spark, data_dir).table("embeddings"), threshold
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = KMeansConfig.k,
    rounds: int = KMeansConfig.rounds,
    dimensions: int = KMeansConfig.dimensions,
    seed: int = KMeansConfig.seed,
) -> DataFrame:
    """Cluster all embeddings with k-means, and return each one's cluster, distance and centroid digest."""
    vectors = Corpus(spark, data_dir).table("embeddings").select("vec_id", "embedding")
    digest = sha2(concat_ws(",", col("centroid").cast("array<string>")), 256)
    return cluster_vectors(
        vectors, KMeansConfig(k, rounds, dimensions, seed=seed)
    ).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        digest.alias("centroid_sha256"),
        "n_measured",
    )
