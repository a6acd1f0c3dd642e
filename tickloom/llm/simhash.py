"""Near-duplicate document detection with SimHash.

Fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit blocks. Distinct
fingerprints are therefore sharded by the value of each block, and each task searches its shards with a
:class:`GrayIndex`. Identical fingerprints are deduplicated first, and oversized shards are split recursively on
their remaining bits, so task size is independent of group size and no links are missed.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, pmod
from xxhash import xxh64_intdigest

from tickloom.llm.batches import batch_udf, concat_ranges, flatten_list_array
from tickloom.llm.components import connected_components
from tickloom.llm.documents import (
    DOCUMENT_KEY,
    original_column,
    split_join_candidates,
    restore_columns,
    wrap_documents,
)
from tickloom.llm.gray_index import GrayIndex
from tickloom.relational.joins import lookup_join, spread
from tickloom.relational.ordering import first_per_group
from tickloom.storage.workspace import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_SHARD_SIZE = 1_000_000

# Small shards are searched together, in bundles of about this many fingerprints.
_BUNDLE_SIZE = 2_000

# Hashing creates a Python object per shingle, so process this many at a time to bound memory use.
_SHINGLES_PER_SLICE = 16_384


def find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the minimum id in its group.

    A group is a connected component of fingerprints linked by a Hamming distance of at most ``max_distance``.
    Null and blank texts have fingerprint zero and are linked like any other. Rows with a null id are also linked;
    ``component_id`` is null only if every id in the group is null. Duplicate rows are preserved, and an empty
    input gives an empty result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "distinct-prints",
    )
    with_roots = _with_component_roots(
        distinct_fingerprints, max_distance, max_shard_size
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    components = lookup_join(with_roots, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per :func:`find_duplicate_groups` group: its first document, with all columns."""
    fingerprints = _compute_fingerprints(docs, shingle_words).drop("doc_id")
    distinct_fingerprints = materialize(
        first_per_group(fingerprints, ["fingerprint"], DOCUMENT_KEY), "distinct-prints"
    )
    representatives = first_per_group(
        _with_component_roots(distinct_fingerprints, max_distance, max_shard_size),
        ["root"],
        DOCUMENT_KEY,
    )
    duplicate_keys = (
        fingerprints.groupBy(*DOCUMENT_KEY)
        .count()
        .join(representatives.select(*DOCUMENT_KEY, "root"), list(DOCUMENT_KEY), "left")
        .filter("root IS NULL OR count > 1")
        .select(*DOCUMENT_KEY, isnull("root").alias("goes"))
        .transform(materialize, "contested")
    )
    candidates, unaffected = split_join_candidates(wrap_documents(docs), duplicate_keys)
    # dropDuplicates reduces duplicate rows map-side, and the join reuses its shuffle.
    deduplicated = candidates.dropDuplicates(DOCUMENT_KEY).join(
        duplicate_keys.filter("goes"), list(DOCUMENT_KEY), "left_anti"
    )
    return restore_columns(deduplicated.unionByName(unaffected))


def fingerprints_of(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash: the bits that are set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    normalized = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    offsets, words = flatten_list_array(pc.ascii_split_whitespace(normalized))
    has_words = pc.binary_length(normalized).to_numpy() > 0
    shingle_counts = np.maximum(np.diff(offsets) - shingle_words + 1, 1) * has_words
    starts = concat_ranges(offsets[:-1], shingle_counts)
    text_ends = np.repeat(offsets[1:], shingle_counts)
    hashes = np.empty(len(starts), np.uint64)
    for chunk_start in range(0, len(starts), _SHINGLES_PER_SLICE):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_SLICE)
        hashes[chunk] = _hash_shingles(
            words, starts[chunk], text_ends[chunk], shingle_words
        )
    return pa.array(_majority_bits(hashes, shingle_counts))


def _hash_shingles(
    words: pa.Array, starts: np.ndarray, text_ends: np.ndarray, shingle_words: int
) -> np.ndarray:
    columns = [
        words.take(pa.array(starts + n, mask=starts + n >= text_ends))
        for n in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(
        *columns, pa.scalar(" ", words.type), null_handling="skip"
    )
    encoded = shingles.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(encoded)
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Take the bitwise majority of each run of ``counts`` hashes. Byte histograms count eight bits per pass."""
    byte_to_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    histogram_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(counts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > counts[:, None]).view(np.int64)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint_udf = batch_udf(
        docs.sparkSession, partial(fingerprints_of, shingle_words=shingle_words), "long"
    )
    fingerprints = wrap_documents(docs).select(
        original_column("doc_id").alias("doc_id"),
        *DOCUMENT_KEY,
        fingerprint_udf("text").alias("fingerprint"),
    )
    return materialize(fingerprints, "prints")


def _with_component_roots(
    distinct_fingerprints: DataFrame, max_distance: int, max_shard_size: int
) -> DataFrame:
    """Add ``root``, the minimum fingerprint in each fingerprint's connected component."""
    roots = connected_components(
        find_hamming_links(distinct_fingerprints, max_distance, max_shard_size)
    )
    joined = lookup_join(
        distinct_fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def find_hamming_links(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Return (node, other) edges with the same connected components as all fingerprint pairs within ``max_distance``."""
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"the distance must be at least 0 and under {BITS // 2} bits, which unrelated texts differ in"
        )

    def search_bundle(bundle: pa.Table) -> pa.Table:
        index = GrayIndex(
            bundle["fingerprint"].to_numpy().view(np.uint64), bundle["shard"].to_numpy()
        )
        node, other = index.spanning_links(max_distance)
        return pa.table({"node": node.view(np.int64), "other": other.view(np.int64)})

    n_bundles = distinct_fingerprints.count() * (max_distance + 1) // _BUNDLE_SIZE + 1
    shards = _assign_shards(
        distinct_fingerprints, max_distance, max_shard_size
    ).withColumn("bundle", pmod("shard", lit(n_bundles)))
    return (
        spread(shards, "bundle")
        .groupBy("bundle")
        .applyInArrow(search_bundle, "node long, other long")
    )


def _assign_shards(
    distinct_fingerprints: DataFrame, max_distance: int, max_shard_size: int
) -> DataFrame:
    """Return (shard, fingerprint) rows such that any two fingerprints within ``max_distance`` share a shard.

    All fingerprints in a shard agree on the bits in its ``mask``. A shard can be split while it has more than
    ``max_distance`` unmasked bits; otherwise it contains at most ``2**max_distance`` fingerprints.
    """
    size_limit = max(max_shard_size, 2**max_distance)
    completed, pending, masks = (
        [],
        distinct_fingerprints.selectExpr("fingerprint", "0L AS mask"),
        {0},
    )
    while True:
        refined_masks = {
            mask: ", ".join(
                f"{refined}L" for refined in _refine_mask(mask, max_distance + 1)
            )
            for mask in masks
        }
        map_entries = ", ".join(
            f"{mask}L, array({literals})" for mask, literals in refined_masks.items()
        )
        sharded = pending.selectExpr(
            "fingerprint", f"explode(map({map_entries})[mask]) AS mask"
        )
        sharded = sharded.withColumn(
            "shard", expr("xxhash64(mask, fingerprint & mask)")
        )
        oversized_shards = materialize(
            sharded.groupBy("mask", "shard").count().filter(col("count") > size_limit),
            "large-shards",
        )
        masks = {
            row.mask for row in oversized_shards.select("mask").distinct().collect()
        }
        if not masks:
            return reduce(
                DataFrame.union, completed, sharded.select("shard", "fingerprint")
            )
        with_counts = materialize(
            lookup_join(sharded, oversized_shards, ["mask", "shard"], "left"), "shards"
        )
        completed.append(
            with_counts.filter("count IS NULL").select("shard", "fingerprint")
        )
        pending = with_counts.filter("count IS NOT NULL")


def _refine_mask(mask: int, n_blocks: int) -> list[int]:
    """Extend ``mask`` with each of ``n_blocks`` disjoint subsets of its unset bits, as signed 64-bit integers."""
    bit_values = [*(1 << bit for bit in range(BITS - 1)), -(1 << (BITS - 1))]
    unset_bits = [value for value in bit_values if not mask & value]
    return [mask | sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]
