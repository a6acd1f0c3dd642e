"""Approximate nearest neighbour search by inner product.

Vectors are partitioned into shards of bounded size, and each query is routed to the shards that may contain its
neighbours (:mod:`tickloom.llm.routing`). A task indexes each shard once (:mod:`tickloom.llm.collisions`) and
searches that index one block of queries at a time. The per-shard results are merged with a top-k.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, row_number, size

from tickloom.llm.batches import map_batches
from tickloom.llm.collisions import CollisionIndex
from tickloom.llm.routing import route_to_shards
from tickloom.llm.vectors import is_valid_embedding, to_matrix
from tickloom.relational.joins import spread
from tickloom.storage.workspace import materialize

NUM_NEIGHBOURS = 20
NUM_PROJECTIONS = 128
RECALL = 0.95
SHARD_SIZE = 8_192

# Number of queries whose collisions are counted together. Small enough for the count tables to fit in CPU cache.
BLOCK_SIZE = 32

_SHARD_KEY = ("dimensions", "shard")
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    projections: int = NUM_PROJECTIONS,
    recall: float = RECALL,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return up to ``k`` neighbours per query, ranked by inner product, as (query_id, rank, vec_id, score).

    Both DataFrames need ``vec_id`` and ``embedding``. Scores are exact in double precision, ties are broken by
    the smaller id, and a query never matches its own id. Each true neighbour is found with a probability of
    at least about ``recall``. Rows with a null id are ignored, as are vectors that are null or zero or
    have a null or non-finite component. Only vectors of the same dimension are compared. Duplicate ids
    are deduplicated by keeping the minimum vector.
    """
    if min(k, projections, shard_size, block_size) < 1 or not 0 < recall < 1:
        raise ValueError(
            "counts and sizes must be at least 1, and recall between 0 and 1"
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_shard = None
        for (*shard, is_query), parts in groupby(
            _split_batches_by_group(batches), key=_get_group_key
        ):
            if not is_query:
                shard_vectors = pa.Table.from_batches(parts)
                indexed_shard = shard
                # Fetch one extra neighbour, since the results may include the query itself.
                index = CollisionIndex(
                    to_matrix(shard_vectors["embedding"]),
                    k + 1,
                    projections,
                    recall,
                    seed,
                )
                ids = shard_vectors["vec_id"].to_numpy()
            elif shard == indexed_shard:
                for block in (
                    part.slice(offset, block_size)
                    for part in parts
                    for offset in range(0, len(part), block_size)
                ):
                    positions, scores = index.search(to_matrix(block["embedding"]))
                    query_ids = np.repeat(
                        block["vec_id"].to_numpy(), positions.shape[1]
                    )
                    yield pa.record_batch(
                        [query_ids, ids[positions.ravel()], scores.ravel()],
                        _RESULT_SCHEMA,
                    )

    sharded_vectors, routed_queries = route_to_shards(
        materialize(_prepare_vectors(vectors), "vectors"),
        _prepare_vectors(queries),
        k + 1,
        shard_size,
    )
    combined = sharded_vectors.withColumn("is_query", lit(False)).unionByName(
        routed_queries.withColumn("is_query", lit(True))
    )
    sorted_df = spread(combined, *_SHARD_KEY).sortWithinPartitions(
        *_SHARD_KEY, "is_query", "vec_id"
    )
    candidates = map_batches(
        sorted_df, search_partition, "query_id long, vec_id long, score double"
    ).filter("vec_id != query_id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    by_id = vectors.filter(isnotnull("vec_id") & is_valid_embedding()).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("embedding")).withColumn(
        "dimensions", size("embedding")
    )


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever the shard key or ``is_query`` changes."""
    for batch in batches:
        group_keys = np.column_stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in (*_SHARD_KEY, "is_query")
            ]
        )
        boundaries = np.flatnonzero(np.diff(group_keys, axis=0).any(axis=1)) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
        )


def _get_group_key(part: pa.RecordBatch) -> tuple:
    return tuple(part[name][0].as_py() for name in (*_SHARD_KEY, "is_query"))
