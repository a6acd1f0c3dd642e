"""Near-duplicate detection for embeddings using an exact range join.

Sampled pivots partition each label's vectors into cells, and vectors near a boundary are replicated to the
neighboring cells (:mod:`tickloom.llm.pivot_cells`). Cells are then joined independently. Large cells are split
into tiles of bounded size, and each tile emits one count and one link per vector instead of all matching pairs.
Exact duplicates are collapsed into one weighted vector. A large, tight cluster of near-duplicates almost
certainly gets a pivot, so most of its links, both internal and to nearby vectors, are counted without comparisons.
"""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, isnull, lit, size, when

from tickloom.llm.batches import batch_udf, build_list_array, lengths_to_offsets
from tickloom.llm.components import connected_components
from tickloom.llm.documents import bounded_sample
from tickloom.llm.pivot_cells import Pivots, join_cell, distance_threshold_bounds
from tickloom.llm.vectors import (
    is_valid_embedding,
    iter_matrices_by_key,
    to_matrix,
    normalize_rows,
)
from tickloom.relational.joins import lookup_join, spread
from tickloom.relational.ordering import first_per_group
from tickloom.storage.workspace import materialize

THRESHOLD = 0.93
CELL_SIZE = 4_096

# One pivot is sampled per cell_size vectors, clamped to these bounds. They affect performance, not results.
MIN_PIVOTS, MAX_PIVOTS = 32, 4_096

_VECTOR_KEY = ("space", "embedding")
_CELL_KEY = ("space", "cell")
_TILE_KEY = (*_CELL_KEY, "block", "turn")
_GUEST_BLOCKS = 4

# A cell's own vectors (residents) are bucketed by `block`, and vectors replicated into it (guests) by `turn`.
# In a shell cell (cell >= 0), each resident is also replicated as a guest to all lower-numbered blocks.
_TILES_SQL = """inline(concat(
    transform(array_repeat(own_block, if(cell = home, turns, 0)), (block, turn) -> (block, turn, false AS is_guest)),
    transform(array_repeat(own_turn, CASE WHEN cell != home THEN blocks WHEN cell >= 0 THEN own_block ELSE 0 END),
              (turn, block) -> (block, turn, true AS is_guest))
)) AS (block, turn, is_guest)"""


def find_duplicate_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for the row with that id.

    Two rows are linked if they have the same non-null ``label`` and the double-precision cosine similarity of
    their ``embedding``s is at least ``threshold``. No link is missed, and identical vectors are linked at any
    threshold. Vectors of different lengths are never linked, nor are null vectors, zero vectors, or vectors with a
    null or non-finite element. Duplicate ids are reduced to the valid row that sorts first. Rows with a null id
    are dropped, other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1 or cell_size < 1:
        raise ValueError(
            "the threshold is a cosine, and a cell holds at least one vector"
        )
    deduped = materialize(_deduplicate_by_id(vectors), "vectors")
    by_vector = deduped.filter("space IS NOT NULL").groupBy(*_VECTOR_KEY)
    canonical = materialize(
        by_vector.agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies")),
        "originals",
    )
    members = _build_cell_members(
        materialize(_assign_cells(canonical, threshold, cell_size), "cells"),
        threshold,
        cell_size,
    )
    links = materialize(
        _compute_pairwise_links(members, threshold).union(
            _count_guaranteed_links(members)
        ),
        "links",
    )
    components = connected_components(
        links.selectExpr("vec_id AS node", "leader AS other")
    )
    link_stats = (
        canonical.selectExpr(
            "vec_id AS original", "copies - 1 AS n_links", "vec_id AS leader"
        )
        .union(links.selectExpr("vec_id", "n_links", "vec_id"))
        .union(components.selectExpr("node", "0L", "root"))
        .groupBy("original")
        .agg(F.sum("n_links").alias("n_links"), F.min("leader").alias("leader"))
    )
    duplicated = canonical.filter("copies > 1").selectExpr(
        *_VECTOR_KEY, "vec_id AS original"
    )
    id_map = lookup_join(deduped, duplicated, _VECTOR_KEY, "left").selectExpr(
        "vec_id", "coalesce(original, vec_id) AS original"
    )
    return (
        lookup_join(id_map, link_stats, "original", "left")
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(leader, vec_id) AS component_id",
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Return one (vec_id, space, embedding) row per id. ``space`` is the blocking key, null for invalid rows."""
    space = when(
        is_valid_embedding(),
        concat(size("embedding"), lit(":"), col("label").cast("string")),
    )
    keyed = vectors.filter("vec_id IS NOT NULL").select(
        col("vec_id").cast("long"), space.alias("space"), "embedding"
    )
    return first_per_group(
        keyed.withColumn("unusable", isnull("space")), ["vec_id"], ["unusable"]
    ).drop("unusable")


def _assign_cells(vectors: DataFrame, threshold: float, cell_size: int) -> DataFrame:
    """Add each vector's ``home`` cell, the cells it is replicated to (``visits``), and its pivot distances."""
    candidates = defaultdict(list)
    num_pivots = min(max(vectors.count() // cell_size, MIN_PIVOTS), MAX_PIVOTS)
    for _, space, embedding in sorted(
        bounded_sample(vectors.select("vec_id", *_VECTOR_KEY), num_pivots).collect()
    ):
        candidates[space].append(embedding)
    pivots = {
        space: Pivots(normalize_rows(np.array(sample, np.float64)), threshold)
        for space, sample in candidates.items()
    }
    schema = (
        "home int, home_distance double, visits array<int>, distances array<double>"
    )
    assign_udf = batch_udf(
        vectors.sparkSession, lambda *columns: _places(pivots, *columns), schema
    )
    return vectors.select("*", assign_udf(*_VECTOR_KEY).alias("place")).select(
        *vectors.columns, "place.*"
    )


def _places(
    pivots: Mapping[str, Pivots], spaces: pa.Array, embeddings: pa.Array
) -> pa.Array:
    """Compute cell assignments for one batch. A space with no sampled pivot is treated as a single shell cell."""
    homes = np.zeros(len(spaces), np.int32)
    home_distances = np.zeros(len(spaces))
    replicas = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for space, indices, vectors in iter_matrices_by_key(spaces, embeddings):
        if space in pivots:
            assignment = pivots[space].place(normalize_rows(vectors))
            homes[indices], home_distances[indices] = (
                assignment.homes,
                assignment.home_distances,
            )
            replicas.append(
                (
                    indices[assignment.visitors],
                    assignment.visited,
                    assignment.visit_distances,
                )
            )
    replica_rows, replica_cells, distances = map(np.concatenate, zip(*replicas))
    offsets = lengths_to_offsets(np.bincount(replica_rows, minlength=len(spaces)))
    order = np.argsort(replica_rows, stable=True)
    columns = {
        "home": homes,
        "home_distance": home_distances,
        "visits": build_list_array(offsets, replica_cells[order].astype(np.int32)),
        "distances": build_list_array(offsets, distances[order]),
    }
    return pa.record_batch(columns).to_struct_array()


def _build_cell_members(
    assignments: DataFrame, threshold: float, cell_size: int
) -> DataFrame:
    """Return a row for each resident of a cell and each guest that could match one, joined with cell statistics.

    ``is_sure`` marks guests that are guaranteed to match every resident. ``sure_guests`` is the number of such
    guests, including their exact duplicates.
    """
    guaranteed_bound, candidate_bound = distance_threshold_bounds(threshold)
    distance = col("distance")
    radius = col("radius")
    is_resident = col("cell") == col("home")

    def join_members_in_range(cells: DataFrame) -> DataFrame:
        in_range = lookup_join(members, cells, _CELL_KEY).filter(
            distance - radius <= candidate_bound
        )
        return in_range.withColumn(
            "is_sure",
            ~is_resident & (col("cell") < 0) & (distance + radius <= guaranteed_bound),
        )

    memberships_sql = "arrays_zip(array_prepend(visits, home), array_prepend(distances, home_distance))"
    members = assignments.selectExpr(
        "vec_id",
        *_VECTOR_KEY,
        "copies",
        "home",
        f"inline({memberships_sql}) AS (cell, distance)",
    )
    home_stats = assignments.groupBy("space", col("home").alias("cell")).agg(
        F.sum("copies").alias("residents"),
        F.min("vec_id").alias("leader"),
        F.max("home_distance").alias("radius"),
        expr(f"int(ceil(count(*) / {cell_size})) AS blocks"),
    )
    turns = expr(
        f"int(ceil(count_if(cell >= 0 OR cell != home AND NOT is_sure) / {cell_size * _GUEST_BLOCKS}))"
    )
    sure_guests = expr("sum(if(is_sure, copies, 0))")
    cells = (
        join_members_in_range(home_stats)
        .groupBy(home_stats.columns)
        .agg(turns.alias("turns"), sure_guests.alias("sure_guests"))
    )
    return join_members_in_range(materialize(cells, "cell-sizes"))


def _count_guaranteed_links(members: DataFrame) -> DataFrame:
    """Return (vec_id, n_links, leader) for links within a core cell (cell < 0) and to its ``is_sure`` guests."""
    n_links = "if(is_sure, residents, residents - copies + sure_guests) AS n_links"
    guaranteed = members.filter("is_sure OR cell = home AND cell < 0")
    return guaranteed.selectExpr("vec_id", n_links, "leader").filter("n_links > 0")


def _tiles(members: DataFrame) -> DataFrame:
    """Explode the vectors that need pairwise comparison into one row per tile they belong to."""
    bucket_exprs = (
        "int(pmod(xxhash64(vec_id), blocks)) AS own_block",
        "int(pmod(xxhash64(vec_id, 1), turns)) AS own_turn",
    )
    candidates = members.filter("turns > 0 AND NOT is_sure").selectExpr(
        "*", *bucket_exprs
    )
    return candidates.selectExpr(
        *_CELL_KEY, "vec_id", "embedding", "copies", _TILES_SQL
    )


def _compute_pairwise_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return (vec_id, n_links, leader) per tile: each vector's link count and a vector it is connected to."""

    def join_tile(tile: pa.Table) -> pa.Table:
        # Input order is nondeterministic, so sort to get identical floating-point rounding on task retries.
        tile = tile.sort_by([("is_guest", "ascending"), ("vec_id", "ascending")])
        ids = tile["vec_id"].to_numpy()
        num_residents = int(np.count_nonzero(~tile["is_guest"].to_numpy()))
        self_join_residents = (
            tile["cell"][0].as_py() >= 0 and tile["turn"][0].as_py() == 0
        )
        unit_vectors = normalize_rows(to_matrix(tile["embedding"]))
        counts, leaders = join_cell(
            unit_vectors,
            tile["copies"].to_numpy(),
            num_residents,
            self_join_residents,
            threshold,
        )
        return pa.table(
            {"vec_id": ids, "n_links": counts, "leader": ids[leaders]}
        ).filter(counts > 0)

    tiles = spread(_tiles(members), *_TILE_KEY).groupBy(*_TILE_KEY)
    return tiles.applyInArrow(join_tile, "vec_id long, n_links long, leader long")
