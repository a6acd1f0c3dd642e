"""Pack tokenised documents into as few training sequences as possible, splitting them only when necessary.

Pieces are hash-partitioned into shards of bounded size, so all shards get the same length distribution. Each
shard is packed by an island-model genetic algorithm (:mod:`tickloom.llm.genetic`), one group per island. Between
epochs, a shuffle migrates each island's best packing to the next island in its ring. The search shuffles piece
lengths rather than token ids.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.documents import stash_columns, restore_columns
from tickloom.llm.genetic import Island
from tickloom.relational.joins import spread
from tickloom.relational.ordering import first_per_group
from tickloom.storage.workspace import materialize

CAPACITY = 4096
END_OF_DOCUMENT = 1

_PACKING_SCHEMA = "shard long, island int, lengths array<int>, bins array<int>, n_bins long, evenness long, is_elite boolean"


@dataclass(frozen=True)
class GeneticConfig:
    """Genetic algorithm settings. Shards are packed independently, so each wastes half a sequence on average."""

    shard_pieces: int = 10_000
    islands: int = 3
    epochs: int = 3
    population: int = 4
    generations: int = 30
    seed: int = 0

    def __post_init__(self):
        if min(self.shard_pieces, self.islands, self.epochs, self.population) < 1:
            raise ValueError(
                "shard size, islands, epochs and population must be at least 1"
            )


def split_into_pieces(
    docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Append ``end_id`` to each document's ``ids`` and split only the documents that exceed ``capacity``.

    Returns one row per zero-based ``piece``, with its ``ids``, its ``length`` and its ``start`` in the
    document. Null or empty ids produce one piece containing only the end-of-document token.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    terminated_ids = concat(coalesce("ids", array()), array(lit(end_id)))
    terminated_docs = stash_columns(docs, terminated_ids.alias("ids"))
    starts = sequence(lit(0), size("ids") - 1, lit(capacity))
    return restore_columns(
        terminated_docs.select("*", posexplode(starts).alias("piece", "start")),
        ids=F.slice("ids", col("start") + 1, capacity),
        piece=col("piece"),
        start=col("start").cast("long"),
        length=least(size("ids") - col("start"), lit(capacity)).cast("long"),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, config: GeneticConfig = GeneticConfig()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` so that each sequence's pieces are contiguous from 0.

    Every row is placed separately, including duplicates. A row whose ``length`` is null or not between 1 and
    ``capacity`` cannot be placed and gets nulls. Sequence ids are unique, but not consecutive.
    """
    # Materialize the generated ids before using them, so that a task retry cannot change them.
    with_ids = stash_columns(
        pieces, "length", monotonically_increasing_id().alias("item")
    )
    materialized = materialize(with_ids, "pieces")
    short_pieces = materialized.filter(col("length").between(1, capacity - 1)).select(
        col("length").cast("int"), "item"
    )
    n_shards = short_pieces.count() // config.shard_pieces + 1
    items = sort_array(collect_list(struct("length", "item"))).alias("items")
    shards = short_pieces.groupBy(
        pmod(xxhash64("item"), lit(n_shards)).alias("shard")
    ).agg(items)

    best_packings = _find_best_packings(
        shards.select("shard", col("items.length").alias("lengths")), capacity, config
    )
    bin_assignments = shards.join(best_packings, "shard").select(
        "shard", inline(arrays_zip("items", "bins"))
    )
    sequence_window = Window.partitionBy("shard", "bins").orderBy("items.item")
    placements = bin_assignments.select(
        "items.item",
        first("items.item").over(sequence_window).alias("sequence_id"),
        (F.sum("items.length").over(sequence_window) - col("items.length")).alias(
            "offset"
        ),
    )
    is_full = col("length") == capacity
    return restore_columns(
        materialized.join(placements, "item", "left"),
        sequence_id=when(is_full, col("item")).otherwise(col("sequence_id")),
        offset=when(is_full, 0).otherwise(col("offset")),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(pieces)
    )
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, config: GeneticConfig
) -> DataFrame:
    """Return the ``bins`` of the best packing across all islands for each ``shard`` of ``lengths``."""
    islands = explode(sequence(lit(0), lit(config.islands - 1))).alias("island")
    packings = shards.select(
        "shard", islands, "lengths", lit(None).cast("array<int>").alias("bins")
    )
    for epoch in range(config.epochs):
        migrated = _migrate_elites(packings, config.islands) if epoch else packings
        packings = _evolve_islands(migrated, capacity, config, epoch)
    elites = packings.filter("is_elite").select("shard", "n_bins", "evenness", "bins")
    return first_per_group(elites, ["shard"], ["n_bins", "evenness"])


def _migrate_elites(packings: DataFrame, n_islands: int) -> DataFrame:
    """Copy each island's elite to the next island in the ring."""
    island = col("island")
    target_islands = when(
        col("is_elite"), array(island, (island + 1) % n_islands)
    ).otherwise(array(island))
    return packings.withColumn("island", explode(target_islands))


def _evolve_islands(
    packings: DataFrame, capacity: int, config: GeneticConfig, epoch: int
) -> DataFrame:
    def evolve(group: pa.Table) -> pa.Table:
        seed = [
            config.seed,
            group["shard"][0].as_py(),
            group["island"][0].as_py(),
            epoch,
        ]
        island = Island(group["lengths"][0].values.to_numpy(), capacity, seed)
        # Row order is nondeterministic, so sort to make a retried task produce the same packings.
        initial_population = sorted(
            (bins.values.to_numpy() for bins in group["bins"].drop_null()), key=bytes
        )
        population = island.evolve(
            initial_population, config.population, config.generations
        )
        n_bins, evenness = zip(*map(island.cost, population))
        island_table = group.select(["shard", "island", "lengths"]).take(
            [0] * len(population)
        )
        packing_columns = {
            "bins": pa.array(population, pa.list_(pa.int32())),
            "n_bins": n_bins,
            "evenness": evenness,
            "is_elite": [rank == 0 for rank in range(len(population))],
        }
        return pa.table(
            dict(zip(island_table.column_names, island_table.columns)) | packing_columns
        )

    return (
        spread(packings, "shard", "island")
        .groupBy("shard", "island")
        .applyInArrow(evolve, _PACKING_SCHEMA)
    )
