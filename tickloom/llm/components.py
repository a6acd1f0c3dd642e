"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from tickloom.relational.joins import lookup_join
from tickloom.storage.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Given (node, other) edges, return one (node, root) row per node, where root is its component's smallest node.

    Roots themselves are omitted. Each iteration halves path lengths and is materialized before the next.
    Neighbors are aggregated rather than collected into lists, so nodes can have any degree.
    """
    directed_edges = links.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    edges = materialize(directed_edges.filter("node != root").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if it has a smaller one."""
    root_min_neighbors = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, root_min_neighbors, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to their minimum."""
    joined = lookup_join(edges, _min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_flags = endpoints.groupBy("id").agg(
        (F.max("points") & (count("*") > 1)).alias("is_tangled")
    )
    return node_flags.filter("is_tangled").count() == 0
