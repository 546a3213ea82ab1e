"""Connected components via the alternating large-star/small-star method (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected `edges` (node, peer), labeled by minimum node ID.

    The minimum node has no row of its own. Self-loops, duplicates and edges with a null endpoint
    are ignored. Each iteration is materialized; their count is logarithmic in the longest path.
    """
    oriented_edges = edges.where(F.col("node") != F.col("peer")).select(
        F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("peer")
    )
    current_edges = materialize(oriented_edges.distinct(), "links")
    while not _is_star_forest(current_edges):
        current_edges = _apply_small_star(_apply_large_star(current_edges))
    return current_edges.withColumnRenamed("peer", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("peer", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.where("points = 1 AND links > 1").isEmpty()


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node").agg(F.min("peer").alias("smallest")), "smallest-peers"
    )


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = _find_min_neighbors(edges).withColumnRenamed("node", "peer")
    new_edges = lookup_join(edges, min_neighbors, "peer", "left")
    new_edges = new_edges.select("node", F.coalesce("smallest", "peer").alias("peer"))
    return materialize(new_edges.distinct(), "links")


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    source = F.when(F.col("peer") == F.col("smallest"), F.col("node")).otherwise(
        F.col("peer")
    )
    new_edges = lookup_join(edges, _find_min_neighbors(edges), "node")
    new_edges = new_edges.select(source.alias("node"), F.col("smallest").alias("peer"))
    return materialize(new_edges.distinct(), "links")
