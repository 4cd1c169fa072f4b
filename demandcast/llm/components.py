"""Connected components by alternating large-star and small-star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.frames import materialize
from demandcast.operators.skew import salted_lookup


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node connected to another node in ``input_edges`` (``node, other``).

    A component's id is its smallest node. The number of edges never grows, a long chain needs only logarithmically
    many iterations, and a node's neighbours are aggregated to their minimum rather than collected into a list.
    """
    ordered_endpoints = [
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ]
    edges = materialize(
        input_edges.filter(F.col("node") != F.col("other"))
        .select(*ordered_endpoints)
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.select(F.col("other").alias("node"), "other").distinct()
    return edges.union(roots).withColumnRenamed("other", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    node_stats = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("least"), F.count("*").alias("degree")
    )
    return (
        node_stats.filter(
            (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        ).count()
        == 0
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of every edge with the minimum of that endpoint and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    joined = salted_lookup(
        edges, min_neighbours, "other", spread_by=["node"], how="left"
    )
    return joined.select("node", F.coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    joined = salted_lookup(edges, _min_neighbours(edges), "node", spread_by=["other"])
    larger_endpoint = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined.select(
        larger_endpoint.alias("node"), F.col("least").alias("other")
    ).distinct()
