"""Connected components of an edge list by alternating stars.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest neighbour it has. Components collapse into stars around their
smallest node, and the distance within a component shrinks by a constant
factor each round, so the rounds grow with the logarithm of the longest chain.
A round is joins and ``groupBy().min()`` aggregations with map-side
pre-aggregation; the join of a node with very many neighbours is one that AQE
can split. Lineage is cut with ``checkpoint()`` into the session's shared
folder every round, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Component label of every node of an undirected edge list.

    ``edges`` holds comparable node keys in ``src`` and ``dst``; edges with a
    null end are left out. Returns (node, label) where label is the smallest
    node key of the component. A round costs the driver one row: the number
    of edges and their checksum, which stay the same once every node points
    at its label.
    """
    a, b = F.col(src), F.col(dst)
    nodes = edges.filter(a.isNotNull() & b.isNotNull()).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("label")).distinct()
    nodes = materialize(nodes)
    before = None
    while (now := _state(nodes)) != before:
        before = now
        nodes = materialize(_small_star(_large_star(nodes)))
    roots = nodes.select(F.col("label").alias("node"), "label")
    return nodes.unionByName(roots).groupBy("node").agg(F.min("label").alias("label"))


def _state(links: DataFrame):
    return links.filter("node != label").agg(
        F.count("*"), F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and all its neighbours."""
    smaller = links.groupBy("node").agg(F.min("label").alias("least"))
    larger = links.select(F.col("label").alias("node"), F.col("node").alias("other"))
    return larger.join(smaller, "node", "left").select(
        F.col("other").alias("node"), F.coalesce("least", "node").alias("label"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("label").alias("least"))
    joined = links.join(smallest, "node").filter(F.col("label") != F.col("least")).select(
        F.col("label").alias("node"), F.col("least").alias("label"))
    return joined.unionByName(smallest.withColumnRenamed("least", "label")).distinct()
