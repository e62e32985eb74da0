"""Connected components of a graph whose edges Spark holds.

Alternates two steps until nothing changes: every node's larger neighbours are
linked to its smallest neighbour, then its smaller ones are.  Edges never grow in
number, and in the end each node is linked to the smallest of its component.
The minima are written before they are joined, so that Spark can split the
rows of a node with very many edges over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


def _relinked(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger, or else the smaller, neighbours of each node to the smallest of it and its neighbours."""
    near = edges.select("a", "b")
    if larger:
        near = near.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = materialize(near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "least")
    moved = near.where(F.col("b") > F.col("a")) if larger else near
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        linked = linked.unionByName(least.select("a", F.col("low").alias("b")))
    return linked.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``), the component named by its smallest node."""
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = materialize(links.distinct(), "links"), None
    while True:
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        links = materialize(_relinked(_relinked(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
