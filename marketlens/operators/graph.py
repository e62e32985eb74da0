"""Connected components of the bought-together product graph.

Two products are linked when they appear in the same order.  Instead of
linking every pair of products of an order (quadratic in the order size), each
product of an order is linked to the order's smallest product: the same
components from a linear number of edges.

Components are then found with the alternating large-star / small-star
algorithm of Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
grouped minimum plus a join, the number of rounds grows with the logarithm of
the graph size, and at the end every node points at the smallest node of its
component.  Each round's edges are checkpointed to shared storage, which cuts
the lineage and lets a lost executor recompute only the current round
(Parquet under the shared checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root, materialize


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self-loops or repeats."""
    return (
        edges.select(F.col("u"), F.col("v"))
        .unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    both = _undirected(edges)
    # Stored before the join, so that Spark can split the rows of a node with very many neighbours.
    m = materialize(both.groupBy("u").agg(F.min("v").alias("_min")).select("u", F.least("_min", "u").alias("m")), "minima")
    return (
        both.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    both = _undirected(edges)
    smaller = both.where(F.col("v") < F.col("u"))
    m = materialize(smaller.groupBy("u").agg(F.min("v").alias("m")), "minima")
    moved = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``component_id`` (smallest node of the component) for every node.

    ``nodes`` has column ``node``; ``edges`` has columns ``u`` and ``v`` with
    node values.  Nodes without edges are their own component.
    """
    checkpoint_root(nodes.sparkSession)
    current = materialize(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct(), "component-edges")
    while True:
        after = materialize(_small_star(_large_star(current)), "component-edges")
        # Converged when the edge set is unchanged: every edge points from a node to its
        # component's minimum.  One full outer join finds any edge on one side only.
        changed = (
            after.withColumn("_new", F.lit(True))
            .join(current.withColumn("_old", F.lit(True)), ["u", "v"], "full_outer")
            .where(F.col("_new").isNull() | F.col("_old").isNull())
            .limit(1).count()
        )
        current = after
        if changed == 0:
            break
    labels = current.groupBy("u").agg(F.min("v").alias("component_id"))
    return nodes.join(labels.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce(F.least("component_id", "node"), F.col("node")).alias("component_id")
    )


def product_copurchase_components(products: DataFrame, items: DataFrame) -> DataFrame:
    """Component of every product in the bought-together graph, with the component size."""
    nodes = products.select(F.col("product_id").alias("node")).distinct()
    known = items.select("order_id", "product_id").join(
        nodes.withColumnRenamed("node", "product_id"), "product_id", "left_semi"
    )
    anchors = known.groupBy("order_id").agg(F.min("product_id").alias("anchor"))
    edges = known.join(anchors, "order_id").select(F.col("product_id").alias("u"), F.col("anchor").alias("v"))
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component_id").select(
        F.col("node").alias("product_id"), "component_id", "component_size"
    )
