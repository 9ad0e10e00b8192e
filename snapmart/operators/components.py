"""Connected components of an undirected graph given as an edge list.

Alternating star contraction: one step hangs every larger neighbour of a node
on the node's least neighbour, the next does the same with the smaller ones.
The graph keeps its components while paths shrink, so the number of rounds
grows with the logarithm of the graph's size and not with its diameter; it ends
when every component is one star around its least node.  Only the edge table
is carried from round to round, checkpointed so that lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(src, dst)`` -> ``(node, component)``, component = least node.

    Self-links, repeated links and links with a NULL end change nothing.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where("src != dst")
             .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
             .distinct().checkpoint())
    before = _state(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    found = links.select(F.col("high").alias("node"), F.col("low").alias("_low"))
    return nodes.select("node").join(found, "node", "left").select(
        "node", F.coalesce("_low", "node").alias("component"))


def _state(links: DataFrame) -> tuple[int, int]:
    """Row count and an order-free fingerprint of the edge table."""
    hashed = F.xxhash64("high", "low").cast("decimal(38,0)")
    n, total = links.agg(F.count(F.lit(1)), F.sum(hashed)).first()
    return n, int(total or 0)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least of the node and its neighbours."""
    both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").where("low != least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.toDF("high", "low")).distinct()
