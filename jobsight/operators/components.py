"""Connected components of a graph given as pairs of nodes.

Each round rewires the graph around its smallest nodes: first every node hands
its larger neighbours to its smallest neighbour, then its smaller ones. Paths
shrink by a constant factor a round, so the number of rounds grows with the
logarithm of the longest path, and the number of edges never grows. A node
with very many neighbours costs one partial aggregate and a join that adaptive
execution can split; no task ever holds all neighbours of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.sources.store import written


def _hand_over(pairs: DataFrame) -> DataFrame:
    """For pairs (hub, other): link ``other`` to the smallest of the hub and its others, and the hub as well."""
    # From a table both sides of the join are dealt out anew, which lets adaptive execution split a large hub.
    least = written(pairs.groupBy("hub").agg(F.least(F.min("other"), F.col("hub")).alias("least")))
    return pairs.join(least, "hub").select("hub", "other", "least")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``links``; a component's name is its smallest node.

    The columns ``left`` and ``right`` have one orderable type. A null end
    links nothing; a node linked only to itself is a component of its own.
    """
    links = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, state = written(edges), None
    while True:
        both = edges.select(F.col("high").alias("hub"), F.col("low").alias("other"))
        both = both.union(edges.select("low", "high"))
        handed = _hand_over(both).where("other > hub").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        pairs = _hand_over(handed.select(F.col("high").alias("hub"), F.col("low").alias("other")))
        edges = pairs.select(F.col("other").alias("high"), F.col("least").alias("low"))
        edges = edges.union(pairs.select("hub", "least")).where("high <> low").distinct()
        edges = written(edges)
        # Equal counts and hash sums over two rounds mean that nothing moved.
        previous, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == previous or state[0] == 0:
            break
    return nodes.join(edges, F.col("node") == F.col("high"), "left").select("node", F.coalesce("low", "node").alias("component"))
