"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepoint.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every node that has a link, with the least node it is connected to.

    Each round merges every node into the first of itself and its neighbours, in an order
    drawn anew for the round, and keeps only links between nodes that are still apart.  A
    share of the nodes goes in each round, also in long chains, so all rounds together cost
    little more than the first, and no task gathers the neighbours of a node.  Links with a
    null end and links from a node to itself do not count.

    Rounds are stored as tables, as plans over checkpoints took longer with every round.
    """
    now = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    merged: list[DataFrame] = []
    while not now.isEmpty():
        turn = lambda node: F.xxhash64(node, F.lit(len(merged)))
        both = now.union(now.select("to", "node"))
        first = both.groupBy("node").agg(F.min(turn("to")).alias("turn"), F.min_by("to", turn("to")).alias("to"))
        into = stored(first.select("node", F.when(turn("node") <= F.col("turn"), F.col("node")).otherwise(F.col("to")).alias("into")), "merged-nodes")
        merged.append(into)
        apart = (now.join(into, "node").select(F.col("into").alias("x"), F.col("to").alias("node"))
                 .join(into, "node").where("x != into"))
        now = stored(apart.select(F.greatest("x", "into").alias("node"), F.least("x", "into").alias("to")).distinct(), "links")
    if not merged:
        return now.select("node", F.col("to").alias("component"))
    found = merged.pop()
    while merged:
        later = found.select(F.col("node").alias("into"), F.col("into").alias("last"))
        found = merged.pop().join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    found = stored(found, "groups")
    least = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(least, "into").select("node", "component")
