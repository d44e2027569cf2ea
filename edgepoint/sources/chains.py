"""Generated chain graphs, whose ranks are known by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Nodes that one row of a size table may yield before the row is split.
NODES_PER_ROW = 1_000_000


def chain_graph(spark: SparkSession, k: int) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of k separate chains of k nodes each, numbered from 1 to k * k.

    ``nodes`` is (node_id), ``edges`` is (src, dst) from every node to the next one of its
    chain; the last node of a chain has no edge.  Rows are computed from a range in the
    tasks that need them, so a graph of any size costs no memory.
    """
    if k < 1:
        raise ValueError(f"a chain graph needs k >= 1, not {k}")
    nodes = spark.range(1, k * k + 1).withColumnRenamed("id", "node_id")
    return nodes, nodes.where(F.col("node_id") % k != 0).select(F.col("node_id").alias("src"), (F.col("node_id") + 1).alias("dst"))


def chain_graphs(sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (graph, node_id) and edges (graph, src, dst) of one chain graph for every row of ``sizes`` (k).

    ``graph`` is the size.  Large graphs are made in parts of NODES_PER_ROW nodes, dealt over the tasks.
    """
    k = F.col("graph").cast("bigint")
    parts = F.sequence(F.lit(0).cast("bigint"), F.floor((k * k - 1) / NODES_PER_ROW))
    dealt = sizes.select(F.col("k").alias("graph")).distinct().select("graph", F.explode(parts).alias("part")).repartition("graph", "part")
    first = F.col("part") * NODES_PER_ROW + 1
    nodes = dealt.select("graph", F.explode(F.sequence(first, F.least(first + NODES_PER_ROW - 1, k * k))).alias("node_id"))
    edges = nodes.where(F.col("node_id") % k != 0).select("graph", F.col("node_id").alias("src"), (F.col("node_id") + 1).alias("dst"))
    return nodes, edges
