"""Basic follow-graph operators: weights, reversal, adjacency, reciprocity, suggestions.

Edges are DataFrames with ``src`` (the follower) and ``dst`` (the followed).
Operators that treat the graph as a set reduce it with ``simple_edges``; those that
keep multiplicity work on ``edge_weights``, one row per pair with its repeat count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgepoint.operators.components import connected_components
from edgepoint.operators.joins import PAIRS_PER_TASK, paired_join, path_ends
from edgepoint.session import TASK_ROWS, bounded_tasks, stored


def edge_weights(edges: DataFrame) -> DataFrame:
    """(src, dst, w): each distinct pair with the number of edge rows it has, self-loops kept."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def simple_edges(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs without self-follows: the follow relation as a set."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def max_filter(edges: DataFrame, max_id: int | None) -> DataFrame:
    """Induced subgraph on ids <= max_id (inclusive), all edges for None; duplicates stay."""
    if max_id is None:
        return edges
    return edges.where((F.col("src") <= F.lit(max_id)) & (F.col("dst") <= F.lit(max_id)))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap src and dst on every row, keeping every other column and all repeats."""
    cols = [
        F.col("dst").alias("src") if c == "src" else F.col("src").alias("dst") if c == "dst" else F.col(c)
        for c in edges.columns
    ]
    return edges.select(*cols)


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """(src, followed, out_degree): the ascending list of followed ids per follower, repeats kept.

    The output row holds the whole list, so its size is the out-degree by definition.
    """
    return edges.groupBy("src").agg(
        F.sort_array(F.collect_list("dst")).alias("followed"),
        F.count(F.lit(1)).alias("out_degree"),
    )


def source_nodes(edges: DataFrame) -> DataFrame:
    """(node_id) of ids that follow someone but are followed by nobody (anti-join on dst)."""
    srcs = edges.select(F.col("src").alias("node_id")).distinct()
    dsts = edges.select(F.col("dst").alias("node_id")).distinct()
    return srcs.join(dsts, "node_id", "left_anti")


def mutual_follows(edges: DataFrame) -> DataFrame:
    """(a, b) with a < b for every pair that follows each other; each pair once.

    Both directions of a pair meet in one group, so the edges are read and shuffled once.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    both = pairs.agg(F.bool_or(F.col("src") < F.col("dst")).alias("up"), F.bool_or(F.col("src") > F.col("dst")).alias("down"))
    return both.where("up and down").select("a", "b")


def follow_back_ratio(edges: DataFrame) -> DataFrame:
    """(user_id, followers, followed_back, ratio) over distinct non-self follows.

    Each follow is matched with its reverse by a join on the pair, then the counts
    aggregate partially per followed account, so hot accounts do not skew a task.
    """
    e = simple_edges(edges)
    back = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("back"))
    marked = e.join(back, ["src", "dst"], "left")
    return (
        marked.groupBy(F.col("dst").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("followers"), F.count("back").alias("followed_back"))
        .withColumn("ratio", F.col("followed_back") / F.col("followers"))
    )


def follow_suggestions(edges: DataFrame, top: int = 10, paths_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """For each account, the ``top`` accounts most followed by those it follows, not yet followed.

    All two-hop paths from an account meet in one task, together with the accounts it follows
    already, so they are counted, filtered and ranked there without another shuffle.
    """
    e = stored(simple_edges(edges).withColumn("w", F.lit(1).cast("bigint")), "follow-pairs")
    counted = path_ends(e, paths_per_task, with_edges=True).where("x != z").groupBy("x", "z").agg(
        F.sum("w").alias("mutuals"), F.min("w").alias("least"))
    candidates = counted.where("least > 0")  # 0: followed already
    order = Window.partitionBy("x").orderBy(F.col("mutuals").desc(), F.col("z").asc())
    return (
        candidates.withColumn("suggestion_rank", F.row_number().over(order))
        .where(F.col("suggestion_rank") <= top)
        .select(
            F.col("x").alias("user_id"),
            F.col("suggestion_rank").cast("int"),
            F.col("z").alias("suggested_id"),
            F.col("mutuals").cast("bigint"),
        )
    )


def audience_overlap(edges: DataFrame, top: int = 10, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """For each followed account, the ``top`` accounts whose followers overlap most with its own.

    (user_id, position, similar_id, shared, overlap): ``shared`` followers over the
    followers of either, most first, ties to the lower id; self-follows do not count.
    Each pair of accounts is counted once, through every common follower, and then
    stands in the list of both.  The number of such pairs says over how many tasks they are dealt.
    """
    spark = edges.sparkSession
    rows = stored(edges.select("src", "dst"), "edge-rows")
    with bounded_tasks(spark, rows.count()):
        e = stored(simple_edges(rows.repartition("src", "dst")), "follow-pairs")
        n = F.col("count")
        n_pairs = e.groupBy("src").count().agg(F.coalesce(F.sum(n * (n - 1) / 2), F.lit(0))).first()[0]
    audience = e.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    a, b = e.select("src", F.col("dst").alias("a")), e.select("src", F.col("dst").alias("b"))
    with bounded_tasks(spark, int(n_pairs), min(TASK_ROWS, pairs_per_task)):
        shared = (paired_join(a, b, "src", pairs_per_task).where("a < b")
                  .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
        sized = (shared.join(audience.select(F.col("dst").alias("a"), F.col("n").alias("n_a")), "a")
                 .join(audience.select(F.col("dst").alias("b"), F.col("n").alias("n_b")), "b"))
        overlap = F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
        both = sized.select("shared", overlap.alias("overlap"), F.inline(F.array(
            F.struct(F.col("a").alias("user_id"), F.col("b").alias("similar_id")),
            F.struct(F.col("b").alias("user_id"), F.col("a").alias("similar_id")))))
        order = Window.partitionBy("user_id").orderBy(F.col("overlap").desc(), "similar_id")
        ranked = both.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
        return stored(ranked.select("user_id", F.col("position").cast("int"), "similar_id", "shared", "overlap"), "overlaps")


def mutual_follow_groups(edges: DataFrame) -> DataFrame:
    """(user_id, group_id, members): accounts connected by chains of mutual follows.

    ``group_id`` is the least id of the group; accounts without a mutual follow are absent.
    """
    groups = connected_components(mutual_follows(edges))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("group_id"), "members")
