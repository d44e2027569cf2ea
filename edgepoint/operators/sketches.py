"""Summaries of the follow graph: estimated distinct counts and heavy hitters.

Each is aggregated inside the tasks and combined afterwards, so the shuffle carries
sketches or partial counts rather than edge rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepoint.session import stored

# log2 of the HLL register count: 12 gives about 1.6% relative standard error.
PER_ACCOUNT_LG_K = 12
# A finer sketch for table-wide counts: about 0.4% relative standard error.
TABLE_LG_K = 16


def approx_distinct_followers(edges: DataFrame, lg_k: int = PER_ACCOUNT_LG_K) -> DataFrame:
    """(user_id, followers_est): HLL estimate of distinct followers per followed id.

    Sketches start in an exact list mode for small groups, so low counts are exact,
    and each task ships one sketch per account instead of its distinct pairs.
    """
    return edges.groupBy(F.col("dst").alias("user_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("src", lg_k)).cast("bigint").alias("followers_est")
    )


def approx_distinct_edges(edges: DataFrame, lg_k: int = TABLE_LG_K) -> DataFrame:
    """One row: exact edge rows and HLL estimates of distinct pairs and distinct ids."""
    pair = F.xxhash64("src", "dst")
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    pairs = edges.agg(
        F.count(F.lit(1)).alias("edge_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_k)).alias("distinct_edges_est"),
        F.lit(None).cast("bigint").alias("distinct_ids_est"),
    )
    nodes = ids.agg(
        F.lit(None).cast("bigint").alias("edge_rows"),
        F.lit(None).cast("bigint").alias("distinct_edges_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("distinct_ids_est"),
    )
    both = pairs.unionByName(nodes)
    return both.agg(*[F.max(c).cast("bigint").alias(c) for c in ("edge_rows", "distinct_edges_est", "distinct_ids_est")])


def heavy_hitters(edges: DataFrame, share: float = 0.01) -> DataFrame:
    """(user_id, followers_est) for followed ids holding at least ``share`` of all edge rows.

    The counts are exact: they are aggregated in each task first, so an id costs one row
    per task however often it is followed.
    """
    counts = stored(edges.groupBy(F.col("dst").cast("bigint").alias("user_id")).agg(
        F.count(F.lit(1)).alias("followers_est")), "followed")
    rows = counts.agg(F.sum("followers_est")).first()[0] or 0
    return counts.where(F.col("user_id").isNotNull() & (F.col("followers_est") >= F.lit(share * rows)))
