"""One report over a follow graph: every account's followers, triangles and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgepoint.operators.followers import follower_counts
from edgepoint.operators.graph import max_filter
from edgepoint.operators.pagerank import pagerank
from edgepoint.operators.triangles import triangles_per_account
from edgepoint.plans.follow_graph import follow_edges
from edgepoint.session import fresh_dir, stored
from edgepoint.sources.tables import read_table


def run_graph_report(edges: DataFrame, output_path: str, max_id: int | None = None, iterations: int = 2,
                     accounts: DataFrame | None = None) -> DataFrame:
    """Write (user_id, handle, followers, triangles, rank) of every account with an edge to a new folder.

    Only edges between ids up to ``max_id`` count.  ``accounts`` (user_id, handle) names the
    accounts; without it, or without a row there, the handle is null.  An existing folder is
    an error.  Returns the written report.
    """
    kept = stored(max_filter(edges, max_id).select("src", "dst"), "kept-edges")
    report = (pagerank(kept, iterations).withColumnRenamed("node_id", "user_id")
              .join(follower_counts(kept), "user_id", "left").join(triangles_per_account(kept), "user_id", "left")
              .na.fill(0, ["followers", "triangles"]))
    if accounts is None:
        report = report.withColumn("handle", F.lit(None).cast("string"))
    else:
        report = report.join(accounts.select("user_id", "handle"), "user_id", "left")
    report.select("user_id", "handle", "followers", "triangles", "rank").write.mode("errorifexists").parquet(output_path)
    return edges.sparkSession.read.parquet(output_path)


def follow_graph_report_job(spark: SparkSession, data_dir: str, max_id: int | None = None, iterations: int = 2) -> DataFrame:
    """Followers, triangles and PageRank of every account of the follow graph."""
    return run_graph_report(follow_edges(spark, data_dir), fresh_dir(spark, "graph-report"), max_id, iterations,
                            read_table(spark, data_dir, "accounts"))
