"""PageRank jobs over the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgepoint.operators import pagerank as pr
from edgepoint.plans.follow_graph import follow_edges
from edgepoint.session import fresh_dir
from edgepoint.sources.tables import read_table

DEFAULT_ITERATIONS = 2
TOP_ACCOUNTS = 100
TOP_ACCOUNT_ITERATIONS = 10
# Steps of the quick estimate.
APPROX_ITERATIONS = 5


def pagerank_follow_graph(spark: SparkSession, data_dir: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """PageRank of every account in the follow graph after a fixed number of steps."""
    return pr.pagerank(follow_edges(spark, data_dir), iterations)


def pagerank_resume(spark: SparkSession, data_dir: str, iterations: int = DEFAULT_ITERATIONS,
                    stop_after: int = 1, state_dir: str | None = None) -> DataFrame:
    """PageRank stopped after ``stop_after`` steps and restarted from its saved state."""
    state = state_dir or fresh_dir(spark, "pagerank-state")
    edges = follow_edges(spark, data_dir)
    pr.pagerank_resumable(edges, state, iterations, stop_after=stop_after)
    return pr.pagerank_resumable(edges, state, iterations)


def pagerank_converged(spark: SparkSession, data_dir: str, epsilon: float = 1e-6, max_iter: int = 100) -> DataFrame:
    """PageRank iterated until the L1 change of a step is at most epsilon."""
    return pr.pagerank_until_converged(follow_edges(spark, data_dir), epsilon, max_iter)


def pagerank_top_accounts(spark: SparkSession, data_dir: str, top: int = TOP_ACCOUNTS,
                          iterations: int = TOP_ACCOUNT_ITERATIONS) -> DataFrame:
    """The highest-ranked accounts with their handles (null for ids without an account)."""
    ranks = pr.pagerank(follow_edges(spark, data_dir), iterations)
    best = pr.top_ranked(ranks, top)
    handles = read_table(spark, data_dir, "accounts").select(F.col("user_id").alias("node_id"), "handle")
    return best.join(handles, "node_id", "left").select(
        "position", F.col("node_id").alias("user_id"), "rank", "handle")


def approx_pagerank_top(spark: SparkSession, data_dir: str, top: int = TOP_ACCOUNTS,
                        iterations: int = APPROX_ITERATIONS) -> DataFrame:
    """The top accounts after a few PageRank steps, with a bound on the error of all ranks together."""
    ranks, error = pr.pagerank_with_error(follow_edges(spark, data_dir), iterations)
    return pr.top_ranked(ranks, top).withColumn("error_bound", F.lit(error)).withColumnRenamed("rank", "rank_est")


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes, dangling nodes and the rank they hold under uniform ranks."""
    return pr.dangling_summary(follow_edges(spark, data_dir))


def pagerank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming rank of every node for one step from uniform ranks."""
    return pr.uniform_contributions(follow_edges(spark, data_dir))
