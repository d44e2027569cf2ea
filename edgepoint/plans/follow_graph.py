"""Jobs over the raw follow-edge files: parsing, filtering, counting and ranking.

Each ``run_*`` function is a whole job with explicit input and output locations.
The functions named after a result take ``(spark, data_dir)``, read the tables of
that folder and return the result as a DataFrame; jobs that write files put them
in a fresh folder under the session's checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgepoint.operators import followers as fol
from edgepoint.operators import communities, graph
from edgepoint.operators.sketches import approx_distinct_edges as _approx_edges
from edgepoint.operators.sketches import approx_distinct_followers as _approx_followers
from edgepoint.operators.sketches import heavy_hitters
from edgepoint.session import fresh_dir, stored
from edgepoint.sources import edges as edge_src
from edgepoint.sources.tables import read_table
from edgepoint.sources.text import read_delimited, read_lines, read_tuples, write_delimited, write_tuples

# Id cap of the named reduce-side triangle and filtering results; the run_* jobs have no cap unless told.
DEFAULT_MAX_ID = 1000


def follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges (line_id, token_no, src, dst) of the follow_lines table."""
    return edge_src.parse_edges(read_table(spark, data_dir, "follow_lines"))


# ---- parsing -------------------------------------------------------------------------------


def edges_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of two integer ids as a typed edge; other tokens are dropped."""
    return follow_edges(spark, data_dir)


def edges_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges, failing the job on the first record without two integer ids."""
    return edge_src.parse_edges_strict(read_table(spark, data_dir, "follow_lines"))


def run_validate(spark: SparkSession, lines: DataFrame, edges_path: str, quarantine_path: str) -> DataFrame:
    """Write good edges and rejected tokens to two new tables; return the per-line outcome.

    The outcome is computed from the two written tables, so the lines are parsed once.
    """
    tokens = edge_src.edge_tokens(lines).persist()
    tokens.where("is_edge").select("line_id", "token_no", "src", "dst").write.mode("errorifexists").parquet(edges_path)
    tokens.where(~F.col("is_edge")).select("line_id", "token_no", "token").write.mode("errorifexists").parquet(
        quarantine_path)
    tokens.unpersist()
    written = (
        spark.read.parquet(edges_path).select("line_id", F.lit(True).alias("is_edge"))
        .unionByName(spark.read.parquet(quarantine_path).select("line_id", F.lit(False).alias("is_edge")))
    )
    return edge_src.validate_lines(written, lines)


def follow_lines_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line outcome of edge parsing, with edges and rejected tokens written apart."""
    out = fresh_dir(spark, "follow-lines-validate")
    return run_validate(spark, read_table(spark, data_dir, "follow_lines"), f"{out}/edges", f"{out}/quarantine")


# ---- filtering and counting jobs -----------------------------------------------------------


def run_max_filter(spark: SparkSession, input_path: str, output_path: str, max_id: int | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Write the edges as 'src,dst' lines and return them read back; with ``max_id``, only those with both ids up to it."""
    edges = edge_src.parse_edges(read_lines(spark, input_path, fmt))
    write_delimited(graph.max_filter(edges, max_id).select("src", "dst"), output_path)
    return read_delimited(spark, output_path, "src bigint, dst bigint")


def max_filter_job(spark: SparkSession, data_dir: str, max_id: int = DEFAULT_MAX_ID) -> DataFrame:
    """The id-capped subgraph of the follow lines, written as text and read back."""
    return run_max_filter(spark, f"{data_dir.rstrip('/')}/follow_lines.parquet",
                          fresh_dir(spark, "max-filter"), max_id)


def run_follower_count(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> DataFrame:
    """Count edge rows per followed id and write 'user_id,followers' lines; return them read back."""
    edges = edge_src.parse_edges(read_lines(spark, input_path, fmt))
    write_delimited(fol.follower_counts(edges), output_path)
    return read_delimited(spark, output_path, "user_id bigint, followers bigint")


def follower_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers per followed id over the whole edge files, written as text."""
    return run_follower_count(spark, f"{data_dir.rstrip('/')}/follow_lines.parquet", fresh_dir(spark, "follower-count"))


def run_follower_sort(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> DataFrame:
    """Rank follower counts compared as text and write the list in rank order.

    The written lines are one global order (rank, then user_id) produced by a
    range-partitioned sort, so part files concatenate in order.
    """
    edges = edge_src.parse_edges(read_lines(spark, input_path, fmt))
    ranked = stored(fol.rank_followers_as_text(fol.follower_counts(edges)), "ranked")
    write_delimited(ranked.orderBy("rank", "user_id").select("user_id", "followers"), output_path)
    return ranked


def follower_sort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by follower count compared as text, written in rank order."""
    return run_follower_sort(spark, f"{data_dir.rstrip('/')}/follow_lines.parquet", fresh_dir(spark, "follower-sort"))


def follower_rank_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by follower count, most followed first, ties sharing a rank."""
    return fol.rank_followers(fol.follower_counts(follow_edges(spark, data_dir)))


def run_follower_counts_malformed(spark: SparkSession, input_path: str, output_path: str,
                                  fmt: str = "parquet") -> DataFrame:
    """Count followers from whole lines, malformed lines under a null key; write '(key,count)' lines.

    Returns the written lines read back: line, user_id, followers.
    """
    keys = edge_src.line_follow_keys(read_lines(spark, input_path, fmt))
    counts = keys.groupBy("user_id").agg(F.count(F.lit(1)).alias("followers"))
    write_tuples(counts, output_path)
    return read_tuples(spark, output_path).toDF("line", "user_id", "followers")


def follower_counts_malformed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers per second field of whole lines, malformed lines counted under a null key."""
    return run_follower_counts_malformed(spark, f"{data_dir.rstrip('/')}/follow_lines.parquet",
                                         fresh_dir(spark, "follower-counts-malformed")).drop("line")


def follower_counts_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower counts written as '(key,count)' lines and read back, each with its line."""
    return run_follower_counts_malformed(spark, f"{data_dir.rstrip('/')}/follow_lines.parquet",
                                         fresh_dir(spark, "follower-counts-text"))


def follower_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts have each follower count."""
    return fol.follower_histogram(fol.follower_counts(follow_edges(spark, data_dir)))


def follower_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the follower counts, plus the exact maximum."""
    return fol.follower_quantiles(fol.follower_counts(follow_edges(spark, data_dir)))


def follows_to_missing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids named by edges without an account row, with their edge counts."""
    return fol.follows_to_missing_accounts(follow_edges(spark, data_dir), read_table(spark, data_dir, "accounts"))


def account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower, following and distinct follower counts of every account."""
    return fol.account_degrees(follow_edges(spark, data_dir), read_table(spark, data_dir, "accounts"))


# ---- approximate summaries -------------------------------------------------------------------


def approx_distinct_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct followers per followed account."""
    return _approx_followers(follow_edges(spark, data_dir))


def approx_distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact edge rows with sketch estimates of distinct pairs and distinct ids."""
    return _approx_edges(follow_edges(spark, data_dir))


def heavy_followed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts named as followed in at least one percent of all edges, with their counts."""
    return heavy_hitters(follow_edges(spark, data_dir), share=0.01)


# ---- graph shape -----------------------------------------------------------------------------


def edges_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge reversed, line_id and token_no carried over."""
    return graph.reverse_edges(follow_edges(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted followed ids per follower with the out-degree."""
    return graph.adjacency_lists(follow_edges(spark, data_dir)).select(
        "src", "followed", F.col("out_degree").cast("bigint"))


def source_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that follow someone and are followed by nobody."""
    return graph.source_nodes(follow_edges(spark, data_dir))


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts that follow each other."""
    return graph.mutual_follows(follow_edges(spark, data_dir))


def follow_back_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each account's followers that it follows back."""
    return graph.follow_back_ratio(follow_edges(spark, data_dir))


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten accounts to follow per account, by how many of its followees follow them."""
    return graph.follow_suggestions(follow_edges(spark, data_dir), top=10)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten accounts per followed account whose followers overlap most with its own."""
    return graph.audience_overlap(follow_edges(spark, data_dir), top=10)


def mutual_follow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts connected through mutual follows."""
    return graph.mutual_follow_groups(follow_edges(spark, data_dir))


def follow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of every account: accounts that follow each other much more than others."""
    return communities.follow_communities(follow_edges(spark, data_dir))
