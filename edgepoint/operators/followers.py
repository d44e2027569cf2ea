"""Follower counts, their rankings and summaries, and per-account degrees.

Counting is ``groupBy(dst).count()``: Spark aggregates partially inside each map
task, so a hot account (one followed by a tenth of all edges) costs one partial
row per task, not a tenth of the edges in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepoint.operators.graph import edge_weights
from edgepoint.operators.ranking import competition_rank, text_order_key

# Rank error allowed to approximate percentiles, as a fraction of the row count.
QUANTILE_ACCURACY = 10_000
FOLLOWER_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def follower_counts(edges: DataFrame) -> DataFrame:
    """(user_id, followers): edge rows per followed id; repeats and self-follows count."""
    return edges.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))


def rank_followers(counts: DataFrame) -> DataFrame:
    """Numeric ranking: rank = 1 + accounts with strictly more followers (ties share)."""
    return competition_rank(counts, "followers", descending=True).select("user_id", "followers", "rank")


def rank_followers_as_text(counts: DataFrame) -> DataFrame:
    """Ranking that compares counts as decimal text, descending, so '9' > '100' > '10'."""
    with_text = counts.withColumn("_text", F.col("followers").cast("string"))
    ranked = competition_rank(with_text, "_text", order_key=text_order_key(F.col("_text")), descending=True)
    return ranked.select("user_id", "followers", "rank")


def follower_histogram(counts: DataFrame) -> DataFrame:
    """(followers, accounts): how many accounts have each follower count."""
    return counts.groupBy("followers").agg(F.count(F.lit(1)).alias("accounts"))


def follower_quantiles(counts: DataFrame, quantiles=FOLLOWER_QUANTILES) -> DataFrame:
    """(q, followers_at) for approximate percentiles, plus q = 1.0 with the exact maximum.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so this is one
    partially aggregated pass with a rank error of 1/QUANTILE_ACCURACY.
    """
    qs = [float(q) for q in quantiles]
    summary = counts.agg(
        F.percentile_approx("followers", qs, QUANTILE_ACCURACY).alias("_values"),
        F.max("followers").alias("_max"),
    )
    pairs = [F.struct(F.lit(q).alias("q"), F.col("_values").getItem(i).alias("followers_at")) for i, q in enumerate(qs)]
    pairs.append(F.struct(F.lit(1.0).alias("q"), F.col("_max").alias("followers_at")))
    return summary.select(F.inline(F.array(*pairs))).select(
        F.col("q").cast("double"), F.col("followers_at").cast("bigint")
    )


def account_degrees(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Followers, following and distinct followers for every account row (0 when none).

    Edges are first collapsed to weighted pairs (a shuffle on the pair, which no
    single account can dominate); the per-id sums then aggregate partially in each
    task, so an account followed by a tenth of all edges never lands in one reducer.
    """
    pairs = edge_weights(edges)
    ins = pairs.groupBy(F.col("dst").alias("user_id")).agg(
        F.sum("w").alias("followers"),
        F.count(F.lit(1)).alias("distinct_followers"),
    )
    outs = pairs.groupBy(F.col("src").alias("user_id")).agg(F.sum("w").alias("following"))
    return (
        accounts.select("user_id", "handle")
        .join(ins, "user_id", "left")
        .join(outs, "user_id", "left")
        .select(
            "user_id",
            "handle",
            F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
            F.coalesce("following", F.lit(0)).cast("bigint").alias("following"),
            F.coalesce("distinct_followers", F.lit(0)).cast("bigint").alias("distinct_followers"),
        )
    )


def follows_to_missing_accounts(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ids named by edges without an account row, with edge rows naming them as src and as dst."""
    ends = edges.select(
        F.inline(F.array(
            F.struct(F.col("src").alias("user_id"), F.lit(1).alias("s"), F.lit(0).alias("d")),
            F.struct(F.col("dst").alias("user_id"), F.lit(0).alias("s"), F.lit(1).alias("d")),
        ))
    )
    per_id = ends.groupBy("user_id").agg(F.sum("s").alias("as_src"), F.sum("d").alias("as_dst"))
    return per_id.join(accounts.select("user_id"), "user_id", "left_anti").select(
        "user_id", F.col("as_src").cast("bigint"), F.col("as_dst").cast("bigint")
    )
