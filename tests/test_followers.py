"""Follower ranks, summaries and per-account degrees."""

from __future__ import annotations

from edgepoint.operators.followers import (
    account_degrees,
    follower_histogram,
    follower_quantiles,
    follows_to_missing_accounts,
    rank_followers,
    rank_followers_as_text,
)
from edgepoint.operators.sketches import approx_distinct_edges, approx_distinct_followers, heavy_hitters
from tests.conftest import edges_df

COUNTS = [(1, 9), (2, 10), (3, 100), (4, 2), (5, 10)]


def test_numeric_and_text_ranks(spark):
    counts = spark.createDataFrame(COUNTS, "user_id bigint, followers bigint")
    numeric = {r.user_id: r.rank for r in rank_followers(counts).collect()}
    assert numeric == {3: 1, 2: 2, 5: 2, 1: 4, 4: 5}
    text = {r.user_id: r.rank for r in rank_followers_as_text(counts).collect()}
    assert text == {1: 1, 4: 2, 3: 3, 2: 4, 5: 4}


def test_ranks_match_brute_force_with_many_buckets(spark):
    import random

    rng = random.Random(3)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, 9, 10, 11, 99, 100, 101, 1000])) for i in range(400)]
    counts = spark.createDataFrame(rows, "user_id bigint, followers bigint")
    got = {r.user_id: r.rank for r in rank_followers(counts).collect()}
    assert got == {u: 1 + sum(1 for _, g in rows if g > f) for u, f in rows}
    got_text = {r.user_id: r.rank for r in rank_followers_as_text(counts).collect()}
    assert got_text == {u: 1 + sum(1 for _, g in rows if str(g) > str(f)) for u, f in rows}


def test_histogram_and_quantiles(spark):
    counts = spark.createDataFrame([(i, 1 + i % 7) for i in range(1000)], "user_id bigint, followers bigint")
    hist = {r.followers: r.accounts for r in follower_histogram(counts).collect()}
    assert sum(hist.values()) == 1000
    q = {r.q: r.followers_at for r in follower_quantiles(counts).collect()}
    assert q[1.0] == 7 and q[0.5] == 4


def test_degrees_and_missing_accounts(spark):
    edges = edges_df(spark, [(1, 2), (1, 2), (3, 2), (2, 2), (9, 1)])
    accounts = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "user_id bigint, handle string")
    deg = {r.user_id: (r.followers, r.following, r.distinct_followers) for r in account_degrees(edges, accounts).collect()}
    assert deg == {1: (1, 2, 1), 2: (4, 1, 3), 4: (0, 0, 0)}
    missing = {r.user_id: (r.as_src, r.as_dst) for r in follows_to_missing_accounts(edges, accounts).collect()}
    assert missing == {3: (1, 0), 9: (1, 0)}


def test_sketches_are_close(spark):
    pairs = [(i % 97, 17) for i in range(3000)] + [(i, i % 300 + 1000) for i in range(3000)]
    edges = edges_df(spark, pairs)
    est = {r.user_id: r.followers_est for r in approx_distinct_followers(edges).collect()}
    assert abs(est[17] - 97) <= 2 and all(abs(est[1000 + k] - 10) <= 2 for k in range(300))
    row = approx_distinct_edges(edges).first()
    assert row.edge_rows == 6000
    assert abs(row.distinct_edges_est - 3097) <= 0.05 * 3097
    assert abs(row.distinct_ids_est - 3000) <= 0.05 * 3000
    assert {tuple(r) for r in heavy_hitters(edges, share=0.01).collect()} == {(17, 3000)}
    assert heavy_hitters(edges.limit(0)).count() == 0
