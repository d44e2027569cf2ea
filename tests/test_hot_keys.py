"""Joins through a middle account give the same rows when its row pairs are split over tasks."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from edgepoint.operators.graph import audience_overlap, follow_suggestions, mutual_follow_groups
from edgepoint.session import stored
from edgepoint.operators.joins import paired_join
from edgepoint.operators.triangles import two_hop_paths, two_hop_walk_counts
from tests.conftest import edges_df


def hot_edges():
    """Edges of 15 accounts, most of them to or from account 0, with repeats and self-follows."""
    rng = random.Random(3)
    return [(rng.randrange(15), rng.randrange(15)) for _ in range(60)] + [(i, 0) for i in range(15)] + [(0, i) for i in range(15)]


@pytest.mark.parametrize("operator,budget", [
    (two_hop_paths, "paths_per_task"), (two_hop_walk_counts, "walks_per_task"),
    (follow_suggestions, "paths_per_task"), (audience_overlap, "pairs_per_task"),
])
def test_split_keys_change_no_row(spark, operator, budget):
    edges = edges_df(spark, hot_edges())
    plain = Counter(tuple(r) for r in operator(edges).collect())
    assert plain and plain == Counter(tuple(r) for r in operator(edges, **{budget: 1}).collect())


def test_null_and_unmatched_keys_drop_out(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, l string")
    right = spark.createDataFrame([(1, "x"), (1, "x"), (3, "y"), (None, "z")], "k int, r string")
    for budget in (1, 100):
        rows = sorted(tuple(r) for r in paired_join(left, right, "k", budget).collect())
        assert rows == [(1, "a", "x"), (1, "a", "x"), (1, "b", "x"), (1, "b", "x")]


def test_walk_counts(spark):
    assert sorted(two_hop_walk_counts(edges_df(spark, [(1, 2), (1, 2), (2, 1)])).collect()) == [(1, 1, 2), (2, 2, 2)]
    pairs = hot_edges()
    want = Counter((x, z) for x, y in pairs for y2, z in pairs if y == y2)
    assert {(r.x, r.z): r.walks for r in two_hop_walk_counts(edges_df(spark, pairs)).collect()} == want


def test_audience_overlap_orders_equal_fractions_by_id(spark):
    # 1 and 2 share both followers; 3 shares one of two with either.
    rows = audience_overlap(edges_df(spark, [(8, 1), (9, 1), (8, 2), (9, 2), (9, 2), (9, 3), (3, 3)])).collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, 1, 2, 2, 1.0), (1, 2, 3, 1, 0.5), (2, 1, 1, 2, 1.0), (2, 2, 3, 1, 0.5), (3, 1, 1, 1, 0.5), (3, 2, 2, 1, 0.5)]


def test_mutual_follow_groups(spark):
    chain = [(1, 2), (2, 3), (3, 9)]
    edges = chain + [(b, a) for a, b in chain] + [(7, 8), (8, 7), (8, 7), (4, 5), (3, 7), (6, 6)]
    assert sorted(tuple(r) for r in mutual_follow_groups(edges_df(spark, edges)).collect()) == [
        (1, 1, 4), (2, 1, 4), (3, 1, 4), (7, 7, 2), (8, 7, 2), (9, 1, 4)]
    assert mutual_follow_groups(edges_df(spark, [(1, 2)])).count() == 0


def test_links_within_groups_leave_early(spark, monkeypatch):
    from edgepoint.operators import components

    sizes = []

    def counted(df, name):
        table = stored(df, name)
        sizes.extend([table.count()] if name == "links" else [])
        return table

    monkeypatch.setattr(components, "stored", counted)
    links = spark.range(3000).selectExpr("id * 7 % 3000 a", "(id + 1) * 7 % 3000 b").where("b != 0").union(spark.sql("select 5001L, 5000L"))
    found = components.connected_components(links)
    assert {(r.component, r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 3000), (5000, 2)}
    assert sizes[0] == 3000 and sizes[-1] == 0 and sum(sizes) < 5 * sizes[0]
