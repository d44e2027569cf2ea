"""Reversal, adjacency, reciprocity, suggestions and source nodes against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from edgepoint.operators.graph import (
    adjacency_lists,
    follow_back_ratio,
    follow_suggestions,
    mutual_follows,
    reverse_edges,
    source_nodes,
)
from tests.conftest import edges_df


def random_pairs(seed, n=120, nodes=15):
    rng = random.Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(n)]


def test_reverse_twice_is_identity(spark):
    pairs = random_pairs(1)
    e = edges_df(spark, pairs)
    assert Counter(tuple(r) for r in reverse_edges(reverse_edges(e)).collect()) == Counter(pairs)


def test_adjacency_and_sources(spark):
    pairs = [(1, 3), (1, 2), (1, 3), (2, 2), (5, 1)]
    adj = {r.src: (list(r.followed), r.out_degree) for r in adjacency_lists(edges_df(spark, pairs)).collect()}
    assert adj == {1: ([2, 3, 3], 3), 2: ([2], 1), 5: ([1], 1)}
    assert [r.node_id for r in source_nodes(edges_df(spark, pairs)).collect()] == [5]


def test_mutual_and_follow_back(spark):
    pairs = random_pairs(2)
    s = {p for p in pairs if p[0] != p[1]}
    e = edges_df(spark, pairs)
    got = sorted(tuple(r) for r in mutual_follows(e).collect())
    assert got == sorted((a, b) for a, b in s if a < b and (b, a) in s)
    ratio = {r.user_id: (r.followers, r.followed_back) for r in follow_back_ratio(e).collect()}
    fol = defaultdict(set)
    for a, b in s:
        fol[b].add(a)
    assert ratio == {d: (len(f), sum(1 for x in f if (d, x) in s)) for d, f in fol.items()}


def test_suggestions_match_brute_force(spark):
    pairs = random_pairs(3, n=200, nodes=25)
    s = {p for p in pairs if p[0] != p[1]}
    out = defaultdict(set)
    for a, b in s:
        out[a].add(b)
    expected = []
    for x in out:
        m = Counter(z for y in out[x] for z in out.get(y, ()) if z != x and z not in out[x])
        ranked = sorted(m.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        expected += [(x, i + 1, z, c) for i, (z, c) in enumerate(ranked)]
    got = sorted(tuple(r) for r in follow_suggestions(edges_df(spark, pairs)).collect())
    assert got == sorted(expected)
