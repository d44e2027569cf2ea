"""Ranks and triangles kept up to date with follow events, against full recounts."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from edgepoint.operators.triangle_changes import cycles_with_changes

START = dt.datetime(2026, 3, 1, 12)


def final_ranks(pairs):
    """PageRank by plain power iteration."""
    pairs = set(pairs)
    nodes = {n for p in pairs for n in p}
    to = {n: [b for a, b in pairs if a == n] for n in nodes}
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        lost = sum(rank[n] for n in nodes if not to[n])
        new = dict.fromkeys(nodes, 0.15 / len(nodes) + 0.85 * lost / len(nodes))
        for a in nodes:
            for b in to[a]:
                new[b] += 0.85 * rank[a] / len(to[a])
        rank = new
    return rank


def cycles(pairs):
    nodes = {n for p in pairs for n in p}
    return {(x, y, z) for x, y, z in itertools.permutations(nodes, 3) if x < y and x < z and {(x, y), (y, z), (z, x)} <= set(pairs)}


def made_up_events(spark, rng, nodes, n=120):
    """(rows, events): random follows and unfollows over five days, one of them without events."""
    rows = [(i, rng.randrange(nodes), rng.randrange(nodes), rng.choice(["follow", "unfollow", "Follow "]),
             START + dt.timedelta(days=rng.choice([0, 1, 3, 4]), minutes=rng.randrange(600))) for i in range(n)]
    events = spark.createDataFrame([(*r, r[4], "web") for r in rows + rows[:9]] + [(10**6, None, 1, "follow", START, START, None)],
                                   "event_id bigint, src bigint, dst bigint, action string, event_time timestamp, arrival_time timestamp, client string")
    return sorted(rows, key=lambda r: (r[4], r[0])), events


def graph_after(pairs, rows):
    now = set(pairs)
    for _, a, b, action, _ in rows:
        (now.add if action.strip().lower() == "follow" else now.discard)((a, b))
    return now


def test_cycles_with_a_changed_edge_are_found_once(spark):
    rng = random.Random(9)
    pairs = sorted({(rng.randrange(12), rng.randrange(12)) for _ in range(80)})
    pairs = [p for p in pairs if p[0] != p[1]]
    changed = set(rng.sample(pairs, 12))
    df = spark.createDataFrame([(a, b, f"{a}-{b}", (a, b) in changed) for a, b in pairs], "src bigint, dst bigint, w string, changed boolean")
    expected = sorted(sorted(f"{a}-{b}" for a, b in c) for c in ([(x, y), (y, z), (z, x)] for x, y, z in cycles(pairs)) if changed & set(c))
    for budget in (10**6, 1):
        assert sorted(sorted(r) for r in cycles_with_changes(df, budget).collect()) == expected
