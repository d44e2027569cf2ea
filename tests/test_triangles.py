"""Triangle modes on small graphs, against brute-force counts over the edge multiset."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from edgepoint.operators.triangles import (
    colour_sampled_triangles,
    rotation_triangles,
    triangle_counts,
    triangles_list,
    triangles_per_account,
    two_hop_paths,
)
from tests.conftest import edges_df

CYCLE = [(1, 2), (2, 3), (3, 1)]
GRAPHS = {
    "cycle": (CYCLE, dict(J1=3, J2=3, simple=1, walks=1, exists=1, rotation=1)),
    "transitive": ([(1, 2), (2, 3), (1, 3)], dict(J1=1, J2=1, simple=0, walks=0, exists=0, rotation=0)),
    "both ways": (CYCLE + [(b, a) for a, b in CYCLE], dict(J1=6, J2=12, simple=2, walks=2, exists=2, rotation=2)),
    "two cycles": (CYCLE + [(2, 4), (4, 1)], dict(J1=6, J2=6, simple=2, walks=2, exists=2, rotation=2)),
    "double edge": (CYCLE + [(1, 2)], dict(J1=5, J2=5, simple=1, walks=2, exists=1, rotation=0)),
    "triple edge": (CYCLE + [(1, 2), (1, 2)], dict(J1=7, J2=7, simple=1, walks=3, exists=2, rotation=0)),
    "triple open path": ([(1, 2)] * 3 + [(2, 3)], dict(J1=3, J2=3, simple=0, walks=0, exists=0, rotation=1)),
    "loop and pair": ([(1, 1), (1, 2), (2, 1)], dict(J1=2, J2=5, simple=0, walks=1, exists=1, rotation=0)),
}


def brute_force(pairs):
    """Every mode by direct enumeration over the edge rows."""
    a = Counter(pairs)
    nodes = sorted({n for p in pairs for n in p})
    walks = [(x, y, z) for (x, y) in pairs for (y2, z) in pairs if y == y2]
    paths = [w for w in walks if w[0] != w[2]]
    trace = sum(a[(i, j)] * a[(j, k)] * a[(k, i)] for i in nodes for j in nodes for k in nodes)
    exists = sum(1 for (x, y, z) in walks if a[(z, x)] > 0)
    keys = Counter()
    for x, y, z in paths:
        keys.update([(x, y, z), (y, z, x), (z, x, y)])
    rotation = sum(1 for n in keys.values() if n == 3) // 3
    s = {p for p in a if p[0] != p[1]}
    simple = sum(1 for x, y, z in itertools.permutations(nodes, 3)
                 if x < y and x < z and (x, y) in s and (y, z) in s and (z, x) in s)
    return dict(J1=len(paths), J2=len(walks), simple=simple, walks=trace // 3, exists=exists // 3, rotation=rotation)


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_modes_match_worked_examples(spark, name):
    pairs, expected = GRAPHS[name]
    assert brute_force(pairs) == expected
    row = triangle_counts(edges_df(spark, pairs)).first()
    got = dict(J1=row.paths, J2=row.walks2, simple=row.simple, walks=row.walks, exists=row.exists, rotation=row.rotation)
    assert got == expected


def test_modes_match_brute_force_on_random_multigraphs(spark):
    import random

    rng = random.Random(7)
    for trial in range(6):
        pairs = [(rng.randint(0, 6), rng.randint(0, 6)) for _ in range(rng.randint(5, 40))]
        pairs += [(a, b) for a, b in pairs[:5]] * rng.randint(0, 2)
        row = triangle_counts(edges_df(spark, pairs)).first()
        got = dict(J1=row.paths, J2=row.walks2, simple=row.simple, walks=row.walks, exists=row.exists, rotation=row.rotation)
        assert got == brute_force(pairs), (trial, pairs)


def test_materialised_rotation_count_agrees(spark):
    for pairs, expected in GRAPHS.values():
        got = rotation_triangles(two_hop_paths(edges_df(spark, pairs))).first()[0]
        assert got == expected["rotation"]


def test_list_is_least_first_and_per_account_sums(spark):
    pairs = CYCLE + [(b, a) for a, b in CYCLE] + [(5, 4), (4, 3), (3, 5), (3, 3)]
    listed = sorted(tuple(r) for r in triangles_list(edges_df(spark, pairs)).collect())
    assert listed == [(1, 2, 3), (1, 3, 2), (3, 5, 4)]
    rotated = triangles_list(edges_df(spark, pairs), all_rotations=True).count()
    assert rotated == 9
    per = {r.user_id: r.triangles for r in triangles_per_account(edges_df(spark, pairs)).collect()}
    assert per == {1: 2, 2: 2, 3: 3, 4: 1, 5: 1}


def test_colour_sampling_with_one_colour_is_exact(spark):
    pairs = CYCLE + [(b, a) for a, b in CYCLE]
    row = colour_sampled_triangles(edges_df(spark, pairs), colours=1).first()
    assert row.triangles_est == 2 and row.sampled_triangles == 2


def test_salted_wedges_give_the_same_cycles(spark):
    from edgepoint.operators.graph import edge_weights, simple_edges
    from edgepoint.operators.triangles import directed_cycles

    import random

    rng = random.Random(11)
    pairs = [(rng.randrange(12), rng.randrange(12)) for _ in range(150)]
    w = edge_weights(simple_edges(edges_df(spark, pairs)))
    plain = sorted(tuple(r) for r in directed_cycles(w).collect())
    salted = sorted(tuple(r) for r in directed_cycles(w, wedges_per_task=1).collect())
    assert plain == salted and len(plain) > 0


def wheel(nodes=60):
    """A dense graph with a hub: every node follows the next three and the hub, which follows them all back."""
    return [(i, (i + k) % nodes) for i in range(nodes) for k in (1, 2, 3)] + [(i, 99) for i in range(nodes)] + [(99, i) for i in range(nodes)]


def test_grid_finds_the_same_cycles_and_shuffles_edges_only(spark):
    from edgepoint.operators.graph import edge_weights
    from edgepoint.operators.triangles import directed_cycles, grid_cycles
    from edgepoint.session import joined_in_place, stored

    w = stored(edge_weights(edges_df(spark, wheel() + [(5, 5), (1, 2), (1, 2)])), "test-weights")
    plain = sorted(tuple(r) for r in directed_cycles(w).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for colours in (1, 2, 5, None):
        with joined_in_place(spark):
            cycles = grid_cycles(w, colours)
            assert sorted(tuple(r) for r in cycles.collect()) == plain and plain
            plan = cycles._jdf.queryExecution().executedPlan().toString()
        # Three sides are dealt to cells by one shuffle each; the wedges in between stay where they are.
        initial = plan.split("Initial Plan")[-1]
        assert initial.count("Exchange hashpartitioning(cell") == 3 and initial.count("Exchange") == 3, initial
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_counts_with_copied_edges_match_brute_force(spark):
    for name in ("both ways", "double edge", "triple open path", "loop and pair"):
        pairs, expected = GRAPHS[name]
        row = triangle_counts(edges_df(spark, pairs), ("simple", "walks", "exists", "rotation"), replicate=True).first()
        assert row.asDict() == {k: expected[k] for k in ("simple", "walks", "exists", "rotation")}


def test_bitmap_drops_open_wedges_only(spark):
    from edgepoint.operators.joins import may_match

    rows = spark.range(20_000).selectExpr("id % 200 y", "id div 200 z")
    keys = spark.createDataFrame([(i, i % 7, 1.5) for i in range(0, 200, 3)], "y bigint, z bigint, w double")
    left = may_match(rows, keys, ["y", "z"])
    assert left.columns == ["y", "z"]
    assert left.join(keys, ["y", "z"]).count() == rows.join(keys, ["y", "z"]).count() == 67
    assert left.count() < 67 + 20_000 * 0.05
    assert may_match(rows, keys.limit(0), ["y", "z"]).count() == 0
