"""k-means rules on the squares fixture and a brute-force comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from edgepoint.operators import kmeans as km
from edgepoint.operators.kmeans import assign, cluster_summary, elbow, fit_all, score, sweep

SQUARES = [(0, 0), (0, 2), (2, 0), (2, 2), (10, 10), (10, 12), (12, 10), (12, 12)]
COORDS = ["latitude", "longitude"]


def points(spark, xy):
    return spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(xy)],
                                 "id bigint, latitude double, longitude double")


@pytest.mark.parametrize("start,shifts,sizes,sse", [
    ([[0, 0]], [72, 0], [8], 416),
    ([[0, 0], [10, 10]], [4, 0], [4, 4], 16),
    ([[0, 0], [0, 2]], [95.7778, 21.1111, 0], [4, 4], 16),
])
def test_squares(spark, start, shifts, sizes, sse):
    p = points(spark, SQUARES)
    fit = fit_all(p, COORDS, {0: start}, tolerance=0.5)[0]
    assert fit.shifts == pytest.approx(shifts, abs=1e-4)
    summary = sorted(tuple(r) for r in cluster_summary(p, COORDS, fit.centres).collect())
    assert [r[3] for r in summary] == sizes
    assert score(p, COORDS, {0: fit})[0] == pytest.approx(sse)


def test_tolerance_and_reassignment(spark):
    p = points(spark, [(0, 0), (1, 0), (2.25, 0), (4, 0), (5.75, 0), (6, 0)])
    fit = fit_all(p, COORDS, {0: [[0, 0], [4, 0]]}, tolerance=0.5)[0]
    assert fit.shifts == [0.5]
    assert fit.centres == [[0.5, 0.0], [4.5, 0.0]]
    rows = sorted(tuple(r) for r in cluster_summary(p, COORDS, fit.centres).collect())
    assert [r[3] for r in rows] == [3, 3]
    assert sum(r[4] for r in rows) == pytest.approx(7.625)


def test_ties_and_empty_clusters(spark):
    p = points(spark, [(1, 0)])
    assert assign(p, COORDS, [[0, 0], [2, 0]], keep=["id"]).first() == (0, 0, 1.0)
    fit = fit_all(points(spark, SQUARES), COORDS, {0: [[0, 0], [100, 100]]})[0]
    assert fit.centres == [[6.0, 6.0], [100.0, 100.0]]


def test_sweep_matches_numpy_lloyd(spark):
    rng = np.random.default_rng(5)
    xy = np.round(rng.normal(size=(300, 2)) * 64 + np.repeat([[0, 0], [500, 0], [0, 500]], 100, axis=0)) / 64
    p = points(spark, [tuple(v) for v in xy])
    fits = sweep(p, COORDS, [1, 2, 3, 4], ["id"])
    import hashlib
    order = sorted(range(len(xy)), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    for k, fit in fits.items():
        c = xy[order[:k]].copy()
        for it in range(100):
            d = ((xy[:, None, :] - c[None]) ** 2).sum(2)
            a = d.argmin(1)
            new = np.array([xy[a == j].mean(0) if (a == j).any() else c[j] for j in range(k)])
            shift = ((new - c) ** 2).sum()
            c = new
            if shift <= 0.5:
                break
        assert fit.iterations == it + 1
        assert np.allclose(fit.centres, c)
        assert fit.sse == pytest.approx(((xy[:, None, :] - c[None]) ** 2).sum(2).min(1).sum())


def test_many_dimensions(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(200, 10))
    cols = [f"f{i}" for i in range(10)]
    df = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "id bigint, " + ", ".join(f"{c} double" for c in cols))
    fits = sweep(df, cols, [3], ["id"])
    two = sweep(df.select("id", "f0", "f1"), ["f0", "f1"], [3], ["id"])
    assert fits[3].iterations >= 1 and two[3].iterations >= 1
    c = np.array(fits[3].centres)
    assert fits[3].sse == pytest.approx(((x[:, None, :] - c[None]) ** 2).sum(2).min(1).sum())


def test_elbow_rule():
    assert elbow([(1, 100.0), (2, 20.0), (3, 10.0), (4, 5.0)]) == 2
    assert elbow([(1, 5.0), (2, 4.0)]) == 1
    assert elbow([(1, 3.0), (2, 3.0), (3, 3.0)]) == 1


def test_spread_seeds_find_planted_clusters(spark):
    """Starts that lie apart hit every cluster, where digest seeds share some; partitions don't matter."""
    draw = random.Random(8)
    rows = [(c * 100 + i, c % 3 * 50 + draw.random(), c // 3 * 50 + draw.random()) for c in range(6) for i in range(5 if c else 90)]
    points = spark.createDataFrame(rows, "id bigint, x double, y double")
    starts = km.spread_seeds(points.repartition(5), 6, ["id"], ["x", "y"])
    assert starts == km.spread_seeds(points.coalesce(1), 6, ["id"], ["x", "y"])
    assert {(int(x // 50), int(y // 50)) for x, y in starts} == {(i, j) for i in range(3) for j in range(2)}
    seeds = km.pick_seeds(points, 6, ["id"], ["x", "y"])
    errors = km.score(points, ["x", "y"], km.fit_all(points, ["x", "y"], {"spread": starts, "digest": seeds}))
    assert errors["spread"] <= errors["digest"]
    same = spark.createDataFrame([(i, 1.0, 1.0) for i in range(4)], "id bigint, x double, y double")
    assert km.spread_seeds(same, 3, ["id"], ["x", "y"]) == [[1.0, 1.0]] * 3
