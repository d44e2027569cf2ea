"""Hot spots against a plain comparison of all points."""

from __future__ import annotations

import random

import pytest

from edgepoint.operators.density import hot_spots


def plain_spots(points, radius, least_part):
    near = {i: [j for j, x, y in points if (x - a) * (x - a) + (y - b) * (y - b) <= radius * radius] for i, a, b in points}
    dense = {i for i in near if len(near[i]) * least_part >= len(points)}
    spot = {}
    for start in sorted(dense):
        todo = [start] if start not in spot else []
        while todo:
            i = todo.pop()
            if i not in spot:
                spot[i] = start
                todo += [j for j in near[i] if j in dense]
    return {(i, s, sum(t == s for t in spot.values())) for i, s in spot.items()}


@pytest.mark.parametrize("least_part", [12, 40, 400])
def test_spots_equal_plain_comparison(spark, least_part):
    draw = random.Random(least_part)
    rows = [(draw.gauss(0, 2), draw.gauss(0, 0.4)) for _ in range(150)] + [(draw.gauss(9, 0.5), draw.gauss(-9, 0.5)) for _ in range(80)]
    rows = [(round(x * 8) / 8, round(y * 8) / 8) for x, y in rows] + [(0.0, 0.0), (-0.0, 0.0), (1e300, 5.0)]
    points = [(i * 7 % 1009, x, y) for i, (x, y) in enumerate(rows)]
    table = spark.createDataFrame([*points, (5000, None, 1.0)], "line_id bigint, latitude double, longitude double")
    got = hot_spots(table, radius=0.5, least_part=least_part).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain_spots(points, 0.5, least_part)


def test_no_points(spark):
    assert hot_spots(spark.createDataFrame([], "line_id bigint, latitude double, longitude double")).count() == 0
