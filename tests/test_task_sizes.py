"""Shuffles get more tasks as their rows grow, so that no task holds more than a fixed share."""

from __future__ import annotations

from edgepoint.operators import graph, triangles
from edgepoint.operators.joins import may_match
from tests.conftest import edges_df

TASKS = "spark.sql.shuffle.partitions"


def _noting_tasks(spark, noted, function):
    def noting(*args, **named):
        noted.append(int(spark.conf.get(TASKS)))
        return function(*args, **named)
    return noting


THREES = [(3 * t + a, 3 * t + (a + 1) % 3) for t in range(30) for a in range(3)]


def test_triangles_are_listed_in_tasks_of_bounded_size(spark, monkeypatch):
    noted, before = [], spark.conf.get(TASKS)
    monkeypatch.setattr(triangles, "directed_cycles", _noting_tasks(spark, noted, triangles.directed_cycles))
    listed = triangles.triangles_list(edges_df(spark, THREES), task_rows=5)
    assert noted == [18] and spark.conf.get(TASKS) == before
    assert sorted(tuple(r) for r in listed.collect()) == [(3 * t, 3 * t + 1, 3 * t + 2) for t in range(30)]


def test_triangles_of_accounts_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    noted, before = [], spark.conf.get(TASKS)
    monkeypatch.setattr(triangles, "directed_cycles", _noting_tasks(spark, noted, triangles.directed_cycles))
    counted = triangles.triangles_per_account(edges_df(spark, THREES), task_rows=5)
    assert noted == [18] and spark.conf.get(TASKS) == before
    assert sorted(tuple(r) for r in counted.collect()) == [(i, 1) for i in range(90)]


def test_overlaps_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    noted, before = [], spark.conf.get(TASKS)
    monkeypatch.setattr(graph, "paired_join", _noting_tasks(spark, noted, graph.paired_join))
    # Ten accounts follow the same ten others: 45 pairs each.
    found = graph.audience_overlap(edges_df(spark, [(a, 100 + b) for a in range(10) for b in range(10)]), top=3, pairs_per_task=25)
    assert noted == [18] and spark.conf.get(TASKS) == before
    assert {(r.shared, r.overlap) for r in found.collect()} == {(10, 1.0)} and found.count() == 30


def test_the_bitmap_of_keys_is_built_without_searching_maps(spark):
    keys = spark.range(0, 300_000, 3).toDF("k")
    found = may_match(spark.range(300_000).toDF("k"), keys, ["k"])
    assert "map_from_entries" not in found._jdf.queryExecution().toString()
    assert found.join(keys, "k").count() == 100_000 and found.count() < 140_000
