"""Jobs over small tables that each test writes, against results worked out by hand."""

from __future__ import annotations

from collections import defaultdict

import pytest
from edgepoint.plans import clustering, ranking_jobs
from edgepoint.sources.text import read_tuples, write_tuples
from tests.conftest import lines_df

# Two groups of points around (0, 0) and (64, 64).
NEAR = ["0,0", "0,1", "1,0", "1,1"]
FAR = ["64,64", "64,65", "65,64", "65,65"]


def incident(number, kind, arrest, lat, lon):
    """An incident line made up for the test."""
    return f'{number},HY{number},03/02/2026 01:30:00 PM,1 MAIN ST,{kind},X,STREET,{arrest},false,12,{lat},{lon},"({lat}, {lon})"'


@pytest.fixture()
def folder(spark, scratch):
    lines_df(spark, NEAR + FAR).write.parquet(f"{scratch}/point_lines.parquet")
    spark.createDataFrame(list(enumerate(["1", " 2", "2", "3", ""])), "line_no int, value string").write.parquet(
        f"{scratch}/k_lines.parquet")
    incidents = [incident(i, "THEFT", "true", *xy.split(",")) for i, xy in enumerate(NEAR + FAR + ["2,2", "66,66"])]
    lines_df(spark, incidents).write.parquet(f"{scratch}/incident_lines.parquet")
    lines_df(spark, ["1,2", "3,2"]).write.parquet(f"{scratch}/follow_lines.parquet")
    spark.createDataFrame([(2, "two")], "user_id bigint, handle string").write.parquet(f"{scratch}/accounts.parquet")
    return scratch


def groups(rows, cluster, member):
    """The members of every cluster, whatever the clusters' numbers."""
    found = defaultdict(set)
    for r in rows:
        found[r[cluster]].add(r[member])
    return sorted(map(sorted, found.values()))


def test_sweep_assignments(spark, folder):
    rows = clustering.kmeans_sweep_assignments_job(spark, folder).collect()
    assert len(rows) == 3 * 8
    assert groups([r for r in rows if r.k == 1], "cluster", "line_id") == [list(range(1, 9))]
    assert groups([r for r in rows if r.k == 2], "cluster", "line_id") == [[1, 2, 3, 4], [5, 6, 7, 8]]


def test_cluster_choice_and_restarts(spark, folder):
    chosen = clustering.cluster_count_choice(spark, folder).collect()
    assert {(r.chosen_k, r.latitude, r.size) for r in chosen} == {(2, 0.5, 4), (2, 64.5, 4)}
    best = clustering.kmeans_best_of_restarts(spark, folder, k=2, seeds=(1, 2)).collect()
    assert {(r.latitude, r.size, r.sse, r.total_sse) for r in best} == {(0.5, 4, 2.0, 4.0), (64.5, 4, 2.0, 4.0)}


def test_incidents_take_the_clusters_of_the_points(spark, folder):
    rows = clustering.incident_clusters_assign(spark, folder, k=2).collect()
    assert groups(rows, "cluster", "line_id") == [[1, 2, 3, 4, 9], [5, 6, 7, 8, 10]]


def test_incidents_to_clusters(spark, folder):
    rows = {r.k: r for r in clustering.incidents_to_clusters_job(spark, folder).collect()}
    assert sorted(rows) == list(range(1, 11)) and rows[10].sse == 0
    xs = [0, 0, 1, 1, 2, 64, 64, 65, 65, 66]
    assert rows[1].sse == pytest.approx(2 * sum((x - sum(xs) / 10) ** 2 for x in xs))


def test_cluster_profile(spark):
    lines = [incident(1, "THEFT", "true", 0, 0), incident(2, "THEFT", "false", 0, 1), incident(3, '"ARSON, SMALL"', "true", 1, 0),
             incident(4, "THEFT", "", 64, 64), 'see attached,"(64.5, 64.0)"', "no location,,,"]
    rows = clustering.run_cluster_profile(lines_df(spark, lines), k=2).collect()
    found = defaultdict(set)
    for r in rows:
        found[r.cluster].add((r.primary_type, r.incidents, r.arrests))
    assert {frozenset(v) for v in found.values()} == {
        frozenset({("THEFT", 2, 1), ("ARSON, SMALL", 1, 1)}), frozenset({("THEFT", 1, 0), (None, 1, 0)})}


def test_top_accounts_have_handles(spark, folder):
    rows = sorted(ranking_jobs.pagerank_top_accounts(spark, folder, top=2).collect())
    assert [(r.position, r.user_id, r.handle) for r in rows] == [(1, 2, "two"), (2, 1, None)]
    few = sorted(ranking_jobs.approx_pagerank_top(spark, folder, top=2).collect(), key=lambda r: r.position)
    assert [r.node_id for r in few] == [2, 1]
    assert all(abs(a.rank_est - b["rank"]) <= a.error_bound for a, b in zip(few, rows))


def test_tuple_lines_read_back_or_fail(spark, scratch):
    counts = [(17, 5), (None, 4), (-3, 1)]
    write_tuples(spark.createDataFrame(counts, "user_id bigint, followers bigint"), f"{scratch}/good")
    assert {tuple(r) for r in read_tuples(spark, f"{scratch}/good").collect()} == {
        ("(17,5)", 17, 5), ("(None,4)", None, 4), ("(-3,1)", -3, 1)}
    spark.createDataFrame([("(17,5)",), ("(x,5)",)], "value string").write.text(f"{scratch}/bad")
    with pytest.raises(Exception, match="x,5"):
        read_tuples(spark, f"{scratch}/bad").count()


def deliveries(spark, rows):
    """First deliveries from (event_id, src, dst, action, day of March 2026)."""
    return spark.createDataFrame(rows, "event_id bigint, src bigint, dst bigint, action string, day int").selectExpr(
        "event_id", "src", "dst", "action", "make_timestamp(2026, 3, day, 12, 0, 0) as event_time")
