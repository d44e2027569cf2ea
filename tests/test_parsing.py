"""Edge, point, coordinate and K-value parsing on small hand-made lines, odd ones included."""

from __future__ import annotations

import pytest

from edgepoint.operators.followers import follower_counts
from edgepoint.operators.graph import max_filter
from edgepoint.sources.edges import edge_tokens, line_follow_keys, parse_edges, parse_edges_strict, validate_lines
from edgepoint.sources.points import extract_coordinates, parse_k_values, parse_points, parse_points_lenient
from tests.conftest import lines_df

NINE = ["1,2", "2,3 3,1", "4,2,", "5", "6,2,9", "1,2", "1001,2", "1000,3", ""]


def test_drop_mode_keeps_two_integer_tokens(spark):
    edges = parse_edges(lines_df(spark, NINE))
    got = sorted((r.src, r.dst) for r in edges.collect())
    assert got == sorted([(1, 2), (1, 2), (2, 3), (3, 1), (4, 2), (1001, 2), (1000, 3)])
    assert max_filter(edges, 1000).count() == 6
    counts = {r.user_id: r.followers for r in follower_counts(edges).collect()}
    assert counts == {2: 4, 3: 2, 1: 1}


def test_token_numbering_and_odd_tokens(spark):
    # made-up dirty lines: padding, CR, tabs, semicolons, full-width digits, overflow
    values = ["\t 007,17\r", "a,b 1,2  3,4", "1;2", "１,2", "99999999999999999999,1", "-4,17", "1.5,2", "3,4\r"]
    rows = parse_edges(lines_df(spark, values)).collect()
    got = sorted((r.line_id, r.token_no, r.src, r.dst) for r in rows)
    assert got == [(1, 1, 7, 17), (2, 2, 1, 2), (2, 3, 3, 4), (6, 1, -4, 17), (8, 1, 3, 4)]


def test_validation_statuses(spark):
    lines = lines_df(spark, ["1,2", "", "x 1,2", "x y", "  "])
    tokens = edge_tokens(lines)
    status = {r.line_id: (r.tokens, r.edges, r.rejected, r.status) for r in validate_lines(tokens, lines).collect()}
    assert status == {1: (1, 1, 0, "ok"), 2: (0, 0, 0, "blank"), 3: (2, 1, 1, "partial"),
                      4: (2, 0, 2, "rejected"), 5: (0, 0, 0, "blank")}


def test_strict_mode_fails_on_short_record(spark):
    with pytest.raises(Exception, match="line_id 4"):
        parse_edges_strict(lines_df(spark, NINE)).collect()
    ok = parse_edges_strict(lines_df(spark, ["6,2,9", "4,2,"])).collect()
    assert sorted((r.src, r.dst) for r in ok) == [(4, 2), (6, 2)]


def test_null_key_mode_collects_malformed_lines(spark):
    keys = line_follow_keys(lines_df(spark, NINE))
    counts = {r.user_id: r["count"] for r in keys.groupBy("user_id").count().collect()}
    assert counts == {2: 4, 3: 1, None: 4}


def test_coordinates(spark):
    lines = ['1,THEFT,"(41.88, -87.63)"', '2,"ASSAULT, SIMPLE","(41.75, -87.6)"', "ID,Type,Location",
             "3,THEFT,", "4,THEFT (PETTY),", "oops)", '5,X,"(0.0, 0.0)"', '6,X,"(NaN, 1)"']
    got = sorted((r.line_id, r.latitude, r.longitude) for r in extract_coordinates(lines_df(spark, lines)).collect())
    assert got == [(1, 41.88, -87.63), (2, 41.75, -87.6), (7, 0.0, 0.0)]


def test_strict_and_lenient_points(spark):
    lines = ["1.5,2.5", "1.5, 2.5", "1,2 3,4", "1,2,3", "1e1,2", "lat,lon", "44.,-93.", "+36.5,-96\r", "NaN,1"]
    strict = sorted((r.id, r.latitude, r.longitude) for r in parse_points(lines_df(spark, lines)).collect())
    assert strict == [(1, 1.5, 2.5), (2, 1.5, 2.5), (5, 10.0, 2.0), (7, 44.0, -93.0), (8, 36.5, -96.0)]
    lenient = sorted(tuple(r) for r in parse_points_lenient(lines_df(spark, lines)).collect())
    assert lenient == [(1, 1, 1.5, 2.5), (3, 1, 1.0, 2.0), (3, 2, 3.0, 4.0)]


def test_k_values(spark):
    ks = sorted(r.k for r in parse_k_values(lines_df(spark, ["1", "2", "4", " 12", "", "0", "x", "4"])).collect())
    assert ks == [1, 2, 4, 12]
