"""Physical plans: top-k windows are limited per task, no Python runs per row, scans are pruned."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from edgepoint.operators.followers import follower_counts, rank_followers
from edgepoint.operators.graph import follow_suggestions, mutual_follows
from edgepoint.operators.joins import path_ends
from edgepoint.operators.triangles import triangles_list
from edgepoint.plans.follow_graph import follow_edges
from edgepoint.sources.edges import parse_edges
from tests.conftest import edges_df, lines_df

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_suggestions_limit_each_group_before_the_shuffle(spark):
    text = plan(follow_suggestions(edges_df(spark, [(1, 2), (2, 3), (3, 1), (1, 4), (4, 3)])))
    assert "WindowGroupLimit" in text


def test_core_operators_run_without_python(spark):
    e = edges_df(spark, [(1, 2), (2, 3), (3, 1), (3, 3)])
    for df in (triangles_list(e), rank_followers(follower_counts(e))):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_edge_scan_reads_only_the_line_columns(spark, small_dir):
    text = plan(follow_edges(spark, small_dir))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in text


def test_edges_are_matched_once_per_token(spark):
    assert plan(parse_edges(lines_df(spark, ["1,2"]))).count("RLIKE") == 1


def test_mutual_follows_shuffle_edges_once(spark):
    assert plan(mutual_follows(edges_df(spark, [(1, 2), (2, 1)]))).count(") Exchange\n") == 1


def test_two_hop_paths_are_shuffled_as_lists(spark):
    """What travels to the start of the paths holds lists, and no later step shuffles single paths."""
    text = plan(path_ends(edges_df(spark, [(1, 2), (2, 3)]).withColumn("w", F.lit(1).cast("bigint"))).groupBy("x", "z").count())
    assert text.index("REPARTITION_BY_NUM") > text.rindex("collect_list") and "Generate" in text
    assert text.rindex(") Exchange\n") < text.rindex(") Generate\n")
