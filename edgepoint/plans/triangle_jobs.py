"""Triangle jobs over the follow graph.

``run_rotation_job`` is the whole reduce-side pipeline: cap ids, write the kept
edges, write the two-hop paths, read them back and count rotation keys.  The
other counts come from ``triangle_counts``, which enumerates each distinct
3-cycle once in degree order and derives every multiplicity mode from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgepoint.operators import triangles as tri
from edgepoint.operators.graph import max_filter
from edgepoint.plans.follow_graph import DEFAULT_MAX_ID, follow_edges
from edgepoint.session import fresh_dir, stored
from edgepoint.sources.text import read_delimited, write_delimited

# Id cap of the shuffle-join triangle job.
WALKS_MAX_ID = 20000
# Colours of the sampled triangle estimate: about 1/COLOURS of the edges are kept.
SAMPLE_COLOURS = 4


def run_two_hop_paths(edges: DataFrame, output_path: str, max_id: int | None = None) -> DataFrame:
    """Write the x != z two-hop paths of the capped graph as 'x,y,z' lines; return them read back."""
    spark = edges.sparkSession
    kept = stored(max_filter(edges, max_id).select("src", "dst"), "kept-edges")
    write_delimited(tri.two_hop_paths(kept), output_path)
    return read_delimited(spark, output_path, "x bigint, y bigint, z bigint")


def two_hop_paths(spark: SparkSession, data_dir: str, max_id: int = DEFAULT_MAX_ID) -> DataFrame:
    """Two-hop follow paths x -> y -> z (x != z) of the id-capped graph, repeats kept."""
    return run_two_hop_paths(follow_edges(spark, data_dir), fresh_dir(spark, "two-hop-paths"), max_id)


def run_rotation_job(edges: DataFrame, work_dir: str, max_id: int | None = None) -> DataFrame:
    """Cap, write edges, write and re-read paths, then count triangles by rotation keys.

    Returns one row: edges, paths, triangles.
    """
    spark = edges.sparkSession
    kept = max_filter(edges, max_id).select("src", "dst")
    write_delimited(kept, f"{work_dir}/edges")
    stored_edges = read_delimited(spark, f"{work_dir}/edges", "src bigint, dst bigint")
    write_delimited(tri.two_hop_paths(stored_edges), f"{work_dir}/paths")
    paths = read_delimited(spark, f"{work_dir}/paths", "x bigint, y bigint, z bigint")
    counts = (
        stored_edges.agg(F.count(F.lit(1)).alias("edges"), F.lit(0).cast("bigint").alias("paths"),
                         F.lit(0).cast("bigint").alias("triangles"))
        .unionByName(paths.agg(F.lit(0).cast("bigint").alias("edges"), F.count(F.lit(1)).alias("paths"),
                               F.lit(0).cast("bigint").alias("triangles")))
        .unionByName(tri.rotation_triangles(paths).select(F.lit(0).cast("bigint").alias("edges"),
                                                          F.lit(0).cast("bigint").alias("paths"), "triangles"))
    )
    return counts.agg(*[F.sum(c).cast("bigint").alias(c) for c in ("edges", "paths", "triangles")])


def triangle_rotation_job(spark: SparkSession, data_dir: str, max_id: int = DEFAULT_MAX_ID) -> DataFrame:
    """Reduce-side triangle job over the capped follow graph: edges, paths and rotation count."""
    return run_rotation_job(follow_edges(spark, data_dir), fresh_dir(spark, "triangle-rotation"), max_id)


def triangle_walks_job(spark: SparkSession, data_dir: str, max_id: int = WALKS_MAX_ID) -> DataFrame:
    """Closed three-step walks over the capped edge multiset (trace(A^3) div 3) and all two-hop walks."""
    counts = tri.triangle_counts(max_filter(follow_edges(spark, data_dir), max_id), ("walks2", "walks"))
    return counts.toDF("walks", "triangles")


def triangle_walks_replicated(spark: SparkSession, data_dir: str, max_id: int = WALKS_MAX_ID) -> DataFrame:
    """The counts of ``triangle_walks_job``, found by copying edges to cells instead of shuffling two-hop walks."""
    counts = tri.triangle_counts(max_filter(follow_edges(spark, data_dir), max_id), ("walks2", "walks"), replicate=True)
    return counts.toDF("walks", "triangles")


def triangle_exists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-hop walks with at least one closing edge, div 3, over the uncapped graph."""
    return tri.triangle_counts(follow_edges(spark, data_dir), ("exists",)).toDF("triangles")


def triangle_count_simple(spark: SparkSession, data_dir: str, max_id: int | None = None) -> DataFrame:
    """Distinct directed 3-cycles, ignoring repeated edges and self-follows."""
    return tri.triangle_counts(max_filter(follow_edges(spark, data_dir), max_id), ("simple",)).toDF("triangles")


def two_hop_walks(spark: SparkSession, data_dir: str, max_id: int | None = None) -> DataFrame:
    """How many two-hop follow walks lead from each account to each other, walks back to it included."""
    return tri.two_hop_walk_counts(max_filter(follow_edges(spark, data_dir), max_id))


def triangles_list(spark: SparkSession, data_dir: str, all_rotations: bool = False) -> DataFrame:
    """Every distinct directed 3-cycle once, least id first."""
    return tri.triangles_list(follow_edges(spark, data_dir), all_rotations)


def triangles_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed 3-cycles through each account."""
    return tri.triangles_per_account(follow_edges(spark, data_dir))


def approx_triangle_count(spark: SparkSession, data_dir: str, colours: int = SAMPLE_COLOURS) -> DataFrame:
    """Sampled estimate of the distinct directed 3-cycles (colour sampling)."""
    return tri.colour_sampled_triangles(follow_edges(spark, data_dir), colours=colours)
