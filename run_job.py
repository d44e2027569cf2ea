"""Run one job over files, for example ``spark-submit run_job.py follower-count in/lines out/counts``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from edgepoint.operators.graph import max_filter
from edgepoint.operators.kmeans import DEFAULT_TOLERANCE
from edgepoint.operators.pagerank import pagerank
from edgepoint.operators.triangles import triangle_counts
from edgepoint.plans.clustering import SWEEP_KS, run_coordinates_clean, run_sweep
from edgepoint.plans.file_loading import run_load_files
from edgepoint.plans.follow_graph import run_follower_count, run_follower_sort, run_max_filter
from edgepoint.plans.graph_report import run_graph_report
from edgepoint.sources.edges import parse_edges
from edgepoint.sources.points import parse_points
from edgepoint.sources.text import read_lines, write_delimited


def _edges(spark, args):
    return parse_edges(read_lines(spark, args.input, args.format))


def _sweep(spark, args):
    points = parse_points(read_lines(spark, args.input, args.format))
    curve = run_sweep(points, f"{args.output}/members", args.ks, tolerance=args.tolerance, written_k=max(args.ks))
    write_delimited(curve.orderBy("k"), f"{args.output}/curve")


def _pagerank(spark, args):
    write_delimited(pagerank(max_filter(_edges(spark, args), args.max_id), args.iterations), args.output)


def _triangles(spark, args):
    edges = max_filter(_edges(spark, args), args.max_id)
    write_delimited(triangle_counts(edges, (args.count,), replicate=args.copy_edges), args.output)


JOBS = {
    "max-filter": lambda spark, a: run_max_filter(spark, a.input, a.output, a.max_id, a.format),
    "follower-count": lambda spark, a: run_follower_count(spark, a.input, a.output, a.format),
    "follower-sort": lambda spark, a: run_follower_sort(spark, a.input, a.output, a.format),
    "clean-coordinates": lambda spark, a: run_coordinates_clean(read_lines(spark, a.input, a.format), a.output),
    "kmeans-sweep": _sweep,
    "pagerank": _pagerank,
    "triangles": _triangles,
    "graph-report": lambda spark, a: run_graph_report(_edges(spark, a), a.output, a.max_id, a.iterations),
    "load-follows": lambda spark, a: run_load_files(spark, a.input, a.output, "follows"),
    "load-points": lambda spark, a: run_load_files(spark, a.input, a.output, "points"),
    "load-incidents": lambda spark, a: run_load_files(spark, a.input, a.output, "incidents"),
}


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("input", help="folder of text files, or a table with line_id and value")
    parser.add_argument("output", help="folder to write, which must not exist yet")
    parser.add_argument("--format", choices=("text", "parquet"), default="text", help="of the input; the load jobs read text only")
    parser.add_argument("--max-id", type=int, help="use only edges between ids up to this one")
    parser.add_argument("--iterations", type=int, default=2, help="steps of PageRank")
    parser.add_argument("--count", choices=("simple", "walks", "exists", "rotation"), default="simple", help="how triangles count repeated edges")
    parser.add_argument("--copy-edges", action="store_true", help="find triangles by copying edges to cells instead of shuffling two-hop paths")
    parser.add_argument("--ks", type=int, nargs="+", default=list(SWEEP_KS), help="cluster counts to try; members are written for the greatest")
    parser.add_argument("--tolerance", type=float, default=DEFAULT_TOLERANCE, help="k-means stops once its centres move less")
    args = parser.parse_args(arguments)
    JOBS[args.job](SparkSession.builder.appName(f"edgepoint {args.job}").getOrCreate(), args)


if __name__ == "__main__":
    main()
