"""Loading folders of raw text files into typed tables, with an account of every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgepoint.session import stored
from edgepoint.sources.edges import parse_edges
from edgepoint.sources.points import extract_coordinates, parse_points
from edgepoint.sources.text import read_text_files

# What a line of each kind of file gives: any number of edges, or at most one point.
PARSERS = {
    "follows": parse_edges,
    "points": lambda lines: parse_points(lines).withColumnRenamed("id", "line_id"),
    "incidents": extract_coordinates,
}


def run_load_files(spark: SparkSession, input_path: str, output_path: str, kind: str) -> DataFrame:
    """Load the text files of ``input_path`` and return (file_no, line_no, records), one row per line.

    Three tables are written under ``output_path``: ``records`` holds the typed records,
    ``rejected`` the lines without one and ``log`` the returned rows, each with file and
    line number.  Files are numbered from 0 by path and lines from 1.
    """
    place = F.struct("file_no", "line_no")
    lines = stored(read_text_files(spark, input_path), "file-lines")
    records = PARSERS[kind](lines.select(place.alias("line_id"), "value")).select("line_id.*", "*").drop("line_id")
    records.write.mode("errorifexists").parquet(f"{output_path}/records")
    counts = spark.read.parquet(f"{output_path}/records").groupBy("file_no", "line_no").agg(F.count(F.lit(1)).alias("records"))
    counted = lines.join(counts, ["file_no", "line_no"], "left").withColumn("records", F.coalesce("records", F.lit(0)).cast("int"))
    counted.where("records = 0").select("file_no", "line_no", "value").write.mode("errorifexists").parquet(f"{output_path}/rejected")
    counted.select("file_no", "line_no", "records").write.mode("errorifexists").parquet(f"{output_path}/log")
    return spark.read.parquet(f"{output_path}/log")
