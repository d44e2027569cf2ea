"""Streaming jobs fed in several batches, stopped and restarted, against the batch definitions."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from edgepoint.sources.edges import parse_edges
from edgepoint.sources.tables import read_table
from edgepoint.streaming import follow_lines as fl
from tests.compare import same_rows


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` parquet files, each in its own write, ordered by arrival."""
    rows = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*df.columns[:2])))
    for p in range(1, parts + 1):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def event_source(spark, small_dir, scratch):
    events = read_table(spark, small_dir, "follow_events", spread=False)
    return events, os.path.join(scratch, "source")


def run_in_two_rounds(events, source, run):
    """Feed half the files, run to the end, add the rest and run again on the same checkpoint."""
    ordered = events.orderBy("arrival_time", "event_id")
    first_half = ordered.limit(events.count() // 2)
    rest = ordered.exceptAll(first_half)
    split_into_files(first_half, source, 2)
    run()
    split_into_files(rest, source, 2)
    run()


def awkward_events(spark):
    """Events made up for the test: other contents under the same id, late and null ones, unfollows."""
    t = lambda h, m=0: f"2026-03-02 {h:02d}:{m:02d}:00"
    rows = [
        (1, 5, 9, "follow", t(1), t(1, 1)), (1, 6, 9, "follow", t(1), t(1, 5)), (2, 5, 9, "Unfollow ", t(2), t(2, 1)),
        (3, 7, 9, "FOLLOW", t(1, 30), t(1, 31)), (3, 7, 9, "follow", t(1, 30), t(9)), (4, 8, 9, "follow", t(1), t(4)),
        (5, None, 9, "follow", t(1, 10), t(1, 11)), (6, 8, 3, "follow", None, t(1)), (7, 8, 3, "block", t(3), t(3)),
        (8, 1, 2, "follow", t(5), t(5)), (8, 1, 2, "unfollow", t(5), t(4)), (9, 4, 2, "follow", t(6), t(9)), (9, 4, 2, "follow", t(6), t(6, 1)),
    ]
    named = "event_id bigint, src bigint, dst bigint, action string, event_time string, arrival_time string"
    rows = spark.createDataFrame(rows, named)
    return rows.withColumns({c: F.col(c).cast("timestamp") for c in ("event_time", "arrival_time")}).withColumn("client", F.lit("web"))


def test_line_ingest_stream(spark, small_dir, scratch):
    lines = read_table(spark, small_dir, "follow_lines", spread=False)
    source, edges, quarantine, cp = (os.path.join(scratch, n) for n in ("src", "edges", "q", "cp"))
    split_into_files(lines.where("line_id <= 2000"), source, 2)
    fl.run_ingest_stream(spark, source, edges, quarantine, cp, files_per_batch=1)
    split_into_files(lines.where("line_id > 2000"), source, 3)
    fl.run_ingest_stream(spark, source, edges, quarantine, cp, files_per_batch=1)
    got = [tuple(r) for r in fl.read_ingested_edges(spark, edges).collect()]
    assert same_rows(got, [tuple(r) for r in parse_edges(lines).collect()]) is None
