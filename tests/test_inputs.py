"""Text files as input, strict reading, and damaged data that must fail instead of getting lost."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from edgepoint.plans.file_loading import run_load_files
from edgepoint.plans.follow_graph import run_max_filter
from edgepoint.sources.edges import parse_edges, parse_edges_strict
from edgepoint.sources.incidents import incident_duplicates, parse_incident_records
from edgepoint.sources.text import read_lines, read_text_files
from run_job import main
from tests.conftest import lines_df


@pytest.mark.parametrize("ask", [lambda e: e.count(), lambda e: e.select("dst").collect(), lambda e: e.groupBy("dst").count().collect()])
def test_strict_reading_fails_whatever_is_asked(spark, ask):
    with pytest.raises(Exception, match="line_id 2"):
        ask(parse_edges_strict(lines_df(spark, ["1,2", "3", "4,5"])))
    assert ask(parse_edges_strict(lines_df(spark, ["1,2 6,2,9", "", "4,5,"])))


def test_lines_of_text_files_keep_their_numbers(spark, scratch):
    for name, n in (("b.txt", 500), ("a.txt", 300)):
        with open(os.path.join(scratch, name), "w") as f:
            f.writelines(f"{name[0]}{i},{i}\n" for i in range(1, n + 1))
    want = {(0, i, f"a{i},{i}") for i in range(1, 301)} | {(1, i, f"b{i},{i}") for i in range(1, 501)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700b", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert {tuple(r) for r in read_text_files(spark, scratch).collect()} == want
            assert read_lines(spark, scratch, "text").select("line_id").distinct().count() == 800
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_text_and_parquet_input_give_the_same_edges(spark, small_dir, scratch):
    lines = spark.read.parquet(f"{small_dir}/follow_lines.parquet")
    lines.where("not value rlike '[\\r\\n]'").select("value").write.text(f"{scratch}/in")
    clean = parse_edges(lines.where("not value rlike '[\\r\\n]'")).select("src", "dst")
    got = run_max_filter(spark, f"{scratch}/in", f"{scratch}/out", fmt="text")
    assert got.exceptAll(clean).count() == 0 and clean.exceptAll(got).count() == 0


def test_files_load_with_an_account_of_every_line(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for name, text in (("1", "1,2 3,4\r\nx\n\n5,6"), ("2", "7,8\rnot a line end 9,10\n")):
        with open(f"{scratch}/in/{name}", "w", newline="") as f:
            f.write(text)
    log = run_load_files(spark, f"{scratch}/in", f"{scratch}/out", "follows")
    assert {tuple(r) for r in log.collect()} == {(0, 1, 2), (0, 2, 0), (0, 3, 0), (0, 4, 1), (1, 1, 2)}
    table = lambda name: {tuple(r) for r in spark.read.parquet(f"{scratch}/out/{name}").collect()}
    assert table("records") == {(0, 1, 1, 1, 2), (0, 1, 2, 3, 4), (0, 4, 1, 5, 6), (1, 1, 1, 7, 8), (1, 1, 6, 9, 10)}
    assert table("rejected") == {(0, 2, "x"), (0, 3, "")}


def test_jobs_run_from_arguments(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/lines", "w") as f:
        f.write("1,2\n3,2\n2,9\n")
    main(["follower-count", f"{scratch}/in", f"{scratch}/counts"])
    main(["max-filter", f"{scratch}/in", f"{scratch}/kept", "--max-id", "3"])
    main(["load-points", f"{scratch}/in", f"{scratch}/points"])
    with open(os.path.join(scratch, "in", "more.txt"), "w") as f:
        f.write("3,1\n1,2\n2,3\n50,1\n")
    main(["triangles", f"{scratch}/in", f"{scratch}/walks", "--count", "walks", "--copy-edges"])
    main(["triangles", f"{scratch}/in", f"{scratch}/simple", "--max-id", "2"])
    main(["pagerank", f"{scratch}/in", f"{scratch}/ranks", "--iterations", "3", "--max-id", "9"])
    main(["graph-report", f"{scratch}/in", f"{scratch}/report", "--max-id", "9"])
    main(["kmeans-sweep", f"{scratch}/in", f"{scratch}/sweep", "--ks", "1", "2", "--tolerance", "0.01"])
    report = {r.user_id: (r.handle, r.followers, r.triangles) for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert report == {1: (None, 1, 1), 2: (None, 3, 1), 3: (None, 1, 1), 9: (None, 1, 0)}
    with pytest.raises(Exception, match="exists"):
        main(["graph-report", f"{scratch}/in", f"{scratch}/report"])
    read = lambda name: {r.value for r in spark.read.text(f"{scratch}/{name}").collect()}
    assert read("walks") == {"2"} and read("simple") == {"0"}
    assert sum(float(x.split(",")[1]) for x in read("ranks")) == pytest.approx(1)
    assert {x.split(",")[0] for x in read("sweep/curve")} == {"1", "2"}
    assert read("counts") == {"2,2", "9,1"} and read("kept") == {"1,2", "3,2"}
    assert spark.read.parquet(f"{scratch}/points/records").count() == 3


# Incident lines made up for the test.
RECORD = '7,HY1,03/02/2026 01:30:00 PM,"1 MAIN ST, APT 2",THEFT,"OVER ""500""",,true,FALSE,12,41.5,-87.25,"(41.5, -87.25)"'


def test_incident_records(spark):
    many_quotes = '8,' + '"x",' * 10_000
    lines = lines_df(spark, [RECORD, RECORD, many_quotes, "ID,Case Number,Date", RECORD.replace("7,HY1", "9,HY2").replace("41.5,", "north,")])
    records, rejected = parse_incident_records(lines)
    rows = sorted(records.withColumn("occurred_at", F.unix_seconds("occurred_at")).collect(), key=lambda r: r.line_id)
    assert [r.line_id for r in rows] == [1, 2, 5] and sorted(r.line_id for r in rejected.collect()) == [3, 4]
    r = rows[0]
    assert (r.incident_id, r.block, r.description, r.location_description) == (7, "1 MAIN ST, APT 2", 'OVER "500"', None)
    assert (r.occurred_at, r.arrest, r.domestic, r.district, r.latitude, r.longitude) == (1772458200, True, False, 12, 41.5, -87.25)
    assert rows[2].latitude is None
    assert [tuple(r) for r in incident_duplicates(records).collect()] == [(7, 2, 1, True)]
