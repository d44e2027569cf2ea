from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from edgepoint.llm.warc import export_warc, read_records, write_archive

# Pages made up for the test.
PAGES = [(5, "http://a/1", "x" * 200), (3, "http://a/2\r\nWARC-Type: revisit", "x" * 200), (9, None, "x" * 200), (1, "http://a/4", "short"),
         (2, "http://a/5", "short"), (4, "http://a/6", None), (6, "http://a/7", ""), (7, "u", "é\r\n\r\nWARC/1.1\r\n" * 20)]


def test_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id bigint, url string, html string, digest string").repartition(3)
    write_archive(pages, f"{scratch}/a")
    rows = {r.page_id: r for r in read_records(spark, f"{scratch}/a").collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        r = rows[page_id]
        assert (bytes(r.payload), r.payload_bytes, r.payload_digest) == (data, len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if page_id in (5, 9) else ("response", None))
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 4
    export_warc(read_records(spark, f"{scratch}/a").coalesce(1), f"{scratch}/warc")
    text = "".join(r.value for r in spark.read.text(f"{scratch}/warc", wholetext=True).collect())
    assert text.count("WARC-Record-ID") == len(PAGES) and text.endswith("\r\n\r\n")


def test_records_carry_the_time_of_capture(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "a", "2026-03-01 12:00:00"), (2, "u", "b", None)], "page_id bigint, url string, html string, at string")
    write_archive(pages, f"{scratch}/a", fetched=F.to_utc_timestamp(F.to_timestamp("at"), "+02:00"))
    headers = {r.page_id: r.header for r in read_records(spark, f"{scratch}/a").collect()}
    assert "\r\nWARC-Date: 2026-03-01T10:00:00Z\r\n" in headers[1]
    assert re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", headers[2])


def test_damage_fails(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    write_archive(pages, f"{scratch}/a")
    payloads = spark.read.parquet(f"{scratch}/a/payloads")
    spark.read.parquet(f"{scratch}/a/headers").write.parquet(f"{scratch}/b/headers")
    payloads.selectExpr("digest", "cast('other' as binary) as payload").write.parquet(f"{scratch}/b/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_records(spark, f"{scratch}/b").collect()


def test_repeated_ids_and_no_rows(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "a" * 150), (1, "u", "a" * 150), (1, "u", "b")], "page_id bigint, url string, html string")
    write_archive(pages, f"{scratch}/a")
    assert sorted(r.payload_bytes for r in read_records(spark, f"{scratch}/a").collect()) == [1, 150, 150]
    write_archive(pages.where("false"), f"{scratch}/b")
    assert read_records(spark, f"{scratch}/b").count() == 0
