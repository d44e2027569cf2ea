"""Content-addressed WARC archive: every payload is stored once, under its SHA-256 digest.

An archive is a folder with two tables.  ``payloads`` holds each distinct payload
once.  ``headers`` holds the exact header block of every record with its digest.
Reading joins them again and checks each payload against its digest, so a damaged
archive fails instead of giving wrong records.

Records with equal payloads of ``MIN_REVISIT_BYTES`` or more are revisits of the one
with the least page_id.  A null payload is an empty one, a null url an empty target.
Rows without a page_id are refused, as nothing could refer to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _header_block() -> Column:
    """The header lines of a record, each ended by CR LF, without the empty line after them."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    revisit = F.col("refers_to").isNotNull()
    return F.concat(
        F.lit(f"WARC/1.1{_END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Date", F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", _record_id(F.col("refers_to"))), line("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    )


def write_archive(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES, fetched: Column | None = None) -> None:
    """Store a record per row of ``pages`` (page_id, url, html) in the new folder ``path``.

    ``fetched`` says when a page was captured; without it, or where it is null, the time of writing counts.
    """
    now = F.current_timestamp()
    date = F.to_utc_timestamp(F.coalesce(fetched, now) if fetched is not None else now, F.current_timezone())
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    slim = pages.select(
        F.coalesce("page_id", F.raise_error(F.lit("a page without a page_id can't be archived")).cast("bigint")).alias("page_id"),
        "url", date.alias("date"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("bigint").alias("bytes"))
    firsts = slim.groupBy("digest").agg(F.min("page_id").alias("first"))
    linked = slim.join(firsts, "digest").withColumn(
        "refers_to", F.when((F.col("bytes") >= min_bytes) & (F.col("page_id") != F.col("first")), F.col("first")))
    linked.select("page_id", "digest", _header_block().alias("header")).write.parquet(f"{path}/headers")

    # A repeated page_id may bring other payloads, so the owner of a payload is found by both.
    # Dropping repeated rows needs the same partitions as the join, so payloads move once.
    owners = firsts.select(F.col("first").alias("page_id"), "digest")
    held = pages.select("page_id", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    once = held.join(owners, ["page_id", "digest"], "left_semi").dropDuplicates(["page_id", "digest"])
    once.select("digest", "payload").write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """(digest, payload, payload_bytes): the stored payloads, each checked against its digest."""
    stored = spark.read.parquet(f"{path}/payloads")
    broken = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string")
    return stored.select(F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(broken).alias("digest"),
                         "payload", F.octet_length("payload").cast("bigint").alias("payload_bytes"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive: the fields of its header, its header block and its full payload.

    A record whose payload is missing fails the job.
    """
    field = lambda name, pattern: F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    refers = field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>")
    headers = spark.read.parquet(f"{path}/headers").select(
        field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("bigint").alias("page_id"),
        field("WARC-Target-URI", "(.*)").alias("url"),
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Payload-Digest", "sha256:([0-9a-f]{64})").alias("payload_digest"),
        F.when(refers != "", refers).cast("bigint").alias("refers_to"), "header")
    payloads = read_payloads(spark, path).withColumnRenamed("digest", "_digest")
    missing = F.raise_error(F.concat(F.lit("no payload for "), F.col("payload_digest"))).cast("bigint")
    return (headers.join(payloads, F.col("payload_digest") == F.col("_digest"), "left").drop("_digest")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", missing)))


def export_warc(records: DataFrame, path: str) -> None:
    """Write ``records`` as plain WARC text files: header block, empty line, payload, two line ends.

    Revisit records have no payload of their own there, as the format demands.
    """
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    (records.select(F.concat("header", F.lit(_END), body).alias("value"))
     .write.option("lineSep", _END + _END).text(path))
