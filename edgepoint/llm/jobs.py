"""One job per operator: reads the tables of a data folder and returns the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgepoint.llm import contamination, divergence, language_model, lines, packing, phrases, quality, secrets, sharding, simhash, toxicity, urls, warc
from edgepoint.session import fresh_dir

URL_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every document and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    trees = quality.learn_quality(docs, _table(spark, data_dir, "labels"))
    return quality.judge_quality(docs, trees).drop("text")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    return language_model.score_texts(docs.withColumn("held_out", F.crc32(id_text) % 10 == 0))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with changed numbers or names."""
    return contamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every token piece of every document in sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a content-addressed archive and read back."""
    path = fresh_dir(spark, "archive")
    warc.write_archive(_table(spark, data_dir, "pages"), path)
    return warc.read_records(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of the text that stays."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per clear kind, a digest of the clear spans, and all spans."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    clear = F.filter("spans", lambda s: s["kind"].isin(*secrets.CLEAR_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in secrets.CLEAR_KINDS],
                        F.sha2(joined(clear).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the url of every page is allowed, by the rules or by how many pages of its path template look bad."""
    judged = urls.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url", "html"), URL_RULES, bad=urls.looks_bad())
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "bad_share")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source lie from those of others, and the words it uses more than its language."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words stand together far more often than apart."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labels, and its offending sentences."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "offending")
