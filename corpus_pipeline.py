"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes the
result of every stage as Parquet to the shared work folder and reads it again for the
next one.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgepoint.llm import contamination, lines, packing, quality, simhash
from edgepoint.session import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep, learned from the labelled ones among them."""
    trees = quality.learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.judge_quality(docs, trees).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; one with no line left has an empty text."""
    short = lines.drop_repeated_lines(docs)
    return short.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: the id, or a hash of the text for documents without one."""
    return docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least id of every group of near duplicates, once if its row is repeated.

    Documents without an id take part under a hash of their text.
    """
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_key")).distinct()
    kept = keyed.join(others, "_key", "left_anti").withColumn("_text", F.xxhash64("text"))
    return kept.dropDuplicates(["_key", "_text"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, with or without an id."""
    keyed = _keyed(docs)
    leaks = contamination.contaminated(keyed.select(F.col("_key").alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token pieces of all documents that are left, each with its ids and its place in a sequence."""
    return packing.pack_pieces(packing.token_pieces(docs))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    work = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
