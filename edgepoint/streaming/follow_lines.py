"""Streaming ingestion of newly arriving follow-edge files.

Each micro-batch of lines is tokenised once; its edges and its rejected tokens
are written to ``batch_id=<n>`` folders of two tables, replaced when a batch is
replayed, and progress lives in the checkpoint, so a restart neither loses nor
repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgepoint.sources.edges import edge_tokens

LINE_SCHEMA = "line_id bigint, value string"


def run_ingest_stream(spark: SparkSession, source: str, edges_table: str, quarantine_table: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                      file_glob: str | None = None):
    """Parse arriving (line_id, value) parquet files of the folder ``source`` into the two tables."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    lines = reader.parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        tokens = edge_tokens(batch).persist()
        tokens.where("is_edge").select("line_id", "token_no", "src", "dst").write.mode("overwrite").parquet(
            f"{edges_table.rstrip('/')}/batch_id={batch_id}")
        tokens.where(~F.col("is_edge")).select("line_id", "token_no", "token").write.mode("overwrite").parquet(
            f"{quarantine_table.rstrip('/')}/batch_id={batch_id}")
        tokens.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_ingested_edges(spark: SparkSession, edges_table: str) -> DataFrame:
    """The stored edges (line_id, token_no, src, dst)."""
    return spark.read.parquet(edges_table).select("line_id", "token_no", "src", "dst")
