"""Structured Streaming jobs over the follow event stream.

Every job keeps its progress in a checkpoint folder and writes each micro-batch's
output to a folder named after the batch id, replacing it when the batch is
replayed after a failure; together this makes the stored tables exactly-once
across stops and restarts.  Stored tables that are updated in place (clean
events, the current graph, live counts) are kept as change logs: each batch
appends the new state of the keys it touched, and readers take the latest state
per key (merge on read), so a batch costs work proportional to its own size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgepoint.operators.events import FOLLOW, deciding_events, first_deliveries, hourly_follows, is_late, is_valid, utc_hour

EVENT_SCHEMA = (
    "event_id bigint, src bigint, dst bigint, action string, event_time timestamp, "
    "arrival_time timestamp, client string"
)


def read_event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """The parquet event files in the folder ``source`` as a stream.

    ``file_glob`` picks the files of the folder to read (all by default);
    ``files_per_batch`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_writer(path: str, partition: str = "batch_id"):
    """foreachBatch sink writing each batch to ``path/batch_id=<id>``, replaced on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}={batch_id}")

    return write


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the greatest batch_id per key of a change log."""
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


# ---- clean events --------------------------------------------------------------------------


def run_dedupe_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                      file_glob: str | None = None):
    """Keep one row per event_id (its first delivery) and its delivery count in ``table``."""
    out = first_deliveries(read_event_stream(spark, source, files_per_batch, file_glob))
    writer = out.writeStream.outputMode("update").foreachBatch(_batch_writer(table))
    return _run(writer, checkpoint, available_now)


def read_clean_events(spark: SparkSession, table: str) -> DataFrame:
    """The clean event table: the latest state of every event_id."""
    return _latest(spark.read.parquet(table), ["event_id"]).select(
        "event_id", "src", "dst", "action", "event_time", "first_arrival", "client",
        F.col("deliveries").cast("bigint"))


# ---- tables derived from the clean events -----------------------------------------------------


def _versions(spark: SparkSession, table: str, batch_id: int) -> DataFrame:
    """All rows that a change log holds up to a batch."""
    return spark.read.parquet(table).where(F.col("batch_id") <= batch_id)


def _touched(log: DataFrame, batch_id: int, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The keys that a batch of clean events touches, and the current events under them.

    An event whose first delivery arrives after a later one changes what it says, so the
    keys of its earlier versions are touched as well.
    """
    changed = log.where(F.col("batch_id") == batch_id).select("event_id").distinct()
    touched = log.join(changed, "event_id", "left_semi").select(*keys).dropna().distinct()
    involved = log.join(touched, keys, "left_semi").select("event_id").distinct()
    now = _latest(log.join(involved, "event_id", "left_semi"), ["event_id"])
    return touched, now.join(touched, keys, "left_semi")


def _run_on_clean_events(spark: SparkSession, source: str, events_table: str, checkpoint: str, derive,
                         files_per_batch: int | None, available_now: bool, file_glob: str | None):
    """Keep the clean event table; after each batch, ``derive(log, batch_id)`` updates what depends on it.

    A batch that is replayed replaces its own rows everywhere and looks at no later ones.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("hour", utc_hour(F.col("event_time"))).write.mode("overwrite").parquet(f"{events_table}/batch_id={batch_id}")
        derive(_versions(spark, events_table, batch_id), batch_id)

    first = first_deliveries(read_event_stream(spark, source, files_per_batch, file_glob))
    return _run(first.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def _update_graph(log: DataFrame, batch_id: int, table: str) -> None:
    touched, events = _touched(log, batch_id, ["src", "dst"])
    decided = touched.join(deciding_events(events), ["src", "dst"], "left")
    decided.select(
        "src", "dst", F.col("_d.event_time").alias("since"), F.col("_d.event_id").alias("event_id"),
        F.coalesce(F.col("_d.action") == FOLLOW, F.lit(False)).alias("following"),
    ).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def run_graph_upsert_stream(spark: SparkSession, source: str, table: str, rejected: str, checkpoint: str,
                            files_per_batch: int | None = None, available_now: bool = True,
                            file_glob: str | None = None):
    """Keep the edge table by (src, dst) from first deliveries; invalid ones go to ``rejected``.

    The clean events are kept in the folder ``events`` beside the checkpoint's progress.
    """
    def derive(log: DataFrame, batch_id: int) -> None:
        new = log.where((F.col("batch_id") == batch_id) & ~F.coalesce(is_valid(), F.lit(False))).drop("batch_id", "hour")
        new.write.mode("overwrite").parquet(f"{rejected}/batch_id={batch_id}")
        _update_graph(log, batch_id, table)

    return _run_on_clean_events(spark, source, f"{checkpoint}-events", checkpoint, derive, files_per_batch, available_now, file_glob)


def read_current_graph(spark: SparkSession, table: str) -> DataFrame:
    """The edge table: pairs whose latest decided event is a follow."""
    latest = _latest(spark.read.parquet(table), ["src", "dst"])
    return latest.where("following").select("src", "dst", "since", "event_id")


def run_live_counts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True,
                           file_glob: str | None = None):
    """Keep follower counts: each batch counts the followers of the accounts it touches anew, from the edge table."""
    graph = f"{checkpoint}-graph"

    def derive(log: DataFrame, batch_id: int) -> None:
        _update_graph(log, batch_id, graph)
        edges = _versions(spark, graph, batch_id)
        accounts = edges.where(F.col("batch_id") == batch_id).select("dst").distinct()
        now = _latest(edges.join(accounts, "dst", "left_semi"), ["src", "dst"])
        counts = now.groupBy(F.col("dst").alias("user_id")).agg(F.count_if("following").alias("followers"))
        counts.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return _run_on_clean_events(spark, source, f"{checkpoint}-events", checkpoint, derive, files_per_batch, available_now, file_glob)


def read_live_counts(spark: SparkSession, table: str) -> DataFrame:
    """(user_id, followers): the latest count of every account; accounts at 0 are absent."""
    return _latest(spark.read.parquet(table), ["user_id"]).where("followers > 0")


def run_hourly_stream(spark: SparkSession, source: str, table: str, late_table: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                      file_glob: str | None = None):
    """Count on-time follows per (UTC hour, dst) from first deliveries, in any order of arrival.

    An event whose first delivery comes over two hours after it happened is late; late
    follows are kept in ``late_table``.  No event is dropped for its age: a batch counts
    the windows it touches anew, and readers see the latest count of each.
    """
    def derive(log: DataFrame, batch_id: int) -> None:
        touched, events = _touched(log, batch_id, ["hour", "dst"])
        counts = touched.select(F.col("hour").alias("window_start"), "dst").join(hourly_follows(events), ["window_start", "dst"], "left")
        counts.fillna(0, ["follows"]).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        late = (F.col("action") == FOLLOW) & is_late(F.col("first_arrival"), F.col("event_time"))
        changed = log.where(F.col("batch_id") == batch_id).withColumn("late", F.coalesce(late, F.lit(False)))
        changed.drop("batch_id", "hour").write.mode("overwrite").parquet(f"{late_table}/batch_id={batch_id}")

    return _run_on_clean_events(spark, source, f"{checkpoint}-events", checkpoint, derive, files_per_batch, available_now, file_glob)


def read_hourly(spark: SparkSession, table: str) -> DataFrame:
    """(window_start, dst, follows): the latest count of every window with a follow."""
    latest = _latest(spark.read.parquet(table), ["window_start", "dst"])
    return latest.where("follows > 0").select("window_start", "dst", F.col("follows").cast("bigint"))


def read_late_events(spark: SparkSession, late_table: str) -> DataFrame:
    """The late follows: events whose first delivery so far came too late."""
    return _latest(spark.read.parquet(late_table), ["event_id"]).where("late").drop("late")
