"""Session helpers: building a session, shared work folders and checked broadcasts.

Iterative jobs (PageRank, k-means) cut their lineage with reliable checkpoints, and
whole jobs write their outputs under a fresh folder.  Both live in the shared folder
the cluster names in ``spark.checkpoint.dir``; the helpers here read that setting
from the session and only fall back to a private temporary folder in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a derived lookup table may have and still be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Rows that a task groups, joins or sorts within ``bounded_tasks``, about, and the bytes of tables that it reads.
TASK_ROWS, TASK_READS = 1_000_000, "16m"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "edgepoint") -> SparkSession:
    """A session configured the way the jobs expect: AQE with skew splitting, UTC, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with the context.

    ``spark.checkpoint.dir`` wins.  Without it, a local-mode session gets a fresh
    temporary folder; a cluster session must name a shared folder, so it fails.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured
    if current is not None:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="edgepoint-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/edgepoint-runs/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and return the truncated plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later steps read the table instead of computing ``df`` again, it survives lost
    executors, and its size is known when joins are planned.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` cached for the length of a ``with`` block."""
    cached = df.persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a derived lookup table, broadcasting it only when its size is checked.

    The lookup side is counted first; up to ``max_rows`` rows it is broadcast, which
    also keeps a hot key on the big side from landing in one task.  Beyond that the
    join stays a shuffle join and adaptive execution splits skewed partitions.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The given settings for the length of a ``with`` block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def joined_in_place(spark: SparkSession):
    """Within the block, joins use a partitioning by some of their keys instead of shuffling by all of them.

    Frames must be computed inside the block, as Spark plans them only then.
    """
    return _settings(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})


def planned_once(spark: SparkSession):
    """Within the block, plans are not adapted while they run.

    For long chains of cached frames: an adapted plan lists its inputs twice, so the
    description of the plan would double with every link.
    """
    return _settings(spark, {"spark.sql.adaptive.enabled": "false"})


def bounded_tasks(spark: SparkSession, rows: int, task_rows: int = TASK_ROWS):
    """Within the block, shuffles of ``rows`` rows have so many tasks that each gets about ``task_rows``.

    With a fixed number of tasks, the memory of each grows with the input.  Frames must be
    computed inside the block, as Spark plans them only then.
    """
    tasks = max(spark.sparkContext.defaultParallelism, -(-rows // task_rows))
    return _settings(spark, {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false",
                             "spark.sql.files.maxPartitionBytes": TASK_READS})


def shuffles_dropped(spark: SparkSession):
    """Within the block, the shuffle files of a computation are removed when it ends.

    For jobs of several steps that each leave a stored table or a collected result, as
    the files of all steps would otherwise add up on the executors' disks.
    """
    return _settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})
