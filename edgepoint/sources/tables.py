"""Reading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = True) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a DataFrame.

    A table stored as fewer splits than the cluster has cores (a single row group,
    say) would be parsed by that many tasks only; with ``spread`` it is dealt out
    round-robin to one partition per core first.  Large inputs already have more
    splits than cores and are read as they are.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return spread_splits(df) if spread else df


def spread_splits(df: DataFrame) -> DataFrame:
    """``df`` dealt out to one partition per core when it has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
