"""Line-oriented inputs and headerless text outputs.

Outputs are written with Spark's writers: one part file per task, into a folder
that must not exist yet.  A single file is produced only when asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgepoint.sources.tables import spread_splits

# How a missing key is printed in '(key,value)' tuple lines.
MISSING_KEY_TEXT = "None"


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Lines as (line_id, value).

    ``parquet`` tables already carry line_id and value.  The lines of ``text`` files get
    the number of their file, by path, times 2^40 plus their number in the file.
    """
    if fmt == "parquet":
        return spread_splits(spark.read.parquet(path).select("line_id", "value"))
    numbered = read_text_files(spark, path)
    return numbered.select((F.col("file_no") * F.lit(1 << 40) + F.col("line_no")).alias("line_id"), "value")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """(file_no, line_no, value) of every line of the text files in ``path``.

    Files are numbered from 0 by path and lines from 1.  A line ends at a line feed, with
    or without a carriage return before it.  Large files are read in several
    splits; the lines of each split are counted first, so the numbers do not depend on
    how the files are split.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.regexp_replace("value", r"\r\z", "").alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"))
    # Rows of a split have consecutive numbers in "at", so the first one gives all others their place.
    blocks = raw.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.select("file").distinct().withColumn("file_no", F.row_number().over(Window.orderBy("file")).cast("bigint") - 1)
    starts = (blocks.select("file", "block", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")).join(files, "file"))
    return raw.join(starts, ["file", "block"]).select(
        "file_no", (F.col("at") - F.col("first") + F.col("ahead") + 1).alias("line_no"), "value")


def write_delimited(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Write every row as one headerless line of its columns joined by ``sep``.

    Fails when ``path`` exists.  ``single_file`` funnels the rows through one
    writer task after a shuffle; use it only where one file is required.
    """
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in df.columns]).alias("value")
    out = df.select(line)
    if single_file:
        out = out.repartition(1)
    out.write.mode("errorifexists").text(path)


def write_tuples(df: DataFrame, path: str) -> None:
    """Write (key, value) rows as '(key,value)' lines; a null key prints as ``MISSING_KEY_TEXT``."""
    key, value = df.columns[:2]
    line = F.concat(
        F.lit("("),
        F.coalesce(F.col(key).cast("string"), F.lit(MISSING_KEY_TEXT)),
        F.lit(","),
        F.col(value).cast("string"),
        F.lit(")"),
    ).alias("value")
    df.select(line).write.mode("errorifexists").text(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read headerless delimited text written by ``write_delimited`` with a fixed schema.

    A row that does not fit the schema fails the job.
    """
    return spark.read.schema(schema).option("sep", sep).option("mode", "FAILFAST").csv(path)


def read_tuples(spark: SparkSession, path: str) -> DataFrame:
    """(line, key, value) from '(key,value)' lines; ``MISSING_KEY_TEXT`` reads as null.

    A line of any other form fails the job.
    """
    line = F.col("value")
    form = rf"^\(({MISSING_KEY_TEXT}|-?[0-9]+),([0-9]+)\)\z"
    failure = F.raise_error(F.concat(F.lit("not a (key,count) line: "), line)).cast("boolean")
    key = F.regexp_extract(line, form, 1)
    return spark.read.text(path).where(F.when(line.rlike(form), F.lit(True)).otherwise(failure)).select(
        line.alias("line"), F.when(key != MISSING_KEY_TEXT, key).cast("bigint").alias("key"),
        F.regexp_extract(line, form, 2).cast("bigint").alias("value"))
