"""Competition ranks ("1 + number of rows with a greater key") without a global window.

A window ordered over a whole table runs in one task.  Instead the keys are
first reduced to a histogram (one row per distinct key), the histogram is cut
into ``buckets`` ranges at approximate quantiles, and the rank is the sum of
(a) the totals of the ranges above, a table of at most ``buckets`` rows, and
(b) a running sum inside each range, a window partitioned by range.  Each step
is bounded either by the bucket count or by the histogram size over the bucket
count, and the histogram is joined back through a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgepoint.session import lookup_join, stored

# Digits of a count written in decimal; enough for any 64-bit value.
_MAX_DIGITS = 19


def text_order_key(text: Column) -> Column:
    """A double that is non-decreasing in the lexicographic order of a digit string.

    Each character is weighted by a power of 11 with '0'..'9' mapped to 1..10, so a
    prefix orders before its extensions, as in string comparison.
    """
    total = F.lit(0.0)
    for i in range(_MAX_DIGITS):
        digit = F.ascii(F.substring(text, i + 1, 1)) - F.lit(47)
        total = total + F.when(F.length(text) > i, digit * F.lit(11.0 ** -(i + 1))).otherwise(F.lit(0.0))
    return total


def competition_rank(df: DataFrame, key: str, order_key: Column | None = None,
                     descending: bool = True, buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows of ``df`` whose ``key`` orders strictly first.

    ``order_key`` is a numeric column non-decreasing in the order of ``key``; it only
    places keys into ranges, so it may merge distinct keys.  By default it is ``key``.
    The rows are written to the shared work folder first, as they are read several times.
    """
    okey = order_key if order_key is not None else F.col(key).cast("double")
    df = stored(df, "to-rank")
    hist = stored(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_okey", okey), "rank-histogram")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(hist.approxQuantile("_okey", probs, 1.0 / (4 * buckets)))) if buckets > 1 else []
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(F.col("_okey") > F.lit(b), 1).otherwise(0)
    hist_b = hist.withColumn("_bucket", bucket)

    order_bucket = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    totals = hist_b.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    before_buckets = Window.orderBy(order_bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bucket_n").over(before_buckets), F.lit(0)).alias("_offset"))

    order_key_col = F.col(key).desc() if descending else F.col(key).asc()
    before_keys = Window.partitionBy("_bucket").orderBy(order_key_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        hist_b.join(F.broadcast(offsets), "_bucket")
        .select(
            key,
            (F.lit(1) + F.col("_offset") + F.coalesce(F.sum("_n").over(before_keys), F.lit(0))).cast("bigint").alias(rank_col),
        )
    )
    return lookup_join(df, ranked, key)
