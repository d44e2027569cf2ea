"""Dealing records into shards of nearly equal bytes by sampled splitters.

Records are ordered by the hash of their text, then by id, so equal texts stand
together.  A sample weighted by size gives splitters that cut this order into ranges
of about equal bytes; ranges that turn out over-full are cut again by a sample of their
own.  The exact sizes of the ranges, and running sums within each, then tell every
record its place, and a shard is the next share of all bytes.

A null text has no bytes and counts for its line end alone.  A group of equal texts
stays together unless a shard ends within it, so a group of any size is no problem.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgepoint.session import cut_lineage

RANGE_ROWS = 20_000  # records in a range, about
MOST_RANGES = 1024
SAMPLES_PER_RANGE = 32
OVERFULL = 2.0  # times the wanted size, from which a range is cut again
_CHANCE = 1 << 30


def _order() -> Column:
    return F.struct(F.col("text_hash"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"))


def draw_splitters(rows: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Up to ``ranges`` - 1 places (text_hash, id) that cut ``rows`` into ranges of about equal bytes.

    A record is drawn with a chance in proportion to its size, so each drawn one stands for the same bytes.
    """
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64("text_hash", "doc_id", F.lit("splitter")), F.lit(_CHANCE)) / _CHANCE
    drawn = rows.where(chance < F.col("size") * (wanted / total)).select(
        _order().alias("at"), F.greatest("size", F.lit(total / wanted)).alias("weight"))
    upto = F.sum("weight").over(Window.orderBy("at"))
    share = F.floor(upto * ranges / F.sum("weight").over(Window.partitionBy()))
    ends = drawn.select("at", share.alias("range")).groupBy("range").agg(F.min("at").alias("at")).where("range > 0")
    return sorted({(r["at"]["text_hash"], r["at"]["id"]) for r in ends.collect()})


def _range_of(splitters: list[tuple[int, int]]) -> Column:
    """How many splitters are not above the record: first among blocks of splitters, then within the block."""
    if not splitters:
        return F.lit(0)
    step = int(len(splitters) ** 0.5) + 1
    place = lambda s: F.struct(F.lit(s[0]).cast("bigint").alias("text_hash"), F.lit(s[1]).cast("bigint").alias("id"))
    blocks = [splitters[i:i + step] for i in range(0, len(splitters), step)]
    passed = lambda array: F.size(F.filter(array, lambda s: s <= _order()))
    block = F.greatest(passed(F.array(*[place(b[0]) for b in blocks])) - 1, F.lit(0))
    return block * step + passed(F.get(F.array(*[F.array(*map(place, b)) for b in blocks]), block))


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text).

    ``size`` is the bytes of the text plus one.  The shards differ by little more than
    one record; ``slot`` counts from 0 in each without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(MOST_RANGES, max(4 * shards, count // RANGE_ROWS))
    splitters = draw_splitters(rows, total, ranges) if count else []
    while True:
        ranged = rows.withColumn("range", _range_of(splitters))
        sizes = {r["range"]: (r["bytes"], r["n"]) for r in ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
        full = {k: b for k, (b, n) in sizes.items() if b > OVERFULL * total / ranges and n > OVERFULL}
        finer = set(splitters)
        if full and len(splitters) < 2 * MOST_RANGES:
            bytes_full = sum(full.values())
            finer |= set(draw_splitters(ranged.where(F.col("range").isin(list(full))), bytes_full, 2 + int(2 * bytes_full * ranges / total)))
        if len(finer) == len(splitters):
            break
        splitters = sorted(finer)

    before, bytes_before, rows_before = {}, 0, 0
    for k in sorted(sizes):
        before[k] = (k, bytes_before, rows_before)
        bytes_before, rows_before = bytes_before + sizes[k][0], rows_before + sizes[k][1]
    starts = docs.sparkSession.createDataFrame(list(before.values()), "range int, bytes_before bigint, rows_before bigint")
    upto = Window.partitionBy("range").orderBy("text_hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (ranged.withColumn("_bytes", F.sum("size").over(upto)).withColumn("_row", F.count("*").over(upto))
              .join(F.broadcast(starts), "range")
              .withColumn("_row", F.col("_row") + F.col("rows_before") - 1)
              .withColumn("_middle", F.col("_bytes") + F.col("bytes_before") - F.col("size") / 2)
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("_middle") * shards / max(total, 1))).cast("int")))
    placed = cut_lineage(placed.select("doc_id", "size", "text_crc32", "shard", "_row"))
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write ``docs`` to ``path``, one folder per shard, by the places that ``shard_by_bytes`` gave.

    Every row is written once, in the order of its slot.  Rows are told apart by id, size
    and checksum of the text; repeated rows, and those without an id, take the places that
    such rows have, one each.
    """
    text = F.coalesce("text", F.lit(""))
    key = ["_id", "_size", "_crc", "_copy"]
    copy = lambda order: F.row_number().over(Window.partitionBy("_id", "_size", "_crc").orderBy(order))
    places = placed.select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), F.col("text_crc32").alias("_crc"), "shard", "slot")
    rows = docs.drop("shard", "slot").withColumns({
        "_id": F.col("doc_id").cast("bigint"), "_size": (F.octet_length(text) + 1).cast("bigint"), "_crc": F.crc32(text.cast("binary"))})
    rows, places = rows.withColumn("_copy", copy("text")), places.withColumn("_copy", copy(F.struct("shard", "slot")))
    same = F.lit(True)
    for name in key:
        same = same & rows[name].eqNullSafe(places[name])
    (rows.join(places, same).select(*[rows[c] for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
