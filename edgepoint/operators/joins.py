"""Joins whose output is much larger than their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepoint.session import lookup_join, stored

# Row pairs that one key may produce in a single task before the key is split.
PAIRS_PER_TASK = 5_000_000
# Bits of a key bitmap per key, and its greatest size: 2^30 bits are 128 MB in every executor.
BITS_PER_KEY, MOST_KEY_BITS = 8, 1 << 30
# Rows of 64 bits that one row of the bitmap table holds.
_WORDS_PER_ROW = 512
# Greatest length of a list of path ends, as a power of two.
_LIST_BITS = 12


def _key_pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """(key, _l, _pairs): the left rows of every common key, and the row pairs it produces."""
    return left.groupBy(key).agg(F.count(F.lit(1)).alias("_l")).join(right.groupBy(key).agg(F.count(F.lit(1)).alias("_r")), key).select(
        key, "_l", (F.col("_l") * F.col("_r")).alias("_pairs"))


def _heavy_keys(pairs: DataFrame, key: str, pairs_per_task: int) -> DataFrame:
    """(key, _salts): the keys with more pairs than a task may produce, and over how many tasks they are split."""
    split = F.least(F.col("_l"), F.ceil(F.col("_pairs") / F.lit(pairs_per_task))).cast("int")
    return stored(pairs.where(F.col("_pairs") > F.lit(pairs_per_task)).select(key, split.alias("_salts")), "heavy-keys")


def _split_join(left: DataFrame, right: DataFrame, key: str, heavy: DataFrame) -> DataFrame:
    """Inner join on ``key``, the left rows of heavy keys dealt over salts by hash and their right rows copied to each."""
    if heavy.isEmpty():
        return left.join(right, key)
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    dealt = lookup_join(left, heavy, key, "left").withColumn("_salt", F.pmod(F.xxhash64(*left.columns), salts).cast("int"))
    copied = lookup_join(right, heavy, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return dealt.drop("_salts").join(copied.drop("_salts"), [key, "_salt"]).drop("_salt")


def paired_join(left: DataFrame, right: DataFrame, key: str, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Inner join on ``key`` that splits keys with very many row pairs over several tasks.

    Adaptive execution splits partitions by the bytes they read, not by the pairs they
    produce.  Here a key with l left and r right rows gets ceil(l * r / budget) salts.
    Both sides are read twice, so pass stored or otherwise cheap frames.
    """
    return _split_join(left, right, key, _heavy_keys(_key_pairs(left, right, key), key, pairs_per_task))


def path_ends(edges: DataFrame, pairs_per_task: int = PAIRS_PER_TASK, with_edges: bool = False,
              carried: tuple[str, ...] = (), also: DataFrame | None = None) -> DataFrame:
    """(x, z, w): every path x -> y -> z over ``edges`` (src, dst, w), weights multiplied, dealt to tasks by x.

    What y leads to travels to x as lists, which take a fraction of the bytes of single paths.
    Grouping the result by x, or by x and z, needs no further shuffle.  A task gets about
    ``pairs_per_task`` paths.  ``with_edges`` adds every edge as a row with w = 0.  Pass a stored frame.

    ``carried`` names columns of ``edges`` that say something about dst; they come along with z and are never
    null.  ``also`` holds more rows for x, as lists (x, z, w and the carried columns).
    """
    columns = ["z", "w", *carried]
    first = edges.select(F.col("src").alias("x"), F.col("dst").alias("y"), F.col("w").alias("_w"))
    second = edges.select(F.col("src").alias("y"), F.col("dst").alias("z"), "w", *carried)
    pairs = stored(_key_pairs(first, second, "y"), "path-counts")
    rows = pairs.agg(F.coalesce(F.sum("_pairs"), F.lit(0))).first()[0]
    if also is not None:
        rows += also.agg(F.coalesce(F.sum(F.size("z")), F.lit(0))).first()[0]
    tasks = -(-rows // pairs_per_task)
    # Lists are cut at every so many rows, so that none is long.
    place = F.shiftright(F.monotonically_increasing_id(), _LIST_BITS)
    lists = (second.repartition("y").sortWithinPartitions("y").withColumn("_list", place).groupBy("y", "_list")
             .agg(*[F.collect_list(c).alias(c) for c in columns]).drop("_list"))
    ends = _split_join(first, lists, "y", _heavy_keys(pairs, "y", pairs_per_task)).select("x", "_w", *columns)
    if with_edges:
        ends = ends.unionAll(lists.select("y", F.lit(0).cast("bigint"), *columns))
    if also is not None:
        ends = ends.unionAll(also.select("x", F.lit(1).cast("bigint"), *columns))
    return (ends.repartition(max(int(tasks), 1), "x").select("x", "_w", F.inline(F.arrays_zip(*columns)))
            .select("x", "z", (F.col("_w") * F.col("w")).alias("w"), *carried))


def may_match(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` without most of those that find no partner when joined to ``keys`` on the columns ``on``.

    A bitmap of the hashed keys is broadcast and looked up before anything is shuffled.  It
    never drops a row with a partner.  Its size is bounded; with more keys than it has room
    for it drops fewer rows.  ``keys`` is read twice more, so pass a stored frame.
    """
    size = min(max(1 << (BITS_PER_KEY * keys.count()).bit_length(), 64 * _WORDS_PER_ROW), MOST_KEY_BITS)
    bit = F.pmod(F.xxhash64(*on), F.lit(size))
    place = [F.floor(F.col("_bit") / (64 * _WORDS_PER_ROW)).alias("_row"), (F.shiftright("_bit", 6) % _WORDS_PER_ROW).cast("int").alias("_word")]
    # Words without a key are added as zeros, so that sorting a row's words puts each in its place.
    none = rows.sparkSession.range(size // 64).select(
        F.floor(F.col("id") / _WORDS_PER_ROW).alias("_row"), (F.col("id") % _WORDS_PER_ROW).cast("int").alias("_word"), F.lit(0).cast("bigint").alias("_bits"))
    held = keys.select(bit.alias("_bit")).select(*place, F.expr("shiftleft(1L, cast(_bit & 63 as int))").alias("_bits"))
    words = held.unionAll(none).groupBy("_row", "_word").agg(F.bit_or("_bits").alias("_bits"))
    bitmap = words.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("_word", "_bits")))["_bits"].alias("_words"))
    found = rows.withColumn("_bit", bit).withColumns({"_row": place[0], "_word": place[1]}).join(F.broadcast(bitmap), "_row")
    return found.where(F.expr("getbit(_words[_word], cast(_bit & 63 as int)) = 1")).select(*rows.columns)
