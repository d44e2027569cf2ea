"""Phrase collocation mining over partitions of the corpus, after the SON scheme.

A phrase that is frequent in the corpus is frequent in at least one part of it, when the
least count is lowered in proportion to the part.  So every shard of texts is mined
completely at its lowered count, the phrases found anywhere are united, and only these
are counted in all texts.  A shard also reports its counts, so the union leaves out
phrases that can't reach the least count however often the other shards hold them.

Phrases are runs of words within a piece of text between punctuation or line breaks,
A-Z lower-cased.  Everything is counted per language; a null language is ``und`` and a
null text is empty.  Every row counts, repeated ones too; extra columns are ignored, and
without frequent phrases the result is empty.

Shards send sorted arrays of counts, cut into blocks by phrase hash, instead of a row
per phrase; a common phrase is one number per shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgepoint.llm.pointers import take_words, word_hashes
from edgepoint.llm.words import mix, split_words, text_chunks
from edgepoint.session import lookup_join, stored

MIN_COUNT = 100
MAX_WORDS = 5
TOP_PHRASES = 2000
SHARD_BYTES = 32 << 20
BLOCK_BYTES = 4 << 20  # text per block of phrase hashes
# Bits of a filter per phrase it must know.  Beyond the greatest size a filter lets more
# infrequent phrases through to the exact count; it never loses one.
FILTER_BITS, MOST_BITS = 16, 1 << 30

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_BREAK
_IN_WORD[[0x09, 0x20]] = False
_STEP = np.uint64(0xD6E8FEB86659FD93)
_PACKED = "lang string, block int, keys binary, counts binary, phrases array<string>"


class KeyFilter:
    """A set of 64-bit keys as bits: knows all of its keys, and few others."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self._shift = np.uint64(64 - int(8 * len(bits)).bit_length() + 1)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> self._shift
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _pack(lang: str, lg_blocks: int, keys: np.ndarray, counts: np.ndarray, phrases: pa.Array | None = None) -> pa.RecordBatch:
    """Sorted keys and their counts as one row per block."""
    cuts = np.searchsorted(keys >> np.uint64(64 - lg_blocks), np.arange((1 << lg_blocks) + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    part = lambda values: pa.array([values[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())
    names = (pa.nulls(len(full), pa.list_(pa.string())) if phrases is None else
             pa.ListArray.from_arrays(pa.array(np.append(cuts[full], len(keys)), pa.int32()), phrases))
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(full), pa.string()), pa.array(full, pa.int32()), part(keys), part(counts), names],
        ["lang", "block", "keys", "counts", "phrases"])


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts the keys, where each run of equal ones begins in it, and its length."""
    order = np.argsort(keys)
    begins = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return order, begins, np.diff(np.append(begins, len(keys)))


def _scan(docs: DataFrame, lg_blocks: int, sizes: range, known: dict, totals: dict | None, min_count: int, named: bool) -> DataFrame:
    """Packed counts of the phrases of every shard.

    ``known`` maps sizes to broadcast filters; a phrase must pass the one of its size, and so
    must the phrases inside it.  With ``totals`` (words per language), phrases must also
    reach the shard's lowered count.  A row with block -1 holds the words of the shard and
    the most that a phrase it leaves out may count there; other counts are what exceeds that.
    """

    def mine(lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        words = split_words(texts, lower=True, inside=lambda data: _IN_WORD[data])
        n = len(words.start)
        hashes = word_hashes(words) + np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
        breaks = np.cumsum(_BREAK[words.data], dtype=np.int32)[words.start] if n else np.zeros(0, np.int32)
        joined = (np.diff(breaks) == 0) & (np.diff(words.text) == 0)
        least = max(1, -(-min_count * n // max(totals[lang], 1))) if totals else 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.array([-1], pa.int32()), pa.array([np.array([n], np.int64).tobytes()], pa.binary()),
             pa.array([np.array([least - 1], np.int64).tobytes()], pa.binary()), pa.nulls(1, pa.list_(pa.string()))],
            ["lang", "block", "keys", "counts", "phrases"])
        at, raw = np.arange(n, dtype=np.int32), hashes.copy()
        found = []
        for size in range(1, sizes.stop):
            if size > 1:
                # A phrase begins where one of a word less begins and another one word on.
                alive = np.zeros(n + 1, bool)
                alive[at] = True
                at = at[alive[at + 1]]
                at = at[joined[at + size - 2]]
                raw[at] = raw[at] * _STEP + hashes[at + size - 1]
            keys = mix(raw[at] + np.uint64(size))
            if size in known:
                passed = known[size].value.holds(keys)
                at, keys = at[passed], keys[passed]
            if size not in sizes or not len(at):
                continue
            order, begins, counts = _runs(keys)
            if least > 1:
                alive = np.repeat(counts >= least, counts)
                at_next = np.sort(at[order[alive]])
                begins, counts = begins[counts >= least], counts[counts >= least]
            else:
                at_next = at
            first = order[begins]
            parts = [take_words(words, at[first] + i) for i in range(size)] if named else []
            found.append((keys[first], counts - (least - 1), pc.binary_join_element_wise(*parts, " ") if named else None))
            at = at_next
        if found:
            keys, counts, phrases = zip(*found)
            order = np.argsort(keys := np.concatenate(keys))
            phrases = pa.concat_arrays(phrases).take(pa.array(order)) if named else None
            yield _pack(lang, lg_blocks, keys[order], np.concatenate(counts)[order], phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, max_bytes=SHARD_BYTES):
            langs = part.column("lang")
            for lang in pc.unique(langs).to_pylist():
                yield from mine(lang, part.column("text").filter(pc.equal(langs, lang)))

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, _PACKED)


def _merged(packed: DataFrame, finish: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    """``finish(lang, block, keys, counts, phrases)`` for all counts of each block, equal keys next to each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def done() -> pa.RecordBatch:
            keys = np.concatenate([np.frombuffer(k, np.uint64) for k, _, _ in held])
            counts = np.concatenate([np.frombuffer(c, np.int64) for _, c, _ in held])
            phrases = pa.concat_arrays([p.values for _, _, p in held]) if held[0][2].is_valid else None
            order, begins, _ = _runs(keys)
            first = order[begins]
            return finish(*now, keys[first], np.add.reduceat(counts[order], begins), phrases.take(pa.array(first)) if phrases else None)

        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[:4]]
            for *key, keys, counts, phrases in zip(*columns, batch.column("phrases")):
                if key != now:
                    if held:
                        yield done()
                    now, held = key, []
                held.append((keys, counts, phrases))
        if held:
            yield done()

    return packed.where("block >= 0").repartition("lang", "block").sortWithinPartitions("lang", "block").mapInArrow(run, schema)


def _totals(packed: DataFrame, column: str) -> dict[str, int]:
    """Per language, the sum over shards of the number that their rows without a block hold in ``column``."""
    out: dict[str, int] = {}
    for lang, value in packed.where("block = -1").select("lang", column).toLocalIterator():
        out[lang] = out.get(lang, 0) + int(np.frombuffer(value, np.int64)[0])
    return out


def _possible(packed: DataFrame, lg_blocks: int, min_count: int) -> KeyFilter:
    """A filter of all phrases that may reach the least count."""
    left_out = _totals(packed, "counts")

    def finish(lang, block, keys, counts, _):
        # A shard that left the phrase out may still hold it that often; the others sent what they have beyond that.
        keep = keys[counts + left_out[lang] >= min_count]
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([len(keep)], pa.int64()), pa.array([keep.tobytes()], pa.binary())], ["block", "n", "keys"])

    kept = stored(_merged(packed, finish, "block int, n bigint, keys binary"), "phrase-keys")
    wanted = FILTER_BITS * (kept.agg(F.sum("n")).first()[0] or 0)
    lg_bits = min(max(int(wanted).bit_length(), lg_blocks + 3), MOST_BITS.bit_length() - 1)
    block_bits = 1 << max(3, lg_bits - lg_blocks)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys in zip(batch.column("block").to_pylist(), batch.column("keys").to_pylist()):
                at = np.frombuffer(b"".join(keys), np.uint64) >> np.uint64(64 - lg_blocks - block_bits.bit_length() + 1)
                bits = np.zeros(block_bits, bool)
                bits[(at & np.uint64(block_bits - 1)).astype(np.int64)] = True
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], ["block", "bits"])

    out = np.zeros(block_bits // 8 << lg_blocks, np.uint8)
    for row in kept.groupBy("block").agg(F.collect_list("keys").alias("keys")).mapInArrow(mark, "block int, bits binary").toLocalIterator():
        out[row.block * block_bits // 8:(row.block + 1) * block_bits // 8] = np.frombuffer(row.bits, np.uint8)
    return KeyFilter(out)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, dict[str, int]]:
    """(lang, phrase, size, count) of all phrases with ``min_count`` or more occurrences, and the words of each language."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lg_blocks = max(6, (size // BLOCK_BYTES).bit_length())
    share = docs.sparkSession.sparkContext.broadcast
    packed = stored(_scan(docs, lg_blocks, range(1, 2), {}, None, min_count, False), "word-counts")
    totals = _totals(packed, "keys")
    known = {1: share(_possible(packed, lg_blocks, min_count))}
    packed = stored(_scan(docs, lg_blocks, range(2, max_words + 1), known, totals, min_count, False), "shard-phrases")
    possible = share(_possible(packed, lg_blocks, min_count))
    known |= {size: possible for size in range(2, max_words + 1)}

    def finish(lang, _, keys, counts, phrases):
        often = np.flatnonzero(counts >= min_count)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(often), pa.string()), phrases.take(pa.array(often)), pa.array(counts[often])], ["lang", "phrase", "count"])

    counted = _merged(_scan(docs, lg_blocks, range(1, max_words + 1), known, None, min_count, True), finish, "lang string, phrase string, count bigint")
    return stored(counted.withColumn("size", F.size(F.split("phrase", " "))), "frequent-phrases"), totals


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of every language by how much more often their words stand together than apart.

    Returns lang, rank, phrase, a, l, r, n and score: a phrase occurs ``a`` times among ``n``
    words, its two parts at the weakest cut ``l`` and ``r`` times, and the score is
    1000 * a * n / (l * r), rounded down.  Phrases that a longer one always contains are left out.
    """
    found, totals = frequent_phrases(docs, min_count, max_words)
    spark = docs.sparkSession
    words = F.split("phrase", " ")
    phrases = found.where("size > 1")
    # A phrase always inside a longer one is as frequent as one that is a single word longer.
    inner = phrases.where("size > 2").select("lang", F.explode(F.array(
        F.array_join(F.slice(words, F.lit(1), F.col("size") - 1), " "), F.array_join(F.slice(words, F.lit(2), F.col("size") - 1), " "))).alias("phrase"),
        F.col("count").alias("longer"), F.lit(None).cast("bigint").alias("a"))
    own = (phrases.select("lang", "phrase", F.lit(None).cast("bigint").alias("longer"), F.col("count").alias("a")).unionByName(inner)
           .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"), F.max("a").alias("a"))
           .where("longer is null or longer < a").drop("longer"))
    cuts = own.select("*", F.posexplode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut", "k")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.size(words)), " ").alias("right"))
    count_of = lambda part, name: found.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
    scored = lookup_join(lookup_join(cuts, count_of("left", "l"), ["lang", "left"]), count_of("right", "r"), ["lang", "right"])
    sizes = spark.createDataFrame(sorted(totals.items()) or [], "lang string, n bigint")
    wide = lambda c: f"cast({c} as decimal(16, 0))"
    scored = scored.join(F.broadcast(sizes), "lang").withColumn(
        "score", F.expr(f"(cast(1000 as decimal(4, 0)) * {wide('a')} * {wide('n')}) div ({wide('l')} * {wide('r')})"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("at")).select("lang", "phrase", "at.*")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (weakest.withColumn("rank", place.cast("bigint")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
