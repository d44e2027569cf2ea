"""Benchmark decontamination by templates, which also finds questions with changed numbers and names.

Numbers, units and names become typed placeholders, so that "Ann has 5 km to go" and
"Bob has 7 km to go" share one template.  Windows of template words are hash-joined
with those of the benchmark.  A shared stretch counts only when its slots are
consistent: each number or name of the benchmark stands for one value in the document,
and windows that contradict the value found most often are left out.

A capital may mark a name or just open a sentence, so such words are looked up both as
written and as placeholders.  Exact words match whatever their case or place.

A window needs ``MIN_PLAIN`` ordinary words to count as a template; one of little but names
or numbers matches word for word only.  Items shorter than a window are looked up whole.

Null and empty texts, and benchmark items under ``LEAST_WORDS`` words, never match.  Rows
with the same doc_id count as one document; rows without an id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepoint.llm.words import split_words, text_chunks, windows
from edgepoint.session import cut_lineage

WINDOW = 5  # template words in a window
MIN_PLAIN = 2  # ordinary words that a window with placeholders needs
LEAST_WORDS = 3  # shorter items say too little to be looked for
MIN_SHARE = 0.8  # least share of an item's windows that makes a document contaminated
FILTER_BITS = 1 << 24  # size of the filter of benchmark windows; a fuller one only lets more windows to the join

UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "miles", "mg", "g", "kg", "lb", "oz", "ml", "l", "litres",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "dollars", "euros", "cents", "degrees")
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))  # hashes of the placeholders

_DIGIT, _UPPER = np.zeros(256, bool), np.zeros(256, bool)
_DIGIT[48:58], _UPPER[65:91] = True, True
_OTHER = np.zeros(256, bool)  # ASCII bytes that stand between words
_OTHER[:128] = [not chr(i).isalnum() for i in range(128)]
_STOP = np.zeros(256, bool)
_STOP[list(b".!?:\n")] = True


def _inside(data: np.ndarray) -> np.ndarray:
    """Letters and digits, and a point or comma between two digits."""
    inside = ~_OTHER[data]
    if len(data) > 2:
        digit = _DIGIT[data]
        inside[1:-1] |= ((data[1:-1] == ord(".")) | (data[1:-1] == ord(","))) & digit[:-2] & digit[2:]
    return inside


def template_windows(texts: pa.Array, every_reading: bool = False, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place, template hash and slot values of each window of ``size`` words, once per reading.

    A slot value is the hash of the number, name or unit that the placeholder replaced,
    and zero for an ordinary word.  Capitalised words are read as ordinary words, as
    names inside sentences, and as names everywhere; with ``every_reading``, each one is
    read both ways in all combinations.
    """
    words = split_words(texts, lower=True, inside=_inside)
    raw = split_words(texts, inside=_inside).data
    if not len(words.start):
        return tuple(np.zeros(s, t) for s, t in ((0, np.int64), (0, np.int64), (0, np.uint64), ((0, size), np.int64)))
    value = words.hashes()
    number = _DIGIT[raw[words.start]]
    stops = np.concatenate([[0], np.cumsum(_STOP[raw], dtype=np.int64)])
    opens = np.ones(len(value), bool)
    opens[1:] = (stops[words.start[1:]] > stops[words.start[:-1] + words.length[:-1]]) | (np.diff(words.text) != 0)
    capital = _UPPER[raw[words.start]] & ~number
    units = split_words(pa.array([" ".join(UNITS)])).hashes()
    unit = np.isin(value, units) & np.append(False, number[:-1]) & ~number
    capital &= ~unit
    plain = np.select([number, unit], [NUMBER, UNIT], value)
    begin, hashes = windows(plain, words.text, size)
    at = begin[:, None] + np.arange(size)
    fixed = (number | unit)[at]
    literal = fixed.any(axis=1) & ((~fixed).sum(axis=1) < MIN_PLAIN)
    as_hash = lambda template: windows(template.ravel(), np.repeat(np.arange(len(template)), size), size)[1]
    hashes[literal] = as_hash(value[at[literal]])
    found = [(begin, hashes, np.where(fixed & ~literal[:, None], value[at], np.uint64(0)))]
    if every_reading:
        names = [capital[at] & ((reading >> np.arange(size)) & 1 == 1) for reading in range(1, 1 << size)]
        # A reading is new when all the words that it takes for names are capitalised.
        kept = [name.sum(axis=1) == reading.bit_count() for reading, name in enumerate(names, 1)]
    else:
        names = [(capital & ~opens)[at], capital[at]]
        kept = [names[0].any(axis=1), (names[0] != names[1]).any(axis=1)]
    for name, new in zip(names, kept):
        new = new & ((~(fixed | name)).sum(axis=1) >= MIN_PLAIN)
        own, name = at[new], name[new]
        template = np.where(name, NAME, plain[own])
        found.append((begin[new], as_hash(template), np.where(fixed[new] | name, value[own], np.uint64(0))))
    begin, hashes, slots = (np.concatenate(part) for part in zip(*found))
    return words.text[begin], begin - words.first()[words.text[begin]], hashes, slots.view(np.int64)


def _window_rows(rows: DataFrame, id_column: str, sizes: list[int], known=None) -> DataFrame:
    """(id, place, hash, slots, size) of the windows of ``rows`` in every reading; with ``known``, only those that the filter knows.

    Without it, ``rows`` are items, and windows under WINDOW words are taken from items of that length only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            for size in sizes:
                text, place, hashes, slots = template_windows(part.column("text"), known is None, size)
                if known is not None:
                    at = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    hit = (known.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                elif size < WINDOW:
                    hit = np.bincount(split_words(part.column("text"), inside=_inside).text, minlength=part.num_rows)[text] == size
                else:
                    hit = np.ones(len(text), bool)
                text, place, hashes, slots = text[hit], place[hit], hashes[hit], slots[hit]
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(text)), pa.array(place), pa.array(hashes.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(slots) + 1, dtype=np.int32) * size), pa.array(slots.ravel())),
                    pa.array(np.full(len(text), size, np.int32))], ["id", "place", "hash", "slots", "size"])

    texts = rows.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint").alias("id"), "text")
    return texts.mapInArrow(run, "id bigint, place bigint, hash bigint, slots array<bigint>, size int")


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(doc_id, item_id, share, changed): documents that hold a benchmark item.

    ``share`` is the share of the item's windows found in the document at consistent
    slots, at least ``min_share``; ``changed`` tells that numbers, names or units differ.
    """
    spark = docs.sparkSession
    wanted = cut_lineage(_window_rows(benchmark, "item_id", list(range(LEAST_WORDS, WINDOW + 1))))
    sizes = sorted(r["size"] for r in wanted.select("size").distinct().collect())
    places = wanted.select(F.col("hash").bitwiseAND(FILTER_BITS - 1).alias("at")).distinct().toPandas()["at"].to_numpy()
    bits = np.zeros(FILTER_BITS, bool)
    bits[places] = True
    known = spark.sparkContext.broadcast(np.packbits(bits, bitorder="little"))

    items = wanted.select(F.col("id").alias("item_id"), "hash", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    n_windows = wanted.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("place").alias("n_windows"))
    found = cut_lineage(_window_rows(docs, "doc_id", sizes, known).join(items, "hash").select(
        F.col("id").alias("doc_id"), "item_id", "item_place", (F.col("place") - F.col("item_place")).alias("ahead"),
        F.arrays_zip(F.col("item_slots").alias("was"), F.col("slots").alias("now")).alias("slots")))
    stretch = ["doc_id", "item_id", "ahead"]
    values = (found.select(*stretch, F.explode("slots").alias("s")).where("s.was != 0")
              .groupBy(*stretch, "s.was", "s.now").count().groupBy(*stretch, "was")
              .agg(F.max(F.struct("count", F.col("now") == F.col("was"), "now"))["now"].alias("usual"), F.max(F.col("now") != F.col("was")).alias("changed")))
    slots = values.groupBy(*stretch).agg(F.map_from_entries(F.collect_list(F.struct("was", "usual"))).alias("usual"), F.max("changed").alias("changed"))
    fits = F.forall("slots", lambda s: (s["was"] == s["now"]) | (F.col("usual")[s["was"]] == s["now"]))
    return (found.join(slots, stretch, "left").where(fits).groupBy("doc_id", "item_id", "ahead")
            .agg(F.collect_set("item_place").alias("places"), F.max(F.coalesce("changed", F.lit(False))).alias("changed"))
            .groupBy("doc_id", "item_id")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("n"), F.min("changed").alias("changed"))
            .join(n_windows, "item_id").withColumn("share", F.col("n") / F.col("n_windows"))
            .where(F.col("share") >= min_share).select("doc_id", "item_id", "share", "changed"))
