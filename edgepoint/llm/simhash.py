"""Near-duplicate documents by SimHash, compared as vertical bit planes.

Every whole text gets a 64-bit fingerprint.  Equal fingerprints become one row, so a
group of exact copies costs no comparison.  Two fingerprints within the radius agree
in some of the pieces they are cut into; rows with the same pieces meet in a bucket.
Buckets are compared bit plane by bit plane: one 64-bit word holds the same bit of 64
fingerprints, carry-save adders count 64 distances at once, and words in which every
distance has passed the radius are given up early.  Over-full buckets are dealt into
cells that hold every pair of their rows.  The links become components.

Null and empty texts have the fingerprint zero and are linked like any other.  Rows
with the same doc_id are one document if their texts agree, else they are linked by
their id.  Rows without a doc_id get a fingerprint and no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepoint.llm.words import text_chunks
from edgepoint.operators.components import connected_components
from edgepoint.session import fresh_dir

SHINGLE_WORDS = 4
MAX_BITS = 4  # greatest distance that links two fingerprints
SEED = 42
BUCKET_ROWS = 128  # rows of a bucket on average, at most
CELL_ROWS = 8192  # rows of a bucket compared in one piece
_ONE = np.uint64(1)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of ``words`` lower-cased words; shorter texts are one run."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return []
    joined = b" ".join(parts)
    begin = np.cumsum([0, *map(len, parts)]) + np.arange(len(parts) + 1)
    digest = xxhash.xxh64_intdigest
    if len(parts) <= words:
        return [digest(joined, SEED)]
    return [digest(joined[a:b], SEED) for a, b in zip(begin[:-words].tolist(), (begin[words:] - 1).tolist())]


def fingerprints(texts: list[str | None], words: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit fingerprint per text: a bit is 1 when over half of the shingle hashes have it."""
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        hashes = np.array(shingle_hashes(text, words), ">u8")
        total = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64)
            total += bits.sum(axis=0, dtype=np.int32)
        if len(hashes):
            out[i] = np.packbits(2 * total > len(hashes)).view(">u8")[0]
    return out


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save adder: the sum and carry bits of three words of counters."""
    half = a ^ b
    return half ^ c, (a & b) | (half & c)


def near_pairs(group: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of row pairs of the same group whose fingerprints differ in ``radius`` bits or fewer.

    Rows of a group stand together.  Word w at shift d compares the rows 64w to 64w+63
    with the rows d further on.
    """
    if not 0 <= radius <= 7:
        raise ValueError("the radius must be 0 to 7 bits")
    n = len(prints)
    n_words = -(-n // 64)
    last = np.flatnonzero(np.append(group[1:] != group[:-1], True)) if n else np.zeros(0, int)
    after = np.zeros(n_words * 64, np.int64)  # rows of the same group behind each row
    after[:n] = np.repeat(last, np.diff(np.append(-1, last))) - np.arange(n)
    after = after.reshape(-1, 64)
    padded = np.zeros(n_words * 64, np.uint64)
    padded[:n] = prints
    planes = [np.append(np.packbits(((padded >> np.uint64(b)) & _ONE).astype(np.uint8), bitorder="little").view("<u8"),
                        np.zeros(n_words + 2, np.uint64)) for b in range(64)]
    most = after.max(axis=1, initial=0)
    ends = np.cumsum(most)
    for begin in range(0, int(ends[-1]) if n else 0, 1 << 15):
        cell = np.arange(begin, min(begin + (1 << 15), int(ends[-1])))
        word = np.searchsorted(ends, cell, "right")
        shift = cell - (ends[word] - most[word]) + 1
        live = np.packbits(after[word] >= shift[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
        ones = twos = fours = over = np.zeros(len(cell), np.uint64)
        for b in range(0, 64, 8):
            far, right = word + shift // 64, (shift % 64).astype(np.uint64)
            differ = [p[word] ^ ((p[far] >> right) | ((p[far + 1] << _ONE) << (np.uint64(63) - right))) for p in planes[b:b + 8]]
            ones, two_a = _add(ones, differ[0], differ[1])
            ones, two_b = _add(ones, differ[2], differ[3])
            twos, four_a = _add(twos, two_a, two_b)
            ones, two_a = _add(ones, differ[4], differ[5])
            ones, two_b = _add(ones, differ[6], differ[7])
            twos, four_b = _add(twos, two_a, two_b)
            fours, eight = _add(fours, four_a, four_b)
            over = over | eight
            above, equal = over, ~over
            for counter, bit in ((fours, radius & 4), (twos, radius & 2), (ones, radius & 1)):
                above = above | (equal & counter) if not bit else above
                equal = equal & (counter if bit else ~counter)
            live = live & ~above
            stay = np.flatnonzero(live)
            if len(stay) < len(live):
                word, shift, live, ones, twos, fours, over = (x[stay] for x in (word, shift, live, ones, twos, fours, over))
            if not len(stay):
                break
        if len(live):
            at, lane = np.nonzero(np.unpackbits(live.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            a = word[at] * 64 + lane
            yield a, a + shift[at]


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (least known row of each row's component) after linking the rows a and b."""
    while True:
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            return label
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def piece_masks(rows: int, radius: int) -> list[int]:
    """Bit masks of which two fingerprints within ``radius`` agree on one at least.

    The fingerprint is cut into radius + q pieces, of which q or more stay equal; q is
    the least number that keeps buckets of ``rows`` fingerprints small on average.
    """
    for q in range(1, 5):
        edges = np.linspace(0, 64, radius + q + 1).round().astype(int)
        if rows >> (edges[1] * q) <= BUCKET_ROWS:
            break
    pieces = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(pieces, q)]


def link_fingerprints(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """(a, b): links that join all rows of ``prints`` (print, node; print unique) within ``radius`` bits.

    The links span the components; a pair that is joined through others may be absent.
    """
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    masks = [signed(m) for m in piece_masks(prints.count(), radius)]
    keyed = prints.select("print", "node", F.posexplode(F.array(*[F.lit(m).cast("bigint") for m in masks])).alias("piece", "_mask"))
    keyed = keyed.select("print", "node", "piece", F.col("print").bitwiseAND(F.col("_mask")).alias("key"))
    full = (keyed.groupBy("piece", "key").count().where(F.col("count") > CELL_ROWS)
            .select("piece", "key", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("_parts")))
    dealt = keyed.join(full, ["piece", "key"], "left").withColumn(
        "_part", F.pmod(F.xxhash64("print"), F.coalesce("_parts", F.lit(1))).cast("int"))
    cells = dealt.select("piece", "key", "print", "node", F.explode(F.transform(
        F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1),
        lambda i: F.least(i, "_part") * 100_000 + F.greatest(i, "_part"))).alias("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within buckets, which arrive in order; whole buckets are gathered to a few thousand rows."""
        def links(rows: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
            label = np.arange(len(rows))
            for a, b in near_pairs(group, rows[:, 3].view(np.uint64), radius):
                label = join_labels(label, a, b)
            low = np.flatnonzero(label != np.arange(len(rows)))
            return pa.RecordBatch.from_arrays([pa.array(rows[label[low], 4]), pa.array(rows[low, 4])], ["a", "b"])

        held = np.zeros((0, 5), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1)])
            if len(held) >= 4 * CELL_ROWS:
                group = np.cumsum(np.append(0, (held[1:, :3] != held[:-1, :3]).any(axis=1)))
                whole = int(np.searchsorted(group, group[-1]))
                if whole:
                    yield links(held[:whole], group[:whole])
                    held = held[whole:].copy()
        if len(held):
            yield links(held, np.cumsum(np.append(0, (held[1:, :3] != held[:-1, :3]).any(axis=1))))

    return (cells.select("piece", "key", "cell", "print", "node").repartition("piece", "key", "cell")
            .sortWithinPartitions("piece", "key", "cell").mapInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the least doc_id that
    links of ``radius`` bits or fewer lead to.  The fingerprints are kept in the shared
    work folder, so that no text is read twice.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(
                fingerprints(part.column("text").to_pylist(), words).view(np.int64))], ["doc_id", "print"])

    path = fresh_dir(spark, "fingerprints")
    docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, print bigint").write.parquet(path)
    rows = spark.read.parquet(path)
    prints = rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node"))
    links = link_fingerprints(prints, radius)
    twins = rows.groupBy("doc_id").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a != b")
    twins = (rows.join(twins.select("doc_id"), "doc_id").join(prints, "print").select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    components = connected_components(links.union(twins))
    named = prints.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return (rows.join(named, "print", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
