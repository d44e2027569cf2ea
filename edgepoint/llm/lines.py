"""Line de-duplication with two Bloom filters, so that only suspected repeats are shuffled.

The first filter holds the lines seen in some document, the second those seen in two
or more.  Tasks send only the filter positions of their lines; positions that two
documents share make up the second filter.  A line that the second filter does not
know is unique and stays.  The others, repeats and a few false alarms, are grouped by
their exact text, which settles who holds the first occurrence.

A line's key is the line without surrounding white space, A-Z lower-cased.  A null or
empty text is one empty line.  Keys under ``min_chars`` code points never count as
repeats, nor do repeats within one document.  Rows with the same doc_id are one
document; rows without a doc_id keep all lines and take part in nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgepoint.llm.words import text_chunks
from edgepoint.session import stored

MIN_CHARS = 10
BITS_PER_LINE = 8
# Sizes of the filter; a corpus beyond the greatest size only sends more lines to the exact step.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30
BLOCK_BITS = 1 << 17  # part of the filters that is merged at a time
MOST_COMMON = 1000  # fewer lines than this can hold more than one in so many of the rows to be compared


def line_key(line: str) -> bytes:
    return line.encode().strip().lower()


def _counts(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)


def _document_keys(text: str | None, min_chars: int) -> set[bytes]:
    keys = map(bytes.strip, (text or "").encode().lower().split(b"\n"))
    return {k for k in keys if _counts(k, min_chars)}


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two filter positions per hash."""
    return np.stack([hashes & np.uint64(bits - 1), (hashes >> np.uint64(32)) & np.uint64(bits - 1)]).astype(np.int64)


def filter_size(docs: DataFrame) -> int:
    """Filter bits for the number of lines in ``docs``, a power of two."""
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    return min(MOST_BITS, max(LEAST_BITS, 1 << int(BITS_PER_LINE * lines).bit_length()))


def twice_seen(docs: DataFrame, bits: int, min_chars: int) -> np.ndarray:
    """The filter of lines that two or more documents hold, as packed bits."""
    schema = "block int, once binary, twice binary"

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per filter block, the positions that the lines of a few documents set once and twice."""
        for part in text_chunks(batches, max_bytes=16 << 20):
            held: dict = {}
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                held.setdefault(doc, set()).update(map(xxhash.xxh3_64_intdigest, _document_keys(text, min_chars)))
            found = [np.fromiter(keys, np.uint64, len(keys)) for keys in held.values()]
            keys, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            once, twice = (np.unique(_positions(k, bits)) for k in (keys, keys[count > 1]))
            cuts = np.arange(0, bits + 1, BLOCK_BITS)
            a, b = np.searchsorted(once, cuts), np.searchsorted(twice, cuts)
            rows = [(i, (once[a[i]:a[i + 1]] - cuts[i]).astype("<u4").tobytes(),
                     (twice[b[i]:b[i + 1]] - cuts[i]).astype("<u4").tobytes())
                    for i in np.flatnonzero(np.diff(a)).tolist()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["block", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per block: the bits set by two documents, with the blocks arriving in order."""
        now, seen, again = None, None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(again).tobytes()], pa.binary())], ["block", "bits"])

        for batch in batches:
            for block, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
                if block != now:
                    if now is not None:
                        yield done()
                    now, seen, again = block, np.zeros(BLOCK_BITS, bool), np.zeros(BLOCK_BITS, bool)
                at = np.frombuffer(once, "<u4")
                again[at[seen[at]]] = True
                again[np.frombuffer(twice, "<u4")] = True
                seen[at] = True
        if now is not None:
            yield done()

    marks = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(mark, schema)
    blocks = marks.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block int, bits binary")
    out = np.zeros(bits // 8, np.uint8)
    for row in blocks.toLocalIterator():
        at = row.block * BLOCK_BITS // 8
        out[at:at + BLOCK_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, line_hashes): the lines that each document must lose, as 64-bit hashes of their keys."""
    bits = filter_size(docs)
    known = docs.sparkSession.sparkContext.broadcast(twice_seen(docs, bits, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            ids, keys = [], []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                own = _document_keys(text, min_chars)
                ids += [doc] * len(own)
                keys += own
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
            at = _positions(hashes, bits)
            hit = np.flatnonzero(((known.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=0))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()).take(pa.array(hit)), pa.array([keys[i] for i in hit], pa.binary()),
                pa.array(hashes[hit].view(np.int64))], ["doc_id", "key", "line_hash"])

    found = (docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
             .mapInArrow(suspects, "doc_id bigint, key binary, line_hash bigint"))
    found = stored(found, "suspected-lines")
    first = stored(found.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
                   .where("first < last").select("key", "first", "n"), "repeated-lines")
    # The few lines that hold a large share of all rows go to every task, so that their holders need not meet in one.
    total = first.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_common = F.col("n") * MOST_COMMON > total
    common = F.broadcast(first.where(is_common).select("key", "first"))
    rest = found.join(common, "key", "left_anti").join(first.where(~is_common).select("key", "first"), "key")
    return (found.join(common, "key").unionByName(rest).where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_set("line_hash").alias("line_hashes")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without lines that an earlier document holds; adds ``n_lines`` and ``n_dropped``.

    ``text`` becomes the other lines joined by line feeds, empty when none is left;
    ``n_lines`` counts the lines before.  Other columns stay; columns named like the
    added ones are replaced.
    """
    added = [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    own = [f for f in docs.schema.fields if f.name not in ("n_lines", "n_dropped")]
    kept = docs.select(*[F.col(f"`{f.name}`") for f in own])
    lost = repeated_lines(docs, min_chars).select(F.col("doc_id").alias("_lost_id"), F.col("line_hashes").alias("_lost"))
    joined = kept.join(lost, kept["doc_id"] == lost["_lost_id"], "left").drop("_lost_id")
    at = [f.name for f in own].index("text")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            texts, n_lines, n_dropped = [], [], []
            for text, lose in zip(part.column("text").to_pylist(), part.column("_lost").to_pylist()):
                lines = (text or "").split("\n")
                left = lines
                if lose:
                    lose = set(lose)
                    left = [x for x in lines if not _counts(k := line_key(x), min_chars)
                            or int(np.uint64(xxhash.xxh3_64_intdigest(k)).view(np.int64)) not in lose]
                texts.append("\n".join(left))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(left))
            columns = part.columns[:-1]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                             [*part.schema.names[:-1], "n_lines", "n_dropped"])

    return joined.mapInArrow(rebuild, T.StructType(own + added))
