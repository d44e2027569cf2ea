"""Packing documents into sequences of fixed length with few gaps.

Documents become token pieces of at most ``CAPACITY`` tokens.  How many pieces of
which lengths share a sequence is a linear program over the histogram of lengths.
Multiplicative weights solve it: lengths that are packed already lose weight, and a
knapsack over the weights prices the next fillings.  The solution is rounded down, and
what is left over is packed by best fit.  The plan depends on the histogram alone, so
it is small for any corpus; the pieces then find their places by their rank.

A null text is an empty document of one end token.  Equal rows are packed each, texts of
any length are encoded whole, and extra columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from edgepoint.llm.words import text_chunks
from edgepoint.session import fresh_dir

CAPACITY = 2048
END_ID = 0
GROUP_ROWS = 10_000  # pieces of one length that a task ranks together, about

# How byte-level vocabularies split a text before they merge bytes.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space in a row from which the fast encoder's pattern search may run out of memory.
_LONG_GAP = re.compile(r"\s{100000}")


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE vocabulary file; its special tokens keep their own ids."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    vocabulary, special = stored["model"]["vocab"], {t["content"]: t["id"] for t in stored.get("added_tokens", ())}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    as_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _any_text_encoder(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode(text: str, path: str) -> list[int]:
    """Token ids of ``text`` by the vocabulary file at ``path``."""
    if len(text) >= 100_000 and _LONG_GAP.search(text):
        return _any_text_encoder(path).encode(text, add_special_tokens=False).ids
    return encoding(path).encode(text, allowed_special="all")


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids): the token pieces of every document.

    ``vocabulary`` is the path of a byte-level BPE file, by default ``byte_bpe_50k.json``
    in the folder that TOKENIZER_DIR names.  ``ids`` holds little-endian 32-bit ids, the
    document's end id last; a special token that a text spells out gets its own id.  Longer
    documents are cut so that all pieces but the first have ``capacity`` tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        end = np.array([END_ID], "<u4").tobytes()
        for part in text_chunks(batches):
            rows = []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = np.array(encode(text or "", path), "<u4").tobytes() + end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_fillings(weight: np.ndarray, lengths: np.ndarray, capacity: int, most: int) -> list[dict[int, int]]:
    """Up to ``most`` fillings of greatest weight, each starting with another length (knapsack by dynamic programming)."""
    by_length = np.full(capacity + 1, -np.inf)
    by_length[lengths] = weight
    value, item = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(int(lengths[0]), capacity + 1):
        total = by_length[1:room + 1] + value[room - 1::-1]
        item[room] = best = total.argmax()
        value[room] = total[best]
    out = []
    for first in np.argsort(-(weight + value[capacity - lengths]), kind="stable")[:most]:
        filling, room = Counter([int(lengths[first])]), capacity - int(lengths[first])
        while room >= lengths[0]:
            filling[int(item[room]) + 1] += 1
            room -= int(item[room]) + 1
        out.append(dict(filling))
    return out


def solve_fillings(counts: dict[int, int], capacity: int = CAPACITY, rate: float = 0.7, share: float = 0.5,
                   per_round: int = 64, max_rounds: int = 300) -> list[tuple[dict[int, int], float]]:
    """Fillings and how often each is used (fractions allowed), which pack at most ``counts`` pieces per length.

    Every round prices fillings by knapsack, uses each for a ``share`` of what its
    scarcest length allows, and lowers the weight of the lengths it has packed.
    """
    left = {int(k): float(v) for k, v in counts.items() if v}
    weight = {k: float(k) for k in left}
    out = []
    for _ in range(max_rounds):
        lengths = np.array(sorted(k for k, v in left.items() if v >= 1))
        if not len(lengths):
            break
        for filling in best_fillings(np.array([weight[k] for k in lengths]), lengths, capacity, per_round):
            times = min(left[k] / n for k, n in filling.items())
            times = times * share if times > 4 else float(int(times))
            if times <= 0:
                for k, n in filling.items():
                    if left[k] < n:
                        weight[k] *= 0.9
                continue
            out.append((filling, times))
            for k, n in filling.items():
                weight[k] *= np.exp(-rate * n * times / counts[k] / 10)
                left[k] -= n * times
    return out


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, copies, first sequence, offset).

    Pieces from that rank on fill ``copies`` places side by side per sequence, one
    sequence after the other.  Every piece of ``counts`` has exactly one place.
    """
    left, rank, plan, sequence = Counter(counts), Counter(), [], 0

    def use(filling: dict[int, int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length, copies in sorted(filling.items(), reverse=True):
            plan.append((length, rank[length], copies, sequence, offset))
            rank[length] += copies * times
            left[length] -= copies * times
            offset += copies * length
        sequence += times

    merged: dict[tuple, float] = {}
    for filling, times in solve_fillings(counts, capacity):
        key = tuple(sorted(filling.items()))
        merged[key] = merged.get(key, 0) + times
    for key, times in merged.items():
        if int(times + 1e-9):
            use(dict(key), int(times + 1e-9))

    rooms: dict[int, list[Counter]] = {}
    free = 0  # bit r is set when a sequence has room for exactly r more tokens
    for length in sorted(left, reverse=True):
        for _ in range(left[length]):
            fitting = free >> length
            room = length + (fitting & -fitting).bit_length() - 1 if fitting else capacity
            filling = rooms[room].pop() if fitting else Counter()
            if fitting and not rooms[room]:
                free &= ~(1 << room)
            filling[length] += 1
            rooms.setdefault(room - length, []).append(filling)
            free |= 1 << (room - length)
    for fillings in rooms.values():
        for filling in fillings:
            use(filling, 1)
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with ``sequence_id`` and ``offset``.

    The pieces are written to the shared work folder first, as they are read several times.
    """
    spark = pieces.sparkSession
    path = fresh_dir(spark, "pieces")
    pieces.drop("sequence_id", "offset").write.parquet(path)
    rows = spark.read.parquet(path)
    groups = max(8, rows.count() // GROUP_ROWS)
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    sizes = rows.groupBy("length", "_group").count()
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_ahead"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (rows.withColumn("_rank", F.row_number().over(within) - 1).join(ahead, ["length", "_group"])
              .withColumn("_rank", F.col("_rank") + F.col("_ahead")).drop("_group", "_ahead"))
    known = spark.sparkContext.broadcast(plan)
    own = [f for f in ranked.schema.fields if f.name != "_rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, copies, sequence, offset = known.value.T
        keys = length * (1 << 48) + first
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            at = np.searchsorted(keys, size * (1 << 48) + rank, "right") - 1
            times, copy = np.divmod(rank - first[at], copies[at])
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in own], pa.array(sequence[at] + times), pa.array(offset[at] + copy * size)],
                                             [*[f.name for f in own], "sequence_id", "offset"])

    return ranked.mapInArrow(run, T.StructType(own + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
