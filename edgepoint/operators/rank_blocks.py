"""PageRank steps that send bare numbers between blocks of nodes.

Every node belongs to a part, and a part keeps its own nodes' out-edges.  What part ``p``
sends to part ``q`` always concerns the same nodes in the same order, so both note that
order once.  A step then sends one short number per reached node, without ids, and every
part adds what arrives to its nodes.

Only changes are sent: with d the damping, N the number of nodes and D the change on nodes
without out-edges, ``change'(v) = d * (sum over edge rows u -> v of change(u)/out_rows(u) + D/N)``.
Changes shrink from step to step.  Once they are small, rounding them to 32 bits keeps ranks
within about 1e-7 of what exact steps give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgepoint.session import stored

# Edges whose sources belong to one part, about; a part is worked on by one task.
PART_EDGES = 4_000_000
# Change of all ranks together from which on numbers are sent with 32 bits.
SMALL_CHANGE = 0.1
# Steps after which what was sent is stored, so that neither plans nor the work lost with an executor grow further.
STORE_EVERY = 12
OWN = -1  # in place of another part: the row on a part's own nodes

_BLOCKS = "part int, other int, ids binary, sources binary, starts binary, places binary"
_SENT = "part int, other int, values binary, change double, dangling double"


def _rows(schema: str, rows: list[dict]) -> pa.Table:
    kinds = {"int": pa.int32(), "double": pa.float64(), "binary": pa.binary(), "bigint": pa.int64()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))])
    plain = [{k: v.tobytes() if isinstance(v, np.ndarray) else v for k, v in row.items()} for row in rows]
    return pa.Table.from_pylist(plain, fields)


def _outgoing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the edges (part, to, src, dst) of one part: who sends to each other part, and the nodes reached there."""
    held = [[c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows]
    if not held:
        return
    parts, to, src, dst = (np.concatenate(c) for c in zip(*held))
    part = int(parts[0])
    ids, source = np.unique(src, return_inverse=True)
    order = np.lexsort((dst, to))
    to, dst, source = to[order], dst[order], source[order].astype(np.int32)
    yield from _rows(_BLOCKS, [{"part": part, "other": OWN, "ids": ids}]).to_batches()
    begins = np.flatnonzero(np.diff(to, prepend=-1))
    for a, b in zip(begins, np.append(begins[1:], len(to))):
        starts = np.flatnonzero(np.append(True, dst[a + 1:b] != dst[a:b - 1]))
        other = int(to[a])
        yield from _rows(_BLOCKS, [{"part": part, "other": other, "sources": source[a:b], "starts": starts.astype(np.int32)},
                                   {"part": other, "other": part, "ids": dst[a:b][starts]}]).to_batches()


def _incoming(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the nodes of one part, those with out-edges first, and note where the numbers from other parts belong."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    own = np.zeros(0, np.int64)
    reached = {}
    for row in rows:
        if row["ids"] is not None:
            ids = np.frombuffer(row["ids"], np.int64)
            if row["other"] == OWN:
                own = ids
            else:
                reached[row["other"]] = ids
    nodes = np.concatenate([own, np.setdiff1d(np.concatenate([own[:0], *reached.values()]), own)])
    order = np.argsort(nodes)
    part = rows[0]["part"]
    yield from _rows(_BLOCKS, [{"part": part, "other": OWN, "ids": nodes}]).to_batches()
    for other, ids in reached.items():
        yield from _rows(_BLOCKS, [{"part": part, "other": other, "places": order[np.searchsorted(nodes, ids, sorter=order)].astype(np.int32)}]).to_batches()
    for row in rows:
        if row["sources"] is not None:
            yield from _rows(_BLOCKS, [row]).to_batches()


class RankBlocks:
    """The edges (src, dst) of a graph, repeats kept, in parts that exchange changes of ranks."""

    def __init__(self, edges: DataFrame, n_edges: int, part_edges: int = PART_EDGES):
        self.parts = max(edges.sparkSession.sparkContext.defaultParallelism, -(-n_edges // part_edges))
        part = lambda column: F.pmod(F.xxhash64(column), F.lit(self.parts)).cast("int")
        by_source = edges.repartitionById(self.parts, part("src")).select(part("src").alias("part"), part("dst").alias("to"), "src", "dst")
        dealt = by_source.mapInArrow(_outgoing, _BLOCKS).repartitionById(self.parts, F.col("part"))
        self.blocks = self._by_part(dealt.mapInArrow(_incoming, _BLOCKS)).persist()
        self.n = int(self.blocks.where(F.col("other") == OWN).agg(F.coalesce(F.sum(F.length("ids")), F.lit(0))).first()[0]) // 8

    def _by_part(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.parts, F.col("part")).sortWithinPartitions("part")

    def _exchange(self, sent: DataFrame | None, damping: float, first: bool = False, last_change: float = 1.0, dangling: float = 0.0) -> DataFrame:
        """One step: take in what was ``sent`` (None: start from equal ranks) and send on what it changes."""
        n = self.n
        kind = np.float64 if last_change > SMALL_CHANGE else np.float32

        def step(blocks: pa.Table, sent: pa.Table | None) -> pa.Table:
            rows = blocks.to_pylist()
            part = rows[0]["part"]
            size = next(len(r["ids"]) // 8 for r in rows if r["other"] == OWN)
            if sent is None:
                rank = change = np.full(size, 1 / n)
            else:
                places = {r["other"]: np.frombuffer(r["places"], np.int32) for r in rows if r["places"] is not None}
                arrived = np.zeros(size)
                for other, values in zip(sent.column("other").to_pylist(), sent.column("values").to_pylist()):
                    if other == OWN:
                        rank = np.frombuffer(values)
                    else:
                        arrived[places[other]] += np.frombuffer(values, np.float64 if len(values) == 8 * len(places[other]) else np.float32)
                change = damping * (arrived + dangling / n)
                if first:
                    change += (1 - damping) / n - rank
                rank = rank + change
            sending = [(r["other"], np.frombuffer(r["sources"], np.int32), np.frombuffer(r["starts"], np.int32)) for r in rows if r["sources"] is not None]
            out_rows = sum((np.bincount(source, minlength=size) for _, source, _ in sending), np.zeros(size, np.int64))
            share = change / np.maximum(out_rows, 1)
            return _rows(_SENT, [{"part": part, "other": OWN, "values": rank, "change": float(np.abs(change).sum()), "dangling": float(change[out_rows == 0].sum())},
                                 *[{"part": other, "other": part, "values": np.add.reduceat(share[source], starts).astype(kind)}
                                   for other, source, starts in sending]])

        own = self.blocks.groupBy("part")
        if sent is None:
            return own.applyInArrow(lambda blocks: step(blocks, None), _SENT)
        return own.cogroup(self._by_part(sent).groupBy("part")).applyInArrow(step, _SENT)

    def until_converged(self, epsilon: float, max_iter: int, damping: float) -> tuple[DataFrame, int]:
        """(node_id, rank) after the first step that changes all ranks together by ``epsilon`` at most, and the number of steps."""
        steps, change, dangling, sent = 0, 1.0, 0.0, None
        while True:
            now = self._exchange(sent, damping, steps == 1, change, dangling)
            now = stored(now, "sent") if steps % STORE_EVERY == STORE_EVERY - 1 else now.persist()
            change, dangling = now.where(F.col("other") == OWN).agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in ("change", "dangling")]).first()
            if sent is not None:
                sent.unpersist()
            sent = self.sent = now
            if steps and (change <= epsilon or steps >= max_iter):
                break
            steps += 1
        own = F.col("other") == OWN

        def ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, values in zip(batch.column("ids").to_pylist(), batch.column("values").to_pylist()):
                    yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(ids, np.int64)), pa.array(np.frombuffer(values))], ["node_id", "rank"])

        both = self.blocks.where(own).select("part", "ids").join(sent.where(own).select("part", "values"), "part")
        return both.select("ids", "values").mapInArrow(ranks, "node_id bigint, rank double"), steps

    def release(self) -> None:
        self.blocks.unpersist()
        self.sent.unpersist()
