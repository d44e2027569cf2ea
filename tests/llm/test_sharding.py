from __future__ import annotations

import zlib

from edgepoint.llm.sharding import shard_by_bytes, write_shards


def check(docs, shards):
    texts = sorted((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    rows = shard_by_bytes(docs, shards).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == texts
    sizes, slots = [0] * shards, {}
    for r in rows:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max((t[1] for t in texts), default=0)
    assert max(sizes) - min(sizes) <= 2 * largest
    return rows


def test_one_text_holds_most_rows(spark):
    rows = [(i, "the same text" if i % 3 else f"text {i}") for i in range(3000)]
    placed = check(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5), 8)
    own = {r.shard for r in placed if r.text_crc32 == zlib.crc32(b"the same text")}
    assert len(own) <= 8 and max(own) - min(own) == len(own) - 1


def test_repeated_and_missing_ids_are_written_once(spark, scratch):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    write_shards(docs, shard_by_bytes(docs, 2), f"{scratch}/shards")
    written = [(r.doc_id, r.text) for r in spark.read.parquet(f"{scratch}/shards").collect()]
    assert sorted(written, key=str) == sorted(rows, key=str)
