from __future__ import annotations

import re

import numpy as np
import xxhash

from edgepoint.llm.simhash import join_labels, link_fingerprints, near_duplicates, near_pairs, piece_masks
from edgepoint.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(text)
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected(rows, radius=4):
    prints = [(doc, fingerprint(text)) for doc, text in rows]
    root = {doc: doc for doc, _ in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, p) in enumerate(prints):
        for b, q in prints[:i]:
            if (p ^ q).bit_count() <= radius:
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return sorted((doc, f"{p:016x}", find(doc)) for doc, p in prints)


def test_rows_without_id_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "x y"), (4, "x y"), (4, "p q r s t"), (7, "p q r s t")], "doc_id bigint, text string")
    assert sorted((r.doc_id or -1, r.component_id) for r in near_duplicates(docs).collect()) == [(-1, None), (4, 4), (4, 4), (7, 4)]


def test_bit_planes_find_every_near_pair():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.repeat(centres, 12) ^ (np.uint64(1) << rng.integers(0, 64, 480, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 480, dtype=np.uint64))
    group = np.sort(rng.integers(0, 5, 480))
    for radius in (0, 2, 3, 4, 7):
        want = {(i, j) for i in range(480) for j in range(i + 1, 480)
                if group[i] == group[j] and int(prints[i] ^ prints[j]).bit_count() <= radius}
        got = [(int(a), int(b)) for pairs in near_pairs(group, prints, radius) for a, b in zip(*pairs)]
        assert len(got) == len(set(got)) and set(got) == want


def test_pieces_never_lose_a_pair():
    rng = np.random.default_rng(2)
    for rows in (10, 10**7, 10**9):
        masks = piece_masks(rows, 4)
        for _ in range(300):
            flip = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(flip & m == 0 for m in masks)


def test_full_buckets_are_dealt_out(spark, monkeypatch):
    """A bucket cut into cells links the same rows."""
    from edgepoint.llm import simhash

    rng = np.random.default_rng(4)
    base = np.int64(0x0123456789ABCDE)
    prints = sorted({int(base ^ (1 << int(a)) ^ (1 << int(b))) for a, b in rng.integers(0, 60, (300, 2))} | {0, 1 << 20, 7 << 40})
    frame = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "print bigint, node bigint")
    groups = []
    for rows in (8192, 50):
        monkeypatch.setattr(simhash, "CELL_ROWS", rows)
        groups.append(sorted(map(tuple, connected_components(link_fingerprints(frame)).collect())))
    assert groups[0] == groups[1] and len(groups[0]) >= len(prints) - 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (5, 5), (None, 3)], "a bigint, b bigint")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {i: 0 for i in range(61)} | {90: 90, 100: 90}


def test_labels_follow_all_links():
    label = join_labels(np.arange(6), np.array([4, 5, 1]), np.array([5, 3, 2]))
    assert label.tolist() == [0, 1, 1, 3, 3, 3]
