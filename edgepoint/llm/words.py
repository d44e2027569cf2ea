"""Splitting whole columns of text into words with NumPy, a batch at a time.

A word is a maximal run of bytes other than ASCII white space (0x20, 0x09-0x0D).
Texts are handled as UTF-8; a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time, so that the arrays made from it stay small; a longer text is handled alone.
CHUNK_BYTES = 4 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_KEYS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2, ... (n values, modulo 2^64)."""
    steps = np.full(max(n, 1), base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each starts (one entry more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(at):
        at = np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """The words of several texts: their bytes, and for each word its start, length and text number."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    text: np.ndarray
    n_texts: int

    def first(self) -> np.ndarray:
        """Index of the first word of each text, and the number of words at the end."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word; equal words have equal hashes in every process."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        ends = np.append(self.start[1:], len(self.data))
        place = np.arange(self.start[0], len(self.data)) - np.repeat(self.start, ends - self.start)
        inside = place < np.repeat(self.length, ends - self.start)
        place[~inside] = 0
        keys = np.where(inside, _BYTE_KEYS[self.data[self.start[0]:]], np.uint64(0))
        keys *= powers(_STEP, int(self.length.max()))[place]
        return mix(np.add.reduceat(keys, self.start - self.start[0]) + self.length.astype(np.uint64))


def split_words(texts: pa.Array, lower: bool = False, inside=lambda data: ~IS_SPACE[data]) -> Words:
    """The words of every text, in order; with ``lower``, A-Z become a-z.

    ``inside`` says which bytes belong to words, by default all but white space.
    """
    data, at = text_buffer(texts)
    inside = inside(data)
    if lower:
        data = LOWER[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start = np.flatnonzero(begins)
    length = np.flatnonzero(ends) + 1 - start
    return Words(data, start, length, np.searchsorted(at, start, "right") - 1, len(at) - 1)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices holding about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(total, total[begin] + max_bytes, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words that lies in one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    begin = np.flatnonzero(text[:n] == text[size - 1:])
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(np.uint64(0xD6E8FEB86659FD93), size)):
        total += hashes[i:n + i] * factor
    return begin, mix(total[begin])
