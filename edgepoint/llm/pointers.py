"""Reading and sorting the words that pointers into a text buffer mark, eight bytes at a time.

A pointer is the start of a word in the joined UTF-8 bytes of several texts
(``words.Words``).  No word is copied: its bytes are read from the buffer as 64-bit
numbers whose order is the order of the bytes, with zeros past the word's end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from edgepoint.llm.words import Words, mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
# For a word with 0, 1, ... 8 bytes left: the bits of a big-endian number that belong to it.
_MASKS = np.array([0] + [(1 << 64) - (1 << (64 - 8 * n)) for n in range(1, 9)], np.uint64)


class WordBytes:
    """Eight-byte characters of the words in ``words``."""

    def __init__(self, words: Words):
        self.words = words
        padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
        self._at = np.ndarray(len(words.data) + 1, np.dtype("<u8"), padded, strides=(1,))

    def character(self, depth: int, which: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Bytes ``8 * depth`` to ``8 * depth + 7`` of the chosen words; each must be longer than ``8 * depth``."""
        left = np.minimum(self.words.length[which] - 8 * depth, 8)
        return self._at[self.words.start[which] + 8 * depth].byteswap() & _MASKS[left]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash per word; equal words have equal hashes in every process."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    held = WordBytes(words)
    out = mix(held.character(0) + words.length.astype(np.uint64))
    which, depth = np.flatnonzero(words.length > 8), 1
    while len(which):
        out[which] = mix(out[which] * _STEP + held.character(depth, which))
        depth += 1
        which = which[words.length[which] > 8 * depth]
    return out


def sort_pointers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers in the byte order of their words, and where each run of equal words begins.

    Multikey quicksort: words are sorted by their first character of eight bytes, and
    only runs that agree in it and go on are sorted by the next one.
    """
    n = len(words.start)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    held = WordBytes(words)
    key = held.character(0)
    order = np.argsort(key)
    key = key[order]
    begins = np.ones(n, bool)
    begins[1:] = key[1:] != key[:-1]
    # A full character holds no zero byte, so words of one run are all longer than it or all end in it
    # except for words of exactly its length, which the next character (zero) sorts first.
    open_places, depth = np.flatnonzero((key & np.uint64(255)) != 0), 1
    while len(open_places):
        run = np.cumsum(begins)[open_places]
        which = order[open_places]
        longer = words.length[which] > 8 * depth
        key = np.zeros(len(which), np.uint64)
        key[longer] = held.character(depth, which[longer])
        by = np.lexsort((key, run))
        order[open_places], key = which[by], key[by]
        begins[open_places[1:]] |= (key[1:] != key[:-1])
        open_places = open_places[(key & np.uint64(255)) != 0]
        depth += 1
    return order, np.flatnonzero(begins)


def take_words(words: Words, which: np.ndarray) -> pa.Array:
    """The chosen words as strings."""
    length = words.length[which]
    offsets = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
    at = np.arange(offsets[-1]) + np.repeat(words.start[which] - offsets[:-1], length)
    return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(words.data[at].tobytes())).cast(pa.string())
