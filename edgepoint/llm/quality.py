"""Quality rules: boosted trees over document statistics, scored as flat NumPy arrays.

``document_statistics`` measures every whole text.  ``fit_trees`` learns boosted
trees from labelled statistics; chosen features are monotone, so that more symbols or
more repetition can never raise a document's quality.  The fitted trees are arrays of
nodes, and a batch of documents walks down all of them at once.

Texts may be null or empty (all statistics are zero, the base rules fail), very long,
or repeated (each row is judged by itself).  Extra columns are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgepoint.llm.words import split_words, text_chunks, windows

WINDOW = 8  # words in a window that counts as repeated
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Labelled documents that the trees are fitted on at most, picked by the hash of their id.
MAX_TRAINING_ROWS = 20_000
KEEP_FROM = 0.5  # least probability of good quality that keeps a document

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Direction in which each feature may move the quality: -1 down only, 0 freely.
FEATURES = {
    "log_words": 0, "mean_word_chars": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
    "distinct_share": 0, "short_share": 0, "digit_share": 0, "upper_share": 0, "punctuation_share": 0,
    "words_per_line": 0, "long_share": 0,
}
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b".,;:!?\"'()-")] = True


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts (texts x COUNTS, integers) and features (texts x FEATURES) of whole texts."""
    words = split_words(texts)
    n, text = words.n_texts, words.text
    per_text = lambda weights: np.bincount(text, weights, n)
    n_words = np.bincount(text, minlength=n)
    hashes = words.hashes()

    def bytes_in_words(flags: np.ndarray) -> np.ndarray:
        """Flagged bytes of each word."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[words.start + words.length] - total[words.start]

    chars = bytes_in_words((words.data & 0xC0) != 0x80)
    symbols = per_text(bytes_in_words(_SYMBOLS[words.data]))

    begin, window = windows(hashes, text, WINDOW)
    order = np.lexsort((window, text[begin]))
    same = (np.diff(window[order]) == 0) & (np.diff(text[begin][order]) == 0)
    repeated = np.zeros(len(begin), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    opened = np.bincount(begin[repeated], minlength=len(text) + WINDOW)
    closed = np.bincount(begin[repeated] + WINDOW, minlength=len(text) + WINDOW)
    covered = np.cumsum(opened - closed)[:len(text)] > 0

    order = np.lexsort((hashes, text))
    fresh = np.ones(len(text), bool)
    fresh[1:] = (np.diff(hashes[order]) != 0) | (np.diff(text[order]) != 0)
    distinct = np.bincount(text[order], fresh, n)

    dup_lines, n_lines = np.zeros(n), np.ones(n)
    for i, value in enumerate(texts.to_pylist()):
        if value and "\n" in value:
            lines = value.encode().split(b"\n")
            full = [line for line in lines if line.split(None, 1)]
            dup_lines[i], n_lines[i] = len(full) - len(set(full)), max(1, len(full))

    counts = np.stack([n_words, per_text(chars), symbols, dup_lines, per_text(covered)], axis=1).astype(np.int64)
    some, letters = np.maximum(n_words, 1), np.maximum(per_text(chars), 1)
    digits = bytes_in_words((words.data >= 48) & (words.data < 58))
    upper = bytes_in_words((words.data >= 65) & (words.data < 91))
    features = np.stack([
        np.log1p(n_words), per_text(chars) / some, symbols / some, dup_lines / n_lines, per_text(covered) / some,
        distinct / some, per_text(chars <= 3) / some, per_text(digits) / letters, per_text(upper) / letters,
        per_text(bytes_in_words(_PUNCTUATION[words.data])) / letters, n_words / n_lines, per_text(chars > 15) / some,
    ], axis=1)
    return counts, features


@dataclass
class Trees:
    """Boosted trees as arrays: node i of a tree has the children 2i+1 and 2i+2; leaves end a fixed depth."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; a row goes left when its value is not above
    value: np.ndarray  # trees x leaves
    start: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality per row."""
        total = np.full(len(features), self.start)
        rows, inner = np.arange(len(features)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(features), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(features: np.ndarray, good: np.ndarray, directions=tuple(FEATURES.values()), n_trees: int = 80,
              depth: int = 4, rate: float = 0.2, bins: int = 64, least: float = 5.0, ridge: float = 1.0) -> Trees:
    """Fit logistic gradient-boosted trees on histograms of the features.

    ``directions`` holds 1, -1 or 0 per feature: for 1 (-1), the fitted probability
    never falls (rises) as the feature grows.  A split that would break this is not
    taken, and both sides of a monotone split are bounded by the middle of its values.
    Without rows, or with labels of one kind only, every row gets the same score.
    """
    rows, width = features.shape
    rate_good = (good.sum() + 1) / (rows + 2)
    start = float(np.log(rate_good / (1 - rate_good)))
    inner, leaves = 2**depth - 1, 2**depth
    if not rows or good.min() == good.max():
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    cuts = np.quantile(features, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, j], features[:, j], "left") for j in range(width)], axis=1)
    flat = binned + np.arange(width) * bins
    out_feature, out_threshold, out_value = [], [], []
    total = np.full(rows, start)
    directions = np.asarray(directions)
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = good - p, p * (1 - p)
        node = np.zeros(rows, int)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        for i in range(inner):
            here = np.flatnonzero(node == i)
            best = None
            if len(here):
                at = flat[here].ravel()
                g = np.bincount(at, np.repeat(slope[here], width), width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(at, np.repeat(bend[here], width), width * bins).reshape(width, bins).cumsum(axis=1)
                gr, hr = g[:, -1:] - g, h[:, -1:] - h
                left = np.clip(g / (h + ridge), low[i], high[i])
                right = np.clip(gr / (hr + ridge), low[i], high[i])
                gain = left * g - (h + ridge) * left**2 / 2 + right * gr - (hr + ridge) * right**2 / 2
                whole = np.clip(g[0, -1] / (h[0, -1] + ridge), low[i], high[i])
                gain -= whole * g[0, -1] - (h[0, -1] + ridge) * whole**2 / 2
                bad = (np.minimum(h, hr) < least / 4) | (directions[:, None] * (right - left) < 0)
                gain = np.where(bad, -np.inf, gain)[:, :-1]
                j, b = np.unravel_index(np.argmax(gain), gain.shape)
                if gain[j, b] > 1e-9:
                    best = j, b, left[j, b], right[j, b]
            for child in (2 * i + 1, 2 * i + 2):
                low[child], high[child] = low[i], high[i]
            if best:
                j, b, left_value, right_value = best
                feature[i], threshold[i] = j, cuts[b, j]
                if directions[j]:
                    middle = (left_value + right_value) / 2
                    up, down = (2 * i + 2, 2 * i + 1) if directions[j] > 0 else (2 * i + 1, 2 * i + 2)
                    low[up], high[down] = middle, middle
            node[here] = 2 * i + 1 + (features[here, feature[i]] > threshold[i])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, leaves), np.bincount(leaf, bend, leaves)
        value = rate * np.clip(g / (h + ridge), low[inner:], high[inner:])
        value[~np.isfinite(value)] = 0
        total += value[leaf]
        out_feature.append(feature)
        out_threshold.append(threshold)
        out_value.append(value)
    return Trees(np.array(out_feature), np.array(out_threshold), np.array(out_value), start)


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Fit the trees on labelled documents (``labels``: doc_id, quality 0 or 1).

    At most ``max_rows`` labels are used, those with the least hash of their id;
    labels without a document, and null labels, do not take part.
    """
    picked = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("_quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "_quality")
    schema = "doc_id bigint, good double, features array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            features = measure(part.column("text"))[1]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").cast(pa.int64()), part.column("_quality").cast(pa.float64()),
                pa.array(list(features), pa.list_(pa.float64()))], ["doc_id", "good", "features"])

    found = rows.mapInArrow(run, schema).toPandas().sort_values("doc_id", kind="stable")
    features = np.array(found["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_trees(features, found["good"].to_numpy(float))


def judge_quality(docs: DataFrame, trees: Trees, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` with the counts, ``base_failed``, ``quality_score`` and ``kept``.

    Columns of ``docs`` with these names are replaced.  ``base_failed``: under 20
    words, or over 30 % of the words in repeated windows; such documents are not kept.
    """
    added = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS] + [
        T.StructField("base_failed", T.BooleanType()), T.StructField("quality_score", T.DoubleType()),
        T.StructField("kept", T.BooleanType())])
    own = [f for f in docs.schema.fields if f.name not in added.names]
    held = docs.select(*[F.col(f"`{f.name}`") for f in own])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            counts, features = measure(part.column("text"))
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
            score = trees.probability(features)
            new = [*counts.T, failed, score, ~failed & (score >= keep_from)]
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, new)], [*part.schema.names, *added.names])

    return held.mapInArrow(run, T.StructType(own + added.fields))
