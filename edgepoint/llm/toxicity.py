"""Toxicity by multiple-instance learning: document labels teach which sentences offend.

Labels say only that a document is toxic, not where.  Every sentence gets a score from
the words and word beginnings in it, and a document is toxic if at least one of its
sentences is (noisy-or).  Fitting this to document labels makes the sentence scores
point at the offending places.

A sentence ends at ``.``, ``!``, ``?`` or a line feed; words are runs of letters, A-Z
lower-cased, and everything outside ASCII is a letter.  Null and empty texts have no
sentences and get the score that any text has at least.  Repeated rows are scored
alike, whole texts are read however long, and other columns stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgepoint.llm.pointers import WordBytes, word_hashes
from edgepoint.llm.words import Words, mix, split_words, text_chunks, windows
from edgepoint.session import stored

# Labelled documents learned from at most, those with the least hash of their id.
MAX_TRAINING_ROWS = 20_000
# Features kept at most, those that speak most clearly for toxic documents.
MAX_FEATURES = 20_000
MIN_TOXIC_DOCS = 4  # different toxic texts that must hold a feature
PREFIXES = (4, 5, 6, 7)  # bytes of the word beginnings that are features
OFFENDING_FROM = 0.3  # least score of a sentence that is reported
BIAS = -5.0  # log-odds of a sentence without features

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_END = np.zeros(256, bool)
_END[list(b".!?\n")] = True


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word numbers, features): every word as a whole, and its beginnings."""
    yield np.arange(len(words.start)), word_hashes(words)
    if len(words.start):
        first = WordBytes(words).character(0)
        for size in PREFIXES:
            longer = np.flatnonzero(words.length > size)
            yield longer, mix((first[longer] >> np.uint64(64 - 8 * size)) + (np.uint64(size) << np.uint64(58)))


def _sentences(words: Words) -> np.ndarray:
    """For every word the number of its sentence, counted over all texts."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    ends = np.cumsum(_END[words.data], dtype=np.int64)[words.start]
    return np.concatenate([[0], np.cumsum((np.diff(ends) != 0) | (np.diff(words.text) != 0))])


def _words(texts: pa.Array) -> Words:
    return split_words(texts, lower=True, inside=lambda data: _LETTER[data])


@dataclass
class ToxicityModel:
    """Weights of the features, sorted by feature, and the base rate that every text has."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def __post_init__(self):
        self._seen = np.zeros(1 << 20, bool)
        self._seen[(self.features >> np.uint64(44)).astype(np.int64)] = True

    def places(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(sentence, place of a feature in ``features``), each pair once, for the known features in the texts."""
        sentence, found = _sentences(words), [np.zeros(0, np.int64)]
        for word, feature in _features(words):
            likely = np.flatnonzero(self._seen[(feature >> np.uint64(44)).astype(np.int64)])
            at = np.searchsorted(self.features, feature[likely])
            known = self.features[np.minimum(at, len(self.features) - 1)] == feature[likely] if len(self.features) else np.zeros(0, bool)
            found.append(sentence[word[likely[known]]] * len(self.features) + at[known])
        pairs = np.unique(np.concatenate(found))
        return (pairs // max(len(self.features), 1)), pairs % max(len(self.features), 1)


def _softplus(x: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, x)


def fit_weights(doc: np.ndarray, sentence: np.ndarray, feature: np.ndarray, toxic: np.ndarray, n_features: int,
                steps: int = 300, rate: float = 0.1, ridge: float = 2e-3) -> tuple[np.ndarray, float]:
    """Weights (none below zero) and base rate that make the labels ``toxic`` of the documents likeliest.

    ``doc`` gives the document of every sentence, ``sentence`` and ``feature`` the features that
    each holds.  A document stays clean if every sentence does, so its rate, minus the log
    of that chance, is the sum of its sentences' rates and the base rate.
    """
    weights, base = np.zeros(n_features), 0.01
    mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        z = BIAS + np.bincount(sentence, weights[feature], len(doc))
        total = base + np.bincount(doc, _softplus(z) - _softplus(BIAS), len(toxic))
        # Slope of the loss by the rate of each document: 1 for clean ones, 1 - 1/P for toxic ones.
        slope = np.where(toxic > 0, -1 / np.expm1(np.maximum(total, 1e-6)), 1.0) / max(len(toxic), 1)
        inner = slope[doc] / (1 + np.exp(-z))
        change = np.append(np.bincount(feature, inner[sentence], n_features) + ridge * weights / max(n_features, 1) + 1e-5, slope.sum())
        mean = 0.9 * mean + 0.1 * change
        square = 0.99 * square + 0.01 * change**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights = np.maximum(weights - move[:-1], 0)
        base = float(np.clip(base - 0.01 * move[-1], 1e-4, 1))
    return weights, base


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit the model on labelled documents (``labels``: doc_id, toxic 0 or 1).

    At most ``max_rows`` labels are used.  Near copies of a text teach once: texts with the
    same least hash of four words in a row count as one, toxic if any of them is.  Labels
    without a document, and null labels, do not take part.
    """
    picked = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            words = _words(part.column("text"))
            begin, window = windows(word_hashes(words), words.text, 4)
            least = np.full(part.num_rows, np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(least, words.text[begin], window)
            yield pa.RecordBatch.from_arrays([part.column("toxic"), part.column("text"), pa.array(least.view(np.int64))], ["toxic", "text", "copies"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").where("text is not null").select("toxic", "text")
    sample = stored(labelled.mapInArrow(copies, "toxic int, text string, copies bigint")
                    .groupBy("copies").agg(F.max("toxic").alias("toxic"), F.min("text").alias("text")), "toxicity-sample")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many toxic and clean documents hold each feature."""
        for part in text_chunks(batches):
            words, toxic = _words(part.column("text")), part.column("toxic").to_numpy()
            for word, feature in _features(words):
                order = np.lexsort((words.text[word], feature))
                feature, text = feature[order], words.text[word][order]
                fresh = np.diff(feature, prepend=~feature[:1]) != 0
                own = fresh | (np.diff(text, prepend=-1) != 0)
                begins = np.flatnonzero(fresh)
                if len(begins):
                    sums = [np.add.reduceat(own & (toxic[text] == label), begins, dtype=np.int64) for label in (1, 0)]
                    some = sums[0] > 0
                    held = np.flatnonzero(some | (sums[1] > 1))
                    yield pa.RecordBatch.from_arrays([pa.array(feature[begins][held].view(np.int64)), *[pa.array(s[held]) for s in sums]], ["feature", "toxic", "clean"])

    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    share = lambda column, label: (F.col(column) + 0.5) / (sizes.get(label, 0) + 1)
    chosen = (sample.mapInArrow(holders, "feature bigint, toxic bigint, clean bigint").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") >= MIN_TOXIC_DOCS).withColumn("odds", F.log(share("toxic", 1) / share("clean", 0))).where("odds > 1")
              .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "feature").limit(MAX_FEATURES))
    features = np.sort(np.array([r.feature for r in chosen.select("feature").collect()], np.int64).view(np.uint64))
    model = ToxicityModel(features, np.zeros(len(features)), 0.0)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The chosen features in each document, sentence by sentence."""
        for part in text_chunks(batches):
            words = _words(part.column("text"))
            sentence, at = model.places(words)
            begin = words.text[np.searchsorted(_sentences(words), sentence)]
            cuts = np.searchsorted(begin, np.arange(part.num_rows + 1))
            rows = lambda values: pa.array([values[a:b].astype(np.int32) for a, b in zip(cuts, cuts[1:])], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("copies"), part.column("toxic"), rows(sentence - sentence[:1].sum()), rows(at)], ["copies", "toxic", "sentence", "feature"])

    rows = sample.mapInArrow(held, "copies bigint, toxic int, sentence array<int>, feature array<int>").toPandas().sort_values("copies")
    toxic = rows["toxic"].to_numpy(float)
    if not len(features):
        model.base = float(-np.log1p(-min(toxic.mean(), 0.99))) if len(toxic) else 0.0
        return model
    count = rows["feature"].str.len().to_numpy()
    doc_of_pair = np.repeat(np.arange(len(rows)), count)
    pair = np.concatenate([*rows["sentence"]]).astype(np.int64)
    _, first, sentence = np.unique(np.stack([doc_of_pair, pair]), axis=1, return_index=True, return_inverse=True)
    model.weights, model.base = fit_weights(doc_of_pair[first], sentence.ravel(), np.concatenate([*rows["feature"]]).astype(np.int64), toxic, len(features))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, offending_from: float = OFFENDING_FROM) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``offending``: the sentences that score highest.

    ``offending`` lists begin and end (code points, end exclusive) and score of every sentence
    with at least ``offending_from``, in order.  Columns of ``docs`` with these names are replaced.
    """
    sentence_type = T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())])
    added = [T.StructField("toxicity", T.DoubleType()), T.StructField("offending", T.ArrayType(sentence_type))]
    own = [f for f in docs.schema.fields if f.name not in ("toxicity", "offending")]
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for part in text_chunks(batches):
            words = _words(part.column("text"))
            of, at = model.places(words)
            found, place = np.unique(of, return_inverse=True)
            rate = _softplus(BIAS + np.bincount(place, model.weights[at], len(found))) - _softplus(BIAS)
            number = _sentences(words)
            first, last = np.searchsorted(number, found), np.searchsorted(number, found, "right") - 1
            text = words.text[first]
            total = model.base + np.bincount(text, rate, part.num_rows)
            offends = np.flatnonzero(-np.expm1(-rate) >= offending_from)
            chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            text_begin = np.concatenate([[0], np.cumsum([len((t or "").encode()) for t in part.column("text").to_pylist()])]) if len(offends) else np.zeros(part.num_rows + 1, int)
            places = [[] for _ in range(part.num_rows)]
            for i in offends:
                begin = chars[text_begin[text[i]]]
                end = words.start[last[i]] + words.length[last[i]]
                places[text[i]].append((int(chars[words.start[first[i]]] - begin), int(chars[end] - begin), float(-np.expm1(-rate[i]))))
            spans = pa.array([[dict(zip(("begin", "end", "score"), x)) for x in p] for p in places],
                             pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(-np.expm1(-total)), spans], [*part.schema.names, "toxicity", "offending"])

    return docs.select(*[F.col(f"`{f.name}`") for f in own]).mapInArrow(run, T.StructType(own + added))
