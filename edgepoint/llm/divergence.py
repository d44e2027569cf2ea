"""Source divergence audit: how the words of each source differ from those of other sources.

Words are counted without copying them.  Pointers to the word starts of an Arrow text
buffer are sorted by the bytes they point at, and every run of equal words gives the
documents that hold it and its occurrences per source.  Only these sums are shuffled.

A term is a run of letters (A-Z lower-cased, everything outside ASCII counts as a
letter).  Each language keeps the terms of at least ``min_docs`` of its documents.
Null texts, languages and sources count as empty strings, every row is a document of
its own, and extra columns are ignored.  Without documents the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgepoint.llm.pointers import sort_pointers, take_words
from edgepoint.llm.words import split_words, text_chunks
from edgepoint.session import lookup_join, stored

MIN_DOCS = 30
SMOOTHING = 5  # occurrences that every kept term has besides its own
SCALE = 1_000_000_000  # shares are whole numbers out of this
TOP_TERMS = 50
SHARD_BYTES = 8 << 20
# Cells (sources x terms) compared at a time.
BLOCK_CELLS = 4_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, occurrences, documents) over all rows; a source without terms has one row with a null term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, max_bytes=SHARD_BYTES):
            names = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
            groups = list(dict.fromkeys(map(tuple, (x.values() for x in names.to_pylist()))))
            number = {g: i for i, g in enumerate(groups)}
            group = np.array([number[tuple(x.values())] for x in names.to_pylist()])
            words = split_words(part.column("text"), lower=True, inside=lambda data: _LETTER[data])
            order, begins = sort_pointers(words)
            run = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(order))))
            text = words.text[order]
            # Occurrences per run and source; a document counts once per run.
            cell, at, n = np.unique(run * len(groups) + group[text], return_inverse=True, return_counts=True)
            held = np.unique(run * words.n_texts + text)
            in_docs = held // max(words.n_texts, 1) * len(groups) + group[held % max(words.n_texts, 1)]
            docs_with = np.bincount(np.searchsorted(cell, in_docs), minlength=len(cell))
            terms = take_words(words, order[begins]).take(pa.array(cell // len(groups)))
            lang, source = (pa.array([g[i] for g in groups], pa.string()) for i in (0, 1))
            of = pa.array(cell % len(groups))
            # One row per source keeps sources whose texts hold no term.
            none = pa.array(np.zeros(len(groups), np.int64))
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([lang.take(of), lang]), pa.concat_arrays([source.take(of), source]),
                pa.concat_arrays([terms, pa.nulls(len(groups), pa.string())]),
                pa.concat_arrays([pa.array(n, pa.int64()), none]), pa.concat_arrays([pa.array(docs_with, pa.int64()), none]),
            ], ["lang", "source", "term", "occurrences", "documents"])

    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    found = texts.mapInArrow(count, "lang string, source string, term string, occurrences bigint, documents bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))


def _share(count: str, total: str) -> F.Column:
    """The smoothed share of a term, in exact whole numbers out of SCALE, from 1 up."""
    wide = lambda c: f"cast({c} as decimal(18, 0))"
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * ({wide(count)} + {SMOOTHING})) div ({wide(total)} + {SMOOTHING} * {wide('terms')})")


def _pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, other, value): the summed distance of all shares for every two sources of a language.

    Tasks take the terms in blocks.  A block is a table of sources by terms, filled with the
    share of a term that a source lacks.  ``groups`` has one row per source, so it is small
    beside the result, which has one per pair of sources.
    """
    sources: dict[str, list] = {}
    for row in groups.select("lang", "source", "none").orderBy("lang", "source").toLocalIterator():
        sources.setdefault(row.lang, []).append((row.source, row.none))
    known = shares.sparkSession.sparkContext.broadcast(sources)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                here = np.flatnonzero(langs.indices.to_numpy() == i)
                names = known.value[lang]
                place = {name: j for j, (name, _) in enumerate(names)}
                none = np.array([x for _, x in names], np.int64)
                total = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                rows = [batch.column(c).take(pa.array(here)) for c in ("sources", "shares")]
                step = max(1, BLOCK_CELLS // len(names))
                for begin in range(0, len(here), step):
                    own, value = (c.slice(begin, step) for c in rows)
                    term = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                    table = np.repeat(none[:, None], len(own), axis=1)
                    table[[place[s] for s in own.flatten().to_pylist()], term] = value.flatten().to_numpy()
                    for j in range(len(names)):
                        total[j, j + 1:] += np.abs(table[j + 1:] - table[j]).sum(axis=1)
        for lang, total in sums.items():
            names = [name for name, _ in known.value[lang]]
            for j, name in enumerate(names):
                both = total[j] + total[:, j]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(names), pa.string()), pa.array([name] * len(names), pa.string()),
                    pa.array(names, pa.string()), pa.array(both, pa.int64())], ["lang", "source", "other", "value"])

    by_term = shares.groupBy("lang", "term").agg(F.collect_list("source").alias("sources"), F.collect_list("share").alias("shares"))
    found = by_term.mapInArrow(compare, "lang string, source string, other string, value bigint")
    return found.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair``: every other source of the language and how far its word shares lie from
    this source's, summed over all terms.  Part ``term``: the ``top_terms`` terms whose
    share here exceeds their share in the whole language most, and by how much.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = (counts.where("term is not null").groupBy("lang", "term")
            .agg(F.sum("documents").alias("in_docs"), F.sum("occurrences").alias("lang_count"))
            .where(F.col("in_docs") >= min_docs).drop("in_docs"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_total"))
    held = stored(lookup_join(counts, kept, ["lang", "term"]).drop("documents"), "kept-terms")
    groups = (counts.select("lang", "source").distinct()
              .join(held.groupBy("lang", "source").agg(F.sum("occurrences").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))
    groups = stored(groups.withColumn("zero", F.lit(0)).withColumn("none", F.when(F.col("terms") > 0, _share("zero", "total")).otherwise(0)), "sources")
    shares = (lookup_join(held, groups.drop("zero", "none"), ["lang", "source"])
              .withColumn("share", _share("occurrences", "total"))
              .withColumn("excess", F.col("share") - _share("lang_count", "lang_total")))
    # Every pair is listed, also where no term was kept.
    listed = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("other")), "lang").where("source != other")
    pairs = (listed.join(_pair_sums(shares, groups), ["lang", "source", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value")))
    terms = shares.where("excess > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.col("excess").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).unionByName(terms.withColumn("rank", place).where(F.col("rank") <= top_terms))
