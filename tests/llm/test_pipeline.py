from __future__ import annotations

import os

import pytest

import corpus_pipeline

# Texts made up for the test.
ITEM = "Which river flows through the old town before it reaches the northern harbour?"
PLAIN = "Every morning the baker opens a small shop near the station and sells warm bread to people on their way to work"


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    other = "Nobody expected snow in the valley so late in spring, yet the fields were white when the first bus arrived"
    rows = [(7, PLAIN), (7, PLAIN), (9, PLAIN), (3, other), (None, other.upper()), (None, ITEM)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id bigint, text string, lang string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text.lower() for r in kept.collect()) == sorted(t.lower() for t in (PLAIN, other, ITEM))


def test_contaminated_documents_go_with_or_without_id(spark, scratch):
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"{PLAIN}. {ITEM}"), (None, f"{ITEM} {PLAIN}"), (None, PLAIN), (2, PLAIN), (3, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(rows[2:], key=str)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_all_stages_in_a_row(spark, small_dir):
    """Packed documents come from the table, and a stage never adds any."""
    ids = {r.doc_id for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, small_dir).select("doc_id", "sequence_id", "offset", "length").collect()
    assert {r.doc_id for r in packed} < ids
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
