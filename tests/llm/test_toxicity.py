from __future__ import annotations

import numpy as np

from edgepoint.llm.jobs import document_toxicity
from edgepoint.llm.toxicity import fit_weights, learn_toxicity, score_toxicity


def made_up_documents(spark, n=600):
    """Random texts of invented words; every fifth holds one sentence with a made-up insult."""
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("aeioulmnrst"), 6)) for _ in range(300)]
    docs, labels, bad = [], [], {}
    for i in range(n):
        sentences = [" ".join(rng.choice(vocabulary, 8)) for _ in range(6)]
        if i % 5 == 0:
            at = int(rng.integers(6))
            sentences[at] = sentences[at].replace(" ", f" {rng.choice(['grubble', 'zonkhead', 'Überflunk'])} ", 1)
            bad[i] = sentences[at]
        docs.append((i, ". ".join(sentences) + ".", "kept"))
        labels.append((i, int(i in bad)))
    return (spark.createDataFrame(docs, "doc_id bigint, text string, toxicity string").repartition(3),
            spark.createDataFrame(labels, "doc_id bigint, toxic int"), bad)


def test_finds_unseen_documents_and_their_sentence(spark):
    docs, labels, bad = made_up_documents(spark)
    model = learn_toxicity(docs, labels.where("doc_id < 400"))
    for row in score_toxicity(docs.where("doc_id >= 400"), model).collect():
        assert (row.toxicity >= 0.3) == (row.doc_id in bad), row.doc_id
        assert [row.text[s.begin:s.end] for s in row.offending] == [bad[i] for i in [row.doc_id] if i in bad]


def test_weights_blame_the_shared_feature():
    # Three toxic and three clean documents of two sentences; feature 0 is in the toxic ones only.
    doc = np.repeat(np.arange(6), 2)
    sentence, feature = np.arange(12), np.array([0, 1, 0, 2, 0, 1, 1, 2, 2, 1, 1, 2])
    weights, _ = fit_weights(doc, sentence, feature, np.array([1., 1, 1, 0, 0, 0]), 3)
    assert weights[0] > 4 and weights[1:].max() < 1


def test_held_out_labels(spark, data_root):
    found = document_toxicity(spark, f"{data_root}/sf0.1").where("held_out")
    rows = found.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").select("toxic", "predicted").collect()
    caught, wrong = (np.mean([r.predicted for r in rows if r.toxic == label]) for label in (1, 0))
    assert caught > 0.8 and wrong < 0.03
