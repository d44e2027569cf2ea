from __future__ import annotations

import re

import numpy as np

from edgepoint.llm.quality import fit_trees, judge_quality, learn_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n = len(words)
    failed = n < 20 or 100 * len(covered) > 30 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def check(docs, trees):
    rows = judge_quality(docs, trees).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(r.text), r.doc_id
        assert not (r.base_failed and r.kept)
    return rows


def test_trees_learn_and_stay_monotone():
    rng = np.random.default_rng(3)
    x = rng.uniform(size=(4000, 3))
    good = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + rng.normal(0, 0.1, 4000)) < 0.6).astype(float)
    trees = fit_trees(x[:3000], good[:3000], directions=(-1, 0, 0))
    assert ((trees.probability(x[3000:]) > 0.5) == good[3000:]).mean() > 0.85
    grid = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4), np.full(200, 0.6)], axis=1)
    for other in rng.uniform(size=(30, 2)):
        grid[:, 1:] = other
        assert (np.diff(trees.probability(grid)) <= 1e-12).all()
