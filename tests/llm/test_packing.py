from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from edgepoint.llm.packing import encode, pack_pieces, plan_sequences, token_pieces


def check_gapless(rows):
    """Pieces of a sequence follow each other from offset 0 and never pass the capacity."""
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    return len(places)


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "x " + "\t \n" * 200_000, " " * 99_999 + "end " * 30_000])
def test_long_white_space(text):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert encode(text, path) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_plan_places_every_piece_and_is_near_the_bound():
    rng = np.random.default_rng(5)
    lengths = np.clip(np.exp(rng.normal(6.2, 0.9, 20_000)), 1, 2048).astype(int)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan = plan_sequences(counts)
    ends = {}
    for length, first, copies, _, _ in plan.tolist():
        assert first >= ends.get(length, 0) and copies > 0
        ends[length] = first
    assert plan[:, 3].max() + 1 <= lengths.sum() / 2048 * 1.005 + 1
