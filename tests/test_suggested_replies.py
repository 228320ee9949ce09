"""The most similar known question is found without storing the pairs that were compared."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from orchard.operators import suggested_replies as replies


@pytest.mark.parametrize("words, columns", [(40, 256), (40, 16), (3000, 64)])
def test_nearest_equals_comparing_all(monkeypatch, words, columns):
    monkeypatch.setattr(replies, "COLUMNS", columns)
    monkeypatch.setattr(replies, "TILE", (37, 101))
    draw = random.Random(words + columns)

    def sets(n):  # made-up questions, as numbers of their words; many share everyday words
        return [sorted(draw.sample(range(draw.choice((30, words))), draw.randint(1, 12))) for _ in range(n)]

    asked, known = sets(200), sets(500)
    age, ids = [draw.randint(0, 50) for _ in known], [f"m{i}" for i in range(len(known))]
    as_lists = lambda s: pa.array(s, pa.list_(pa.int64()))
    found = replies._nearest(
        pa.table({"key": [str(i).encode() for i in range(len(asked))], "words": as_lists(asked)}),
        pa.table({"words": as_lists(known), "age": age, "source_id": ids}),
    )
    assert found.num_rows <= len(asked)
    want = {}
    for i, a in enumerate(asked):
        distance, _, source = min((-len({*a} & {*k}) / len({*a, *k}), g, s) for k, g, s in zip(known, age, ids))
        if distance <= -0.5:
            want[i] = (-distance, source)
    assert {int(r["key"]): (r["similarity"], r["source_id"]) for r in found.to_pylist()} == want
