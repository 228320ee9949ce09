"""Lookups by order against a comparison of all pairs, with one very active key, equal moments and missing keys."""

from __future__ import annotations

import random

import pytest

from orchard.functions.scan import latest_before, lowest_covering


@pytest.mark.parametrize("inclusive", [True, False])
def test_latest_before(spark, inclusive):
    rng = random.Random(5)
    key = lambda: rng.choice([7, 7, 7, 7, 1, 2, None])
    left = [(i, key(), rng.randrange(60)) for i in range(300)] + [(300, 9, 5)]
    right = [(key(), rng.randrange(60), rng.randrange(1000)) for _ in range(300)] + [(8, 1, 1)]
    got = latest_before(
        spark.createDataFrame(left, "id long, user_id long, t long"),
        spark.createDataFrame(right, "user_id long, t long, seq long"),
        "user_id", "t", "seq", "id", "found", inclusive=inclusive, width=7,
    )
    want = {
        i: max((v for k2, t2, v in right if k is not None and k2 == k and (t2 < t or inclusive and t2 == t)), default=None)
        for i, k, t in left
    }
    assert got.columns == ["id", "user_id", "t", "found"]
    assert {r["id"]: r["found"] for r in got.collect()} == want
    assert got.count() == len(left)


def test_lowest_covering(spark):
    rng = random.Random(6)
    key = lambda: rng.choice(["a", "a", "a", "b", None])
    points = [(key(), at) for at in range(0, 200, 3)] + [("c", 1)]
    spans = []
    for i in range(300):
        start = rng.randrange(200)
        spans.append((key(), start, rng.choice([None, start, start + 1, start + rng.randrange(90)]), f"{rng.randrange(10**6):06}"))
    got = lowest_covering(
        spark.createDataFrame(points, "name string, seq long"),
        spark.createDataFrame(spans, "name string, start long, end long, id string"), "name", "seq", "id", "found",
    ).collect()
    covers = lambda at, start, end: start <= at and (end is None or at < end)
    want = {at: min((v for k2, s, e, v in spans if k is not None and k2 == k and covers(at, s, e)), default=None) for k, at in points}
    assert {r["seq"]: r["found"] for r in got} == want | {1: None} and len(got) == len(points)
    none = spark.createDataFrame([], "name string, seq long")
    assert lowest_covering(none, spark.createDataFrame(spans, "name string, start long, end long, id string"), "name", "seq", "id", "found").count() == 0
