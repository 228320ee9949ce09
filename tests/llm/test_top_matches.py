"""Best matches against the scores of all pairs."""

import random

from pyspark.sql import functions as F

from orchard.llm import top_matches as module
from orchard.llm.top_matches import quantized, top_matches


def expected(rows, k):
    out = []
    for i, (query_id, q) in enumerate(rows):
        if query_id % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), vec_id) for j, (vec_id, v) in enumerate(rows) if j != i)
            out += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_matches_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD", 60)
    monkeypatch.setattr(module, "BLOCK", 20)
    pick = random.Random(2)
    rows = [(i, [pick.randrange(-9, 10) for _ in range(12)]) for i in range(200)]
    rows += [(200 + i, [pick.choice((0, 0, 0, 5, 90)) for _ in range(12)]) for i in range(100)]
    rows += [(300 + i, [-pick.randrange(90)] * 7) for i in range(30)] + [rows[5], (5, [1]), (400, [0] * 12)]
    df = spark.createDataFrame([(*r, 1) for r in rows] + [(1000, None, 1), (1005, [], 1), (1010, [1, None], 1), (None, [90] * 12, 1)], "vec_id long, terms array<int>, row int")
    for k in (3, 10):
        matches = top_matches(df, F.col("vec_id") % 5 == 0, k)
        assert sorted(map(tuple, matches.collect())) == expected(rows, k)
        assert matches.count() == len(expected(rows, k))  # a plan that needs none of the columns


def test_few_rows_and_broken_components(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [0.5, -0.0001]), (1, [1.0, 1.0]), (2, [inf, 0.0]), (3, [nan, 0.0]), (4, [None, 0.0]), (5, None)]
    df = spark.createDataFrame(rows, "vec_id long, e array<float>").select("vec_id", quantized(F.col("e")).alias("terms"))
    assert df.first()["terms"] == [512, -1]
    assert [tuple(r) for r in top_matches(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 512 * 1024 - 1024)]
    assert top_matches(df.limit(0), F.col("vec_id") == 0).count() == 0
