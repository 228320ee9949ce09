"""Periodic runs against a search over all starts and periods."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from orchard.llm.periodic_runs import collapse_runs, periodic_runs, run_digests


def all_runs(words, shortest):
    n, out = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(shortest, 3 * q):
                piece = words[i : j + q]
                if all(any(piece[x] != piece[x + d] for x in range(len(piece) - d)) for d in range(1, q)):
                    out.append((i, len(piece), q))
            i = j + 1
    return sorted(out)


def test_runs_equal_a_plain_search():
    pick = random.Random(5)
    for case in range(400):
        shortest = pick.choice((3, 6, 12, 24, 31))
        words = []
        while len(words) < pick.randrange(1, 160):
            unit = [pick.randrange(pick.choice((1, 2, 3, 50))) for _ in range(pick.randrange(1, 40))]
            times = pick.choice((1, 1, 2, 3, 4, 7))
            words += unit * times + unit[: pick.randrange(len(unit) + 1)]
        assert periodic_runs(np.array(words), shortest) == all_runs(words, shortest), (case, words, shortest)


@pytest.mark.parametrize("unit", [["a"], ["a", "b", "a"], [f"w{i}" for i in range(700)]])
def test_long_runs(unit):
    words = np.unique((unit * 20_000)[:9_000], return_inverse=True)[1]
    assert periodic_runs(words) == [(0, 9_000, len(unit))]


def test_digests_of_small_texts(spark):
    shown = "x " * 4 + "go  on\t" * 12 + "z"
    texts = [shown, None, "", " \n", "one", "A a " * 11, "A a " * 12 + "é b", shown]
    df = spark.createDataFrame([(i % 7, t, "r", 1) for i, t in enumerate(texts)] + [(None, "w " * 30, None, None)], "doc_id long, text string, runs string, best int")
    rows = run_digests(collapse_runs(df)).collect()
    assert len(rows) == 9
    for row in rows:
        text = "w " * 30 if row["doc_id"] is None else texts[row["doc_id"]]
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = all_runs(words, 24)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r), default=(None,) * 3)
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        milli = best[0] if best[0] is None else 1000 * best[1] // best[2]
        expected = (row["doc_id"], len(runs), *best, milli, digest("".join(f"{s},{n},{q}\n" for s, n, q in runs)), digest(" ".join(kept)))
        assert tuple(row) == expected
    assert run_digests(collapse_runs(df.limit(0))).count() == 0
