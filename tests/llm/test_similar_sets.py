"""Groups of similar texts against all pairs."""

import random
import re

import numpy as np
import pytest

from orchard.llm.similar_sets import part_keys, similar_groups


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    """(doc_id, set size, smallest doc_id reachable) by comparing all pairs."""
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[top(i)] = top(j)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            ids[top(i)] = min(doc_id, ids.get(top(i), doc_id))
    return sorted(((d, len(s), ids.get(top(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def edited_texts(pick, n, edits):
    """Texts that are few or many edits away from a handful of others."""
    texts = []
    while len(texts) < n:
        base = [f"w{pick.randrange(400)}" for _ in range(int(2 ** pick.uniform(0, 9)))]
        for _ in range(pick.choice((1, 2, 20))):
            words = list(base)
            for _ in range(pick.choice(edits)):
                words[pick.randrange(len(words))] = f"e{pick.randrange(9)}"
            texts.append(" ".join(words[: len(words) - pick.choice((0, 0, 1, 5))]))
    return texts


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (1, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    pick = random.Random(size)
    texts = edited_texts(pick, 500, (0, 0, 1, 1, 2, 3, 5, 9))
    rows = list(enumerate(texts)) + [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one "), (905, "one two"), (None, texts[7].upper()), (None, "alone here now"), (3, texts[90]), (5, texts[5])]
    df = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, key string").repartition(5)
    found = sorted(map(tuple, similar_groups(df, size, percent).collect()), key=str)
    assert found == expected(rows, size, percent)


def test_similar_sets_always_share_a_key():
    pick = np.random.default_rng(3)
    for n in range(9, 600, 7):
        shared = pick.integers(1, 1 << 62, n).astype(np.uint64)
        most = n // 9  # as many extra shingles as 90 % allow
        for left in (0, most // 2, most):
            sets = [np.r_[shared, pick.integers(1, 1 << 62, k).astype(np.uint64)] for k in (left, most - left)]
            row, keys = part_keys(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 90)
            assert most == 0 or set(keys[row == 0]) & set(keys[row == 1])


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id int, text string")).count() == 0
