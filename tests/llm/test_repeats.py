"""Removed bytes against a look at every string, and suffix arrays against plain sorting."""

import hashlib
import random

import numpy as np

from orchard.llm import repeats
from orchard.llm.repeats import without_repeats
from orchard.llm.suffix_arrays import suffix_array


def expected(rows, length):
    """Rows with different ids only; the first place of each string stays."""
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def corpus():
    pick = random.Random(11)
    letters = lambda n: "".join(pick.choices("abcdefgh é\n", k=n))
    lines = [letters(n) for n in (80, 99, 100, 101, 130, 250, 900)]
    texts = ["", None, "a" * 99, "a" * 350, "ab" * 200, letters(3000)]
    texts += ["".join(letters(pick.randrange(60)) + pick.choice(lines) for _ in range(pick.randrange(1, 6))) for _ in range(60)]
    base = letters(2000)
    for _ in range(12):  # near copies
        at = pick.randrange(1900)
        base = base[:at] + letters(3) + base[at + 3 :]
        texts.append(base)
    texts += [texts[5], texts[5][17:1700]]
    pick.shuffle(texts)
    return [(i * 7 - 50, t) for i, t in enumerate(texts)]


def test_removed_bytes_equal_a_plain_search(spark):
    rows = corpus()
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, doc int, start string").repartition(5)
    assert sorted(map(tuple, without_repeats(df).collect())) == expected(rows, 100)


def test_crowded_places_give_the_same(spark, monkeypatch):
    rows = corpus()
    monkeypatch.setattr(repeats, "MOST_CONTEXTS", 3)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, without_repeats(df).collect())) == expected(rows, 100)


def test_repeated_ids_and_empty_tables(spark):
    text = "".join(map(chr, range(32, 127))) * 2
    df = spark.createDataFrame([(5, text), (5, text), (None, text), (7, None)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_removed) for r in without_repeats(df).collect()))
    first = expected([(0, text)], 100)[0][2]
    assert got == [(0, first), (5, len(text)), (5, len(text)), (7, 0)]
    assert without_repeats(df.limit(0)).count() == 0


def test_suffix_arrays_equal_sorting():
    pick = np.random.default_rng(1)
    for _ in range(800):
        values = pick.integers(0, pick.integers(1, 5), pick.integers(0, 40))
        assert suffix_array(values).tolist() == sorted(range(len(values)), key=lambda i: values[i:].tolist())
    values = pick.integers(0, 1 << 40, 300)
    assert suffix_array(values).tolist() == sorted(range(300), key=lambda i: values[i:].tolist())
