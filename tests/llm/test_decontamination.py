"""Benchmark hits against a search for every window at every place."""

import hashlib
import random
import re

from orchard.llm.decontamination import benchmark_hits, hit_digests

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOC_SCHEMA = "key string, doc_id long, row string, text string, print long"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            for window in [w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []:
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item_id)
        ids = ",".join(sorted(str(i) for i in found if i is not None))
        n_items = len(found - {None})
        out.append((doc_id, len(own), len(hit), n_items, hashlib.sha256(ids.encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def test_every_window_is_found(spark):
    pick = random.Random(3)
    text = lambda n, of="ab": " ".join(pick.choice(of) + pick.choice(("", "é", "B")) for _ in range(n))
    long = text(60, "abcdefgh")
    items = [(i, text(n)) for i, n in enumerate([0, 3, 7, 9, 10, 11, 14, 30])]
    items += [(20, long), (20, long), (21, long[30:]), (None, "nobody owns this"), (22, None), (23, "  ,; ")]
    docs = [(i, text(n)) for i, n in enumerate([0, 1, 9, 10, 11, 300])]
    docs += [(50 + i, f"{text(4)} {long[i * 9:i * 9 + 60 + 9 * i]}, {text(5)}") for i in range(12)]
    docs += [(70, long.upper().replace("É", "é")), (70, long), (None, long), (71, None), (72, ""), (73, "so: NOBODY owns-this"), (74, " ".join(i[1] or "" for i in items))]
    got = hit_digests(
        benchmark_hits(
            spark.createDataFrame([("x", d, None, t, 1) for d, t in docs], DOC_SCHEMA),
            spark.createDataFrame([(i, t, 5, "y") for i, t in items], "item_id long, text string, at int, words string"),
        )
    ).collect()
    assert sorted(map(tuple, got), key=str) == expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert benchmark_hits(docs.limit(0), items).count() == 0
    assert benchmark_hits(docs, items.limit(0)).first()["contaminated"] is False
