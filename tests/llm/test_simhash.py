"""Fingerprints and groups against a comparison of all pairs."""

import random

import xxhash

from orchard.llm.components import connected_components
from orchard.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicate_groups


def plain_fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(values, most_bits):
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if bin(a ^ b).count("1") <= most_bits:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdeABÉ", k=3))
    base = [word() for _ in range(600)]
    texts = ["", None, " \n\t", "one", "One\x0b", "a b c", "a  b\xa0c"]
    for _ in range(60):
        base = [w if pick.random() > 0.004 else word() for w in base]
        texts.append(" ".join(base))
    texts += [" ".join(word() for _ in range(pick.randrange(1, 50))) for _ in range(60)] + texts[:12]
    rows = [(i * 3 % 1000, t, 1, "x") for i, t in enumerate(texts)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int, component string")).collect()
    prints = [plain_fingerprint(t) for t in texts]
    groups = groups_of(prints, 4)
    smallest = {g: min(r[0] for r, h in zip(rows, groups, strict=True) if h == g) for g in groups}
    assert len(set(groups)) < len(set(prints)) - 10  # some links join different fingerprints
    want = sorted((r[0], f"{p:016x}", smallest[g]) for r, p, g in zip(rows, prints, groups, strict=True))
    assert sorted(map(tuple, got)) == want


def test_links_meet_every_close_pair_once(spark):
    pick = random.Random(6)
    values = [pick.getrandbits(64) for _ in range(30)]
    values = sorted({v ^ sum(1 << b for b in pick.sample(range(64), n)) for v in values for n in (0, 1, 2, 3, 4)})
    to_signed = lambda v: v - (1 << 64) if v >> 63 else v
    got = fingerprint_links(spark.createDataFrame([(to_signed(v),) for v in values], "fingerprint long"), 4).collect()
    want = {tuple(sorted((to_signed(a), to_signed(b)))) for a in values for b in values if 0 < bin(a ^ b).count("1") <= 4}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200, 202: 200}


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "same words here today", "x"), (2, "Same words here today", "y"), (2, "Same words here today", "y"), (9, "other", None), (None, "other", None)]
    got = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert got.columns == ["doc_id", "text", "lang"]
    assert sorted((r[0] or 0) for r in got.collect()) == [0, 2, 9]
    empty = got.limit(0)
    assert near_duplicate_groups(empty).count() == 0
