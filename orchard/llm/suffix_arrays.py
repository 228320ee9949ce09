"""Suffix arrays by the difference-cover algorithm, in numpy."""

from __future__ import annotations

import numpy as np


def named(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Each key's place among the distinct keys, and how many there are."""
    top = int(keys.max()) + 1
    if top <= 4 * len(keys) + (1 << 12):  # few possible keys: mark those that occur
        there = np.zeros(top, np.int64)
        there[keys] = 1
        places = np.cumsum(there)
        return places[keys] - 1, int(places[-1])
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.empty(len(keys), np.int64)
    new[0] = 0
    new[1:] = ordered[1:] != ordered[:-1]
    names = np.empty(len(keys), np.int64)
    names[order] = places = np.cumsum(new)
    return names, int(places[-1]) + 1


def suffix_array(values: np.ndarray) -> np.ndarray:
    """The start of every suffix of whole numbers (0 or more), in lexical order.

    Suffixes at places that three doesn't divide form the cover: their triples are sorted and named, and the string of
    names is sorted by recursion until no name repeats. The remaining suffixes sort by their first value and the rank
    of the covered suffix behind it, and are merged in by counting the covered suffixes below each.
    """
    n = len(values)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: values[i:].tolist()), np.int64)
    s = np.zeros(n + 3, np.uint64)
    s[:n] = named(values)[0] + 1 if values.max() > n else values + 1
    top = s.max() + np.uint64(1)
    covered = np.r_[np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)]  # up to n, so that every other place has one behind it
    if int(top) ** 3 < 1 << 64:
        triples = (s[covered] * top + s[covered + 1]) * top + s[np.minimum(covered + 2, n + 2)]
    else:
        pairs = named(s[covered] * top + s[covered + 1])[0].astype(np.uint64)
        triples = pairs * top + s[np.minimum(covered + 2, n + 2)]
    names, distinct = named(triples)
    if distinct < len(covered):
        order = suffix_array(names)
    else:
        order = np.empty(len(covered), np.int64)
        order[names] = np.arange(len(covered))
    rank = np.zeros(n + 4, np.uint64)  # 0 behind the end
    rank[covered[order]] = np.arange(1, len(covered) + 1)
    size = np.uint64(len(covered) + 2)

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(s[rest] * size + rank[rest + 1])]
    sorted_cover = covered[order]
    ones, twos = sorted_cover[sorted_cover % 3 == 1], sorted_cover[sorted_cover % 3 == 2]
    below = np.searchsorted(s[ones] * size + rank[ones + 1], s[rest] * size + rank[rest + 1])
    pair = lambda at: s[at] * top + s[at + 1]
    # Pairs and ranks together may need more than 64 bits: pairs are named first.
    kinds = named(np.r_[pair(twos), pair(rest)])[0].astype(np.uint64)
    below += np.searchsorted(kinds[: len(twos)] * size + rank[np.minimum(twos + 2, n + 3)], kinds[len(twos) :] * size + rank[rest + 2])
    out = np.full(len(covered) + len(rest), -1)
    out[below + np.arange(len(rest))] = rest
    out[out < 0] = sorted_cover
    return out[out < n]
