"""Texts that share most of their word shingles: an exact join on Jaccard similarity.

Documents are kept apart from those they can't be similar to in two steps, and only then compared:

1. The shingles of a set are dealt by hash into as many parts as similar sets can have differences, and some more. Sets
   that are similar enough agree on at least one whole part, so the hash of each part is a key, and similar sets always
   meet under one. The first set of every key is compared with the others there. That links most copies, and splits the
   documents into groups of similar ones.
2. What is left are keys that still hold several groups. The sets there are dealt into blocks of similar ones, of bounded
   size, and each set is a query for the blocks it meets under its keys. A block knows the union of its shingles: a query
   that has too few of its own in the union can't be similar to anything in the block. Only blocks that pass are opened.

Words, shingles and whole sets stand for themselves as 64-bit hashes; equal sets are one node of the graph of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.joins import bounded_broadcast
from orchard.llm.components import connected_components
from orchard.llm.textarrays import BASE, RangeHash, chunks, mixed
from orchard.session import checkpoint_root, frees_shuffles

CHUNK_BYTES = 2 << 20
#: Shingles of sets whose union is stored together, about.
BLOCK = 100_000
#: Ids of texts that are broadcast at most, to pick those texts.
PICKED = 1_000_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word between ASCII white space, A-Z lowered, and the index of each row's first word."""
    data = LOWER[data]
    inside = IN_WORD[data]
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    starts = np.flatnonzero(inside & (row_start[:-1] | ~np.r_[False, inside[:-1]]))
    ends = np.flatnonzero(inside & (row_start[1:] | ~np.r_[inside[1:], False])) + 1
    return RangeHash(data)(starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all rows, in order within each row, and where each row's begin (one longer than the rows).

    A row with fewer words than a shingle has one, its whole sequence; a row without words has none.
    """
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), np.where(counts >= size, counts - size + 1, np.minimum(counts, 1)))
    begins = np.cumsum(np.r_[0, np.bincount(row, minlength=len(counts))])
    at = first[:-1][row] + np.arange(len(row)) - begins[row]
    out = np.zeros(len(row), np.uint64)
    for i in range(size):
        there = at + i < first[1:][row]
        out = np.where(there, mixed(out * BASE + words[np.minimum(at + i, len(words) - 1)] + np.uint64(1)), out) if len(row) else out
    order = np.lexsort((out, row))
    out, row = out[order], row[order]
    new = np.r_[True, (out[1:] != out[:-1]) | (row[1:] != row[:-1])][: len(out)]
    return out[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def size_classes(largest: int, percent: int) -> np.ndarray:
    """The smallest size of each class, such that similar sets are in the same class or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array([*edges, edges[-1] * 100 // percent + 1, 1 << 62])


def part_keys(shingles: np.ndarray, begins: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every part of every set: once for partners in its own or the next class of sizes, once for the class before.

    Parts without shingles say nothing and are left out. The number of parts allows for some of them; a set that has
    more also gives keys for these, as two such sets may agree on nothing else.
    """
    sizes = np.diff(begins)
    edges = size_classes(int(sizes.max(initial=0)), percent)
    own = np.searchsorted(edges, sizes, side="right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rows, keys = [], []
    for shift in (0, 1):
        level = own - shift
        most = edges[np.maximum(level, 0) + 1] - 1 + edges[np.maximum(level, 0) + 2] - 1  # sizes of a pair together
        apart = most * (100 - percent) // (100 + percent)
        spare = 1 + apart // 24
        parts = np.where((level >= 0) & (apart > 0) & (sizes > 0), apart + 1 + spare, 0)
        begin = np.cumsum(np.r_[0, parts])
        used = parts[owner] > 0
        value, of = shingles[used], owner[used]
        part = begin[of] + (mixed(value) % parts[of].astype(np.uint64)).astype(np.int64)
        sums, filled = np.zeros(begin[-1], np.uint64), np.zeros(begin[-1], bool)
        np.add.at(sums, part, mixed(value ^ BASE))
        filled[part] = True
        row = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(begin[-1]) - begin[row]
        empty = np.bincount(row[~filled], minlength=len(sizes))
        keep = filled | (empty > spare)[row]
        rows.append(row[keep])
        keys.append(mixed(mixed(sums + level[row].astype(np.uint64)) * BASE + number.astype(np.uint64))[keep])
    return np.concatenate(rows), np.concatenate(keys)


def _lists(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(values.view(np.int64)))


def _sets(batches: Iterator[pa.RecordBatch], size: int, percent: int | None) -> Iterator[pa.RecordBatch]:
    """(doc_id, n, node, values) per row: the size and the hash of its set, and its keys or, without `percent`, its shingles."""
    for batch in batches:
        for rows, data, offsets in chunks(batch, "text", CHUNK_BYTES):
            shingles, begins = shingle_sets(*word_hashes(data, offsets), size)
            sums = np.r_[np.uint64(0), np.cumsum(mixed(shingles ^ BASE))]
            node = mixed(sums[begins[1:]] - sums[begins[:-1]]).view(np.int64)
            if percent is not None:
                row, keys = part_keys(shingles, begins, percent)
                values = _lists(keys[np.argsort(row, kind="stable")], np.searchsorted(np.sort(row), np.arange(len(begins))))
            else:
                values = _lists(shingles, begins)
            columns = [batch.column("doc_id").slice(rows.start, rows.stop - rows.start), pa.array(np.diff(begins)), pa.array(node), values]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "node", "values"])


def links_between(queries: list[dict], stored: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """Links (node, node) between sets of different groups that join all groups which similar sets connect.

    The union of the stored sets tells how many of a query's shingles they can share at most; if these are too few,
    none of them is looked at.
    """
    sizes = np.array([len(s["bag"]) for s in stored])
    shingles, owner = np.concatenate([s["bag"] for s in stored]), np.repeat(np.arange(len(stored)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    union, first = np.unique(shingles, return_index=True)
    first = np.r_[first, len(shingles)]
    numbers: dict[int, int] = {}
    group = np.array([numbers.setdefault(s["group"], len(numbers)) for s in stored])
    for query in queries:
        bag = np.asarray(query["bag"])
        at = np.searchsorted(union, bag)
        at = at[union[np.minimum(at, len(union) - 1)] == bag]
        if 100 * len(at) < percent * len(bag):
            continue
        times = first[at + 1] - first[at]
        places = np.repeat(first[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        both = np.bincount(owner[places], minlength=len(stored))
        own = numbers.setdefault(query["group"], len(numbers))
        for i in np.flatnonzero((100 * both >= percent * (sizes + len(bag) - both)) & (group != own)).tolist():
            if group[i] != own:  # from here on one group
                yield query["node"], stored[i]["node"]
                for name, number in numbers.items():
                    if number == group[i] and number != own:
                        numbers[name] = own
                group[group == group[i]] = own


def _open(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            sides = [_members(batch.column(c)[i]) for c in ("sets", "others")]
            links = list(links_between(*sides, percent))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (list(zip(*links, strict=True)) or [[], []])], ["a", "b"])


def _members(sets: pa.ListScalar) -> list[dict]:
    """The sets of a block, their shingles as arrays."""
    values = sets.values
    node, group, bag = (values.field(c) for c in ("node", "group", "bag"))
    return [{"node": n, "group": g, "bag": b.values.to_numpy()} for n, g, b in zip(node.to_pylist(), group.to_pylist(), bag, strict=True)]


@frees_shuffles
def similar_groups(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: doc_id, n_shingles (its distinct shingles of `size` words), component_id.

    Documents are linked if 100 * shared shingles >= `percent` * shingles of either; component_id is the smallest doc_id
    that links lead to, the document's own included. `percent` is 50 or more. Words are what ASCII white space
    separates, with A-Z lowered; a text of fewer than `size` words has one shingle, all of it. Texts without words, null
    ones too, have none and stay alone. Rows that share a doc_id keep their own rows; rows without one take part, but
    never name a group. Other columns are ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, n long, node long, values array<long>"
    texts = docs.select("doc_id", "text")
    sets = texts.mapInArrow(lambda rows: _sets(rows, size, percent), shape).checkpoint()

    keys = sets.select("node", F.explode("values").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low != high").select("key", "low")
    held = keys.join(shared, "key").distinct().checkpoint()

    wanted = held.select("node").distinct().checkpoint()
    ids = sets.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("id")).checkpoint()
    # Few of all texts are looked at again, so they are best picked where they are.
    picked = texts.join(bounded_broadcast(ids.select("id").distinct(), PICKED), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    bags = picked.mapInArrow(lambda rows: _sets(rows, size, None), shape).join(wanted, "node").dropDuplicates(["node"])
    bags = bags.select("node", "n", F.col("values").alias("bag")).checkpoint()

    def similar(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of nodes whose sets are similar enough."""
        sides = [bags.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("bag").alias(f"bag_{x}")) for x in "ab"]
        both = F.size(F.array_intersect("bag_a", "bag_b"))
        return pairs.join(sides[0], "a").join(sides[1], "b").filter(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")

    close = similar(held.filter("node != low").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct())
    groups = connected_components(close).withColumnRenamed("component", "group").checkpoint()
    members = wanted.join(groups, "node", "left").select("node", F.coalesce("group", "node").alias("group"))
    placed = held.join(members, "node")
    unsettled = placed.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h")).filter("g != h").select("key")
    asked = placed.join(unsettled, "key").checkpoint()

    # Sets that meet under the same keys mostly know the same smallest node, which puts them into the same blocks.
    near = asked.groupBy("node", "group").agg(F.min("low").alias("near")).join(bags, "node")
    shingles = near.groupBy("near").agg(F.sum("n").alias("shingles"))
    block = F.xxhash64("near", F.pmod(F.xxhash64("node"), F.ceil(F.col("shingles") / BLOCK)))
    near = near.join(shingles, "near").select("node", "group", "bag", block.alias("block")).checkpoint()
    blocks = near.groupBy("block").agg(F.collect_list(F.struct("node", "group", "bag")).alias("sets"))
    meeting = asked.select("key", "node").join(near.select("node", "block"), "node").select("key", "block").distinct()
    meeting = meeting.join(meeting.withColumnRenamed("block", "other"), "key").filter("block <= other").select("block", "other").distinct()
    pairs = meeting.join(blocks, "block").join(blocks.select(F.col("block").alias("other"), F.col("sets").alias("others")), "other")
    across = pairs.select("sets", "others").mapInArrow(lambda rows: _open(rows, percent), "a long, b long")

    whole = connected_components(groups.filter("node != group").select(F.col("node").alias("a"), F.col("group").alias("b")).unionByName(across))
    named = sets.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("smallest")).join(whole, "node", "left")
    named = named.select("node", F.coalesce("component", "node").alias("component"), "smallest")
    named = named.join(named.groupBy("component").agg(F.min("smallest").alias("component_id")), "component").select("node", "component_id")
    group = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sets.select("doc_id", "n", "node").join(named, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), group.alias("component_id"))
