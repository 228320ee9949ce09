"""Removes every byte that belongs to a long string which also starts earlier in the corpus.

Equal strings are found with suffix arrays (the difference-cover algorithm), but not over the whole corpus at once:

1. Every string of `length` bytes is represented by one sampled place inside it, that of its k-gram with the smallest
   hash. Neighbouring strings mostly share their place; together they form a context. Equal strings have equal k-grams
   at their places, so strings under a k-gram that comes once are unique and drop out.
2. Of equal contexts the earliest stays, and the others are repeats as a whole.
3. Different contexts under one k-gram may still share some strings. Their texts meet in one task, where a suffix array
   brings equal strings side by side, and neighbours that agree on `length` bytes are repeats of the earliest.
   Contexts under a k-gram with very many of them are cut into their strings, which Spark aggregates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.ranking import number_rows
from orchard.llm.suffix_arrays import suffix_array
from orchard.llm.textarrays import RangeHash, chunks
from orchard.session import checkpoint_root, frees_shuffles

GRAM = 32
CHUNK_BYTES = 1 << 18
#: Contexts of one k-gram that a task sorts at once; k-grams with more take the other way of step 3.
MOST_CONTEXTS = 8_000
#: Low bits of a hash that give way to its place; equal strings choose alike whatever text surrounds them.
PLACES = np.uint64((1 << 32) - 1)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of `width` values from each place on."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - width + done], values[width - done :]) if width > done else values


def contexts(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, first start, number of strings, k-gram, hash of the whole context) of each context; starts count from the row."""
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), np.maximum(0, sizes - length + 1))
    if not len(row):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = RangeHash(data)
    grams = hashes.fixed(GRAM)
    low = _lowest((grams & ~PLACES) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
    before = np.cumsum(np.minimum(sizes, length - 1)) - np.minimum(sizes, length - 1)
    start = np.arange(len(row)) + before[row]  # places from which a string fits into its row
    place = (low[start] & PLACES).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])])
    n = np.diff(np.r_[first, len(row)])
    start, row, place = start[first], row[first], place[first]
    return row, start - offsets[row], n, grams[place], hashes(start, start + n + length - 1)


CONTEXT = "doc long, start long, n long, gram long, whole long, known boolean"


def _contexts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Contexts of texts; `known` ones equal an earlier one of the same batch and need no further look."""
    for batch in batches:
        docs, found = batch.column("doc").to_numpy(), []
        for rows, data, offsets in chunks(batch, "text", CHUNK_BYTES):
            row, *rest = contexts(data, offsets, length)
            found.append((docs[rows][row], *rest))
        doc, start, n, gram, whole = map(np.concatenate, zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 5
        order = np.lexsort((start, doc, whole))
        doc, start, n, gram, whole = (x[order] for x in (doc, start, n, gram, whole))
        known = np.zeros(len(doc), bool)
        known[1:] = (whole[1:] == whole[:-1]) & (gram[1:] == gram[:-1])
        gram = np.where(known, whole + start.astype(np.uint64) + doc.astype(np.uint64), gram)  # known ones spread out
        columns = [doc, start, n, gram.view(np.int64), whole.view(np.int64), known]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "start", "n", "gram", "whole", "known"])


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From contexts by k-gram, whole, document and start: repeats, and `open` ones, whose k-gram has other contexts too.

    Only the last context is held back from one batch to the next, however many a k-gram has.
    """
    names = ["doc", "start", "n", "gram", "whole"]
    held = None  # the last first-of-its-kind context, and whether it is known to be open
    for batch in batches:
        rows = [batch.column(c).to_numpy() for c in names]
        known = batch.column("known").to_numpy(zero_copy_only=False)
        done = [r[known] for r in rows]
        rows = [r[~known] for r in rows]
        opened = False
        if held is not None:
            opened = held[1]
            rows = [np.r_[h, r] for h, r in zip(held[0], rows, strict=True)]
        doc, start, n, gram, whole = rows
        if len(doc):
            new = np.r_[True, (gram[1:] != gram[:-1]) | (whole[1:] != whole[:-1])]
            first = np.flatnonzero(new)
            same = gram[first[1:]] == gram[first[:-1]]
            is_open = np.r_[opened, same] | np.r_[same, False]
            held = [r[first[-1:]] for r in rows], bool(is_open[-1])
            ready = first[:-1][is_open[:-1]]
            repeat = np.flatnonzero(~new)
        else:
            ready = repeat = np.zeros(0, np.int64)
        yield _found([np.r_[r[ready], r[repeat], d] for r, d in zip(rows[:4], done[:4], strict=True)], len(ready))
    if held is not None and held[1]:
        yield _found(held[0][:4], 1)


def _found(columns: list[np.ndarray], n_open: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.arange(len(columns[0])) < n_open)], ["doc", "start", "n", "gram", "open"])


def _texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each open context of a document."""
    for batch in batches:
        for first in range(0, batch.num_rows, 200):
            out = []
            for doc, text, wanted in zip(*(batch.column(c).slice(first, 200).to_pylist() for c in ("doc", "text", "wanted")), strict=True):
                text = text.encode()
                out += [(w["gram"], doc, w["start"], text[w["start"] : w["start"] + w["n"] + length - 1]) for w in wanted]
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()], strict=True)], ["gram", "doc", "start", "piece"])


def shared_strings(doc: np.ndarray, start: np.ndarray, pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(doc, start) of each string of `length` bytes of the pieces that an earlier one of them equals."""
    data = np.frombuffer(b"".join(pieces) + b"\0" * length, np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes)
    order = suffix_array(data[: ends[-1]].astype(np.int64))
    piece = np.repeat(np.arange(len(pieces)), sizes)
    order = order[order + length <= ends[piece[order]]]
    views = np.lib.stride_tricks.sliding_window_view(data, length)
    equal = np.zeros(len(order), bool)
    for a in range(1, len(order), 1 << 16):  # neighbours in the suffix array, compared byte by byte
        b = min(len(order), a + (1 << 16))
        equal[a:b] = (views[order[a:b]] == views[order[a - 1 : b - 1]]).all(axis=1)
    group = np.cumsum(~equal)
    places = (doc[piece[order]], start[piece[order]] + order - (ends - sizes)[piece[order]])
    by = np.lexsort((places[1], places[0], group))
    doc, start, group = places[0][by], places[1][by], group[by]
    later = np.r_[False, group[1:] == group[:-1]]
    return doc[later], start[later]


def _shared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeats among contexts that come by k-gram; some k-grams at a time share one suffix array."""
    held: list[tuple] = []
    size = 0

    def ready() -> pa.RecordBatch:
        _, doc, start, pieces = zip(*held, strict=True)
        doc, start = shared_strings(np.array(doc), np.array(start), list(pieces), length)
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)]) if len(doc) else np.zeros(0, np.int64)
        last = np.r_[new[1:] - 1, len(doc) - 1] if len(doc) else new
        return pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(start[new]), pa.array(start[last] + length)], ["doc", "start", "end"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= CHUNK_BYTES and row[0] != held[-1][0]:
                yield ready()
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield ready()


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc, start, end) of byte ranges that earlier strings of `length` bytes repeat; ranges may overlap.

    `docs` has doc (a unique whole number that gives the order) and text.
    """
    found = docs.mapInArrow(lambda b: _contexts(b, length), CONTEXT).repartition("gram").sortWithinPartitions("gram", "whole", "doc", "start")
    found = found.mapInArrow(_earliest, "doc long, start long, n long, gram long, open boolean").checkpoint()
    crowded = found.filter("open").groupBy("gram").count().filter(F.col("count") > MOST_CONTEXTS).select("gram", F.lit(True).alias("crowded"))
    wanted = found.filter("open").groupBy("doc").agg(F.collect_list(F.struct("gram", "start", "n")).alias("wanted"))
    texts = docs.join(wanted, "doc").select("doc", "text", "wanted").mapInArrow(lambda b: _texts(b, length), "gram long, doc long, start long, piece binary")
    texts = texts.join(crowded, "gram", "left").checkpoint()
    few = texts.filter("crowded is null").select("gram", "doc", "start", "piece").repartition("gram").sortWithinPartitions("gram")
    shared = few.mapInArrow(lambda b: _shared(b, length), "doc long, start long, end long")

    strings = texts.filter("crowded").select("doc", F.explode(F.sequence(F.lit(0), F.length("piece") - length)).alias("i"), "start", "piece")
    strings = strings.select("doc", (F.col("start") + F.col("i")).alias("start"), F.substring("piece", F.col("i") + 1, F.lit(length)).alias("string"))
    first = strings.groupBy("string").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("times")).filter("times > 1").select("string", "first")
    later = strings.join(first, "string").filter(F.struct("doc", "start") > F.col("first")).select("doc", "start", (F.col("start") + length).alias("end"))
    whole = found.filter("not open").select("doc", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))
    return whole.unionByName(shared).unionByName(later)


def _cut(text: bytes, spans: list[dict]) -> tuple[int, int, int, str, bytes]:
    """(bytes, removed bytes, removed runs, SHA-256 of the rest, the rest)."""
    kept, end, removed, runs = [], -1, 0, 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] > end:
            kept.append(text[max(end, 0) : span["start"]])
            runs += 1
            end = span["start"]
        if span["end"] > end:
            removed += span["end"] - end
            end = span["end"]
    kept.append(text[max(end, 0) :])
    rest = b"".join(kept)
    return len(text), removed, runs, hashlib.sha256(rest).hexdigest(), rest


@frees_shuffles
def without_repeats(docs: DataFrame, length: int = 100, with_text: bool = False) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, and `kept` (binary) if `with_text`.

    Texts count as UTF-8 bytes, null ones as empty. Each byte goes that a string of `length` bytes covers which also
    starts earlier: in a document with a smaller doc_id, or further up in the same one. Strings are judged before
    anything is removed and never cross documents; the rest may cut a character. Rows that share a doc_id, or have
    none, count as different documents in the order of a hash of their texts; equal rows count as one document and all
    get its result. Other columns are ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n, ids = rows.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if n == ids:
        rows = rows.withColumn("doc", F.col("doc_id").cast("long"))
        each = rows.select("doc", "text")
    else:
        marked = rows.withColumn("mark", F.xxhash64("text"))
        numbers = number_rows(marked.select("doc_id", "mark").distinct(), [F.col("doc_id"), F.col("mark")], "doc")
        numbers = numbers.withColumnsRenamed({"doc_id": "id", "mark": "m"})
        rows = marked.join(numbers, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("mark") == F.col("m"))).select("doc_id", "text", "doc").checkpoint()
        each = rows.select("doc", "text").dropDuplicates(["doc"])
    spans = repeated_spans(each, length).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = rows.join(spans, "doc", "left").select("doc_id", "text", F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                out = [_cut(t.encode(), s) for t, s in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True)]
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 3 + [pa.string(), pa.binary()], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns[: 4 + with_text]], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 5 + with_text])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)
