"""Training texts that hold passages of a benchmark, found by winnowed fingerprints.

A window is a run of `window` words of a benchmark item. Every such window holds several shorter k-grams; of these the
one with the smallest hash is its fingerprint, on both sides, so texts that share a window always share a fingerprint.
Documents send out only fingerprints that a filter of fixed size, built from the benchmark, lets through, each with
the words around it. After a join on fingerprints, hits grow word by word in both directions and count if they reach a
whole window. Items shorter than a window are looked for as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from orchard.llm.textarrays import RangeHash, chunks, mixed
from orchard.session import checkpoint_root

#: The filter's bits (1 MB), whatever the size of the benchmark: a fuller filter lets more through and loses nothing.
FILTER_BITS = 1 << 23
CHUNK_BYTES = 2 << 20

#: Lower-case letter of each byte, and whether it belongs to a word: digits, letters, all of a non-ASCII character.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in LOWER])


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, index of the first word of each row, one longer than the rows), for lower-cased bytes."""
    inside = IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a word never goes on into the next row
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of `length` words from each position; rows are not told apart."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    out = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        out = out * np.uint64(0xD1342543DE82EF95) + words[i : len(words) - length + 1 + i]
    return mixed(out)


def fingerprints(words: np.ndarray, first: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Positions of the k-grams that are the smallest (the last such) of a window that lies within one row."""
    grams = runs(words, gram)
    span = window - gram + 1
    if len(grams) < span:
        return np.zeros(0, np.int64)
    n = len(grams) - span + 1
    low, at = grams[:n].copy(), np.arange(n)
    for i in range(1, span):
        other = grams[i : n + i]
        better = other <= low
        np.copyto(low, other, where=better)
        np.copyto(at, np.arange(i, n + i), where=better)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.unique(at[row[:n] == row[window - 1 : window - 1 + n]])


def _sent(batches: Iterator[pa.RecordBatch], window: int, gram: int, lengths: list[int], allowed: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Per row: its key, number of words, and fingerprints (hash, first word, words, before, after).

    Without `allowed` the rows are benchmark items: a short one gives one fingerprint, itself. With it they are
    documents, which give every run of words of the `lengths` that short items have.
    """
    for batch in batches:
        for rows, data, offsets in chunks(batch, "text", CHUNK_BYTES):
            data = LOWER[data]
            starts, ends, first = words_of(data, offsets)
            words = RangeHash(data)(starts, ends)
            sizes = np.diff(first)
            found = [(fingerprints(words, first, window, gram), gram)]
            for length in lengths if allowed is not None else range(1, window):
                begin = first[:-1][sizes == length] if allowed is None else np.arange(max(0, len(words) - length + 1))
                found.append((begin, length))
            at, size, print_ = [], [], []
            for (begin, length), kind in zip(found, [0] + [1] * (len(found) - 1), strict=True):
                row_end = first[np.searchsorted(first, begin, side="right")] if len(begin) else begin
                begin = begin[begin + length <= row_end]
                hashes = runs(words, length)[begin] + np.uint64(kind) if len(begin) else np.zeros(0, np.uint64)
                if allowed is not None and len(begin):
                    bit = hashes % np.uint64(FILTER_BITS)
                    keep = (allowed[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    begin, hashes = begin[keep], hashes[keep]
                at.append(begin)
                size.append(np.full(len(begin), length if kind else -length))
                print_.append(hashes)
            at, size, print_ = map(np.concatenate, (at, size, print_))
            order = np.argsort(at, kind="stable")
            at, size, print_ = at[order], size[order], print_[order]
            row = np.searchsorted(first, at, side="right") - 1
            text = data.tobytes()
            around = []
            for a, s, r in zip(at.tolist(), size.tolist(), row.tolist(), strict=True):
                more = window - gram if s < 0 else 0
                lo, hi = max(int(first[r]), a - more), min(int(first[r + 1]), a + abs(s) + more)
                around.append([text[starts[i] : ends[i]].decode() for i in range(lo, hi)])
            before = [min(a - int(first[r]), window - gram if s < 0 else 0) for a, s, r in zip(at.tolist(), size.tolist(), row.tolist(), strict=True)]
            part = pa.StructArray.from_arrays(
                [pa.array(print_.view(np.int64)), pa.array(at - first[row]), pa.array(np.abs(size)), pa.array(size > 0), pa.array(before, pa.int64()), pa.array(around, pa.list_(pa.string()))],
                ["print", "at", "size", "short", "before", "words"],
            )
            list_offsets = pa.array(np.searchsorted(row, np.arange(len(first))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").slice(rows.start, rows.stop - rows.start), pa.array(sizes), pa.ListArray.from_arrays(list_offsets, part)], ["key", "n_words", "prints"]
            )


SENT = "key {}, n_words long, prints array<struct<print: long, at: long, size: long, short: boolean, before: long, words: array<string>>>"


@F.pandas_udf(StructType().add("start", LongType()).add("end", LongType()))
def shared_run(before: pd.Series, words: pd.Series, other_before: pd.Series, other_words: pd.Series, size: pd.Series) -> pd.DataFrame:
    """The run of words that two passages share around their fingerprints, relative to the fingerprint's first word."""
    out = []
    for i, own, j, other, n in zip(before, words, other_before, other_words, size, strict=True):
        if list(own[i : i + n]) != list(other[j : j + n]):  # equal hashes of different words
            out.append((0, 0))
            continue
        back, ahead = 0, n
        while back < min(i, j) and own[i - back - 1] == other[j - back - 1]:
            back += 1
        while ahead < min(len(own) - i, len(other) - j) and own[i + ahead] == other[j + ahead]:
            ahead += 1
        out.append((-back, ahead))
    return pd.DataFrame(out, columns=["start", "end"], dtype="int64")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items (array of item_id, distinct), contaminated.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A document word is hit if it lies
    in an occurrence of a window of any item. Null and empty texts have no words, an item without words is never found,
    and one without item_id counts its hits but isn't listed. Repeated rows are judged each on their own, repeated
    items count once, other columns are ignored, an empty table gives no rows or no hits.
    """
    checkpoint_root(docs.sparkSession)
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").alias("key"), "text").mapInArrow(lambda b: _sent(b, window, gram, [], None), SENT.format(item_type))
    items = items.select(F.col("key").alias("item_id"), F.inline("prints")).checkpoint()
    lengths = sorted(r[0] for r in items.filter("short").select("size").distinct().collect())  # fewer than `window`
    bits = items.select(F.pmod("print", F.lit(FILTER_BITS)).cast("int").alias("bit"))
    filled = bits.groupBy(F.expr("bit div 8").alias("byte")).agg(F.expr("bit_or(1 << (bit % 8))").alias("bits")).collect()  # at most FILTER_BITS / 8 rows
    allowed = np.zeros(FILTER_BITS // 8, np.uint8)
    for byte, value in filled:
        allowed[byte] = value

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sent(batches, window, gram, lengths, allowed)

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.struct(F.col("doc_id"), F.monotonically_increasing_id().alias("row")).alias("key"), "text")
    rows = rows.mapInArrow(sent, SENT.format(f"struct<doc_id: {doc_type}, row: long>")).select("key.*", "n_words", "prints").checkpoint()

    # Items that say the same around a fingerprint are compared once, under the hash of that passage.
    items = items.withColumn("passage", F.xxhash64("print", "short", "before", "words"))
    passages = items.select("print", "short", "passage", F.col("before").alias("item_before"), F.col("words").alias("item_words")).dropDuplicates(["passage"])
    pairs = rows.select("row", F.inline("prints")).join(passages, ["print", "short"])
    grown = pairs.withColumn("shared", shared_run("before", "words", "item_before", "item_words", "size"))
    grown = grown.filter(F.col("shared.end") - F.col("shared.start") >= F.when(F.col("short"), F.col("size")).otherwise(window))
    spans = grown.select("row", (F.col("at") + F.col("shared.start")).alias("start"), (F.col("at") + F.col("shared.end")).alias("end"))
    so_far = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    hit = (
        spans.distinct()
        .withColumn("seen", F.coalesce(F.max("end").over(so_far), F.lit(0)))
        .groupBy("row")
        .agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "seen"))).alias("n_hit"))
    )
    owners = items.select("passage", "item_id").distinct()
    listed = grown.select("row", "passage").distinct().join(owners, "passage").groupBy("row").agg(F.collect_set("item_id").alias("items"))
    return (
        rows.select("doc_id", "row", "n_words")
        .join(hit, "row", "left")
        .join(listed, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast(f"array<{item_type}>")).alias("items"),
            F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        )
    )


def hit_digests(hits: DataFrame) -> DataFrame:
    """The result of `benchmark_hits` with its items as a count and a digest of their ids in text order."""
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), "contaminated")
