"""Stretches of text that repeat themselves: the same words over and over with a fixed period.

A run of period q keeps equal words q apart over at least two of its three periods. That overlap is long enough for a
k-gram that recurs at exactly this distance and at none shorter: k is a power of two above q for long periods, and
fixed for short ones. So it is enough to index the k-grams of a document for each k, take neighbouring occurrences of
one k-gram as seeds, and extend each seed along its lag in both directions. A table of how far each lag is covered
skips seeds inside a stretch that is known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.textarrays import BASE, mixed

#: Texts that are handed on at once.
ROWS = 200
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading values are equal, looked up in pieces of growing size."""
    n, done, size = min(len(left), len(right)), 0, 64
    while done < n:
        end = min(n, done + size)
        differ = left[done:end] != right[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, size = end, 2 * size
    return n


def periodic_runs(words: np.ndarray, shortest: int = 24) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by start and period; equal numbers stand for equal words.

    A run has `shortest` words or more, at least three periods, and no neighbour that would carry its period on. Its
    period is the smallest that it has.
    """
    n, found = len(words), []
    if n < shortest:
        return found
    bits = np.uint64(n.bit_length())
    grams, at, width = mixed(words.astype(np.uint64) + np.uint64(1)), np.arange(n, dtype=np.uint64), 1

    def doubled(grams: np.ndarray, width: int) -> np.ndarray:
        return mixed(grams[:-width] * BASE + grams[width:])

    while 3 * width <= shortest:  # up to the longest power of two that the overlap of every run holds
        grams, width = doubled(grams, width), 2 * width
    smallest_lag = 1
    while 3 * smallest_lag <= n and len(at := at[at < len(grams)]):
        keys = np.sort((grams[at] << bits) | at)  # equal k-grams side by side, by place
        places = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        same = keys[1:] >> bits == keys[:-1] >> bits
        lags = np.diff(places)
        seeds = np.flatnonzero(same & (lags >= smallest_lag) & (lags < width))
        seeds = seeds[np.lexsort((places[seeds], lags[seeds]))]
        lag, place = lags[seeds], places[seeds]
        # Seeds that follow one another on the same lag belong to one stretch.
        heads = np.flatnonzero(np.r_[True, (np.diff(lag) != 0) | (np.diff(place) != 1)]) if len(seeds) else seeds
        covered: dict[int, int] = {}
        for q, i in zip(lag[heads].tolist(), place[heads].tolist(), strict=True):
            if i < covered.get(q, 0):
                continue
            start = i - agreement(words[:i][::-1], words[q : i + q][::-1])
            covered[q] = i + agreement(words[i:], words[i + q :])
            length = covered[q] - start + q
            if length >= max(shortest, 3 * q):
                found.append((start, length, q))
        again = np.r_[False, same] | np.r_[same, False]
        at = places[again].astype(np.uint64)  # longer k-grams recur only where these do
        smallest_lag, grams, width = width, doubled(grams, width), 2 * width
    return sorted(found)


def _collapsed(text: str | None, shortest: int) -> tuple[int, list[dict], str]:
    """(number of words, runs, words without the repeats of runs)."""
    words = (text or "").encode().split()  # bytes split at ASCII white space only
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = periodic_runs(ids, shortest)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()]
    return len(words), [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs], b" ".join(kept).decode()


def collapse_runs(docs: DataFrame, shortest: int = 24) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start, length, period in words), collapsed.

    Words are what ASCII white space separates. `collapsed` holds the words joined by single spaces, each run cut to its
    first period; where runs overlap, a word goes as soon as one of them repeats it. Null texts have no words. Rows that
    share a doc_id, or have none, keep their own results; other columns are ignored; an empty table gives an empty
    result. A document is handled as a whole by one task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                out = zip(*(_collapsed(t, shortest) for t in part.column("text").to_pylist()), strict=True)
                columns = [pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.list_(RUN), pa.string()), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_words", "runs", "collapsed"])

    shape = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(collapse, shape)


def _strongest(runs: Column) -> Column:
    """The run with the most periods, fractions included; the first of equals."""
    better = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(better(best, run), run).otherwise(best))


def run_digests(collapsed: DataFrame) -> DataFrame:
    """The result of `collapse_runs` as counts, the strongest run of each document, and SHA-256 digests."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = collapsed.withColumn("best", _strongest(F.col("runs")))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
