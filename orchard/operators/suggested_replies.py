"""Replies for pending questions, taken from the most similar question that an owner has answered."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.text import is_blank

WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: Questions that share a word are compared in blocks of about so many words on either side, and there in tiles.
BLOCK_WORDS = 1_000_000
TILE = (1024, 4096)
#: Columns of a tile's word counts; the most frequent words get one of their own.
COLUMNS = 256
PAIRED_WORDS = 4_000_000

# The comparison runs in Python workers; ship it by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def question_words(question: Column | str) -> Column:
    """The distinct lower-cased words of a question, sorted."""
    found = F.regexp_extract_all(question, F.lit(WORD), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(found, F.lower)))


class _Sets:
    """The word sets of one side: ``size`` of each, and their words as numbers, those of no use to the other side left out."""

    def __init__(self, words: pa.ChunkedArray, numbers: np.ndarray, rank: np.ndarray):
        lists = words.combine_chunks()
        self.size = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        codes, owner = lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(self.size)), self.size)
        at = np.minimum(np.searchsorted(numbers, codes), len(numbers) - 1)
        both = numbers[at] == codes
        self.words = rank[at[both]]
        self.start = np.concatenate([[0], np.cumsum(np.bincount(owner[both], minlength=len(self.size)))])

    def of(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of the ``chosen`` sets, and for each word the place of its set in ``chosen``."""
        length = self.start[chosen + 1] - self.start[chosen]
        place = np.repeat(np.arange(len(chosen)), length)
        skipped = np.repeat(self.start[chosen] - np.concatenate([[0], np.cumsum(length)[:-1]]), length)
        return self.words[np.arange(len(place)) + skipped], place

    def counts(self, chosen: np.ndarray, columns: int) -> np.ndarray:
        words, place = self.of(chosen)
        return np.bincount(place * columns + words % columns, minlength=len(chosen) * columns).reshape(-1, columns).astype(np.float32)


def _shared_words(asked: _Sets, known: _Sets, i: np.ndarray, j: np.ndarray, n_words: int) -> np.ndarray:
    """How many words ``asked`` set ``i`` and ``known`` set ``j`` share, for each pair."""
    sets, place = np.unique(j, return_inverse=True)
    words, owner = known.of(sets)
    held = np.sort(owner * n_words + words)
    shared = []
    for part in np.array_split(np.arange(len(i)), 1 + int(asked.size[i].sum()) // PAIRED_WORDS):
        words, pair = asked.of(i[part])
        sought = place[part][pair] * n_words + words
        found = held[np.minimum(np.searchsorted(held, sought), len(held) - 1)] == sought
        shared.append(np.bincount(pair[found], minlength=len(part)))
    return np.concatenate(shared)


def _nearest(asked: pa.Table, known: pa.Table) -> pa.Table:
    """For each asked question the most similar known one, at least half alike; of equal ones the first by source.

    A tile's shared words are a product of two matrices of word counts. With more words than columns, words share
    columns and the product may be too high; the pairs that it leaves are then counted word by word.
    """
    if asked.num_rows and known.num_rows:
        known = known.take(pc.sort_indices(known, sort_keys=[("age", "ascending"), ("source_id", "ascending")], null_placement="at_start"))
        codes = known["words"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        numbers, often = np.unique(codes, return_counts=True)
        rank = np.empty(len(numbers), np.int64)
        rank[np.argsort(-often, kind="stable")] = np.arange(len(numbers))
        a, k = (_Sets(t["words"], numbers, rank) for t in (asked, known))
        columns = min(COLUMNS, len(numbers))
        best, source = np.zeros(asked.num_rows), np.full(asked.num_rows, known.num_rows)
        by_size = np.argsort(k.size, kind="stable")
        tiles = [np.sort(by_size[at : at + TILE[1]]) for at in range(0, len(by_size), TILE[1])]
        spans = np.array([(k.size[t].min(), k.size[t].max()) for t in tiles])
        by_size = np.argsort(a.size, kind="stable")
        for rows in (by_size[at : at + TILE[0]] for at in range(0, len(by_size), TILE[0])):
            n, left = a.size[rows], a.counts(rows, columns)
            # No two sets are more alike than their sizes.
            likeness = np.minimum(1, np.minimum(n.max() / spans[:, 0], spans[:, 1] / n.min()))
            middle = np.abs(spans.mean(axis=1) - n.mean())
            for tile in np.lexsort((middle, -likeness)):
                if likeness[tile] < max(0.5, best[rows].min()):
                    break
                there = tiles[tile]
                m = k.size[there]
                exact = np.float32 if n.max() + m.max() < 4000 else np.float64  # tells all such fractions apart
                shared = (left @ k.counts(there, columns).T).astype(exact, copy=False)
                alike = shared / (np.add.outer(n, m).astype(exact) - shared)
                if columns == len(numbers):
                    i, j = np.arange(len(rows)), alike.argmax(axis=1)
                    common = shared[i, j].astype(np.int64)
                else:
                    i, j = np.nonzero((alike >= np.maximum(0.5, best[rows] - 1e-6)[:, None]) | (alike < 0))
                    if not len(i):
                        continue
                    common = _shared_words(a, k, rows[i], there[j], len(numbers))
                similarity = common / (n[i] + m[j] - common)
                first = np.lexsort((j, -similarity, i))
                first = first[np.concatenate([[True], np.diff(i[first]) > 0])]
                i, j, similarity = rows[i[first]], there[j[first]], similarity[first]
                better = (similarity > best[i]) | ((similarity == best[i]) & (j < source[i]))
                best[i[better]], source[i[better]] = similarity[better], j[better]
        found = np.nonzero(best >= 0.5)[0]
        chosen = known.take(source[found])
        return pa.table({"key": asked["key"].take(found), "similarity": best[found], "age": chosen["age"], "source_id": chosen["source_id"]})
    return pa.table({"key": pa.array([], pa.binary()), "similarity": pa.array([], pa.float64()), "age": pa.array([], pa.int64()), "source_id": pa.array([], pa.string())})


def suggest_replies(messages: DataFrame) -> DataFrame:
    """``message_id, source_id, reply, similarity`` for every pending message.

    Similarity is the share of common words among all words of two questions; at least half is needed. The most similar
    answered question wins, then the newest, then the lowest id. Questions with the same words are compared once. Words
    are taken from rare to common, and two questions meet only at words early enough to be the first that they share
    when half of all are common; so everyday words bring few questions together. Those that meet at a word are compared
    there, and only the best source of each leaves the comparison, so pairs are never stored.
    """
    questions = messages.select(
        "message_id", "created_at", "status", is_blank("reply").alias("unanswered"), question_words("question").alias("words")
    ).withColumn("key", F.unhex(F.sha2(F.array_join("words", " "), 256)))
    questions = questions.filter(F.size("words") > 0)
    newest_first = F.struct((-F.unix_micros("created_at")).alias("age"), "message_id")
    sources = questions.filter((F.col("status") == "answered") & ~F.col("unanswered")).groupBy("key").agg(F.min(newest_first).alias("source"))
    pending = questions.filter(F.col("status") == "pending").select("message_id", "key")

    texts = questions.select("key", "words").dropDuplicates(["key"])
    spread = texts.select("key", F.size("words").alias("n"), F.explode("words").alias("word"))
    frequency = spread.groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    rare_first = Window.partitionBy("key").orderBy("texts", "word")
    early = spread.join(frequency, "word").withColumn("i", F.row_number().over(rare_first)).filter("2 * (n - i + 1) >= n")
    early = early.select("key", "n", "word").join(texts.select("key", F.transform("words", lambda w: F.xxhash64(w)).alias("words")), "key")
    asked = early.join(pending.select("key").distinct(), "key", "left_semi")
    known = early.join(sources, "key").select("key", "n", "word", "words", "source.age", F.col("source.message_id").alias("source_id"))

    blocks = lambda side, name: side.groupBy("word").agg(F.ceil(F.sum("n") / BLOCK_WORDS).cast("int").alias(name))
    grid = blocks(asked, "asked_blocks").join(blocks(known, "known_blocks"), "word")
    block = lambda name: F.pmod(F.hash("key"), name)
    each = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    asked = asked.join(grid, "word").select("word", block("asked_blocks").alias("a"), each("known_blocks").alias("k"), "key", "words")
    known = known.join(grid, "word").select("word", each("asked_blocks").alias("a"), block("known_blocks").alias("k"), "words", "age", "source_id")
    asked, known = (side.toDF(*side.columns).groupBy("word", "a", "k") for side in (asked, known))  # columns of their own
    nearest = asked.cogroup(known).applyInArrow(
        _nearest, "key binary, similarity double, age long, source_id string"
    )
    source = F.struct("age", F.col("source_id").alias("message_id")).alias("source")
    best = nearest.groupBy("key").agg(F.min(F.struct((-F.col("similarity")).alias("distance"), source)).alias("best"))
    chosen = pending.join(best, "key").select("message_id", F.col("best.source.message_id").alias("source_id"), (-F.col("best.distance")).alias("similarity"))
    replies = messages.select(F.col("message_id").alias("source_id"), "reply")
    return (
        messages.filter(F.col("status") == "pending").select("message_id")
        .join(chosen.join(replies, "source_id"), "message_id", "left")
        .select("message_id", "source_id", "reply", "similarity")
    )
