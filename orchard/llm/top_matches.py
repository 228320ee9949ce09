"""Exact nearest vectors by inner product, with MaxScore.

Each component is a term. A vector stands in the posting list of a term if the term can raise its score for a query.
The terms of a query go by the most they can add. Those that together can't lift a vector to the current k-th best score
are not essential: only the postings of the others are walked, and what is found there is probed with the remaining
terms for as long as it can still reach that score. Vectors are searched in shards, whose best lists are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import checkpoint_root

#: Vectors of a shard, and queries that are brought to a shard at once.
SHARD, BLOCK = 8192, 4096
#: Remaining terms that are probed between two looks at the bound.
PROBED = 8


def postings(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each term the vectors that hold it with a negative number, and those with a positive one."""
    return [(np.flatnonzero(column < 0), np.flatnonzero(column > 0)) for column in np.ascontiguousarray(vectors.T)]


def best_of_shard(vectors: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, rows: np.ndarray, query: np.ndarray, own: int, k: int, most: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the k best vectors for a query, all that tie with the last included; `own` takes no part.

    `lists` are the vectors' postings, `most` and `least` are the extremes of each component over the shard, with 0 among them.
    """
    bounds = np.maximum(query * most, query * least)
    terms = np.argsort(-bounds, kind="stable")
    left = np.r_[np.cumsum(bounds[terms][::-1])[::-1], 0]  # what the terms from each place on can add
    lead = vectors[:, terms[0]] * query[terms[0]]
    seeds = np.argpartition(-lead, min(4 * k, len(lead) - 1))[: 4 * k]
    seeds = seeds[rows[seeds] != own]
    known = np.sort(vectors[seeds] @ query)
    floor = known[-k] if len(known) >= k else -np.inf

    n_essential = int(np.argmax(left < floor)) if (left < floor).any() else len(terms)
    essential, others = terms[:n_essential], terms[n_essential:]
    if n_essential < len(terms) or floor > 0:
        listed = np.zeros(len(vectors), bool)
        for t in essential[query[essential] != 0]:
            listed[lists[t][int(query[t] > 0)]] = True
        at = np.flatnonzero(listed & (rows != own))
    else:
        at = np.flatnonzero(rows != own)
    scores = vectors[at][:, essential] @ query[essential]
    for i in range(0, len(others), PROBED):
        alive = scores + left[n_essential + i] >= floor
        at, scores = at[alive], scores[alive]
        scores = scores + vectors[at][:, others[i : i + PROBED]] @ query[others[i : i + PROBED]]
    if len(at) > k:
        order = np.lexsort((ids[at], -scores))[:k]
        at, scores = at[order], scores[order]
    return at, scores


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k best other rows of every query row: query_id, rank (from 1), vec_id, score.

    `vectors` has vec_id and `terms`, an array of whole numbers; `is_query` is a condition on vec_id. The score is the
    inner product, a shorter vector counting as filled up with zeros; ties go to the smaller vec_id. Rows whose terms
    are null, empty or hold a null take no part, nor do rows without vec_id. Rows with equal ids are different rows and can find each other. With
    fewer than k other rows all are returned; other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    usable = vectors.filter("vec_id is not null and size(terms) > 0").filter(~F.exists("terms", lambda t: t.isNull()))
    rows = usable.select("vec_id", F.col("terms").cast("array<long>").alias("terms"), F.monotonically_increasing_id().alias("row")).checkpoint()
    n, width, largest = rows.agg(F.count("*"), F.max(F.size("terms")), F.max(F.greatest(F.array_max("terms"), -F.array_min("terms")))).first()
    queries = rows.filter(is_query)
    n_shards, n_blocks = -(-n // SHARD) or 1, -(-queries.count() // BLOCK) or 1
    # Doubles hold the sums exactly as long as these stay below 2^53.
    number = np.float64 if n and width * int(largest) ** 2 < 1 << 53 else np.int64
    spread = lambda parts: F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = queries.withColumn("block", spread(n_blocks)).select("*", every(n_shards).alias("shard"))
    # Both sides come from one table: new names keep Spark from mistaking one side's columns for the other's.
    held = rows.select(*(F.col(c).alias(c) for c in rows.columns)).withColumn("shard", spread(n_shards)).select("*", every(n_blocks).alias("block"))

    def matrix(table: pa.Table) -> np.ndarray:
        terms = table.column("terms").combine_chunks()
        sizes = np.diff(terms.offsets.to_numpy())
        out = np.zeros((len(terms), width), number)
        out[np.arange(width) < sizes[:, None]] = terms.flatten().to_numpy()
        return out

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [[], [], [], []]
        if left.num_rows and right.num_rows:
            ids, own_rows = right.column("vec_id").to_numpy(), right.column("row").to_numpy()
            shard, wanted = matrix(right), matrix(left)
            lists = postings(shard)
            most, least = np.maximum(shard.max(axis=0), 0), np.minimum(shard.min(axis=0), 0)
            for query_id, row, query in zip(left.column("vec_id").to_pylist(), left.column("row").to_pylist(), wanted, strict=True):
                at, scores = best_of_shard(shard, lists, ids, own_rows, query, row, k, most, least)
                for column, values in zip(found, ([query_id] * len(at), [row] * len(at), ids[at], scores.astype(np.int64)), strict=True):
                    column.extend(values)
        return pa.table([pa.array(c, pa.int64()) for c in found], names=["query_id", "row", "vec_id", "score"])

    best = asked.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInArrow(search, "query_id long, row long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(components: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component as a double; null if one is null or not finite."""
    terms = F.transform(components, lambda x: F.floor(x.cast("double") * scale))
    broken = F.exists(components, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, terms)
