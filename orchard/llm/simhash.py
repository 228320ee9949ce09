"""Near-duplicates by SimHash: 64-bit fingerprints of texts, linked where few bits differ."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.components import connected_components
from orchard.session import checkpoint_root

#: Shingles that are hashed before their bits are counted.
COUNTED = 1 << 14


def fingerprint(text: str, shingle: int) -> int:
    """Each bit is set if it is in over half the XXH64 hashes (seed 42) of the text's runs of `shingle` words."""
    words = text.encode().lower().split()  # bytes: only A-Z are lowered, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for first in range(0, len(ends), COUNTED):
        last = first + COUNTED
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[first:last], ends[first:last], strict=False)], np.uint64)
        ones += bit_counts(hashes)
    bits = ones * 2 > len(ends)
    return int(np.packbits(bits[::-1]).view(">u8")[0])


def bit_counts(values: np.ndarray) -> np.ndarray:
    """How many of the 64-bit values have each bit set, lowest bit first."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.add.reduce(bits, axis=0, dtype=np.int64)


def simhash_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint (a long with the 64 bits) of every row; null and empty texts have fingerprint zero."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                prints = np.array([fingerprint(t or "", shingle) for t in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def fingerprint_links(prints: DataFrame, most_bits: int, blocks: int = 7) -> DataFrame:
    """Pairs (a, b) of distinct values of `fingerprint` that differ in 1 to `most_bits` bits, each pair once.

    The 64 bits are cut into `blocks` blocks. Two fingerprints that close agree on at least `blocks - most_bits` of
    them, so a join on every choice of that many blocks meets all pairs. Where a pair agrees on more, only its first
    choice counts.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    chosen = list(combinations(range(blocks), blocks - most_bits))
    keys = F.array(*(F.struct(F.lit(sum(1 << i for i in c)).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed(sum(masks[i] for i in c)))).alias("bits")) for c in chosen))
    spread = prints.select("fingerprint", F.inline(keys))
    left, right = (spread.withColumnRenamed("fingerprint", name) for name in "ab")
    apart = "(a ^ b)"
    equal = " + ".join(f"if({apart} & {signed(m)}L = 0, {1 << i}, 0)" for i, m in enumerate(masks))
    rest, first = f"({equal})", []
    for _ in range(blocks - most_bits):  # lowest set bits, one by one
        first.append(f"({rest} & -{rest})")
        rest = f"({rest} & ({rest} - 1))"
    joined = left.alias("l").join(right.alias("r"), (F.col("l.choice") == F.col("r.choice")) & (F.col("l.bits") == F.col("r.bits")) & F.expr(f"a < b and bit_count{apart} <= {most_bits} and l.choice = {' | '.join(first)}"))
    return joined.select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id.

    Documents whose fingerprints differ in `most_bits` bits or fewer are linked; component_id is the smallest doc_id
    that links lead to, the document's own included. Texts without words, null ones too, share fingerprint zero and are
    linked like any others. Repeated rows keep their own rows; rows without doc_id take part, but never name a group.
    Other columns are ignored; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = simhash_fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).checkpoint()
    groups = connected_components(fingerprint_links(distinct, most_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """`docs` with one document of each group, that with the smallest doc_id; rows without doc_id all stay."""
    groups = near_duplicate_groups(docs, shingle, most_bits)
    others = groups.filter("doc_id != component_id").select("doc_id")
    again = groups.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    # Only ids that come more than once need their rows side by side.
    return kept.join(again, "doc_id", "left_anti").select(docs.columns).unionByName(kept.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
