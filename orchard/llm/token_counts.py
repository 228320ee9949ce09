"""Token counts of whole texts under a byte-pair vocabulary, without building the tokens.

Texts are cut into pre-tokens. Those that a batch brings anew become one ragged numpy array of symbols, and in
every round each pre-token merges its lowest-ranked pair, all pre-tokens at once, until none has a pair left to merge.
The count of a text is the number of symbols its pre-tokens end with.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_RANK = np.int32(2**31 - 1)
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
#: Stretches of text whose counts a worker remembers before it starts afresh.
REMEMBERED = 400_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PairMerger:
    """Merges of a word-end BPE vocabulary (`</w>` marks the last symbol), as arrays."""

    def __init__(self, spec: dict):
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        suffix = spec["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int64)
        self.size = max(vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right = (np.array([vocab[p[i]] for p in pairs], np.int64) for i in (0, 1))
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = left * self.size + right
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        first = np.full(self.size, len(pairs))  # lowest rank in which a symbol takes part
        np.minimum.at(first, left, np.arange(len(pairs)))
        np.minimum.at(first, right, np.arange(len(pairs)))
        #: Merges whose product can merge on before another pair of the same rank: these go one at a time.
        self.single = first[self.made] < np.arange(len(pairs))

    def ranks_at(self, at: np.ndarray, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each position, if it lies within one word and has one."""
        after = np.minimum(at + 1, len(symbols) - 1)
        wanted = symbols[at] * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[found] == wanted) & (word[at] == word[after]) & (after > at), self.ranks[found], NO_RANK)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Number of symbols left of each non-empty word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        ranks = self.ranks_at(np.arange(len(symbols)), symbols, word)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(symbols)]))
            chosen = np.flatnonzero((ranks == lowest) & (ranks != NO_RANK))
            if not len(chosen):
                break
            # Of pairs that overlap (a a a), every other one merges, from the left.
            run = np.cumsum(np.r_[True, np.diff(chosen) != 1])
            begin = chosen[np.r_[True, np.diff(run) != 0]]
            chosen = chosen[(chosen - begin[run - 1]) % 2 == 0]
            again = np.r_[False, word[chosen[1:]] == word[chosen[:-1]]]
            chosen = chosen[~(again & self.single[ranks[chosen]])]
            symbols[chosen] = self.made[ranks[chosen]]
            counts -= np.bincount(word[chosen], minlength=len(words))
            keep = lowest != NO_RANK
            keep[chosen + 1] = False
            at = (np.cumsum(keep) - 1)[chosen]
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            at = np.r_[at, at[at > 0] - 1]
            ranks[at] = self.ranks_at(at, symbols, word)
        return counts


class TokenCounter:
    """Counts the tokens of texts as the vocabulary file's own library does, special strings recognised in texts."""

    def __init__(self, spec: dict):
        self.merger = PairMerger(spec)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        # The vocabulary's own split pattern; its white space is Unicode's.
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"), regex.V0).findall
        self.known: dict[str, int] = {}

    def stretches(self, text: str) -> tuple[int, list[str]]:
        """The number of special tokens in a text, and its stretches between white space, which no pre-token crosses."""
        if "<" in text and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1, [s for part in parts for s in self.stretches(part)[1]]
        if not text.isascii():
            text = normalize("NFC", text).replace("Σ", "σ")  # no final form: letters are lowered one by one
        text = text.lower()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python alone
            return 0, WHITE_SPACE.sub(" ", text).strip(" ").split(" ") if WHITE_SPACE.sub("", text) else []
        return 0, text.split()

    def learn(self, new: list[str]) -> None:
        cut = [[s] if s.isalpha() else self.pieces(s) for s in new]
        counts = self.merger.counts([p.encode() for pieces in cut for p in pieces])
        starts = np.cumsum([0, *map(len, cut[:-1])])
        self.known.update(zip(new, np.add.reduceat(counts, starts).tolist(), strict=True))

    def counts(self, texts: list[str]) -> list[int]:
        cut = [self.stretches(t) for t in texts]
        all_new = set(chain.from_iterable(s for _, s in cut))
        if len(self.known) + len(all_new) > REMEMBERED:
            self.known = {}
        if new := list(all_new - self.known.keys()):
            self.learn(new)
        known = self.known.__getitem__
        return [special + sum(map(known, parts)) for special, parts in cut]


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (more than `limit` tokens).

    `vocabulary` is the path of a tokenizers JSON file with a word-end BPE model; it is read once, by the caller's
    process. Null and empty texts have no bytes and no tokens. Repeated rows are counted each on their own, other
    columns are ignored, and an empty table gives an empty result.
    """
    spec = json.loads(Path(vocabulary).read_text(encoding="utf-8"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(spec)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = part.column("text").fill_null("").to_pylist()
                n_bytes = [len(t) if t.isascii() else len(t.encode()) for t in texts]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_bytes": pa.array(n_bytes, pa.int64()), "n_tokens": pa.array(counter.counts(texts), pa.int64())})

    rows = docs.select("doc_id", "text")
    counted = rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
