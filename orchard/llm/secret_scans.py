"""Secrets in texts: known shapes by pattern, and passwords by how hard they are to guess.

Three patterns find assigned credentials, cloud access keys and long hexadecimal strings. Values that stand in another
credential context (`password is ...`, `login: name / ...`, `scheme://user:...@host`) count only if they look chosen
as a secret: a dynamic program splits the value into the cheapest sequence of common words, dates, repeats, keyboard
walks and brute-force spans, and the product of their guesses must reach a threshold. The common words are those of the
documents themselves, by how often they come, so `the secret is patience` gives away nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint_root

PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]{12,}"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Lower-case strings one of which a text must hold before a slower pattern can match.
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "api_key", "apikey")
CONTEXT_HINTS = (*ASSIGN_HINTS, "pass", "pwd", "credential", "login", "://")
#: A value goes to its closing quote on the same line, or else up to white space or the closing quote of a text around it.
VALUE = r"""(?:"((?:\\.|[^"\\\n])++)"(?!\w)|'((?:\\.|[^'\\\n])++)'(?!\w)|`([^`\n]++)`(?!\w)|["'`]?((?:[^\s"'`]|["'`](?=\w))++))"""
#: Where people write down passwords in other ways, also after longer keys such as DB_PASSWORD; the last group that
#: matches is the value.
CONTEXTS = re.compile(
    r"""(?:password|passwd|passphrase|pwd|passcode|credentials?|secret|login|token|api_?key)["'`]?(?:\x20+(?:is|was)\x20+|\x20*(?:->|=>|[:=])\x20*)""" + VALUE,
    re.IGNORECASE,
)
#: Passwords in addresses, up to the @; a number before a path is a port.
ADDRESSES = re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]*+:(?!\d*[/?#])([^\s@]++)(@?)", re.IGNORECASE)
#: What may follow a value that has no quotes; passwords often end in an exclamation mark.
TRAILING = ".,:;?)]}>\"'`"
#: Frequent passwords and words inside passwords, most frequent first; the place in the list is the number of guesses.
COMMON_WORDS = """password qwerty letmein admin welcome monkey dragon master login princess sunshine shadow football
baseball iloveyou superman batman trustno hello freedom whatever secret test guest root user changeme default access
summer winter spring autumn love money secure server database example sample dummy placeholder none null true false
your here the and for this that with from have are was not you what when who will home work key token pass word""".split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
LEET = str.maketrans("@4301!$57", "aaeoiisst")
RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")
#: Neighbours on a keyboard row or in the alphabet, in either direction.
#: Words of the documents that are known at most, and how many letters they have; the dictionary goes to every task.
MOST_WORDS, WORD_LETTERS = 50_000, (3, 20)
WALKS = {row[i : i + 2][::step] for row in KEYBOARD_ROWS for i in range(len(row) - 1) for step in (1, -1)}


def word_ranks(docs: DataFrame, most: int = MOST_WORDS) -> dict[str, int]:
    """The frequent words of all texts in lower case with their ranks; those inside frequent passwords keep their own.

    Words go by how often they come, in steps of a few percent. As many whole steps are taken as `most` words allow.
    """
    checkpoint_root(docs.sparkSession)
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    words = words.filter(F.length("word").between(*WORD_LETTERS)).groupBy("word").count()
    words = words.select("word", F.floor(F.log("count") * 16).alias("step")).checkpoint()
    least, n = None, 0
    for step, size in sorted(map(tuple, words.groupBy("step").count().collect()), reverse=True):  # some hundred steps at most
        n += size
        if n > most:
            break
        least = step
    frequent = [] if least is None else sorted((-r["step"], r["word"]) for r in words.filter(F.col("step") >= least).collect())
    return {word: rank for rank, (_, word) in enumerate(frequent, 1)} | RANKS


def guesses_log10(value: str, ranks: dict[str, int] = RANKS) -> float:
    """The common logarithm of the guesses that the cheapest segmentation of a value takes.

    A segment is a common word (its place in the list, times two for each change of case or letter), a date (one of
    all days of a century), a repeat of a shorter unit, a keyboard walk (a start and a length), or single letters by
    brute force (ten guesses each). Each further segment costs a factor of two. The work grows with the length.
    """
    plain = value.lower()
    undone = plain.translate(LEET)
    n = len(value)
    best = [0.0] + [math.inf] * n
    joint = math.log10(2)

    def offer(start: int, end: int, cost: float) -> None:
        best[end] = min(best[end], best[start] + cost + (joint if start else 0))

    # Where the walk from each place ends, and the repeats of the unit there; from the back, each takes one comparison.
    walks, repeats = [*range(1, n + 1)], {unit: [i + unit for i in range(n)] for unit in (1, 2, 3, 4)}
    for i in reversed(range(n - 1)):
        if plain[i : i + 2] in WALKS:
            walks[i] = walks[i + 1]
        for unit, ends in repeats.items():
            if i + 2 * unit <= n and plain[i : i + unit] == plain[i + unit : i + 2 * unit]:
                ends[i] = ends[i + unit]
    for i in range(n):
        best[i + 1] = min(best[i + 1], best[i] + 1)  # brute force goes on letter by letter
        for j in range(i + 3, min(n, i + WORD_LETTERS[1]) + 1):
            for text, extra in ((plain, 0), (undone, 1)):
                if rank := ranks.get(text[i:j]):
                    offer(i, j, math.log10(rank + 1) + joint * (extra + (value[i:j] != plain[i:j])))
        if m := DATE.match(value, i):
            for end in {m.end(), i + 4} if value[i : i + 2] in ("19", "20") else {m.end()}:
                offer(i, min(end, m.end()), math.log10(36_525 if end - i > 4 else 120))
        if (j := walks[i]) - i >= 3:
            offer(i, j, math.log10(40 * (j - i)))
        for unit, ends in repeats.items():
            if (j := ends[i]) - i >= max(3, 2 * unit):
                offer(i, j, unit + math.log10((j - i) // unit))
    return best[n]


def find_secrets(text: str, least_guesses_log10: float = 8.0, ranks: dict[str, int] = RANKS) -> list[tuple[int, int, str]]:
    """All (start, end, kind) of a text by start, then kind: assign, access, hex, guess. Ends are exclusive.

    A value that goes on after the match of a pattern is judged as a whole; its guess span then overlaps the match.
    """
    found, lower = [], text.lower()
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if kind == "assign" and not any(h in lower for h in ASSIGN_HINTS):
            continue
        found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    if any(h in lower for h in CONTEXT_HINTS):
        known = [(start, end) for start, _, end, _ in found]
        values = [(m.start(m.lastindex), m[4].rstrip(TRAILING) if m[4] else m[m.lastindex]) for m in CONTEXTS.finditer(text)]
        values += [(m.start(1), m[1]) for m in ADDRESSES.finditer(text) if m[2]]
        for start, value in values:
            end = start + len(value)
            if len(value) >= 6 and not any(a <= start and end <= b for a, b in known) and guesses_log10(value, ranks) >= least_guesses_log10:
                found.append((start, len(PATTERNS), end, "guess"))
                known.append((start, end))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def secret_spans(docs: DataFrame, least_guesses_log10: float = 8.0) -> DataFrame:
    """One row per document: doc_id and spans, an array of (kind, start, end) in code points, ends exclusive.

    Kinds are assign, access, hex and guess; spans go by start, then in that order. Null and empty texts have none.
    Repeated rows are scanned each on their own, other columns are ignored, an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    ranks = word_ranks(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(t or "", least_guesses_log10, ranks)] for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, of)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts per pattern, a digest of the pattern spans, and all spans as text, from `secret_spans`."""
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in PATTERNS),
        F.sha2(shown(F.filter("spans", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        shown(F.col("spans")).alias("spans"),
        count("guess").alias("n_guess"),
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]", least_guesses_log10: float = 8.0) -> DataFrame:
    """`docs` with every found span of `text` replaced by `mask`, overlapping spans by one. All rows and columns stay."""
    types, ranks = docs.schema, word_ranks(docs)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [t and _masked(t, find_secrets(t, least_guesses_log10, ranks), mask) for t in part.column(at).to_pylist()]
                yield part.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, types)


def _masked(text: str, spans: list[tuple[int, int, str]], mask: str) -> str:
    parts, end = [], 0
    for start, stop, _ in spans:
        if start >= end:
            parts += [text[end:start], mask]
        end = max(end, stop)
    return "".join(parts) + text[end:]
