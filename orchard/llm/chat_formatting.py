"""Conversations as training texts, with the spans that a model should learn, and their way back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.templates import compile_template, unescape, unescape_name

#: Marks turns with control strings, breaks such strings inside texts, and learns what the assistant says.
CHAT_TEMPLATE = (
    "{% for m in messages %}{{ '<|im_start|>' + (m.role | escape_name) + '\n' }}"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}"
    "{{ '<|im_end|>' + '\n' }}{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
#: Rows and characters after which a task hands on what it has written.
BATCH_ROWS, BATCH_CHARS = 500, 1 << 24


def _rows(batches: Iterator[pa.RecordBatch], at_once: int = 1000) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, batch.num_rows, at_once):
            yield from zip(*(c.to_pylist() for c in batch.slice(first, at_once).columns), strict=True)


def _parts(pieces: Iterable[tuple[str, bool]], part_chars: int) -> Iterator[tuple[str, list[dict]]]:
    """Rendered pieces joined into texts that end with the piece that brings them to `part_chars`, each with its learned spans."""
    texts, spans, at = [], [], 0
    for text, learned in pieces:
        if learned:
            spans.append({"start": at, "end": at + len(text)})
        texts.append(text)
        at += len(text)
        if at >= part_chars:
            yield "".join(texts), spans
            texts, spans, at = [], [], 0
    if texts:
        yield "".join(texts), spans


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, part_chars: int = 1 << 20) -> DataFrame:
    """Conversations as text, in parts: conv_id, part (from 0), formatted, learned (spans [start, end) of the part in code points).

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns go in order of `turn`, those that share
    one by role and text, and repeated rows are repeated turns. A null role or text counts as empty, and a null turn
    comes first. Rows without conv_id form one conversation. Each span is one generation block of the template, empty
    ones too. An empty table gives an empty result.

    A part ends once it has `part_chars` characters, but never inside a turn's text, so most conversations are one part,
    and of a very long one only a part at a time is held in memory. Joined in order, the parts are the conversation.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    types = [pa.int64() if kind == "bigint" else None, pa.int32(), pa.string(), SPAN]

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conv_id", "part", "formatted", "learned"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render, out, chars = compile_template(template), [], 0
        for conv_id, own in groupby(_rows(batches), key=lambda r: r[0]):
            messages = ({"role": r[2], "text": r[3]} for r in own)
            for part, (text, spans) in enumerate(_parts(render({"messages": messages}), part_chars)):
                out.append((conv_id, part, text, spans))
                chars += len(text)
                if len(out) >= BATCH_ROWS or chars >= BATCH_CHARS:
                    yield batch_of(out)
                    out, chars = [], 0
        if out:
            yield batch_of(out)

    return rows.mapInArrow(write, f"conv_id {kind}, part int, formatted string, learned array<struct<start: long, end: long>>")


def read_turns(parts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of a conversation that CHAT_TEMPLATE has made, from its parts in order."""
    rest = ""
    for part in parts:
        rest, read = rest + part, 0
        for m in TURN.finditer(rest):
            yield unescape_name(m[1]), unescape(m[2])
            read = m.end()
        rest = rest[read:]


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from the result of `format_conversations`, as counts and SHA-256 digests.

    turns_sha256 covers role, line feed, text, line feed of every turn; loss_sha256 the text under the learned spans.
    Both grow part by part, so no conversation has to fit into memory.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    parts = conversations.select("conv_id", "part", "formatted", "learned").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64() if kind == "bigint" else None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(conv_id: object, own: Iterator[tuple]) -> tuple:
        turns, said, n, learned_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0

        def texts() -> Iterator[str]:
            nonlocal learned_chars, chars
            for _, _, formatted, spans in own:
                for span in spans:
                    text = unescape(formatted[span["start"] : span["end"]])
                    said.update(text.encode())
                    learned_chars += len(text)
                chars += len(formatted)
                yield formatted

        for role, text in read_turns(texts()):
            turns.update(f"{role}\n{text}\n".encode())
            n += 1
        return conv_id, n, turns.hexdigest(), learned_chars, said.hexdigest(), chars

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = (digest(conv_id, own) for conv_id, own in groupby(_rows(batches, 20), key=lambda r: r[0]))
        while out := list(islice(digests, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    return parts.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
