"""Repairs of conversations against a plain search for the cheapest edits. All turns here are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from orchard.llm import conversation_repair as module
from orchard.llm.conversation_repair import repair_conversations, repair_digests

WHITE = " \t\n\v\f\r"


def cheapest(turns):
    """(cost, audit, repaired turns) of (role, text, fault) by trying every edit at every turn."""

    @cache
    def best(i, state, put_in):
        # States are what stood last: "" (nothing), "s", "u" or "a".
        found = [(0, "", ())] if i == len(turns) and state in ("", "a") else []
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[state]

        def add(cost, edit, turn, then):
            if then is not None:
                found.append((cost + then[0], edit + then[1], ((turn,) if turn else ()) + then[2]))

        if put_in < 3:
            for role in ("user", "assistant"):
                if role[0] in follows:
                    add(2, "I", (role, ""), best(i, role[0], put_in + 1))
        if i < len(turns):
            role, text, fault = turns[i]
            add(3, "D", None, best(i + 1, state, 0))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] and role[0] in follows:
                    add(extra, "K", (role, text), best(i + 1, role[0], 0))
                for other in ("user", "assistant"):
                    if other[0] in follows:
                        add(2 + extra, "R", (other, text), best(i + 1, other[0], 0))
        return min(found, default=None)

    return best(0, "", 0)


def expected(rows):
    """The digests of one conversation's (turn, role, text) rows."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, marked = set(), []
    for _, role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        marked.append((role, text, fault))
        seen.add((role, text))
    cost, audit, repaired = cheapest(tuple(marked))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    faults = [sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


def made_up_conversations():
    pick = random.Random(11)
    talks = {}
    for i in range(300):
        rows = []
        for turn in range(pick.randrange(0, 14)):
            role = pick.choice(("user", "assistant") * 4 + ("system", "system", "tool", "", None))
            text = pick.choice((f"Turn {turn}.", f"Turn {turn}", f"What {turn}?\n", "Again.", "", " \t", None, f"{turn}! "))
            rows += [(pick.choice((turn, turn, turn, turn + 2, None)), role, text)] * pick.choice((1, 1, 1, 2))
        talks[i] = rows
    talks[300] = [(i, "system", f"Rule {i}.") for i in range(60)] + [(60, "user", "Go")]
    talks[301] = [(5, "user", "Same.")] * 40
    talks[302] = [(i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"{i}.") for i in range(1, 80)]
    talks[None] = [(0, "user", "Hello."), (1, "assistant", "Hello!")]
    return talks


@pytest.mark.parametrize("chunk_bits", [16, 2])
def test_repairs_equal_a_plain_search(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(module, "CHUNK_BITS", chunk_bits)
    talks = made_up_conversations()
    rows = [(i, *r, "x", 3) for i, own in talks.items() for r in own]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, place int")
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_digests(repair_conversations(turns), ids).collect()}
    assert found == {i: expected(own) if own else (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) for i, own in talks.items()}


def test_repaired_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Still there?"), (1, 2, "system", "Note.")], "conv_id int, turn int, role string, text string")
    out = repair_conversations(turns).orderBy("place", "step").collect()
    assert "".join(r["edit"] for r in out) == "KIKR"
    assert [(r["role"], r["text"]) for r in out if r["edit"] != "D"] == [("user", "Hi."), ("assistant", ""), ("user", "Still there?"), ("assistant", "Note.")]
    none = repair_conversations(turns.limit(0))
    assert none.count() == 0
    assert repair_digests(none, turns.select("conv_id")).count() == 1
