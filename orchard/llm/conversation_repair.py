"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn. Turns may be kept,
given another role, deleted or inserted; blank turns and repeats of earlier ones have to go. The cheapest edits are a
shortest path through a few states (what stood last), found from the end backwards, as in Viterbi's algorithm.

A conversation may hold any share of all turns, so its path is computed in chunks that run in parallel. Each chunk but
the last doesn't know the costs behind it and starts from a guess. Where the chunk after it turns out to begin with other
costs, it runs again with those, until all guesses agree up to a constant, which never changes the choice of edits. The
chunks' ends are then stitched together, and the edits are traced forwards within each chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint_root

RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Nothing yet, after a system turn, after a user turn, after an assistant turn; the first and last may end.
STATES = range(4)
#: The state behind a turn with this initial; turns of other roles can't stay as they are.
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
#: The turn that can be put in at each state.
NEXT = {0: "u", 1: "u", 2: "a", 3: "u"}
END = (0, 2 * INSERT, INSERT, 0)
ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\v\f\r"
#: Rows of one partition that share a chunk, as a power of two.
CHUNK_BITS = 16
#: The place of turns that are put in behind the last one.
LAST = (1 << 63) - 1

# A turn is written as its role's initial, in upper case if the text breaks off. Costs are relative to the smallest.


def _choices(costs: tuple[int, ...], turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost up to the end, state) for one turn, without insertions, in the order in which equals are preferred."""
    extra = TRUNCATED if turn.isupper() else 0
    yield "D", DELETE + costs[state], state
    kept = AFTER.get((state, turn.lower()))
    if kept is not None:
        yield "K", extra + costs[kept], kept
    after = AFTER[state, NEXT[state]]
    yield "R" + NEXT[state], RELABEL + extra + costs[after], after


@cache
def costs_before(costs: tuple[int, ...], turn: str) -> tuple[int, ...]:
    """The cost up to the end from each state in front of a turn, given those behind it."""
    out = [min(cost for _, cost, _ in _choices(costs, turn, s)) for s in STATES]
    for _ in STATES:
        out = [min(out[s], INSERT + out[AFTER[s, NEXT[s]]]) for s in STATES]
    return tuple(out)


@cache
def relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


@cache
def edits_of(costs: tuple[int, ...], turn: str, state: int) -> tuple[str, int]:
    """The edits at one turn and the state behind it: of the cheapest, those that come first by their letters D, I, K, R."""
    before, edits = costs_before(costs, turn), ""
    while True:
        best = next(((e, s) for e, cost, s in _choices(costs, turn, state) if cost == before[state]), None)
        added = AFTER[state, NEXT[state]]
        if before[state] == INSERT + before[added] and (best is None or best[0] != "D"):
            edits, state = edits + "I" + NEXT[state], added
        else:
            return edits + best[0], best[1]


def chunk_costs(turns: str, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The relative costs behind each turn, last turn first, and those in front of the first turn."""
    out = [end]
    for turn in reversed(turns):
        out.append(relative(costs_before(out[-1], turn)))
    return out


def trace(turns: str, costs: list[tuple[int, ...]], state: int) -> tuple[list[str], int]:
    """The edits at each turn, and the state behind the last."""
    edits = []
    for turn, behind in zip(turns, reversed(costs[:-1]), strict=True):
        edit, state = edits_of(behind, turn, state)
        edits.append(edit)
    return edits, state


def _digits(costs: tuple[int, ...]) -> str:
    return ",".join(map(str, costs))


def _costs(digits: str) -> tuple[int, ...]:
    return tuple(map(int, digits.split(",")))


def _stitch(runs: pd.DataFrame) -> pd.DataFrame:
    """From all runs (chunk, behind, front, exits) of one conversation, the right one of each chunk and its first state.

    Where a chunk hasn't run with the costs in front of the next one, `missing` names them, and the walk goes on with
    what its first run says.
    """
    known = {(r.chunk, r.behind): r for r in runs.itertuples()}
    chunks, behind, chosen, missing = sorted(set(runs["chunk"]), reverse=True), _digits(END), [], set()
    for chunk in chunks:
        if (chunk, behind) not in known:
            missing.add(behind)
            behind = _digits(END)
        chosen.append(known[chunk, behind])
        behind = chosen[-1].front
    if missing:
        return pd.DataFrame({"chunk": -1, "behind": sorted(missing), "state": 0, "missing": True})
    states = [0]
    for run in reversed(chosen):
        states.append(int(run.exits[states[-1]]))
    return pd.DataFrame({"chunk": chunks[::-1], "behind": [r.behind for r in reversed(chosen)], "state": states[:-1], "missing": False})


def _run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks (.., turns, behind) with the costs in front and the last state for each first one."""
    for batch in batches:
        front, exits = [], []
        for turns, behind in zip(batch.column("turns").to_pylist(), batch.column("behind").to_pylist(), strict=True):
            costs = chunk_costs(turns, _costs(behind))
            front.append(_digits(costs[-1]))
            exits.append("".join(str(trace(turns, costs, s)[1]) for s in STATES))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("talk", "chunk", "behind")), pa.array(front, pa.string()), pa.array(exits, pa.string())], ["talk", "chunk", "behind", "front", "exits"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(talk, place, edits) for the turns of each chunk, and what has to follow a conversation's last one."""
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            talks, places, edits = [], [], []
            names = ("talk", "places", "turns", "behind", "state", "last")
            for talk, place, turns, behind, state, last in zip(*(batch.column(c).slice(first, 1000).to_pylist() for c in names), strict=True):
                done, state = trace(turns, chunk_costs(turns, _costs(behind)), state)
                if last and END[state]:
                    place, done = [*place, LAST], [*done, "IuIa" if state == 1 else "Ia"]
                talks += [talk] * len(place)
                places += place
                edits += done
            yield pa.RecordBatch.from_arrays([pa.array(talks, pa.string()), pa.array(places, pa.int64()), pa.array(edits, pa.string())], ["talk", "place", "edits"])


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """(talk, place, edits) of turns (talk, place, turn): the conversation's name, a number that gives the order, the turn's letter."""
    one = F.struct("place", "turn")
    chunks = turns.groupBy("talk", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(F.array_sort(F.collect_list(one)).alias("rows"))
    chunks = chunks.select("talk", "chunk", F.col("rows.place").alias("places"), F.array_join("rows.turn", "").alias("turns")).checkpoint()
    ends = chunks.groupBy("talk").agg(F.max("chunk").alias("chunk"), (F.count("*") > 1).alias("cut"))
    cut = chunks.join(ends.filter("cut").select("talk"), "talk", "left_semi").select("talk", "chunk", "turns").checkpoint()
    run = lambda rows: rows.select("talk", "chunk", "turns", "behind").mapInArrow(_run, "talk string, chunk long, behind string, front string, exits string")
    runs = run(cut.withColumn("behind", F.lit(_digits(END)))).checkpoint()
    while True:
        # Every pass tries costs that a conversation hasn't seen on all its chunks; there are only a few different ones.
        plan = runs.groupBy("talk").applyInPandas(lambda key, rows: _stitch(rows).assign(talk=key[0]), "talk string, chunk long, behind string, state int, missing boolean").checkpoint()
        missing = plan.filter("missing").select("talk", "behind")
        if missing.isEmpty():
            break
        runs = runs.unionByName(run(cut.join(missing, "talk"))).checkpoint()
    plan = plan.select("talk", "chunk", "behind", "state")
    planned = chunks.join(plan, ["talk", "chunk"], "left").join(ends.select("talk", "chunk", F.lit(True).alias("last")), ["talk", "chunk"], "left")
    planned = planned.select("talk", "places", "turns", F.coalesce("behind", F.lit(_digits(END))).alias("behind"), F.coalesce("state", F.lit(0)).alias("state"), F.coalesce("last", F.lit(False)).alias("last"))
    return planned.mapInArrow(_edit, "talk string, place long, edits string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with what happens to it, and the turns that are put in: the edits that cost least.

    `turns` has conv_id, turn, role and text; other columns are ignored. The result has conv_id, place and step (the
    order within a conversation), turn, was (the role before), role, text, fault and edit. A repaired conversation
    is its rows whose edit isn't D. Edits are K (keep), R (other role, costs 2), D (delete, 3) and I (insert an empty
    turn, 2); a text that breaks off costs 1 if it stays. Among equally cheap ones the edits that come first in the
    alphabet are taken. Faults are blank (nothing but ASCII white space), duplicate (role and text came before) and
    truncated (the text doesn't end with a full stop, exclamation or question mark); the first that applies counts.

    Turns go in order of `turn`, null first. Those that share one go by role, the first 64 characters of the text, and
    a checksum of it. A null role or text counts as a single space. Rows without conv_id form one conversation. An
    empty table gives an empty result.
    """
    checkpoint_root(turns.sparkSession)
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled)
    talk = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))  # never null
    rows = rows.select("*", talk.alias("talk"), F.xxhash64("text").alias("sum"), F.monotonically_increasing_id().alias("row"))
    # The row's number spreads repeated rows over partitions; equal rows may change places.
    order = ["conv_id", "turn", "role", F.left("text", F.lit(64)), "sum", "row"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("sum", "row").checkpoint()
    rows = rows.withColumn("place", F.monotonically_increasing_id())
    said = F.rtrim("text", F.lit(WHITE))
    first = rows.groupBy("talk", F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)).agg(F.min("place").alias("place"))
    fault = F.when(F.length("said") == 0, "blank").when(F.col("new").isNull(), "duplicate").when(~F.right("said", F.lit(1)).isin(".", "!", "?"), "truncated")
    marked = rows.select("talk", "place", F.left("role", F.lit(1)).alias("initial"), F.right(said, F.lit(1)).alias("said"))
    marked = marked.join(first.select("place", F.lit(True).alias("new")), "place", "left").select("talk", "place", "initial", fault.alias("fault")).checkpoint()
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    open_turns = marked.filter("fault is null or fault = 'truncated'").select("talk", "place", F.when(F.col("fault").isNull(), letter).otherwise(F.upper(letter)).alias("turn"))
    edits = cheapest_edits(open_turns).checkpoint()

    ids = rows.select("talk", "conv_id").distinct()
    behind = edits.filter(F.col("place") == LAST).join(ids, "talk").select("conv_id", "place", F.lit(None).cast("long").alias("turn"), F.lit("").alias("was"), F.lit("").alias("text"), F.lit(None).cast("string").alias("fault"), "edits")
    rows = rows.join(marked.select("place", "fault"), "place").join(edits.select("place", "edits"), "place", "left")
    rows = rows.select("conv_id", "place", "turn", F.col("role").alias("was"), "text", "fault", F.coalesce("edits", F.lit("D")).alias("edits"))
    steps = F.posexplode(F.regexp_extract_all("edits", F.lit("[IR][ua]|[KD]"), F.lit(0))).alias("step", "edit")
    rows = rows.unionByName(behind).select("*", steps)
    put_in = F.col("edit").startswith("I")
    role = F.when(F.length("edit") == 1, F.col("was")).when(F.right("edit", F.lit(1)) == "u", ROLES["u"]).otherwise(ROLES["a"])
    only_own = lambda c: F.when(~put_in, F.col(c)).alias(c)
    return rows.select("conv_id", "place", "step", only_own("turn"), only_own("was"), role.alias("role"), F.when(put_in, "").otherwise(F.col("text")).alias("text"), only_own("fault"), F.left("edit", F.lit(1)).alias("edit"))


COSTS = {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}
DIGEST = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _digest(rows: Iterator[tuple]) -> tuple:
    """The counts, edits and digest of one conversation's rows, which are read one by one."""
    faults, turns, audit, text = {"blank": 0, "duplicate": 0, "truncated": 0}, None, [], hashlib.sha256()
    last, illegal, cost, written = None, 0, 0, False
    for turn, was, role, said, fault, edit in rows:
        audit.append(edit)
        cost += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            text.update(("\n" * written + f"{role}:{said}").encode())
            written = True
        if edit == "I":
            continue
        if fault:
            faults[fault] += 1
        illegal += last is not None and last + was[:1] not in ("su", "ua", "au")
        last = was[:1]
        if turn is not None:
            low, high, n = turns or (turn, turn, 1)
            turns = low, turn, n + (turn != high)
    gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
    return gaps, *faults.values(), illegal, cost, "".join(audit), text.hexdigest()


def repair_digests(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of `conversations`, from the result of `repair_conversations`.

    gaps (missing numbers between the first and the last turn), blank, duplicate, truncated (turns with that fault),
    illegal (neighbours whose roles can't follow one another), cost and audit (of the edits), repaired_sha256 (of
    `role:text` lines). Conversations without turns have zeros, an empty audit and the digest of an empty text. The
    turns of one conversation are read in order by one task, one at a time.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "turn", "was", "role", "text", "fault", "edit"]
    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select(columns)
    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}.get(kind)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for first in range(0, batch.num_rows, 1000) for row in zip(*(c.to_pylist() for c in batch.slice(first, 1000).columns), strict=True))
        names, types = ["conv_id", *(c.split()[0] for c in DIGEST.split(", "))], [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
        ready: list[tuple] = []
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready, strict=True), types, strict=True)], names)
        for conv_id, own in groupby(each, key=lambda row: row[0]):
            ready.append((conv_id, *_digest(row[1:] for row in own)))
            if len(ready) == 1000:
                yield flush()
                ready.clear()
        if ready:
            yield flush()

    digests = rows.mapInArrow(read, f"conv_id {kind}, {DIGEST}").withColumnRenamed("conv_id", "id")
    joined = conversations.select("conv_id").distinct().join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
