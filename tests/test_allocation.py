"""Stock allocation settles long chains of requests that wait for each other in few passes."""

from __future__ import annotations

import random

import pytest

from orchard.operators import checkout

LINES = "seq long, pos int, product_id string, quantity long, error string, stock long"


def _chain(n):
    """Each request wants the last unit of two products, one of them also wanted by the request before it."""
    return [(i, p, f"p{i + p:03}", 1, None, 1) for i in range(n) for p in (0, 1)]


@pytest.mark.parametrize("few_rows", [checkout.FEW_ROWS, 0])
def test_chain_equals_one_at_a_time(spark, monkeypatch, few_rows):
    monkeypatch.setattr(checkout, "FEW_ROWS", few_rows)
    decided = checkout.allocate_stock(spark.createDataFrame(_chain(12), LINES))
    assert {r["seq"]: r["accepted"] for r in decided.collect()} == {i: i % 2 == 0 for i in range(12)}


def test_chain_takes_fewer_checkpoints_than_rounds(spark, monkeypatch):
    calls, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a, **k: calls.append(1) or checkpoint(df, *a, **k))
    n = 24
    decided = checkout.allocate_stock(spark.createDataFrame(_chain(n), LINES))
    assert decided.filter("accepted").count() == n // 2
    assert 0 < len(calls) < n


@pytest.mark.parametrize("first_stretch", [checkout.FIRST_STRETCH, 1, 100])
def test_long_log_equals_one_at_a_time(spark, monkeypatch, first_stretch):
    """Made-up requests for far more than there is, settled in one stretch or in many."""
    monkeypatch.setattr(checkout, "FIRST_STRETCH", first_stretch)
    draw = random.Random(5)
    stock = {f"p{i}": draw.randrange(40) for i in range(12)}
    wants = {seq: {p: draw.randint(1, 4) for p in draw.sample(sorted(stock), draw.randint(1, 3))} for seq in range(0, 3000, 10)}
    rows = [(seq, pos, p, q, None, stock[p]) for seq, want in wants.items() for pos, (p, q) in enumerate(want.items())]
    left, expected = dict(stock), {}
    for seq, want in wants.items():
        expected[seq] = all(q <= left[p] for p, q in want.items())
        if expected[seq]:
            left.update({p: left[p] - q for p, q in want.items()})
    decided = checkout.allocate_stock(spark.createDataFrame(rows, LINES))
    assert {r["seq"]: r["accepted"] for r in decided.collect()} == expected


def test_late_requests_skip_the_rounds_of_early_ones(spark, monkeypatch):
    """Once stock has run out, later requests fail at sight: the rounds see fewer rows than the log has."""
    monkeypatch.setattr(checkout, "FIRST_STRETCH", 50)
    seen, one_pass = [], checkout._allocation_pass
    monkeypatch.setattr(checkout, "_allocation_pass", lambda demand, *a: seen.append(demand.count()) or one_pass(demand, *a))
    rows = [(i, p, f"p{(i + p) % 20:02}", 1 + i % 3, None, 9) for i in range(1600) for p in (0, 1)]
    decided = checkout.allocate_stock(spark.createDataFrame(rows, LINES))
    assert 0 < decided.filter("accepted").count() < 180
    assert 0 < sum(seen) < len(rows) / 2


def test_only_numbers_travel_with_the_lines(spark, monkeypatch):
    """Long ids and names stay with the catalogue until something is sold, so that a long log moves little data."""
    seen, settle = [], checkout.allocate_stock
    monkeypatch.setattr(checkout, "allocate_stock", lambda lines, *a: seen.append(dict(lines.dtypes)) or settle(lines, *a))
    products = spark.createDataFrame([("pear-id", "Pear", 3), ("fig-id", "Fig", 1)], "product_id string, name string, stock int")
    products = products.selectExpr("product_id", "name", "cast(2 as decimal(18,2)) price", "stock", "true is_active")
    body = lambda *lines: '{"items": [%s]}' % ", ".join('{"id": "%s", "quantity": %d}' % line for line in lines)
    # Made-up requests: the second one's own lines exceed what the first leaves.
    bodies = [body(("pear-id", 1)), body(("fig-id", 1), ("pear-id", 1), ("pear-id", 2)), body(("fig-id", 1)), body(("none", 1))]
    requests = spark.createDataFrame(list(enumerate(bodies)), "seq long, body string").selectExpr("seq", "timestamp '2025-01-01' ts", "null user_id", "body")
    placed = checkout.place_orders(requests, products, spark.createDataFrame([], "user_id long, username string, role string"))
    got = {r["seq"]: (r["reason"], r["failed_pos"]) for r in placed["outcomes"].collect()}
    assert got == {0: (None, None), 1: ("insufficient_stock", 2), 2: (None, None), 3: ("not_found", 0)}
    assert {(r["product_id"], r["name"], r["quantity"]) for r in placed["order_items"].collect()} == {("pear-id", "Pear", 1), ("fig-id", "Fig", 1)}
    assert {r["product_id"]: r["stock"] for r in placed["products"].collect()} == {"pear-id": 2, "fig-id": 0}
    assert [column for column, kind in seen[0].items() if kind == "string"] == ["error"]


def test_one_checkpoint_a_pass(spark, monkeypatch):
    """A pass drops what the pass before has settled in its own step, so long chains cost fewer steps."""
    saved, passes, frame, one_pass = [], [], type(spark.range(1)), checkout._allocation_pass
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a, **k: saved.append(1) or checkpoint(df, *a, **k))
    monkeypatch.setattr(checkout, "_allocation_pass", lambda *a: passes.append(1) or one_pass(*a))
    n = 20
    decided = checkout.allocate_stock(spark.createDataFrame(_chain(n), LINES))
    assert {r["seq"]: r["accepted"] for r in decided.collect()} == {i: i % 2 == 0 for i in range(n)}
    assert len(passes) > 1
    assert len(saved) <= len(passes) + 5  # the others hold the demand, the stretch, what is open in it, what fits, and the result
