"""Checkout decisions equal a one-request-at-a-time model written in plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import duckdb
import pytest

from orchard.operators import checkout
from orchard.plans import shop
from orchard.sources.tables import SCHEMAS
from tests.conftest import data_dir

_WS = re.compile(r"^\s+|\s+$", re.UNICODE)


def _whole(v):
    """A valid quantity: a JSON number or decimal text equal to a whole number of at least 1."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return int(v) if float(v).is_integer() and v >= 1 and v <= 2**31 - 1 else None
    if isinstance(v, str):
        s = _WS.sub("", v)
        m = re.fullmatch(r"[+-]?(\d+)(\.0*)?", s)
        if not m:
            return None
        n = int(m.group(1)) * (-1 if s.startswith("-") else 1)
        return n if 1 <= n <= 2**31 - 1 else None
    return None


def _lines(body):
    try:
        obj = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    lines = obj.get("items")
    if lines is None:
        lines = obj.get("cart")
    return lines if isinstance(lines, list) and lines else None


def model(folder):
    con = duckdb.connect()
    products = {r[0]: [r[1], r[2]] for r in con.execute(
        f"SELECT product_id, price, stock FROM '{folder}/products.parquet'").fetchall()}
    roles = dict(con.execute(f"SELECT user_id, role FROM '{folder}/users.parquet'").fetchall())
    reqs = con.execute(f"SELECT DISTINCT seq, user_id, body FROM '{folder}/checkout_requests.parquet' ORDER BY seq").fetchall()
    out = {}
    for seq, uid, body in reqs:
        role = roles.get(uid)
        user = uid if role in ("customer", "owner") else None
        if role == "owner":
            out[seq] = (user, "rejected", "forbidden", None, None)
            continue
        lines = _lines(body)
        if lines is None:
            out[seq] = (user, "rejected", "empty", None, None)
            continue
        used, total, fail = {}, decimal.Decimal(0), None
        for pos, item in enumerate(lines):
            pid = item.get("id") if isinstance(item, dict) else None
            pid = None if pid is None else (pid if isinstance(pid, str) else json.dumps(pid))
            q = _whole(item.get("quantity")) if isinstance(item, dict) else None
            if not pid or q is None:
                fail = (pos, "invalid_quantity")
                break
            if pid not in products:
                fail = (pos, "not_found")
                break
            if products[pid][1] - used.get(pid, 0) < q:
                fail = (pos, "insufficient_stock")
                break
            used[pid] = used.get(pid, 0) + q
            total += products[pid][0] * q
        if fail:
            out[seq] = (user, "rejected", fail[1], fail[0], None)
        else:
            for pid, q in used.items():
                products[pid][1] -= q
            out[seq] = (user, "accepted", None, None, total)
    return out, {k: v[1] for k, v in products.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_checkout_equals_sequential_model(spark, folder):
    base = data_dir(folder)
    want, _ = model(base)
    got = {r["seq"]: (r["user_id"], r["status"], r["reason"], r["failed_pos"], r["total_amount"])
           for r in shop.checkout_orders(spark, base).collect()}
    assert len(got) == len(want)
    bad = [(s, got[s], want[s]) for s in sorted(want) if got[s] != want[s]]
    assert not bad, bad[:5]


def test_closing_stock_equals_model(spark):
    base = data_dir("sf0.01")
    _, stock = model(base)
    got = {r["product_id"]: r["stock_after"] for r in shop.decrement_stock(spark, base).collect()}
    assert got == stock


def test_carts_of_served_customers_are_cleared(spark, monkeypatch, tmp_path):
    """Made-up shop with more requests than stock: refused customers keep their carts, and late ones skip the early rounds."""
    monkeypatch.setattr(checkout, "FIRST_STRETCH", 40)
    seen, one_pass = [], checkout._allocation_pass
    monkeypatch.setattr(checkout, "_allocation_pass", lambda demand, *a: seen.append(demand.count()) or one_pass(demand, *a))
    n, now = 600, dt.datetime(2025, 5, 1, 12)
    stock = {f"p{i}": 5 + i for i in range(6)}
    wants = [{f"p{i % 6}": 1 + i % 3, f"p{(2 * i + 1) % 6}": 1} for i in range(n)]
    cart = json.dumps([{"id": "p0", "name": "Fig", "price": 1, "quantity": 1}])
    tables = {
        "products": [(p, "Fig", decimal.Decimal("1.00"), units, True) for p, units in stock.items()],
        "users": [(i, f"user {i}", "customer") for i in range(n)],
        "checkout_requests": [(i, now, i, json.dumps({"items": [{"id": p, "quantity": q} for p, q in want.items()]})) for i, want in enumerate(wants)],
        "cart_commands": [(1, now, n - 1, "clear", None, None, None, None)],
        "session_events": [(i, now, "phone", i, "sync", None, None, cart) for i in range(n)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = set(range(n - 1))
    for i, want in enumerate(wants):
        if all(q <= stock[p] for p, q in want.items()):
            stock.update({p: stock[p] - q for p, q in want.items()})
            kept.discard(i)
    assert {r["user_id"] for r in shop.clear_carts(spark, str(tmp_path)).collect()} == kept
    assert 0 < sum(seen) < n  # half of the lines
