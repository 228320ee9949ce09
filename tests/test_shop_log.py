"""The shop's combined history equals a model that applies one command at a time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from orchard.operators import checkout
from orchard.operators.shop_log import replay_shop_log
from orchard.plans import shop
from tests.conftest import data_dir
from tests.test_catalogue_upkeep import _WS, _price, _stock
from tests.test_checkout import _lines, _whole


def in_order(source, rows):
    """(time, source, seq, row) with the latest time so far."""
    top = None
    for row in sorted(set(rows)):
        top = row[1] if top is None else max(top, row[1])
        yield top, source, row[0], row


def model(products, roles, changes, requests):
    """Outcomes by (source, seq), order lines, and the closing catalogue."""
    shelf = {p[0]: list(p[1:]) for p in products}
    added, out, sold = [], {}, {}
    for _, source, seq, row in sorted([*in_order(0, changes), *in_order(1, requests)], key=lambda c: c[:3]):
        if source == 0:
            _, _, user, kind, pid, name, price, stock = row
            price, stock = _price(price), _stock(stock)
            if roles.get(user) != "owner":
                out[source, seq] = "forbidden", None
            elif kind != "delete" and (not _WS.sub("", name or "") or price is None or stock is None):
                out[source, seq] = "invalid", None
            elif kind != "create" and (pid not in shelf or pid in added):
                out[source, seq] = "not_found", None
            else:
                out[source, seq] = None, None
                if kind == "delete":
                    shelf[pid][3] = False
                elif kind == "update":
                    shelf[pid][:3] = name, price, stock
                else:
                    key = _WS.sub("", name)
                    hits = [p for p in [*sorted(set(shelf) - set(added)), *added] if _WS.sub("", shelf[p][0]).lower() == key.lower()]
                    if not hits:
                        added.append(f"new {seq}")
                        hits = added[-1:]
                    shelf[hits[0]] = [key, price, stock, True]
            continue
        _, _, user, body = row
        lines, reason, used = _lines(body), None, {}
        if roles.get(user) == "owner":
            reason = "forbidden"
        elif lines is None:
            reason = "empty"
        else:
            for line in lines:
                pid = line.get("id") if isinstance(line, dict) else None
                pid = pid if isinstance(pid, str) or pid is None else str(pid)
                n = _whole(line.get("quantity")) if isinstance(line, dict) else None
                if not pid or n is None:
                    reason = "invalid_quantity"
                elif pid not in shelf:
                    reason = "not_found"
                elif shelf[pid][2] - used.get(pid, 0) < n:
                    reason = "insufficient_stock"
                else:
                    used[pid] = used.get(pid, 0) + n
                    continue
                break
        if reason:
            out[source, seq] = reason, None
            continue
        out[source, seq] = None, sum((shelf[p][1] * n for p, n in used.items()), Decimal(0))
        for pid, n in used.items():
            shelf[pid][2] -= n
            sold[seq, pid] = n, shelf[pid][0], shelf[pid][1]
    return out, sold, shelf


def check(outcomes, items, products, want):
    out, sold, shelf = want
    source = {"catalogue_changes": 0, "checkout_requests": 1}
    found = {(source[r["source"]], r["seq"]): (r["reason"], r["total_amount"]) for r in outcomes.collect()}
    assert found == out
    assert all((r["status"] == "accepted") == (r["reason"] is None) for r in outcomes.collect())
    total = {}
    for r in items.collect():
        key = r["product_id"], r["name"], r["price_at_purchase"]
        total[key] = total.get(key, 0) + r["quantity"]
    expected = {}
    for (_, pid), (n, name, price) in sold.items():
        expected[pid, name, price] = expected.get((pid, name, price), 0) + n
    assert total == expected
    # Ids of added products are free; the rest must agree.
    rows = {r["product_id"]: tuple(r)[1:] for r in products.select("product_id", "name", "price", "stock", "is_active").collect()}
    assert sorted(v for k, v in rows.items() if k not in shelf) == sorted(tuple(v) for k, v in shelf.items() if k not in rows)
    assert {k: v for k, v in rows.items() if k in shelf} == {k: tuple(v) for k, v in shelf.items() if k in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_model(spark, folder):
    base, con = data_dir(folder), duckdb.connect()
    read = lambda name, columns: con.execute(f"SELECT {columns} FROM '{base}/{name}.parquet'").fetchall()
    want = model(
        read("products", "product_id, name, price, stock, is_active"),
        dict(read("users", "user_id, role")),
        read("catalogue_changes", "seq, ts, user_id, kind, product_id, name, price, stock"),
        read("checkout_requests", "seq, ts, user_id, body"),
    )
    outcomes = shop.shop_log_replay(spark, base)
    out = outcomes.inputFiles()[0].split("/outcomes/")[0]
    written = lambda name: spark.read.parquet(f"{out}/{name}")
    check(outcomes, written("order_items"), written("products"), want)
    assert written("orders").count() == outcomes.filter("source = 'checkout_requests' and status = 'accepted'").count()


def test_restock_price_and_new_product(spark):
    """Made-up commands: stock runs out, comes back at another price, and a late row keeps its place in its log."""
    at = lambda minute: dt.datetime(2025, 5, 1, 12, minute)
    products = [("p", "Pear", Decimal("2.00"), 3, True), ("q", "Fig", Decimal("1.00"), 0, False)]
    users = [(1, "owner"), (2, "customer")]
    body = lambda pid, n: f'{{"items": [{{"id": "{pid}", "quantity": {n}}}]}}'
    requests = [(1, at(1), 2, body("p", 3)), (2, at(2), 2, body("p", 1)), (3, at(9), 2, body("p", 4)), (4, at(3), 2, body("p", 1)), (5, at(20), 2, body("q", 1))]
    changes = [(1, at(9), 1, "update", "p", " Pear", "2.50", "5"), (2, at(4), 1, "create", None, " fig ", "3", "1"), (3, at(9), 1, "create", None, "Plum", "4", "7"), (4, at(30), 1, "delete", "p", None, None, None)]
    frames = [
        spark.createDataFrame(products, "product_id string, name string, price decimal(18,2), stock int, is_active boolean"),
        spark.createDataFrame(changes, "seq long, ts timestamp, user_id long, kind string, product_id string, name string, price string, stock string"),
        spark.createDataFrame(requests, "seq long, ts timestamp, user_id long, body string"),
        spark.createDataFrame(users, "user_id long, role string"),
    ]
    result = replay_shop_log(*frames)
    want = model(products, dict(users), changes, requests)
    assert [want[0][1, i][0] for i in range(1, 6)] == [None, "insufficient_stock", None, None, None]
    check(result["outcomes"], result["order_items"], result["products"], want)


def test_long_history_with_restocks(spark, monkeypatch):
    """Made-up requests for far more than each delivery brings: settled in stretches, and late ones skip the early rounds."""
    monkeypatch.setattr(checkout, "FIRST_STRETCH", 40)
    seen, one_pass = [], checkout._allocation_pass
    monkeypatch.setattr(checkout, "_allocation_pass", lambda demand, *a: seen.append(demand.count()) or one_pass(demand, *a))
    at = lambda second: dt.datetime(2025, 5, 1, 12) + dt.timedelta(seconds=second)
    products = [(f"p{i}", f"Pear {i}", Decimal("2.00"), 5 + i, True) for i in range(6)]
    users = [(1, "owner"), (2, "customer")]
    line = lambda i, k: f'{{"id": "p{(i * k + k) % 6}", "quantity": {1 + i % 3}}}'
    requests = [(i, at(i), 2, f'{{"items": [{line(i, 1)}, {line(i, 2)}]}}') for i in range(600)]
    changes = [(i, at(100 * i), 1, "update", f"p{i}", f"Pear {i}", "2.50", "9") for i in range(1, 6)]
    frames = [
        spark.createDataFrame(products, "product_id string, name string, price decimal(18,2), stock int, is_active boolean"),
        spark.createDataFrame(changes, "seq long, ts timestamp, user_id long, kind string, product_id string, name string, price string, stock string"),
        spark.createDataFrame(requests, "seq long, ts timestamp, user_id long, body string"),
        spark.createDataFrame(users, "user_id long, role string"),
    ]
    result = replay_shop_log(*frames)
    check(result["outcomes"], result["order_items"], result["products"], model(products, dict(users), changes, requests))
    assert 0 < sum(seen) < 600  # half of the lines
