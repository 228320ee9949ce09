"""Repeated orders and the catalogue's history equal models that go one step at a time."""

from __future__ import annotations

from decimal import Decimal

import duckdb
import pytest

from orchard.operators import reorders
from orchard.plans import shop
from tests.conftest import data_dir
from tests.test_catalogue_upkeep import _WS, _price, _stock


def repeat_model(orders, items, products, roles):
    """Outcomes by user, and the closing stock."""
    shelf = {p: [price, stock] for p, _, price, stock, active in products if active}
    latest = {}
    for order, user, at in sorted(orders, key=lambda o: o[0], reverse=True):
        if roles.get(user) == "customer" and (user not in latest or at >= latest[user][0]):
            latest[user] = at, order
    lines = {}
    for order, _, pid, paid, n in sorted(items):
        if n >= 1:
            lines.setdefault(order, []).append((pid, paid, n))
    out = {}
    for user, (_, order) in sorted(latest.items(), key=lambda c: c[1]):
        wanted, total, changed = {}, Decimal(0), False
        for pid, paid, n in lines.get(order, ()):
            price, left = shelf.get(pid, (None, 0))
            if left <= 0:
                changed = True
                continue
            changed |= price != paid or n > left
            wanted[pid] = wanted.get(pid, 0) + min(n, left)
            total += price * min(n, left)
        if not wanted:
            out[user] = order, "unavailable", changed, None
        elif any(n > shelf[p][1] for p, n in wanted.items()):
            out[user] = order, "rejected", changed, None
        else:
            for p, n in wanted.items():
                shelf[p][1] -= n
            out[user] = order, "accepted", changed, total
    return out, {p: stock for p, (_, stock) in shelf.items()}


def outcomes_by_user(rows):
    return {r["user_id"]: (r["order_id"], r["status"], r["changed"], r["total_amount"]) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_orders_equal_model(spark, folder):
    base = data_dir(folder)
    read = lambda columns, table: duckdb.sql(f"SELECT {columns} FROM '{base}/{table}.parquet'").fetchall()
    want, _ = repeat_model(
        read("order_id, user_id, created_at", "shop_orders"), read("order_id, pos, product_id, price_at_purchase, quantity", "order_items"),
        read("product_id, name, price, stock, is_active", "products"), dict(read("user_id, role", "users")),
    )
    assert outcomes_by_user(shop.reorder_checkout(spark, base).collect()) == want


def test_repeated_lines_compete_for_little_stock(spark):
    """Made-up orders: every customer asks for scarce goods, many of them on two lines."""
    n = 60
    products = [(f"p{i}", f"fruit {i}", Decimal(i + 1), (7 * i) % 40, i != 3) for i in range(6)]
    orders = [(f"o{u:03}", u, u % 50) for u in range(n)] + [("o000b", 0, 0), ("guest", None, 99)]
    items = [(f"o{u:03}", pos, f"p{(u * 5 + pos // 2 * (u % 3)) % 7}", Decimal(2), (u + 3 * pos) % 6) for u in range(n - 1) for pos in range(4)]
    users = [(u, "owner" if u == 5 else "customer") for u in range(n)]
    want, stock = repeat_model(orders, items, products, dict(users))
    assert {s for _, s, _, _ in want.values()} == {"accepted", "rejected", "unavailable"}

    day = "timestamp_seconds(at) as created_at"
    result = reorders.repeat_latest_orders(
        spark.createDataFrame(orders, "order_id string, user_id long, at long").selectExpr("order_id", "user_id", day),
        spark.createDataFrame(items, "order_id string, pos int, product_id string, price_at_purchase decimal(18,2), quantity int").selectExpr("*", "'old' as name"),
        spark.createDataFrame(products, "product_id string, name string, price decimal(18,2), stock int, is_active boolean"),
        spark.createDataFrame(users, "user_id long, role string"), "2025-01-01",
    )
    assert outcomes_by_user(result["outcomes"].collect()) == want
    closing = {r["product_id"]: r["stock"] for r in result["products"].collect()}
    assert {p: closing[p] for p in stock} == stock
    placed = {r["order_id"] for r in result["orders"].collect()}
    sold = result["order_items"].collect()
    assert len(placed) == sum(s == "accepted" for _, s, _, _ in want.values()) and {r["order_id"] for r in sold} == placed
    assert sum(r["price_at_purchase"] * r["quantity"] for r in sold) == sum(t or 0 for *_, t in want.values())
    told = {r["order_id"] for r in result["notices"].collect()}
    assert told == {order for order, _, changed, _ in want.values() if changed}


def history_model(base):
    """Versions as (product, seq, name, price, stock, active, from, to); added products are called by their first seq."""
    read = lambda columns, table: duckdb.sql(f"SELECT {columns} FROM '{base}/{table}.parquet'").fetchall()
    shelf = {p[0]: list(p[1:]) for p in read("product_id, name, price, stock, is_active", "products")}
    owners = {u for u, role in read("user_id, role", "users") if role == "owner"}
    versions = {p: [[None, *state, None, None]] for p, state in shelf.items()}
    added, clock = [], None
    for seq, ts, user, kind, pid, name, price, stock in sorted(read("seq, epoch_us(ts), user_id, kind, product_id, name, price, stock", "catalogue_changes")):
        clock = ts if clock is None else max(clock, ts)
        price, stock = _price(price), _stock(stock)
        if user not in owners or kind != "delete" and (not _WS.sub("", name or "") or price is None or stock is None):
            continue
        if kind == "create":
            name = _WS.sub("", name)
            hits = [p for p in [*sorted(set(shelf) - set(added)), *added] if _WS.sub("", shelf[p][0]).lower() == name.lower()]
            if not hits:
                hits = [f"new {seq}"]
                added += hits
            pid = hits[0]
            shelf[pid] = [name, price, stock, True]
        elif pid not in shelf or pid in added:
            continue
        elif kind == "update":
            shelf[pid][:3] = name, price, stock
        else:
            shelf[pid][3] = False
        if versions.setdefault(pid, []):
            versions[pid][-1][-1] = clock
        versions[pid].append([seq, *shelf[pid], clock, None])
    return {(p, *v) for p, vs in versions.items() for v in vs}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_history_equals_model(spark, folder):
    base = data_dir(folder)
    df = shop.catalogue_history(spark, base)
    rows = df.selectExpr("product_id", "seq", "name", "price", "stock", "is_active", "unix_micros(valid_from)", "unix_micros(valid_to)").collect()
    first = {}
    for r in rows:
        first[r[0]] = min(first.get(r[0], float("inf")), -1 if r[1] is None else r[1])
    got = {(r[0] if first[r[0]] == -1 else f"new {first[r[0]]}", *r[1:]) for r in rows}
    assert len(rows) == len(got)
    assert got == history_model(base)
