"""Cart command jobs equal a plain-Python model that applies each user's commands one at a time."""

from __future__ import annotations

import random
import re
from decimal import Decimal

import duckdb
import pytest
from orchard.plans import shop
from tests.conftest import data_dir, normalized_rows

_WS = re.compile(r"^\s+|\s+$")


def _whole(v):
    if v is None:
        return None
    s = _WS.sub("", v)
    m = re.fullmatch(r"[+-]?(\d+)(\.0*)?", s)
    if not m:
        return None
    n = int(m.group(1)) * (-1 if s.startswith("-") else 1)
    return n if 1 <= n <= 2**31 - 1 else None


def _load(folder):
    con = duckdb.connect()
    products = con.execute(f"SELECT product_id, name, price, stock, is_active FROM '{folder}/products.parquet'").fetchall()
    active = {p[0]: p for p in products if p[4]}
    cmds = con.execute(
        f"SELECT DISTINCT seq, user_id, op, product_id, product_name, quantity, confirmed FROM '{folder}/cart_commands.parquet' ORDER BY seq"
    ).fetchall()
    return active, cmds


def _start(spark, folder):
    carts = {}
    rows = shop.latest_carts(spark, folder).filter("valid").orderBy("user_id", "pos").collect()
    for r in rows:
        carts.setdefault(r["user_id"], []).append([r["product_id"], r["name"], r["price"], r["quantity"]])
    return carts


def _exact(active, pid, name):
    t = _WS.sub("", pid or "")
    if t:
        return t if t in active else None
    m = _WS.sub("", name or "").lower()
    if not m:
        return None
    hits = sorted((p[1].encode(), p[0]) for p in active.values() if p[1].lower() == m)
    return hits[0][1] if hits else None


def _fuzzy(active, pid, name):
    t = _WS.sub("", pid or "")
    m = _WS.sub("", name or "").lower()
    best = None
    for p in active.values():
        ln = p[1].lower()
        if t and p[0] == t:
            tier = 1
        elif _WS.sub("", ln) == m:
            tier = 2
        elif m and m in ln:
            tier = 3
        elif m and ln in m:
            tier = 4
        else:
            continue
        k = (tier, p[1].encode(), p[0])
        best = k if best is None or k < best else best
    return best[2] if best else None


def _rows(carts):
    out = []
    for u, lines in carts.items():
        for pos, (pid, name, price, q) in enumerate(lines):
            out.append((u, pos, pid, name, price, q))
    return out


def add_model(active, cmds, carts):
    for seq, u, op, pid, name, qty, _c in cmds:
        if op != "add":
            continue
        a = _whole(qty)
        if a is None:
            continue
        m = _exact(active, pid, name)
        if m is None:
            continue
        lines = carts.setdefault(u, [])
        first = next((l for l in lines if l[0] == m), None)
        e = first[3] if first else 0
        f = min(e + a, active[m][3])
        if f <= 0:
            continue
        if first:
            first[1:] = [active[m][1], active[m][2], f]
        else:
            lines.append([m, active[m][1], active[m][2], f])
    return carts


def remove_model(active, cmds, carts):
    for seq, u, op, pid, name, qty, _c in cmds:
        if op != "remove":
            continue
        m = _fuzzy(active, pid, name)
        if m is None:
            continue
        lines = carts.setdefault(u, [])
        i = next((i for i, l in enumerate(lines) if l[0] == m), None)
        if i is None:
            continue
        a = _whole(qty)
        if a is None or lines[i][3] - a <= 0:
            del lines[i]
        else:
            lines[i][1:] = [active[m][1], active[m][2], lines[i][3] - a]
    return carts


def set_model(active, cmds, carts):
    for seq, u, op, pid, name, qty, conf in cmds:
        if op != "set" or pid not in active:
            continue
        digits = re.sub(r"[^0-9]", "", qty or "")
        lines = carts.setdefault(u, [])
        if not digits:
            if conf:
                lines[:] = [l for l in lines if l[0] != pid]
            continue
        q = min(int(digits), active[pid][3])
        if q <= 0:
            lines[:] = [l for l in lines if l[0] != pid]
            continue
        hit = False
        for l in lines:
            if l[0] == pid:
                l[1:] = [active[pid][1], active[pid][2], q]
                hit = True
        if not hit:
            lines.append([pid, active[pid][1], active[pid][2], q])
    return carts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,model", [("add_to_carts", add_model), ("remove_from_carts", remove_model),
                                       ("set_cart_quantities", set_model)])
def test_cart_job_equals_model(spark, folder, job, model):
    base = data_dir(folder)
    active, cmds = _load(base)
    want = _rows(model(active, cmds, _start(spark, base)))
    got = getattr(shop, job)(spark, base).collect()
    assert normalized_rows(got) == normalized_rows(want)
