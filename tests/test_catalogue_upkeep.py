"""Catalogue commands applied as a whole-table plan equal applying them one at a time."""

from __future__ import annotations

import re
from decimal import Decimal

import duckdb
import pytest

from orchard.plans import shop
from tests.conftest import data_dir

_WS = re.compile(r"^\s+|\s+$")


def _price(t):
    s = _WS.sub("", t or "")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", s):
        return None
    v = Decimal(s)
    return v.quantize(Decimal("0.01")) if v > 0 else None


def _stock(t):
    s = _WS.sub("", t or "")
    m = re.fullmatch(r"[+-]?(\d+)(\.0*)?", s)
    if not m:
        return None
    n = int(m.group(1)) * (-1 if s.startswith("-") else 1)
    return n if 0 <= n <= 2**31 - 1 else None


def model(folder):
    con = duckdb.connect()
    prods = {r[0]: list(r) for r in con.execute(f"SELECT product_id, name, price, stock, is_active FROM '{folder}/products.parquet'").fetchall()}
    owners = {r[0] for r in con.execute(f"SELECT user_id FROM '{folder}/users.parquet' WHERE role = 'owner'").fetchall()}
    cmds = con.execute(f"SELECT seq, user_id, kind, product_id, name, price, stock FROM '{folder}/catalogue_changes.parquet' ORDER BY seq").fetchall()
    out, inserted = {}, 0
    for seq, uid, kind, pid, name, price, stock in cmds:
        if kind not in ("create", "update", "delete"):
            continue
        if uid not in owners:
            out[seq] = ("rejected", "forbidden", pid)
            continue
        if kind != "delete":
            p, s = _price(price), _stock(stock)
            if not _WS.sub("", name or "") or p is None or s is None:
                out[seq] = ("rejected", "invalid", pid)
                continue
        if kind == "create":
            key = _WS.sub("", name).lower()
            hits = sorted(k for k, v in prods.items() if _WS.sub("", v[1]).lower() == key)
            if hits:
                target = hits[0]
            else:
                inserted += 1
                target = f"~new{seq}"
                prods[target] = [target, None, None, None, True]
            prods[target][1:] = [_WS.sub("", name), p, s, True]
            out[seq] = ("accepted", None, target)
        elif pid not in prods or pid.startswith("~new"):
            out[seq] = ("rejected", "not_found", pid)
        elif kind == "update":
            prods[pid][1:4] = [name, p, s]
            out[seq] = ("accepted", None, pid)
        else:
            prods[pid][4] = False
            out[seq] = ("accepted", None, pid)
    return out, prods


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_catalogue_upkeep_equals_model(spark, folder):
    base = data_dir(folder)
    want, prods = model(base)
    got = {r["seq"]: (r["status"], r["reason"], r["product_id"]) for r in shop.catalogue_upkeep(spark, base).collect()}
    new_ids = {}
    for seq, (st, reason, pid) in want.items():
        g = got[seq]
        if pid and pid.startswith("~new"):
            new_ids.setdefault(pid, g[2])
            assert g[:2] == (st, reason) and g[2] == new_ids[pid]
        else:
            assert g == (st, reason, pid), (seq, g, (st, reason, pid))
    assert len(got) == len(want)
