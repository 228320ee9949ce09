"""Jobs that replay the session log equal a plain-Python replay in seq order."""

from __future__ import annotations

import json
import re

import duckdb
import pytest

from orchard.plans import shop
from tests.conftest import data_dir


def _cart(text):
    """A cart: text that is exactly one JSON array; anything else is not a cart."""
    try:
        v = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, list) else None


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _events(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT DISTINCT seq, ts, device_id, user_id, kind, role, cart_json FROM '{folder}/session_events.parquet' ORDER BY seq"
    ).fetchall()


def device_model(folder):
    account, device = {}, {}
    for seq, _ts, dev, uid, kind, role, cj in _events(folder):
        cart = _cart(cj)
        if kind == "edit" and cart is not None:
            device[dev] = cart
        elif kind == "logout" and cart is not None:
            device[dev] = cart
            if uid is not None:
                account[uid] = cart
        elif kind == "sync" and cart is not None and uid is not None:
            account[uid] = cart
        elif kind == "login" and role == "customer":
            device[dev] = account.get(uid, [])
    rows = []
    for dev, cart in device.items():
        for pos, e in enumerate(cart):
            e = e if isinstance(e, dict) else {}
            rows.append((dev, pos, _text(e.get("id")), _text(e.get("quantity"))))
    return sorted(rows, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_device_carts_equal_replay(spark, folder):
    base = data_dir(folder)
    got = sorted((tuple(r) for r in shop.device_carts(spark, base).collect()), key=str)
    assert got == device_model(base)


def units(line) -> int | None:
    """The quantity of a valid cart line, else None."""
    if not isinstance(line, dict) or not line.get("id") or isinstance(line.get("quantity"), bool | None):
        return None
    text = str(line["quantity"]).strip()
    return int(float(text)) if re.fullmatch(r"[+]?\d+(\.0*)?", text) and float(text) >= 1 else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assistant_basket_is_last_sync_made_by_call_time(spark, folder):
    base = data_dir(folder)
    syncs = [(s, ts, u, _cart(cj)) for s, ts, _d, u, k, _r, cj in _events(base) if k == "sync" and u is not None]
    syncs = [x for x in syncs if x[3] is not None]
    con = duckdb.connect()
    calls = con.execute(f"SELECT seq, ts, user_id, message FROM '{base}/assistant_calls.parquet'").fetchall()
    got = {r["seq"]: json.loads(r["basket"]) for r in shop.build_assistant_context(spark, base).collect()}
    checked = 0
    for seq, ts, uid, msg in calls:
        if seq not in got:
            continue
        mine = [x for x in syncs if x[2] == uid and x[1] <= ts]
        best = max(mine, key=lambda x: x[0])[3] if mine else []
        assert [e["quantity"] for e in got[seq]] == [units(e) for e in best if units(e)]
        checked += bool(got[seq])
    assert checked > 0
