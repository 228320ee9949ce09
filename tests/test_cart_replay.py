"""Mixed cart commands equal a plain-Python model that applies them one at a time; long logs equal a plain loop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orchard.functions.quantities import TOP, running_quantity, step
from orchard.plans import shop
from tests.conftest import data_dir, normalized_rows
from tests.test_cart_commands import _load, _rows, _start, add_model, remove_model, set_model


def one_line_each(carts):
    """Repeated lines of a product joined into its first line."""
    for user, lines in carts.items():
        first = {}
        for line in lines:
            if line[0] in first:
                first[line[0]][3] += line[3]
            else:
                first[line[0]] = line
        carts[user] = list(first.values())
    return carts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_model(spark, folder):
    base = data_dir(folder)
    active, commands = _load(base)
    carts = one_line_each(_start(spark, base))
    apply = {"set": set_model, "add": add_model, "remove": remove_model}
    for command in commands:
        user, op = command[1], command[2]
        if op == "clear":
            carts[user] = []
        elif op in apply and user is not None:
            apply[op](active, [command], carts)
    got = shop.cart_command_replay(spark, base).collect()
    assert len(got) > 0
    assert normalized_rows(got) == normalized_rows(_rows(carts))


def test_long_logs_equal_a_loop(spark):
    rng = random.Random(5)
    rows, want = [], set()
    for key, every in (("busy", 1), ("calm", 997)):
        x = 0
        for seq in range(0, 70_000, every):
            add, low, high = rng.choice([(rng.randint(1, 9), 0, 20), (-rng.randint(1, 9), 0, TOP), (0, 7, 7), (10**9, 0, TOP)])
            before, x = x, min(max(x + add, low), high)
            rows.append((key, seq, add, low, high))
            want.add((key, seq, before, x))
    steps = spark.createDataFrame(rows, "key string, seq long, a long, l long, h long")
    got = running_quantity(steps.select("key", "seq", step(F.col("a"), F.col("l"), F.col("h")).alias("step")), ["key"], "seq")
    assert {tuple(r) for r in got.collect()} == want
