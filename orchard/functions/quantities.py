"""Quantities that a log of commands raises, lowers and sets, each time within bounds.

Every command is a step ``x -> min(max(x + add, low), high)``. Two such steps in a row are again one, so a long log is
cut into blocks of consecutive commands, each block becomes one step, and the same is done to the blocks until one is
left per key. On the way back each block learns the quantity it begins with. No task ever holds more than ``FAN``
commands of a key, however long the key's log is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Quantities lie between 0 and TOP.
TOP = 2**31 - 1
FAN = 256


def step(add: Column | int, low: Column | int, high: Column | int) -> Column:
    """The step that adds, then keeps the result between ``low`` and ``high``."""
    return F.struct(*[_long(v).alias(n) for v, n in ((add, "add"), (low, "low"), (high, "high"))])


def _long(v: Column | int) -> Column:
    return (F.lit(v) if isinstance(v, int) else v).cast("bigint")


def _apply(x: Column, s: Column) -> Column:
    return F.least(F.greatest(x + s["add"], s["low"]), s["high"])


def _then(first: Column, second: Column) -> Column:
    """Both steps as one. Beyond 2 * TOP either way, a larger ``add`` makes no difference to any quantity."""
    add = F.greatest(F.least(first["add"] + second["add"], F.lit(2 * TOP)), F.lit(-2 * TOP))
    return step(add, _apply(first["low"], second), _apply(first["high"], second))


def running_quantity(steps: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The quantity before and after each step: ``keys, order, before, after``.

    ``steps`` has ``keys`` (not null), an integral ``order``, unique within a key, and ``step``. Every key begins at 0.
    """
    lowest, highest = steps.agg(F.min(order), F.max(order)).first()
    if lowest is None:
        lowest = highest = 0
    moved = steps.select(*keys, (F.col(order) - lowest).cast("bigint").alias("__o"), "step")
    found = _walk(moved, keys, highest - lowest)
    return found.select(*keys, (F.col("__o") + lowest).alias(order), "before", "after")


def _walk(steps: DataFrame, keys: list[str], span: int) -> DataFrame:
    blocks = steps.groupBy(*keys, F.floor(F.col("__o") / FAN).alias("__b")).agg(
        F.sort_array(F.collect_list(F.struct("__o", "step"))).alias("__steps")
    )
    if span < FAN:
        blocks = blocks.withColumn("__start", F.lit(0).cast("bigint"))
    else:
        as_one = F.aggregate("__steps", step(0, 0, TOP), lambda whole, s: _then(whole, s["step"]))
        starts = _walk(blocks.select(*keys, F.col("__b").alias("__o"), as_one.alias("step")), keys, span // FAN)
        blocks = blocks.join(starts.select(*keys, F.col("__o").alias("__b"), F.col("before").alias("__start")), [*keys, "__b"])

    def row(o: Column, before: Column, after: Column) -> Column:
        return F.array(F.struct(o.cast("bigint").alias("__o"), before.alias("before"), after.alias("after")))

    def extend(rows: Column, s: Column) -> Column:
        now = F.element_at(rows, -1)["after"]
        return F.concat(rows, row(s["__o"], now, _apply(now, s["step"])))

    rows = F.aggregate("__steps", row(F.lit(None), F.col("__start"), F.col("__start")), extend)
    return blocks.select(*keys, F.inline(rows)).filter(F.col("__o").isNotNull())
