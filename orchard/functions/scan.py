"""Running totals that stay balanced when one key holds a large share of rows.

A plain ``sum().over(Window.partitionBy(key).orderBy(seq))`` puts every row of
a key into one task. The shop has such keys (a best-selling product, a
wholesale account), so the totals here are computed in blocks:

1. rows are cut into blocks of consecutive ``order`` values per key;
2. each block gets a running total of its own rows (one small window each);
3. block totals (one row per key and block, after map-side partial
   aggregation) get an exclusive running total per key, which is the offset of
   the block;
4. offset + in-block total is the running total.

A hot key is thus spread over many blocks and tasks, and the only per-key
window runs over block totals, whose count is bounded by the block count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCKS = 4096


def block_width(df: DataFrame, order: str, blocks: int = DEFAULT_BLOCKS) -> int:
    """Width in ``order`` units that cuts the column's range into about ``blocks`` blocks."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    if lo is None:
        return 1
    return max(1, -(-(int(hi) - int(lo) + 1) // blocks))


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str | Sequence[str],
    out: str | Sequence[str],
    *,
    width: int | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``keys`` up to this row by ``order``.

    ``value`` and ``out`` may be lists to total several columns in one pass.
    ``order`` must be an integral column, unique within a key. With
    ``inclusive=False`` the row's own value is left out. ``width`` is the
    block width in ``order`` units; by default it is derived from the data.
    """
    keys = list(keys)
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    if width is None:
        width = block_width(df, order)
    blk = "__blk"
    tagged = df.withColumn(blk, F.floor(F.col(order) / F.lit(width)))
    in_block = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.select("*", *[F.sum(v).over(in_block).alias(f"__within{i}") for i, v in enumerate(values)])
    totals = tagged.groupBy(*keys, blk).agg(*[F.sum(v).alias(f"__bt{i}") for i, v in enumerate(values)])
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, blk, *[F.coalesce(F.sum(f"__bt{i}").over(before), F.lit(0)).alias(f"__off{i}") for i in range(len(values))]
    )
    joined = tagged.join(offsets, on=[*keys, blk], how="inner")
    for i, (v, o) in enumerate(zip(values, outs)):
        total = F.col(f"__off{i}") + F.col(f"__within{i}")
        joined = joined.withColumn(o, total if inclusive else total - F.col(v))
    return joined.drop(blk, *[f"__within{i}" for i in range(len(values))], *[f"__off{i}" for i in range(len(values))])


def latest_before(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order: str,
    value: str,
    left_id: str,
    out: str,
    *,
    inclusive: bool,
    width: int | None = None,
) -> DataFrame:
    """As-of lookup: for each ``left`` row, the greatest ``value`` among ``right`` rows of the same ``key``
    whose ``order`` is before it (at or before it with ``inclusive``).

    ``value`` is an orderable scalar, typically a sequence number that the
    caller joins back on to fetch the chosen row. ``left_id`` must identify left
    rows. A row without ``key`` finds nothing. Both sides are laid in one
    sequence, cut into blocks of ``order``: within a block a running maximum
    reaches each left row, and earlier blocks are covered by a running maximum
    over per-block maxima. The work is linear, however many rows a key has.
    """
    first, second = ("right", "left") if inclusive else ("left", "right")
    side = {first: F.lit(0), second: F.lit(1)}  # which of two rows at the same moment comes first
    moments = (
        right.select(F.col(key).alias("__k"), F.col(order).alias("__o"), side["right"].alias("__side"), F.col(value).alias("__v"))
        .withColumn("__id", F.lit(None).cast(left.schema[left_id].dataType))
        .unionByName(
            left.select(F.col(key).alias("__k"), F.col(order).alias("__o"), side["left"].alias("__side"), F.col(left_id).alias("__id")),
            allowMissingColumns=True,
        )
        .filter(F.col("__k").isNotNull() & F.col("__o").isNotNull())
    )
    if width is None:
        width = block_width(moments, "__o")
    moments = moments.withColumn("__b", F.floor(F.col("__o") / F.lit(width)))
    so_far = Window.partitionBy("__k", "__b").orderBy("__o", "__side").rowsBetween(Window.unboundedPreceding, 0)
    same = moments.withColumn("__same", F.max("__v").over(so_far)).filter(F.col("__id").isNotNull())
    prior = Window.partitionBy("__k").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = moments.groupBy("__k", "__b").agg(F.max("__v").alias("__bm"))
    prev = blocks.select("__k", "__b", F.max("__bm").over(prior).alias("__prev"))
    found = same.join(prev, ["__k", "__b"]).select("__id", F.greatest("__same", "__prev").alias(out))
    return left.join(found, left[left_id] == found["__id"], "left").drop("__id")


def lowest_covering(points: DataFrame, spans: DataFrame, key: str, at: str, value: str, out: str) -> DataFrame:
    """Per row of ``points``: the least ``value`` among ``spans`` of the same ``key`` with ``start <= at < end``.

    ``points`` has unique, non-negative whole numbers in ``at``; a null ``end`` is open. Each span is laid out in
    pieces whose length is a power of two and which start at a multiple of it, two per length at most. A point lies in
    one possible piece per length, so it is found by equality, and a key with many spans and points doesn't compare
    them all: equal pieces are reduced to their least value first. Returns ``key, at, out``, null where nothing covers.
    """
    top = int(points.agg(F.max(at)).first()[0] or 0).bit_length()
    sizes = F.sequence(F.lit(0), F.lit(top))
    whole = lambda v, size: F.call_function("shiftright", v, size)
    start, end = F.greatest(F.col("start"), F.lit(0)).cast("bigint"), F.least(F.coalesce("end", F.lit(1 << top)), F.lit(1 << top)).cast("bigint")

    def pieces(size: Column) -> Column:
        first, last = whole(start + F.call_function("shiftleft", F.lit(1).cast("bigint"), size) - 1, size), whole(end, size)
        piece = lambda n, odd: F.when((first < last) & (odd % 2 == 1), F.struct(size.alias("size"), n.alias("n")))
        return F.array(piece(first, first), piece(last - 1, last))

    laid = spans.select(key, value, F.explode(F.array_compact(F.flatten(F.transform(sizes, pieces)))).alias("piece"))
    least = laid.groupBy(key, "piece").agg(F.min(value).alias(out))
    places = F.transform(sizes, lambda size: F.struct(size.alias("size"), whole(F.col(at).cast("bigint"), size).alias("n")))
    asked = points.select(key, at, F.explode(places).alias("piece"))
    return asked.join(least, [key, "piece"], "left").groupBy(key, at).agg(F.min(out).alias(out))
