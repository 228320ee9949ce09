"""Catalogue changes and checkouts as one history: each order meets the stock and prices of its moment.

An owner's create or update sets a product's stock to a new number, whatever was sold before. Every such write therefore
starts a new version of the product, with a name, a price and a stock of its own, and sales of one version never touch
another. Orders find the version of each line by its time, and stock is then allocated per version as if versions were
products. The owners' commands themselves don't depend on sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.joins import bounded_broadcast
from orchard.functions.scan import block_width, latest_before
from orchard.operators.catalogue import change_outcomes, changed_products, product_writes, resolve_changes
from orchard.operators.checkout import BLOCKS, checked_lines, decode_requests, line_entries, settle_requests, shelved_entries, with_lines
from orchard.sources.tables import MONEY


def command_times(log: DataFrame) -> DataFrame:
    """``seq, at``: the latest ``ts`` of a log up to each ``seq``, in microseconds, so that time never runs backwards."""
    rows = log.select("seq", F.unix_micros("ts").alias("at"))
    rows = rows.withColumn("block", F.floor(F.col("seq") / F.lit(block_width(rows, "seq"))))
    # One row per block, of which there are only some thousand.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("block").agg(F.max("at").alias("top")).select("block", F.max("top").over(before).alias("top"))
    within = Window.partitionBy("block").orderBy("seq")
    return rows.withColumn("at", F.max("at").over(within)).join(F.broadcast(blocks), "block").select("seq", F.greatest("at", "top").alias("at"))


def _version() -> Column:
    """The number of a product's version: the ``seq`` of the write that began it, else one below 0 from the product's ``number``."""
    return F.coalesce(F.col("since"), -1 - F.col("number")).alias("item")


def replay_shop_log(products: DataFrame, changes: DataFrame, requests: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Apply owner commands and checkout requests in order of time.

    A command's time is the latest ``ts`` of its log up to its ``seq``; at equal times owner commands come first.
    Returns ``outcomes`` (``source, seq, status, reason, total_amount``), the accepted ``orders`` and ``order_items``
    with the names and prices of their moment, and the closing ``products``.
    """
    resolved = resolve_changes(products, changes, users).checkpoint()
    writes = product_writes(resolved).join(command_times(changes), "seq").withColumnRenamed("seq", "since").checkpoint()
    columns = ["product_id", "since", "name", "price", "stock"]
    versions = products.withColumn("since", F.lit(None).cast("long")).select(columns).unionByName(writes.select(columns))
    numbers = versions.select("product_id").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    versions = versions.join(numbers, "product_id").select(_version(), "product_id", "name", "price", "stock").checkpoint()

    decoded = decode_requests(requests, users).checkpoint()
    entries = shelved_entries(line_entries(with_lines(decoded)), numbers)
    entries = entries.join(command_times(decoded.select("seq", "ts").distinct()), "seq")
    entries = entries.withColumn("line", F.monotonically_increasing_id()).checkpoint()
    begun = writes.join(numbers, "product_id").select("number", "at", "since")
    entries = latest_before(entries, begun, "number", "at", "since", "line", "since", inclusive=True, width=block_width(entries, "at", BLOCKS))
    shelf = bounded_broadcast(versions.select("item", "price", "stock"))
    entries = entries.select("seq", "pos", _version().alias("wanted"), "quantity")
    lines = checked_lines(entries.join(shelf, F.col("wanted") == F.col("item"), "left")).checkpoint()
    settled = settle_requests(decoded, lines, versions)

    last = writes.groupBy("product_id").agg(F.max("since").alias("since"))
    closing = changed_products(products, resolved).join(last, "product_id", "left").join(numbers, "product_id", "left")
    closing = closing.withColumn("item", _version()).join(settled["sold"], "item", "left").select(
        "product_id", "name", "price", (F.col("stock") - F.coalesce("sold", F.lit(0))).cast("int").alias("stock"), "is_active"
    )
    done = change_outcomes(resolved).select(F.lit("catalogue_changes").alias("source"), "seq", "status", "reason", F.lit(None).cast(MONEY).alias("total_amount"))
    decided = settled["outcomes"].select(F.lit("checkout_requests").alias("source"), "seq", "status", "reason", "total_amount")
    return {"outcomes": done.unionByName(decided), "orders": settled["orders"], "order_items": settled["order_items"], "products": closing}
