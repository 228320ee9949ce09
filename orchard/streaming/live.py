"""Structured Streaming versions of the shop's live jobs.

Each job reads its log as a stream, keeps its state in the streaming
checkpoint, and writes each micro-batch under a folder keyed by batch id with
``overwrite`` on that folder only, so a batch replayed after a failure
replaces its own output instead of adding to it. ``final_*`` functions read
the written batches back as the current result.

* :func:`start_daily_sales` - running orders, revenue and units per UTC day.
  No watermark, so late orders of any age are added to their own day.
* :func:`start_closing_sales` - the same without state, for streams that run
  for years: days close, and orders that come later are set aside.
* :func:`start_cart_interest` - per-customer last valid cart (state per
  account), emitted as signed per-product changes and summed per product.
* :func:`start_checkout` - checkout decided per micro-batch with the stock
  left by the previous batch.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pyspark import cloudpickle

from orchard.functions.text import once
from orchard.operators import checkout
from orchard.session import checkpoint_root
from orchard.sources.cartjson import cart_line_fields, parse_json_array
from orchard.sources.tables import SCHEMAS, table_path

#: Take what has arrived and stop; ``{"processingTime": "1 minute"}`` as a job's ``trigger`` keeps it running.
CATCH_UP = {"availableNow": True}
ADAPTIVE = "spark.sql.adaptive.enabled"


def read_log_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of ``base`` (a ``<name>.parquet`` file or folder of files) read as a stream with its schema."""
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    path = table_path(base, name)
    if os.path.isfile(path):  # a single file: stream its folder, keeping only that file
        return r.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return r.parquet(path)


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return write


# --- daily sales -------------------------------------------------------------

def _order_sums(order_items: DataFrame) -> DataFrame:
    checkpoint_root(order_items.sparkSession)
    return order_items.groupBy("order_id").agg(
        F.sum(F.col("price_at_purchase") * F.col("quantity")).alias("__s"), F.sum("quantity").alias("__u")
    ).checkpoint()


def _per_day(orders: DataFrame, per_order: DataFrame) -> DataFrame:
    return (
        orders.select("order_id", F.to_date("created_at").alias("day"))
        .join(per_order, "order_id", "left")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.coalesce(F.sum("__s"), F.lit(0)).cast("decimal(18,2)").alias("total_sales"),
            F.coalesce(F.sum("__u"), F.lit(0)).cast("bigint").alias("units"),
        )
    )


def start_daily_sales(
    orders_stream: DataFrame, order_items: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running count, revenue and units per UTC day of the order stream.

    Lines are a fixed table; their sums per order are saved before the stream
    starts, so that no micro-batch reads the lines again. Orders without lines
    count with zero revenue and units.
    """
    daily = _per_day(orders_stream, _order_sums(order_items))
    return (
        daily.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def final_daily_sales(spark: SparkSession, out: str) -> DataFrame:
    """The latest row per day over all written batches."""
    b = spark.read.parquet(out)
    return b.groupBy("day").agg(F.max_by(F.struct("total_orders", "total_sales", "units"), "batch_id").alias("r")).select(
        "day", "r.total_orders", "r.total_sales", "r.units"
    )


def start_closing_sales(
    orders_stream: DataFrame, order_items: DataFrame, out: str, checkpoint: str, lateness: str, trigger: dict | None = None
) -> StreamingQuery:
    """Daily sales of a stream whose days close ``lateness`` (an interval like ``2 days``) after their end.

    A day is closed once an earlier micro-batch held an order that much newer; its late orders are written to
    ``out/late`` instead of being counted. Each micro-batch writes what it adds to each day, so nothing is kept between
    batches but the time of the newest order.
    """
    per_order = _order_sums(order_items)
    spark = order_items.sparkSession
    nothing_yet = spark.range(1).select(F.lit(None).cast("timestamp").alias("newest"))
    nothing_yet.write.mode("overwrite").parquet(f"{out}/newest/batch_id=-1")

    def run(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.parquet(f"{out}/newest").filter(F.col("batch_id") < batch_id).agg(F.max("newest").alias("newest"))
        closes = F.to_date("created_at").cast("timestamp") + F.expr(f"interval 1 day + interval {lateness}")
        dated = batch.crossJoin(F.broadcast(before)).withColumn("late", F.coalesce(closes <= F.col("newest"), F.lit(False)))
        written = {
            "late": dated.filter("late").select(batch.columns),
            "days": _per_day(dated.filter("not late"), per_order),
            "newest": batch.agg(F.max("created_at").alias("newest")),
        }
        for name, rows in written.items():
            rows.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")

    return (
        orders_stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def final_closing_sales(spark: SparkSession, out: str) -> DataFrame:
    """The sums per day over all micro-batches of :func:`start_closing_sales`."""
    return spark.read.parquet(f"{out}/days").groupBy("day").agg(
        F.sum("total_orders").alias("total_orders"), F.sum("total_sales").cast("decimal(18,2)").alias("total_sales"), F.sum("units").alias("units")
    )


# --- cart interest -----------------------------------------------------------

# The state function runs in Python workers; ship it by value so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DELTA_SCHEMA = "product_id string, delta long"
_STATE_SCHEMA = "seq long, cart string"


def _cart_deltas(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per account: keep the cart of the highest-seq valid sync; emit what changed per product."""
    old_seq, old_cart = (state.get if state.exists else (-1, "{}"))
    best, newest = old_seq, None
    for rows in pdfs:
        seqs = rows["seq"].to_numpy()
        top = int(seqs.argmax())
        if seqs[top] > best:
            best, newest = int(seqs[top]), rows["lines"].iat[top]
    if newest is None:
        return
    deltas = {product: -units for product, units in json.loads(old_cart).items()}
    new_cart: dict[str, int] = {}
    for product, units in json.loads(newest):  # plain dicts: most accounts have a few lines, for which pandas is slow
        new_cart[product] = new_cart.get(product, 0) + int(units)
    for product, units in new_cart.items():
        deltas[product] = deltas.get(product, 0) + units
    state.update((best, json.dumps(new_cart)))
    deltas = {product: delta for product, delta in deltas.items() if delta}
    if deltas:
        yield pd.DataFrame({"product_id": list(deltas), "delta": list(deltas.values())})


def _cart_lines(elements: Column) -> Column:
    """The valid lines of a decoded cart as JSON text: ``[[product_id, quantity], ...]``, both as strings."""
    def line(element: Column) -> Column:
        fields = cart_line_fields(element)
        return F.when(fields["valid"], F.array(fields["product_id"], fields["quantity"].cast("string")))

    return F.to_json(F.array_compact(F.transform(elements, line)))


def start_cart_interest(
    events_stream: DataFrame, users: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Live units per product in customers' saved carts, from the cart sync stream.

    Each valid sync of a customer (role from the fixed ``users`` table) is one
    row with its valid lines; the per-account state holds the current cart,
    and changes are summed per product in update mode. A sync older than the
    stored one is ignored, and a repeated row cannot change the stored cart
    twice.
    """
    customers = users.filter(F.col("role") == "customer").select("user_id")
    lines = (
        events_stream.filter((F.col("kind") == "sync") & F.col("user_id").isNotNull())
        .join(customers, "user_id", "left_semi")
        .select("seq", "user_id", once(parse_json_array("cart_json"), _cart_lines).alias("lines"))
        .filter(F.col("lines").isNotNull())
    )
    deltas = lines.groupBy("user_id").applyInPandasWithState(
        _cart_deltas, _DELTA_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    totals = deltas.groupBy("product_id").agg(F.sum("delta").alias("quantity_in_carts"))
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def final_cart_interest(spark: SparkSession, out: str) -> DataFrame:
    """The latest total per product over all written batches, zero totals left out."""
    b = spark.read.parquet(out)
    return (
        b.groupBy("product_id").agg(F.max_by("quantity_in_carts", "batch_id").alias("q"))
        .filter(F.col("q") != 0)
        .select("product_id", F.col("q").cast("bigint").alias("quantity_in_carts"))
    )


# --- checkout ------------------------------------------------------------------

def start_checkout(
    requests_stream: DataFrame, products: DataFrame, users: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
    repeats_within: str | None = None,
) -> StreamingQuery:
    """Decide checkout requests per micro-batch, carrying stock from batch to batch.

    Repeated requests are dropped by seq in the stream (their state lives in
    the checkpoint). Where a request is known to be repeated only within some
    time, like ``1 day``, ``repeats_within`` lets older ones be forgotten. Batch ``n`` starts from the stock written by the latest
    earlier batch (the given ``products`` before the first), and writes its
    outcomes, orders, lines and closing stock under ``batch_id=n``.
    """
    spark = requests_stream.sparkSession
    base_products = products.select("product_id", "name", "price", "stock", "is_active")
    # The opening stock is batch -1, so every batch finds the stock it starts from.
    base_products.write.mode("overwrite").parquet(f"{out}/products/batch_id=-1")

    def run(batch: DataFrame, batch_id: int) -> None:
        stock = _stock_before(spark, out, batch_id)
        conf = batch.sparkSession.conf
        planned = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, "true")  # off in a stream's session, but the many small steps of a batch need it
        try:
            result = checkout.place_orders(batch, stock, users)
            for name in ("outcomes", "orders", "order_items", "products"):
                result[name].write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
        finally:
            conf.set(ADAPTIVE, planned)

    if repeats_within:
        once = requests_stream.withWatermark("ts", repeats_within).dropDuplicatesWithinWatermark(["seq"])
    else:
        once = requests_stream.dropDuplicates(["seq"])
    return (
        once.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def _stock_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    written = spark.read.parquet(f"{out}/products").filter(F.col("batch_id") < batch_id)
    last = written.agg(F.max("batch_id")).first()[0]
    return written.filter(F.col("batch_id") == last).drop("batch_id")


def final_checkout(spark: SparkSession, out: str) -> DataFrame:
    """All decisions written so far."""
    return spark.read.parquet(f"{out}/outcomes").select(*checkout.OUTCOME_COLUMNS)


def closing_stock(spark: SparkSession, out: str) -> DataFrame:
    """Stock after the last written batch."""
    p = spark.read.parquet(f"{out}/products")
    last = p.agg(F.max("batch_id")).first()[0]
    return p.filter(F.col("batch_id") == last).drop("batch_id")
