"""Streams end equal to their batch twins, over several micro-batches and a restart from checkpoint."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from orchard.operators import carts
from orchard.plans import shop
from orchard.sources.tables import load_table
from orchard.streaming import live
from tests.conftest import data_dir, normalized_rows


def _split(spark, base, name, parts, folder):
    """Copy table ``name`` into ``parts`` files by seq range (repeats included), in seq order."""
    raw = load_table(spark, base, name, dedupe=False)
    key = "seq" if "seq" in raw.columns else "created_at"
    bounds = raw.approxQuantile(key if key == "seq" else "__k", [i / parts for i in range(1, parts)], 0) if key == "seq" else None
    if key != "seq":
        raw = raw.withColumn("__k", F.unix_micros("created_at"))
        bounds = raw.approxQuantile("__k", [i / parts for i in range(1, parts)], 0)
        key = "__k"
    edges = [None, *bounds, None]
    target = os.path.join(folder, f"{name}.parquet")
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(key) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(key) <= edges[i + 1])
        raw.filter(cond).drop("__k").coalesce(1).write.mode("append").parquet(target)
    return folder


def _run_twice(start):
    """Run a stream over its first files, stop, then restart from the same checkpoint for the rest."""
    q = start(max_files=2)
    q.awaitTermination()
    start(max_files=2).awaitTermination()


def test_cart_interest_stream_equals_batch(spark):
    base = data_dir("sf0.01")
    folder = _split(spark, base, "session_events", 5, tempfile.mkdtemp(prefix="orchard-stream-"))
    users = load_table(spark, base, "users")
    out, ckpt = folder + "/out", folder + "/ckpt"
    _run_twice(lambda max_files: live.start_cart_interest(
        live.read_log_stream(spark, folder, "session_events", max_files), users, out, ckpt))
    got = live.final_cart_interest(spark, out)
    lines = carts.current_lines(load_table(spark, base, "session_events"))
    want = carts.cart_interest(lines, users).filter(F.col("quantity_in_carts") != 0)
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())
    assert spark.read.parquet(out).select("batch_id").distinct().count() >= 3


def test_daily_sales_stream_equals_batch(spark):
    base = data_dir("sf0.01")
    folder = _split(spark, base, "shop_orders", 4, tempfile.mkdtemp(prefix="orchard-stream-"))
    items = load_table(spark, base, "order_items")
    out, ckpt = folder + "/out", folder + "/ckpt"
    _run_twice(lambda max_files: live.start_daily_sales(
        live.read_log_stream(spark, folder, "shop_orders", max_files), items, out, ckpt))
    got = live.final_daily_sales(spark, out)
    hist = shop.product_sales_history(spark, base).groupBy("day").agg(
        F.sum("sales").cast("decimal(18,2)").alias("s"), F.sum("quantity_sold").alias("u"))
    orders = load_table(spark, base, "shop_orders").groupBy(F.to_date("created_at").alias("day")).count()
    want = orders.join(hist, "day", "left").select(
        "day", F.col("count").alias("total_orders"), F.coalesce("s", F.lit(0).cast("decimal(18,2)")).alias("total_sales"),
        F.coalesce("u", F.lit(0)).cast("bigint").alias("units"))
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())


def test_checkout_stream_equals_batch(spark):
    base = data_dir("sf0.01")
    folder = _split(spark, base, "checkout_requests", 4, tempfile.mkdtemp(prefix="orchard-stream-"))
    products, users = load_table(spark, base, "products"), load_table(spark, base, "users")
    out, ckpt = folder + "/out", folder + "/ckpt"
    _run_twice(lambda max_files: live.start_checkout(
        live.read_log_stream(spark, folder, "checkout_requests", max_files), products, users, out, ckpt))
    got = live.final_checkout(spark, out)
    want = shop.checkout_orders(spark, base)
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())
    stock_batch = shop.decrement_stock(spark, base).select("product_id", "stock_after")
    stock_stream = live.closing_stock(spark, out).select("product_id", "stock")
    assert normalized_rows(stock_stream.collect()) == normalized_rows(stock_batch.collect())


def test_days_close_after_their_lateness(spark, tmp_path):
    """Made-up orders in four deliveries: an old one that comes while its day is open, and one that comes too late."""
    deliveries = [["a 01 09:00", "b 01 23:00"], ["c 03 01:00"], ["d 01 10:00", "e 03 05:00", "f 05 02:00"], ["g 01 11:00", "h 05 03:00"]]
    items = spark.createDataFrame([(o, 2, 3) for o in "abdefgh"], "order_id string, price_at_purchase int, quantity int")
    items = items.withColumn("price_at_purchase", F.col("price_at_purchase").cast("decimal(18,2)"))
    base, out, ckpt = str(tmp_path), f"{tmp_path}/out", f"{tmp_path}/ckpt"
    for delivery in deliveries:  # every delivery restarts the stream from its checkpoint
        rows = [(o, f"2025-01-{day} {time}:00") for o, day, time in map(str.split, delivery)]
        rows = spark.createDataFrame(rows, "order_id string, at string")
        rows.selectExpr("order_id", "1L as user_id", "to_timestamp(at) as created_at").coalesce(1).write.mode("append").parquet(f"{base}/shop_orders.parquet")
        live.start_closing_sales(live.read_log_stream(spark, base, "shop_orders"), items, out, ckpt, "2 days").awaitTermination()
    got = {r["day"].day: (r["total_orders"], int(r["total_sales"]), r["units"]) for r in live.final_closing_sales(spark, out).collect()}
    assert got == {1: (3, 18, 9), 3: (2, 6, 3), 5: (2, 12, 6)}
    assert [r["order_id"] for r in spark.read.parquet(f"{out}/late").collect()] == ["g"]


def test_checkout_stream_forgets_old_requests(spark):
    base = data_dir("odd")
    folder = _split(spark, base, "checkout_requests", 3, tempfile.mkdtemp(prefix="orchard-stream-"))
    products, users = load_table(spark, base, "products"), load_table(spark, base, "users")
    log = live.read_log_stream(spark, folder, "checkout_requests", 2)
    live.start_checkout(log, products, users, folder + "/out", folder + "/ckpt", repeats_within="400 days").awaitTermination()
    seqs = [r["seq"] for r in live.final_checkout(spark, folder + "/out").collect()]
    assert sorted(seqs) == sorted(r["seq"] for r in load_table(spark, base, "checkout_requests").select("seq").distinct().collect())


def test_checkout_batches_are_planned_adaptively(spark, monkeypatch, tmp_path):
    """A stream's own session has adaptive planning off, which leaves each small step of a batch with every partition."""
    base, seen, place = data_dir("sf0.001"), [], live.checkout.place_orders

    def noted(batch, *rest):
        seen.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return place(batch, *rest)

    monkeypatch.setattr(live.checkout, "place_orders", noted)
    products, users = load_table(spark, base, "products"), load_table(spark, base, "users")
    live.start_checkout(live.read_log_stream(spark, base, "checkout_requests"), products, users, f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
    assert seen and set(seen) == {"true"}


def test_account_state_takes_one_row_per_sync():
    """Made-up syncs of one account: the newest counts, an older one that comes later is ignored."""
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    state = State()

    def changes(*syncs):
        rows = live.pd.DataFrame(syncs, columns=["seq", "user_id", "lines"])
        return {p: d for frame in live._cart_deltas((1,), iter([rows]), state) for p, d in zip(frame["product_id"], frame["delta"])}

    assert changes((1, 1, '[["a","9"]]'), (3, 1, '[["a","2"],["b","1"],["a","1"]]'), (3, 1, '[["a","2"],["b","1"],["a","1"]]')) == {"a": 3, "b": 1}
    assert changes((2, 1, '[["c","5"]]')) == {}
    assert changes((4, 1, '[["b","1"]]')) == {"a": -3}
    assert changes((5, 1, "[]")) == {"b": -1}
