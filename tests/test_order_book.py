"""Appending placed orders: nothing twice, nothing lost, nothing half written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orchard.plans import shop
from orchard.sources.order_book import append_orders, read_book
from tests.conftest import data_dir


def made_up(spark, ids):
    """Orders of two lines each, four a day."""
    orders = spark.createDataFrame(
        [(f"o{i}", i, dt.datetime(2025, 1, 1 + i // 4, 12)) for i in ids], "order_id string, user_id long, created_at timestamp"
    )
    lines = [(f"o{i}-{pos}", f"o{i}", pos, "p", "pear", 1, i + 1) for i in ids for pos in range(2)]
    items = spark.createDataFrame(lines, "order_item_id string, order_id string, pos int, product_id string, name string, price int, quantity int")
    return orders, items.withColumn("price_at_purchase", F.col("price").cast("decimal(18,2)"))


def ids(df, column="order_id"):
    return sorted(r[0] for r in df.select(column).collect())


def test_appends_hold_each_order_once(spark, tmp_path):
    book = str(tmp_path / "book")
    assert read_book(spark, book, "orders").isEmpty()
    append_orders(book, *made_up(spark, range(6)))
    append_orders(book, *made_up(spark, range(6)))  # a rerun
    append_orders(book, *made_up(spark, range(10)))  # the log has grown
    append_orders(book, *made_up(spark, []))
    assert ids(read_book(spark, book, "orders")) == sorted(f"o{i}" for i in range(10))
    assert ids(read_book(spark, book, "order_items"), "order_item_id") == sorted(f"o{i}-{p}" for i in range(10) for p in range(2))


def test_unfinished_appends_are_not_read(spark, tmp_path):
    book = str(tmp_path / "book")
    append_orders(book, *made_up(spark, range(2)))
    lost = made_up(spark, [7])[0].withColumn("order_date", F.to_date("created_at"))
    lost.write.partitionBy("order_date").parquet(f"{book}/orders/append=lost")  # as left by a job that died before its lines
    assert ids(read_book(spark, book, "orders")) == ["o0", "o1"]
    append_orders(book, *made_up(spark, [7]))
    assert ids(read_book(spark, book, "orders")) == ["o0", "o1", "o7"]


def test_a_day_is_read_from_its_folders(spark, tmp_path):
    book = str(tmp_path / "book")
    append_orders(book, *made_up(spark, range(12)))
    day = read_book(spark, book, "orders").filter("order_date = '2025-01-02'")
    assert ids(day) == ["o4", "o5", "o6", "o7"]
    files = spark.read.parquet(f"{book}/orders").filter("order_date = '2025-01-02'").select(F.input_file_name()).distinct().count()
    plan = day._jdf.queryExecution().toString()
    assert files == 1 and "PartitionFilters: [isnotnull(order_date" in plan


def test_checkout_appends_accepted_orders(spark, tmp_path):
    base, book = data_dir("odd"), str(tmp_path / "book")
    accepted = shop.checkout_orders(spark, base, book).filter("status = 'accepted'")
    first = accepted.agg(F.count("*"), F.sum("total_amount")).first()
    assert first[0] > 0
    for _ in range(2):
        orders, items = read_book(spark, book, "orders"), read_book(spark, book, "order_items")
        assert orders.count() == first[0]
        assert items.join(orders, "order_id").agg(F.sum(F.col("price_at_purchase") * F.col("quantity"))).first()[0] == first[1]
        shop.checkout_orders(spark, base, book)
