"""Placed orders as two growing tables, ``orders`` and ``order_items``, in folders by day.

Each append writes to folders of its own, which readers don't see until one small file names them. So orders and their
lines appear together, and what a lost job left behind is never read. Orders that the book already holds are not
written again: a rerun, or a log that has grown, adds only what is new. One job at a time may append to a book.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.joins import bounded_broadcast
from orchard.sources.tables import SCHEMAS

TABLES = {"orders": SCHEMAS["shop_orders"], "order_items": SCHEMAS["order_items"]}
ORDERS_A_FILE = 1_000_000  # a day with more orders is written by several tasks
FOLDERS = [T.StructField("append", T.StringType()), T.StructField("order_date", T.DateType())]


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing has been appended yet


def read_book(spark: SparkSession, book: str, table: str) -> DataFrame:
    """``orders`` or ``order_items`` of a book with their ``order_date`` (UTC); filters on it skip whole folders."""
    done = _read(spark, f"{book}/appends", T.StructType(FOLDERS[:1])).distinct()
    rows = _read(spark, f"{book}/{table}", T.StructType([*TABLES[table].fields, *FOLDERS]))
    return rows.join(bounded_broadcast(done), "append", "left_semi").drop("append")


def append_orders(book: str, orders: DataFrame, order_items: DataFrame) -> None:
    """Add the orders that the book doesn't hold yet, with their lines. Days are UTC days of ``created_at``."""
    spark, append = orders.sparkSession, uuid.uuid4().hex
    new = orders.withColumn("order_date", F.to_date("created_at"))
    held = read_book(spark, book, "orders").select("order_id", "order_date")
    new = new.join(held, ["order_id", "order_date"], "left_anti").checkpoint()
    days = new.groupBy("order_date").agg(F.ceil(F.count(F.lit(1)) / F.lit(ORDERS_A_FILE)).alias("files"))
    lines = order_items.join(new.select("order_id", "order_date"), "order_id")
    # A given number of tasks, as Spark would otherwise leave the many small files of a short log to a single one.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for table, rows in (("orders", new), ("order_items", lines)):
        rows = rows.join(bounded_broadcast(days), "order_date").withColumn("file", F.pmod(F.xxhash64("order_id"), "files"))
        rows = rows.repartition(tasks, "order_date", "file").select(*TABLES[table].names, "order_date")
        rows.write.partitionBy("order_date").parquet(f"{book}/{table}/append={append}")
    spark.range(1).select(F.lit(append).alias("append")).write.mode("append").parquet(f"{book}/appends")
