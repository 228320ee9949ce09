"""Typed scans of the shop's tables.

Every table is read with an explicit schema, so a scan never infers types and
Parquet column pruning and filter pushdown apply to exactly the columns a job
selects.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # state tables
    "products": _schema(("product_id", _S), ("name", _S), ("price", MONEY), ("stock", _I), ("is_active", _B)),
    "users": _schema(("user_id", _L), ("username", _S), ("role", _S)),
    "shop_orders": _schema(("order_id", _S), ("user_id", _L), ("created_at", _TS)),
    "order_items": _schema(
        ("order_item_id", _S), ("order_id", _S), ("pos", _I), ("product_id", _S), ("name", _S),
        ("price_at_purchase", MONEY), ("quantity", _I),
    ),
    "messages": _schema(
        ("message_id", _S), ("customer_id", _L), ("question", _S), ("reply", _S), ("status", _S),
        ("created_at", _TS), ("replied_at", _TS), ("replied_by_owner_id", _L),
    ),
    # command and event logs
    "session_events": _schema(
        ("seq", _L), ("ts", _TS), ("device_id", _S), ("user_id", _L), ("kind", _S), ("username", _S),
        ("role", _S), ("cart_json", _S),
    ),
    "checkout_requests": _schema(("seq", _L), ("ts", _TS), ("user_id", _L), ("body", _S)),
    "cart_commands": _schema(
        ("seq", _L), ("ts", _TS), ("user_id", _L), ("op", _S), ("product_id", _S), ("product_name", _S),
        ("quantity", _S), ("confirmed", _B),
    ),
    "catalogue_changes": _schema(
        ("seq", _L), ("ts", _TS), ("user_id", _L), ("kind", _S), ("product_id", _S), ("name", _S),
        ("price", _S), ("stock", _S),
    ),
    "message_posts": _schema(
        ("seq", _L), ("ts", _TS), ("user_id", _L), ("kind", _S), ("message_id", _S), ("text", _S),
    ),
    "chat_turns": _schema(("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S)),
    "notice_log": _schema(("seq", _L), ("ts", _TS), ("user_id", _L), ("notice", _S), ("cart_json", _S)),
    "imported_messages": _schema(("import_id", _L), ("source", _S), ("created_text", _S)),
    "assistant_calls": _schema(
        ("seq", _L), ("ts", _TS), ("user_id", _L), ("conv_id", _L), ("message", _S), ("raw_response", _S),
    ),
}

# Logs delivered at least once: rows with the same seq are exact copies.
AT_LEAST_ONCE_LOGS = frozenset({"session_events", "checkout_requests", "cart_commands", "message_posts", "notice_log"})


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return os.path.join(base, f"{name}.parquet")


def load_table(spark: SparkSession, base: str, name: str, *, where: str | None = None, dedupe: bool = True) -> DataFrame:
    """Typed scan of one shop table.

    Logs delivered at least once are reduced to one row per ``seq`` unless
    ``dedupe`` is false; the copies are identical, so any survivor is right.
    ``where`` keeps only the rows a job needs. It comes before the reduction,
    so that it reaches the Parquet scan and the other rows are never shuffled.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    if where:
        df = df.filter(where)
    if dedupe and name in AT_LEAST_ONCE_LOGS:
        df = df.dropDuplicates(["seq"])
    return df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).products``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return load_table(self.spark, self.base, name)
        raise AttributeError(name)

    def only(self, name: str, where: str) -> DataFrame:
        """The rows of a table that meet a condition, each once."""
        return load_table(self.spark, self.base, name, where=where)

    def raw(self, name: str) -> DataFrame:
        """The table exactly as stored, repeats included."""
        return load_table(self.spark, self.base, name, dedupe=False)
