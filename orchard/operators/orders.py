"""Order history: nested lines, customer pages, receipts, JSON export and re-order quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.ranking import number_rows
from orchard.functions.text import money
from orchard.functions.timefmt import SHOP_TZ, clock_label
from orchard.operators.carts import active_products
from orchard.operators.sales import orders_with_totals
from orchard.sources.tables import MONEY

ITEM_FIELDS = ["order_item_id", "product_id", "name", "price_at_purchase", "quantity"]
ITEM_TYPE = (
    "array<struct<order_item_id:string,product_id:string,name:string,"
    "price_at_purchase:decimal(18,2),quantity:int>>"
)


def nest_order_items(order_items: DataFrame) -> DataFrame:
    """Each order's lines as one list ordered by ``pos``; repeated products stay separate.

    Gathering is per order, whose size is bounded by what one order holds.
    """
    return order_items.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", *ITEM_FIELDS))).alias("__l")
    ).select("order_id", F.transform("__l", lambda x: F.struct(*[x[f].alias(f) for f in ITEM_FIELDS])).alias("items"))


def order_history(
    shop_orders: DataFrame, order_items: DataFrame, users: DataFrame, tz: str = SHOP_TZ
) -> DataFrame:
    """Every order with its customer's name, total, display time, nested lines and rank, newest first.

    ``username`` is ``GUEST`` for a null or unknown user; an order without
    lines has an empty list. ``rank`` is 1 for the newest ``created_at``, ties
    by ``order_id``, numbered without a single-partition sort.
    """
    nested = nest_order_items(order_items)
    names = users.select("user_id", "username")
    j = (
        orders_with_totals(shop_orders, order_items)
        .join(nested, "order_id", "left")
        .join(names, "user_id", "left")
    )
    out = j.select(
        "order_id", "user_id",
        F.coalesce(F.when(F.col("user_id").isNotNull(), F.col("username")), F.lit("GUEST")).alias("username"),
        "total_amount",
        clock_label("created_at", tz).alias("created_label"),
        F.coalesce("items", F.array().cast(ITEM_TYPE)).alias("items"),
        "created_at",
    )
    return number_rows(out, [F.col("created_at").desc(), F.col("order_id").asc()], "rank").drop("created_at")


def order_documents(history: DataFrame) -> DataFrame:
    """One JSON document per order (``order_id, json``), null fields kept."""
    return history.select(
        "order_id",
        F.to_json(F.struct(*[c for c in history.columns]), {"ignoreNullFields": "false"}).alias("json"),
    )


def customer_order_pages(
    shop_orders: DataFrame, order_items: DataFrame, users: DataFrame, size: int = 6
) -> DataFrame:
    """Each customer's orders, newest first, numbered and cut into pages of ``size``.

    Guest orders never match. Row numbers are computed per customer with
    range partitioning, so a customer with a very long history does not land
    in one task.
    """
    customers = users.filter(F.col("role") == "customer").select("user_id")
    mine = orders_with_totals(shop_orders.join(customers, "user_id", "left_semi"), order_items)
    numbered = number_rows(mine, [F.col("created_at").desc(), F.col("order_id").asc()], "row_number", keys=["user_id"])
    counts = mine.groupBy("user_id").agg(F.count(F.lit(1)).alias("__n"))
    return numbered.join(counts, "user_id").select(
        "user_id", "order_id", "total_amount", "row_number",
        F.ceil(F.col("row_number") / F.lit(size)).cast("int").alias("page"),
        F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(size))).cast("int").alias("total_pages"),
    )


def receipt_lines(shop_orders: DataFrame, order_items: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Printable receipt lines: short code, local time, unit price, subtotal and order total."""
    subtotal = money(F.col("price_at_purchase") * F.col("quantity"))
    totals = order_items.groupBy("order_id").agg(money(F.sum(F.col("price_at_purchase") * F.col("quantity"))).alias("order_total"))
    orders = shop_orders.select("order_id", "created_at")
    return order_items.join(orders, "order_id").join(totals, "order_id").select(
        "order_id", "pos",
        F.upper(F.substring("order_id", 1, 8)).alias("order_code"),
        clock_label("created_at", tz).alias("local_time"),
        "name",
        F.col("price_at_purchase").alias("unit_price"),
        "quantity",
        subtotal.alias("subtotal"),
        "order_total",
    )


def reorder_quotes(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Price every past order line again at today's catalogue.

    A line is removed when its product is not active or has no stock; else it
    keeps the current name and price with ``min(quantity, stock)``, each
    repeated line capped on its own. ``quote_total`` sums the kept lines of
    the order and is null when none is kept.
    """
    cat = active_products(products)
    j = order_items.join(cat, order_items["product_id"] == cat["p_id"], "left")
    kept = F.coalesce(F.col("p_stock") > 0, F.lit(False))
    lines = j.select(
        "order_id", "pos",
        (~kept).alias("removed"),
        (kept & (F.col("p_price") != F.col("price_at_purchase"))).alias("repriced"),
        (kept & (F.col("quantity") > F.col("p_stock"))).alias("capped"),
        F.when(kept, F.col("p_name")).alias("new_name"),
        F.when(kept, F.col("p_price")).alias("new_price"),
        F.when(kept, F.least("quantity", "p_stock")).alias("new_quantity"),
    )
    totals = lines.groupBy("order_id").agg(money(F.sum(F.col("new_price") * F.col("new_quantity"))).alias("quote_total"))
    return lines.join(totals, "order_id").withColumn("quote_total", F.col("quote_total").cast(MONEY))
