"""What customers buy together, and how long they keep coming back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.timefmt import SHOP_TZ, local_date
from orchard.sources.tables import MONEY


def bought_together(order_items: DataFrame, block: int = 1000) -> DataFrame:
    """Every pair of products held by one order, with its ``lift`` over chance.

    Repeated lines and quantities don't count. ``lift`` is the number of orders with both products times the number of
    all orders, divided by the product of how many orders hold each. An order of more than ``block`` products is
    matched in parts, so that its pairs spread over tasks.
    """
    held = order_items.select("order_id", "product_id").distinct()
    sizes = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("parts"), F.count(F.lit(1)).alias("n"))
    baskets = held.join(sizes.filter("n > 1"), "order_id")
    lower = baskets.select("order_id", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int").alias("part"), F.col("product_id").alias("product_a"))
    higher = baskets.select("order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b"))
    pairs = (
        lower.join(higher, ["order_id", "part"]).filter("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    everything = order_items.agg(F.count_distinct("order_id").alias("all_orders"))
    return (
        pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
        .join(orders.toDF("product_b", "orders_b"), "product_b")
        .crossJoin(F.broadcast(everything))  # one row
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def customer_retention(shop_orders: DataFrame, order_items: DataFrame, users: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Per month of first order (``cohort``) and each month since: who ordered again, how often and for how much.

    Months are calendar months in ``tz``, named by their first day. Only registered customers count. Every cohort runs
    to the latest month with an order, months without orders included.
    """
    customers = users.filter(F.col("role") == "customer").select("user_id")
    sales = order_items.groupBy("order_id").agg(F.sum(F.col("price_at_purchase") * F.col("quantity")).alias("sales"))
    placed = shop_orders.join(customers, "user_id", "left_semi").select(
        "order_id", "user_id", F.trunc(local_date("created_at", tz), "month").alias("month")
    )
    # One row per customer and month, combined before the shuffle, so that a very active customer weighs no more.
    active = placed.join(sales, "order_id", "left").groupBy("user_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales").alias("sales")
    )
    won = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    seen = active.join(won, "user_id").groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("sales").alias("sales")
    )
    sizes = won.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    latest = active.agg(F.max("month").alias("latest"))  # one row
    months = sizes.crossJoin(F.broadcast(latest)).select(
        "cohort", "cohort_size", F.explode(F.sequence("cohort", "latest", F.expr("interval 1 month"))).alias("month")
    )
    none = F.lit(0).cast("bigint")
    return months.join(seen, ["cohort", "month"], "left").select(
        "cohort", "month", "cohort_size", F.coalesce("customers", none).alias("customers"),
        F.coalesce("orders", none).alias("orders"), F.coalesce("sales", F.lit(0)).cast(MONEY).alias("total_sales"),
    )
