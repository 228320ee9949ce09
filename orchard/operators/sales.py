"""Sales reports over placed orders and their lines.

Order totals are always derived from the lines (price as sold times
quantity), since orders store no total. Day filters compare the raw
``created_at`` with timestamp bounds so that Parquet statistics can skip row
groups, and lines are aggregated before they meet the (small) day spine or
catalogue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.joins import bounded_broadcast
from orchard.functions.text import money
from orchard.functions.timefmt import SHOP_TZ, local_date, utc_day_bounds
from orchard.operators.catalogue import out_of_stock, ranked_by_name
from orchard.sources.tables import MONEY


def _d(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def order_totals(order_items: DataFrame) -> DataFrame:
    """Per order id in the lines: ``total_amount`` = sum of price as sold times quantity, and ``line_count``."""
    return order_items.groupBy("order_id").agg(
        money(F.sum(F.col("price_at_purchase") * F.col("quantity"))).alias("total_amount"),
        F.count(F.lit(1)).alias("line_count"),
    )


def orders_with_totals(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders with ``total_amount`` from their lines (0.00 for an order without lines)."""
    totals = order_totals(order_items).select("order_id", "total_amount")
    return shop_orders.join(totals, "order_id", "left").withColumn(
        "total_amount", F.coalesce("total_amount", F.lit(0).cast(MONEY))
    )


def _window_orders(shop_orders: DataFrame, start: str | dt.date, days: int, tz: str) -> DataFrame:
    """Orders whose local date in ``tz`` lies in ``[start, start + days)``, filtered on raw instants first."""
    lo = F.to_utc_timestamp(F.lit(str(_d(start))).cast("timestamp"), tz)
    hi = F.to_utc_timestamp(F.lit(str(_d(start) + dt.timedelta(days=days))).cast("timestamp"), tz)
    return shop_orders.filter((F.col("created_at") >= lo) & (F.col("created_at") < hi))


def daily_totals(shop_orders: DataFrame, order_items: DataFrame, as_of: str) -> DataFrame:
    """Orders and revenue on one UTC day; always exactly one row (zeros on an empty day)."""
    start, end = utc_day_bounds(as_of)
    day_orders = shop_orders.filter((F.col("created_at") >= start) & (F.col("created_at") < end)).select("order_id")
    counts = day_orders.agg(F.count(F.lit(1)).alias("total_orders"))
    sales = order_items.join(day_orders, "order_id", "left_semi").agg(
        F.sum(F.col("price_at_purchase") * F.col("quantity")).alias("s")
    )
    return counts.crossJoin(sales).select(
        F.lit(_d(as_of)).alias("as_of"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        money(F.coalesce("s", F.lit(0))).alias("total_sales"),
    )


def daily_product_sales(shop_orders: DataFrame, order_items: DataFrame, as_of: str) -> DataFrame:
    """Units and revenue per product and name as sold on one UTC day, ranked by name then id."""
    start, end = utc_day_bounds(as_of)
    day_orders = shop_orders.filter((F.col("created_at") >= start) & (F.col("created_at") < end)).select("order_id")
    agg = order_items.join(day_orders, "order_id", "left_semi").groupBy("product_id", "name").agg(
        F.sum("quantity").cast("bigint").alias("quantity_sold"),
        money(F.sum(F.col("price_at_purchase") * F.col("quantity"))).alias("sales"),
    )
    return ranked_by_name(agg)


def product_sales_history(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units and revenue per UTC day, product and name as sold, over the whole history."""
    days = shop_orders.select("order_id", local_date("created_at").alias("day"))
    return order_items.join(days, "order_id").groupBy("day", "product_id", "name").agg(
        F.sum("quantity").cast("bigint").alias("quantity_sold"),
        money(F.sum(F.col("price_at_purchase") * F.col("quantity"))).alias("sales"),
    )


def day_spine(spark, first: str | dt.date, days: int) -> DataFrame:
    """``days`` consecutive dates from ``first`` as column ``day``."""
    f = _d(first)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(f), F.lit(f + dt.timedelta(days=days - 1)))).alias("day")
    )


def product_units_trend(
    shop_orders: DataFrame, order_items: DataFrame, products: DataFrame, as_of: str, days: int = 7
) -> DataFrame:
    """Units of every active product on each of the last ``days`` UTC days, zero-filled, under the current name.

    Lines are summed per day and product before meeting the day x catalogue
    grid, so the grid join sees at most one row per cell.
    """
    first = _d(as_of) - dt.timedelta(days=days - 1)
    orders = _window_orders(shop_orders, first, days, "UTC").select("order_id", local_date("created_at").alias("day"))
    active = products.filter("is_active").select("product_id", "name")
    units = (
        order_items.select("order_id", "product_id", "quantity")
        .join(active.select("product_id"), "product_id", "left_semi")
        .join(orders, "order_id")
        .groupBy("day", "product_id")
        .agg(F.sum("quantity").alias("q"))
    )
    grid = F.broadcast(day_spine(shop_orders.sparkSession, first, days)).crossJoin(bounded_broadcast(active))
    return grid.join(units, ["day", "product_id"], "left").select(
        "day", "product_id", "name", F.coalesce("q", F.lit(0)).cast("bigint").alias("quantity_ordered")
    )


def units_trend_pivot(trend: DataFrame) -> DataFrame:
    """The units trend as one row per day with a map from every product id to its units.

    A map rather than one column per product: the column set would otherwise
    follow the catalogue. Each map holds one entry per active product.
    """
    return trend.groupBy("day").agg(
        F.map_from_entries(F.collect_list(F.struct("product_id", "quantity_ordered"))).alias("units")
    )


def revenue_trend(
    shop_orders: DataFrame, order_items: DataFrame, as_of: str, days: int = 7, tz: str = SHOP_TZ
) -> DataFrame:
    """Revenue per local date in ``tz`` for the last ``days`` days, zero-filled, labelled ``MM-dd``."""
    first = _d(as_of) - dt.timedelta(days=days - 1)
    orders = _window_orders(shop_orders, first, days, tz).select("order_id", local_date("created_at", tz).alias("day"))
    lines = order_items.join(orders.select("order_id"), "order_id", "left_semi")
    per_day = lines.join(orders, "order_id").groupBy("day").agg(
        F.sum(F.col("price_at_purchase") * F.col("quantity")).alias("s")
    )
    spine = day_spine(shop_orders.sparkSession, first, days)
    return spine.join(per_day, "day", "left").select(
        "day",
        F.date_format("day", "MM-dd").alias("label"),
        money(F.coalesce("s", F.lit(0))).alias("total_sales"),
        (F.datediff("day", F.lit(first)) + 1).cast("int").alias("rank"),
    )


def daily_revenue_history(shop_orders: DataFrame, order_items: DataFrame, tz: str = SHOP_TZ) -> DataFrame:
    """Orders and revenue per local date in ``tz`` from the first to the last order day, with no gaps."""
    orders = shop_orders.select("order_id", local_date("created_at", tz).alias("day"))
    line_sums = order_items.groupBy("order_id").agg(F.sum(F.col("price_at_purchase") * F.col("quantity")).alias("t"))
    per_day = orders.join(line_sums, "order_id", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("t").alias("s")
    )
    spine = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    return spine.join(per_day, "day", "left").select(
        "day",
        F.date_format("day", "MM-dd").alias("label"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        money(F.coalesce("s", F.lit(0))).alias("total_sales"),
    )


def dashboard_report(
    shop_orders: DataFrame, order_items: DataFrame, products: DataFrame, as_of: str, days: int = 7
) -> DataFrame:
    """The owner's daily summary as one long table, one row per report entry.

    Sections: ``totals`` (orders and revenue of the day), ``product_sales``
    (units and revenue per product and name as sold), ``revenue_trend``
    (per Singapore day), ``units_trend`` (per UTC day and active product),
    ``out_of_stock`` (sold-out active products, with their count in
    ``quantity`` of the ``out_of_stock_count`` row). Kept long so that no
    part is gathered into one row as the catalogue grows.
    """
    cols = ["section", "day", "label", "product_id", "name", "orders", "quantity", "amount", "rank"]

    def shape(df: DataFrame, section: str, **exprs) -> DataFrame:
        defaults = {
            "day": F.lit(None).cast("date"), "label": F.lit(None).cast("string"),
            "product_id": F.lit(None).cast("string"), "name": F.lit(None).cast("string"),
            "orders": F.lit(None).cast("bigint"), "quantity": F.lit(None).cast("bigint"),
            "amount": F.lit(None).cast(MONEY), "rank": F.lit(None).cast("bigint"),
        }
        defaults.update(exprs)
        return df.select(F.lit(section).alias("section"), *[defaults[c].alias(c) for c in cols[1:]])

    tot = daily_totals(shop_orders, order_items, as_of)
    sales = daily_product_sales(shop_orders, order_items, as_of)
    rev = revenue_trend(shop_orders, order_items, as_of, days)
    units = product_units_trend(shop_orders, order_items, products, as_of, days)
    oos = out_of_stock(products)
    parts = [
        shape(tot, "totals", day=F.col("as_of"), orders=F.col("total_orders"), amount=F.col("total_sales")),
        shape(sales, "product_sales", day=F.lit(_d(as_of)), product_id=F.col("product_id"), name=F.col("name"),
              quantity=F.col("quantity_sold"), amount=F.col("sales"), rank=F.col("rank")),
        shape(rev, "revenue_trend", day=F.col("day"), label=F.col("label"), amount=F.col("total_sales"),
              rank=F.col("rank").cast("bigint")),
        shape(units, "units_trend", day=F.col("day"), label=F.date_format("day", "MM-dd"),
              product_id=F.col("product_id"), name=F.col("name"), quantity=F.col("quantity_ordered")),
        shape(oos, "out_of_stock", product_id=F.col("product_id"), name=F.col("name"),
              quantity=F.col("stock").cast("bigint"), amount=F.col("price"), rank=F.col("rank")),
        shape(oos.agg(F.count(F.lit(1)).alias("n")), "out_of_stock_count", quantity=F.col("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(_d(as_of)).alias("report_date"), *cols)
