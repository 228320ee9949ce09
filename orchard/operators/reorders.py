"""Ordering again what customers last bought, at today's prices and as far as stock reaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.ranking import number_rows
from orchard.functions.scan import block_width, running_sum
from orchard.functions.text import money, money_text
from orchard.operators.carts import active_products
from orchard.sources.tables import MONEY


def latest_orders(shop_orders: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, order_id, created_at`` of each customer's newest order, ties by the lowest id."""
    customers = users.filter(F.col("role") == "customer").select("user_id")
    newest = F.min(F.struct((-F.unix_micros("created_at")).alias("age"), "order_id", "created_at")).alias("o")
    return shop_orders.join(customers, "user_id", "left_semi").groupBy("user_id").agg(newest).select("user_id", "o.order_id", "o.created_at")


def _left(taken: Column) -> Column:
    return F.greatest(F.col("stock") - taken, F.lit(0))


def refused_requests(demand: DataFrame) -> DataFrame:
    """``seq`` of the requests refused because repeated lines of a product together exceed what is left of it.

    ``demand`` has ``seq, product_id, q, repeated, stock``. Single lines are cut to what is left, so a product's stock
    after some requests is its opening stock less their wishes, never below 0, and only requests with repeated lines of
    a product that can't serve everyone are in doubt. Each round settles those whose fate is the same whether or not
    earlier doubtful ones are refused, the earliest among them always.
    """
    short = demand.groupBy("product_id").agg(F.sum("q").alias("wanted"), F.max("stock").alias("s"), F.max("repeated").alias("r"))
    demand = demand.join(short.filter("wanted > s and r").select("product_id"), "product_id", "left_semi").checkpoint()
    width = block_width(demand, "seq")
    doubtful = demand.filter("repeated").select("seq").distinct().withColumn("open", F.lit(True)).checkpoint()
    refused = doubtful.select("seq").limit(0)
    while not doubtful.isEmpty():
        rows = demand.join(doubtful, "seq", "left").withColumns({
            "sure": F.when(F.col("open"), F.lit(0)).otherwise(F.col("q")), "unsure": F.when(F.col("open"), F.col("q")).otherwise(F.lit(0)),
        })
        rows = running_sum(rows, ["product_id"], "seq", ["sure", "unsure"], ["before", "perhaps"], width=width, inclusive=False)
        most, least = _left(F.col("before")), _left(F.col("before") + F.col("perhaps"))
        fate = rows.filter("open and repeated").groupBy("seq").agg(
            F.max((least > 0) & (most < F.col("q"))).alias("refuse"), F.min((least >= F.col("q")) | (most == 0)).alias("serve")
        ).checkpoint()
        out = fate.filter("refuse").select("seq")
        demand = demand.join(out, "seq", "left_anti").checkpoint()
        refused = refused.unionByName(out)
        doubtful = fate.filter("not refuse and not serve").select("seq", F.lit(True).alias("open"))
    return refused


def repeat_latest_orders(
    shop_orders: DataFrame, order_items: DataFrame, products: DataFrame, users: DataFrame, placed_at: str
) -> dict[str, DataFrame]:
    """Place every customer's latest order again, one after another in the order of the old ones.

    Lines without a positive quantity are ignored. A line whose product is not active or has nothing left is removed;
    others take the current name and price and at most what is left, repeated lines each on their own. Without a line
    the request is ``unavailable``; where repeated lines together exceed what is left it is ``rejected``. Neither takes
    stock. Returns ``outcomes`` (``user_id, order_id, status, changed, total_amount``), the accepted ``orders`` (placed
    at the time ``placed_at``) and ``order_items``, the ``notices`` of what changed, and the closing ``products``.
    """
    requests = number_rows(latest_orders(shop_orders, users), ["created_at", "order_id"], "seq").checkpoint()
    shelf = active_products(products)
    lines = order_items.filter("quantity >= 1").join(requests.select("order_id", "seq", "user_id"), "order_id")
    lines = lines.join(shelf, F.col("product_id") == F.col("p_id"), "left").checkpoint()
    demand = lines.filter("p_stock > 0").groupBy("seq", "product_id").agg(
        F.sum("quantity").alias("q"), (F.count(F.lit(1)) > 1).alias("repeated"), F.max("p_stock").alias("stock")
    ).checkpoint()
    refused = refused_requests(demand).withColumn("refused", F.lit(True)).checkpoint()

    met = demand.join(refused, "seq", "left").withColumn("q", F.when(F.col("refused"), F.lit(0)).otherwise(F.col("q")))
    met = running_sum(met, ["product_id"], "seq", "q", "taken", inclusive=False).select("seq", "product_id", _left(F.col("taken")).alias("left"))
    kept = F.coalesce(F.col("left") > 0, F.lit(False))
    lines = lines.join(met, ["seq", "product_id"], "left").withColumns({
        "kept": kept, "repriced": kept & (F.col("p_price") != F.col("price_at_purchase")), "capped": kept & (F.col("quantity") > F.col("left")),
        "new_quantity": F.when(kept, F.least("quantity", "left")).cast("int"),
    }).checkpoint()

    per_request = lines.groupBy("seq").agg(
        F.max("kept").alias("any_kept"), F.max(~F.col("kept") | F.col("repriced") | F.col("capped")).alias("changed"),
        money(F.sum(F.col("p_price") * F.col("new_quantity"))).alias("total"),
    )
    status = F.when(F.col("refused"), "rejected").when(F.col("any_kept"), "accepted").otherwise("unavailable")
    outcomes = requests.join(per_request, "seq", "left").join(refused, "seq", "left").select(
        "seq", "user_id", "order_id", status.alias("status"), F.coalesce("changed", F.lit(False)).alias("changed"),
        F.when(status == "accepted", F.col("total")).cast(MONEY).alias("total_amount"),
    ).checkpoint()

    accepted = outcomes.filter("status = 'accepted'")
    new_id = F.substring(F.sha2(F.concat(F.lit("again:"), "order_id", F.lit(f":{placed_at}")), 256), 1, 32)
    orders = accepted.select(new_id.alias("order_id"), "user_id", F.to_timestamp(F.lit(placed_at)).alias("created_at"))
    items = lines.filter("kept").join(accepted.select("seq"), "seq", "left_semi").select(
        F.concat_ws("-", new_id, "pos").alias("order_item_id"), new_id.alias("order_id"), "pos", "product_id",
        F.col("p_name").alias("name"), F.col("p_price").alias("price_at_purchase"), F.col("new_quantity").alias("quantity"),
    )
    sold = items.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    closing = products.join(sold, "product_id", "left").select(
        "product_id", "name", "price", (F.col("stock") - F.coalesce("sold", F.lit(0))).cast("int").alias("stock"), "is_active"
    )
    return {"outcomes": outcomes.drop("seq"), "orders": orders, "order_items": items, "notices": line_notices(lines), "products": closing}


def line_notices(lines: DataFrame) -> DataFrame:
    """One row per change of a repeated order's line: ``removed``, ``repriced`` or ``capped``, with old and new value."""
    def notice(when: Column, kind: str, old: Column, new: Column) -> Column:
        return F.when(when, F.struct(F.lit(kind).alias("kind"), old.alias("old"), new.alias("new")))

    changes = F.array_compact(F.array(
        notice(~F.col("kept"), "removed", F.col("name"), F.lit(None).cast("string")),
        notice(F.col("repriced"), "repriced", money_text("price_at_purchase"), money_text("p_price")),
        notice(F.col("capped"), "capped", F.col("quantity").cast("string"), F.col("new_quantity").cast("string")),
    ))
    return lines.select("user_id", "order_id", "pos", F.explode(changes).alias("c")).select("user_id", "order_id", "pos", "c.*")
