"""Carrying out what the shopping assistant decided: cart changes, checkout requests and replies to customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.text import INT_MAX
from orchard.operators.assistant import parse_assistant_actions
from orchard.operators.cart_replay import add_moves, remove_moves, replay_moves
from orchard.operators.carts import LINE_COLUMNS
from orchard.operators.checkout import place_orders

#: What customers read when the model gave no reply of its own, by action.
REPLIES = {
    "answer": "Ask me about our fruit, your basket or how to order.",
    "add_to_cart": "Your basket is up to date.",
    "remove_from_cart": "Your basket is up to date.",
    "remove_all_from_cart": "Your basket is empty now.",
    "checkout": "Your order is on its way to the till.",
}
NOT_UNDERSTOOD = "Sorry, I did not get that. Please say it another way."
NOT_PLACED = "We could not place your order, so your basket is as it was."
NOTHING_TO_BUY = "There is nothing in your basket to order."
#: What customers read about an item that could not be handled in full; the item's name comes first.
NOTES = {
    "not_in_catalogue": "is not something we sell.",
    "out_of_stock": "is sold out.",
    "capped": "is short, so you get all we have.",
    "not_found": "is not something we sell.",
    "not_in_cart": "is not in your basket.",
}


def _texts(by_code: dict[str, str], code: str) -> Column:
    return F.create_map(*[F.lit(x) for pair in by_code.items() for x in pair])[F.col(code)]


def _merged(lines: DataFrame) -> DataFrame:
    """One cart per account from several (``part`` gives their order): units of a product add up, its last name and price stay."""
    rows = lines.groupBy("user_id", "product_id").agg(
        F.min(F.struct("part", "pos")).alias("place"), F.max_by(F.struct("name", "price"), F.struct("part", "pos")).alias("last"),
        F.least(F.sum("quantity"), F.lit(INT_MAX)).cast("int").alias("quantity"),
    )
    place = Window.partitionBy("user_id").orderBy("place", "product_id")
    return rows.select("user_id", "product_id", "last.*", "quantity", (F.row_number().over(place) - 1).cast("int").alias("pos")).select(*LINE_COLUMNS)


def apply_assistant_actions(
    lines: DataFrame, calls: DataFrame, products: DataFrame, users: DataFrame
) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Apply the actions of raw answers in ``seq`` order to cart lines; returns ``(replies, carts, placed)``.

    Items to add follow the rules of add commands, items to remove those of remove commands. A checkout first adds its
    items, then hands the whole cart over as a request; with an empty cart there is no request. The requests of all answers
    are decided together, in ``seq`` order and for active products only. What a refused request held goes back into the
    customer's cart, in front of what was put there since.
    ``replies`` has one row per call: ``seq, user_id, status`` (``done``, ``empty_cart``, ``not_placed`` or ``rejected``),
    ``action, reply``. ``placed`` is the result of the checkout, with the ``requests`` themselves. Calls without an account
    get replies but have no cart.
    """
    who = calls.select("seq", "ts", "user_id")
    parsed = parse_assistant_actions(calls).join(who, "seq").checkpoint()
    # Items of one answer follow each other, then comes what empties the cart; the next answer's items come later.
    width = max(0, parsed.agg(F.max(F.size("items"))).first()[0] or 0) + 1
    items = parsed.select("seq", "user_id", "action", F.posexplode("items").alias("place", "item")).select(
        (F.col("seq") * width + F.col("place")).alias("seq"), "user_id", "action",
        F.col("item.id").alias("product_id"), "item.product_name", "item.quantity",
    )
    added = add_moves(items.filter("action in ('add_to_cart', 'checkout')"), products)
    moves = added.unionByName(remove_moves(items.filter("action = 'remove_from_cart'"), products))
    ends = parsed.filter("action in ('remove_all_from_cart', 'checkout')").select((F.col("seq") * width + width - 1).alias("seq"), "user_id")
    carts, notes = replay_moves(lines, moves, ends, products)
    carts = carts.checkpoint()

    line = F.struct("pos", F.col("product_id").alias("id"), "quantity")
    ended = carts.filter("ended_by is not null").groupBy(F.floor(F.col("ended_by") / width).alias("seq")).agg(F.sort_array(F.collect_list(line)).alias("cart"))
    wanted = F.transform("cart", lambda x: F.struct(x["id"].alias("id"), x["quantity"].alias("quantity")))
    requests = parsed.filter("action = 'checkout'").join(ended, "seq").select("seq", "ts", "user_id", F.to_json(F.struct(wanted.alias("items"))).alias("body")).checkpoint()
    placed = {"requests": requests, **place_orders(requests, products, users, require_active=True)}
    refused = placed["outcomes"].filter("status = 'rejected'").select("seq")
    back = carts.withColumn("part", F.floor(F.col("ended_by") / width)).join(refused.withColumnRenamed("seq", "part"), "part", "left_semi")
    touched = back.select("user_id").distinct()
    now = carts.filter("ended_by is null").select(*LINE_COLUMNS)
    mixed = now.join(touched, "user_id", "left_semi").withColumn("part", F.lit((1 << 63) - 1)).unionByName(back.select(*LINE_COLUMNS, "part"))
    kept = now.join(touched, "user_id", "left_anti").unionByName(_merged(mixed))

    name = F.coalesce("product_name", "product_id", F.lit("One item"))
    said = notes.select("seq", "note").join(items, "seq").select("seq", F.concat_ws(" ", name, _texts(NOTES, "note")).alias("text"))
    said = said.groupBy(F.floor(F.col("seq") / width).alias("seq")).agg(F.sort_array(F.collect_list(F.struct("seq", "text")))["text"].alias("notes"))
    nothing = (F.col("action") == "checkout") & F.col("requested").isNull()
    own = F.coalesce("reply", _texts(REPLIES, "action"))
    decided = placed["outcomes"].select("seq", F.col("status").alias("requested"))
    failed = F.col("requested") == "rejected"
    replies = parsed.join(said, "seq", "left").join(decided, "seq", "left").select(
        "seq", "user_id",
        F.when(F.col("status") == "rejected", "rejected").when(nothing, "empty_cart").when(failed, "not_placed").otherwise("done").alias("status"),
        "action",
        F.concat_ws(" ", F.when(F.col("status") == "rejected", NOT_UNDERSTOOD).when(nothing, NOTHING_TO_BUY).when(failed, NOT_PLACED).otherwise(own), "notes").alias("reply"),
    )
    return replies, kept, placed
