"""The assistant's five actions on a small shop; the answers are made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from orchard.operators.assistant_turns import NOT_PLACED, NOT_UNDERSTOOD, NOTHING_TO_BUY, REPLIES, apply_assistant_actions

PRODUCTS = [("a", "Apple", 5, True), ("b", "Banana", 9, True), ("k", "Kiwi", 0, True)]


def answer(action, *items, reply=None):
    found = {"action": action, "items": [dict(zip(("id", "fruitName", "quantity"), i)) for i in items]}
    return json.dumps(found | ({"reply": reply} if reply else {}))


def test_actions_change_carts_and_ask_for_checkout(spark):
    products = spark.createDataFrame(PRODUCTS, "product_id string, name string, stock int, is_active boolean")
    products = products.withColumn("price", F.lit("2.50").cast("decimal(18,2)"))
    lines = spark.createDataFrame([(1, 0, "a", "Old apple", 2), (2, 0, "b", "Banana", 4), (4, 0, "b", "Old banana", 1)], "user_id long, pos int, product_id string, name string, quantity int")
    lines = lines.withColumn("price", F.lit("1.00").cast("decimal(18,2)"))
    calls = [
        (1, 1, answer("add_to_cart", (None, "apple", 9), (None, "kiwi", 1), ("b", None, 1), reply="Sure.")),
        (2, 2, answer("remove_from_cart", (None, "banana", 1), (None, "apple", 1))),
        (3, 1, answer("checkout", (None, "banana", 2))),
        (4, 1, answer("checkout")),
        (5, 1, answer("add_to_cart", (None, "banana", 3))),
        (6, 3, "no idea"),
        (7, None, answer("answer", ("a", None, 1))),
        (8, 2, answer("remove_all_from_cart")),
    ]
    calls = spark.createDataFrame(calls, "seq long, user_id long, raw_response string").withColumn("ts", F.timestamp_seconds("seq"))
    users = spark.createDataFrame([(1, "ann", "customer"), (2, "bob", "customer")], "user_id long, username string, role string")
    replies, carts, placed = apply_assistant_actions(lines, calls, products, users)

    assert {r.seq: (r.status, r.reply) for r in replies.collect()} == {
        1: ("done", "Sure. apple is short, so you get all we have. kiwi is sold out."),
        2: ("done", REPLIES["remove_from_cart"] + " apple is not in your basket."),
        3: ("done", REPLIES["checkout"]),
        4: ("empty_cart", NOTHING_TO_BUY),
        5: ("done", REPLIES["add_to_cart"]),
        6: ("rejected", NOT_UNDERSTOOD),
        7: ("done", REPLIES["answer"]),
        8: ("done", REPLIES["remove_all_from_cart"]),
    }
    assert {(r.user_id, r.pos, r.product_id, r.name, str(r.price), r.quantity) for r in carts.collect()} == {
        (1, 0, "b", "Banana", "2.50", 3), (4, 0, "b", "Old banana", "1.00", 1),
    }
    assert [(r.seq, r.user_id, json.loads(r.body)) for r in placed["requests"].collect()] == [
        (3, 1, {"items": [{"id": "a", "quantity": 5}, {"id": "b", "quantity": 3}]})
    ]
    assert [(r.seq, r.status, str(r.total_amount)) for r in placed["outcomes"].collect()] == [(3, "accepted", "20.00")]


def test_a_refused_order_leaves_the_basket_full(spark):
    products = spark.createDataFrame(PRODUCTS, "product_id string, name string, stock int, is_active boolean")
    products = products.withColumn("price", F.lit("2.50").cast("decimal(18,2)"))
    lines = spark.createDataFrame([(1, 0, "a", "Apple", 4), (2, 0, "b", "Banana", 1), (2, 1, "a", "Apple", 3)], "user_id long, pos int, product_id string, name string, quantity int")
    lines = lines.withColumn("price", F.lit("2.50").cast("decimal(18,2)"))
    calls = [(1, 1, answer("checkout")), (2, 2, answer("checkout")), (3, 2, answer("add_to_cart", (None, "banana", 2)))]
    calls = spark.createDataFrame(calls, "seq long, user_id long, raw_response string").withColumn("ts", F.timestamp_seconds("seq"))
    users = spark.createDataFrame([(1, "ann", "customer"), (2, "bob", "customer")], "user_id long, username string, role string")
    replies, carts, placed = apply_assistant_actions(lines, calls, products, users)
    assert {r.seq: (r.status, r.reply) for r in replies.collect()} == {
        1: ("done", REPLIES["checkout"]), 2: ("not_placed", NOT_PLACED), 3: ("done", REPLIES["add_to_cart"]),
    }
    assert sorted((r.user_id, r.pos, r.product_id, r.quantity) for r in carts.collect()) == [(2, 0, "b", 3), (2, 1, "a", 3)]
    assert [r.stock for r in placed["products"].orderBy("product_id").collect()] == [1, 9, 0]
