"""Accounts, messages, orders, carts, catalogue and trends on a few rows, with results worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from orchard.operators import accounts, catalogue, messages, orders, sales

USERS = [(3, "ann", "customer"), (8, "bo", "owner")]


def users(spark):
    return spark.createDataFrame(USERS, "user_id long, username string, role string")


def test_first_request_for_a_free_name_wins(spark):
    requests = [(5, "cy"), (2, "ann"), (9, "cy"), (4, ""), (6, None), (7, "Ann"), (1, "dee ")]
    events = spark.createDataFrame([(s, "signup", n) for s, n in requests] + [(3, "login", "eve")], "seq long, kind string, username string")
    new_users, outcomes = accounts.register_customers(users(spark), events)
    assert {r.seq: (r.status, r.user_id) for r in outcomes.collect()} == {
        1: ("accepted", 9), 2: ("conflict", None), 4: ("rejected", None), 5: ("accepted", 10),
        6: ("rejected", None), 7: ("accepted", 11), 9: ("conflict", None),
    }
    added = [(9, "dee ", "customer"), (10, "cy", "customer"), (11, "Ann", "customer")]
    assert sorted(map(tuple, new_users.collect())) == sorted(USERS + added)


def test_first_valid_reply_answers_a_pending_message(spark):
    stored = spark.createDataFrame(
        [("m1", 3, "Ripe?", None, "pending"), ("m2", 3, "Open?", "Yes", "answered")],
        "message_id string, customer_id long, question string, reply string, status string",
    ).withColumns({"created_at": F.timestamp_seconds(F.lit(0)), "replied_at": F.lit(None).cast("timestamp"), "replied_by_owner_id": F.lit(None).cast("long")})
    posts = [
        (1, 3, "reply", "m1", "not mine to answer"), (2, 8, "reply", "m1", " \t"), (3, 8, "reply", "m1", " Very \n"),
        (4, 8, "reply", "m1", "again"), (5, 8, "reply", "m2", "No"), (6, 8, "reply", "m9", "?"),
        (7, 3, "question", None, " Plums? "), (8, 8, "question", None, "Figs?"), (9, 3, "question", None, None),
    ]
    df = spark.createDataFrame(posts, "seq long, user_id long, kind string, message_id string, text string").withColumn("ts", F.timestamp_seconds("seq"))
    board, outcomes = messages.apply_message_posts(stored, df, users(spark))
    assert [r.status for r in outcomes.orderBy("seq").collect()] == [
        "forbidden", "rejected", "accepted", "conflict", "conflict", "conflict", "accepted", "forbidden", "rejected",
    ]
    got = {r.question: (r.status, r.reply, r.replied_by_owner_id) for r in board.collect()}
    assert got == {"Ripe?": ("answered", "Very", 8), "Open?": ("answered", "Yes", None), "Plums?": ("pending", None, None)}


def test_order_lines_nest_by_position(spark):
    lines = [("a-1", "a", 1, "p1", 2), ("a-0", "a", 0, "p2", 1), ("a-2", "a", 2, "p1", 5), ("b-0", "b", 0, "p1", 1)]
    df = spark.createDataFrame(lines, "order_item_id string, order_id string, pos int, product_id string, quantity int")
    df = df.withColumns({"name": F.lit("Fig"), "price_at_purchase": F.lit("1.50").cast("decimal(18,2)")})
    got = {r.order_id: [(i.order_item_id, i.quantity) for i in r["items"]] for r in orders.nest_order_items(df).collect()}
    assert got == {"a": [("a-0", 1), ("a-1", 2), ("a-2", 5)], "b": [("b-0", 1)]}


def test_created_products_replace_those_of_the_same_name(spark):
    stock = [("p1", "Apple", "2.00", 4, False), ("p2", "Pear", "1.50", 5, True)]
    products = spark.createDataFrame(stock, "product_id string, name string, price string, stock int, is_active boolean")
    products = products.withColumn("price", F.col("price").cast("decimal(18,2)"))
    typed = [
        (1, 8, " APPLE ", "3", "9"), (2, 8, "Fig", "1.25", "6"), (3, 8, "fig\t", "1.75", "2"),
        (4, 3, "Pear", "9", "9"), (5, 8, "Pear", "0", "9"),  # not an owner, no price
    ]
    changes = spark.createDataFrame([(s, u, "create", None, n, p, q) for s, u, n, p, q in typed], "seq long, user_id long, kind string, product_id string, name string, price string, stock string")
    changes = changes.withColumn("ts", F.timestamp_seconds("seq"))
    got = catalogue.upsert_products(products, changes, users(spark)).collect()
    assert sorted((r.name.strip().lower(), str(r.price), r.stock, r.is_active) for r in got) == [
        ("apple", "3.00", 9, True), ("fig", "1.75", 2, True), ("pear", "1.50", 5, True),
    ]


def test_trend_as_one_row_per_day(spark):
    trend = spark.createDataFrame([("d1", "p1", 3), ("d1", "p2", 0), ("d2", "p1", 1), ("d2", "p2", 7)], "day string, product_id string, quantity_ordered long")
    got = {r.day: r.units for r in sales.units_trend_pivot(trend).collect()}
    assert got == {"d1": {"p1": 3, "p2": 0}, "d2": {"p1": 1, "p2": 7}}
