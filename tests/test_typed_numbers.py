"""Numbers and JSON bodies as people and programs write them, with results worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from orchard.functions.text import VERY_MANY, whole_number
from orchard.operators import assistant, carts, catalogue, checkout, messages, notices
from orchard.plans import shop
from tests.conftest import data_dir

PRODUCTS = [("p1", "Apple", 2.0, 20_000_000, True), ("p2", "Pear", 1.5, 5, True)]


def products(spark):
    df = spark.createDataFrame(PRODUCTS, "product_id string, name string, price double, stock int, is_active boolean")
    return df.withColumn("price", F.col("price").cast("decimal(18,2)"))


def test_whole_numbers(spark):
    typed = {"3": 3, " 012 ": 12, "0000000000000007": 7, "2.0": 2, "3000000000": 3_000_000_000, "9" * 40: VERY_MANY, "0": None, "-1": None, "1.5": None, "1e7": None, "": None, "x": None, None: None}
    got = spark.createDataFrame([(t,) for t in typed], "t string").select("t", whole_number("t")).collect()
    assert dict(map(tuple, got)) == typed


def test_large_prices_are_refused_not_fatal(spark):
    rows = [(1, "create", "A", "12345678901234567890", "1"), (2, "create", "B", "0" * 50 + "1.5", "1"), (3, "update", "C", "9" * 60, "1"), (4, "create", "D", "1", "3000000000"), (5, "create", "E", "1", "7")]
    df = spark.createDataFrame(rows, "seq long, kind string, name string, price string, stock string")
    got = {r.seq: (r.reason, r.price and float(r.price), r.stock) for r in catalogue.validate_product_changes(df).collect()}
    assert got == {1: ("invalid_price", None, None), 2: (None, 1.5, 1), 3: ("invalid_price", None, None), 4: ("invalid_stock", None, None), 5: (None, 1.0, 7)}


def test_checkout_takes_numbers_in_any_notation_and_one_value_only(spark):
    line = lambda q, after="": f'{{"items": [{{"id": "p1", "quantity": {q}}}]}}{after}'
    bodies = [line("1e7"), line("3000000000"), line('"1e7"'), line("2.0"), line("1", " junk"), line("1", "]"), line("1.5"), line('" 3 "')]
    requests = spark.createDataFrame([(i, None, None, b) for i, b in enumerate(bodies)], "seq long, ts timestamp, user_id long, body string")
    users = spark.createDataFrame([], "user_id long, username string, role string")
    got = checkout.place_orders(requests, products(spark), users)
    assert {r.seq: r.reason for r in got["outcomes"].collect()} == {
        0: None, 1: "insufficient_stock", 2: "invalid_quantity", 3: None, 4: "empty", 5: "empty", 6: "invalid_quantity", 7: None,
    }
    assert {r.product_id: r.stock for r in got["products"].collect()} == {"p1": 20_000_000 - 10_000_000 - 5, "p2": 5}


def test_carts_refuse_text_after_the_array(spark):
    cart = '[{"id": "p1", "quantity": 1e7}, {"id": "p2", "quantity": 2.50}]'
    rows = [(1, "sync", 1, cart), (2, "sync", 1, cart + "]"), (3, "sync", 1, "[] junk"), (4, "sync", 2, "[]")]
    events = spark.createDataFrame([(s, None, "d", u, k, None, "customer", c) for s, k, u, c in rows] + [(9, None, "d", None, "edit", None, None, cart)],
                                   "seq long, ts timestamp, device_id string, user_id long, kind string, username string, role string, cart_json string")
    assert [(r.product_id, r.quantity, r.valid) for r in carts.latest_carts(events).orderBy("pos").collect()] == [("p1", 10_000_000, True), ("p2", None, False)]
    assert [r.quantity for r in carts.device_carts(events).orderBy("pos").collect()] == ["1e7", "2.50"]


def test_assistant_answers(spark):
    # Made-up model answers.
    item = '{"id": "p1", "fruitName": "Apple", "quantity": 1.50}'
    answers = ["no object", f'Sure! {{"action": "add_to_cart", "reply": "ok", "items": [{item}]}} bye', '{"action": "answer"} or {"action": "answer"}',
               "{'action': 'answer'}", '{"action": "dance"}', '{"action": "answer"}] {}', None, '{"action": "answer"}']
    df = spark.createDataFrame(list(enumerate(answers)), "seq long, raw_response string")
    got = {r.seq: r for r in assistant.parse_assistant_actions(df).collect()}
    assert [got[i].reason for i in range(8)] == ["no_object", None, "invalid_json", "invalid_json", "unsupported_action", "invalid_json", "no_object", None]
    assert (got[1].reply, [tuple(i) for i in got[1]["items"]]) == ("ok", [("p1", "Apple", "1.50")])


def test_notices_that_repeat_the_previous_one_go(spark):
    log = [(1, 1, "a", "[]"), (2, 1, "a", "[]"), (3, 2, "a", "[]"), (4, 1, "a", "[1]"), (5, 1, "a", "[]"), (6, 1, None, None), (7, 1, None, None), (9000, 1, None, None), (9001, 1, "a ", "[]"), (9002, None, "a", "[]")]
    df = spark.createDataFrame(log, "seq long, user_id long, notice string, cart_json string")
    assert sorted(r.seq for r in notices.dedupe_notices(df).collect()) == [1, 3, 4, 5, 6, 9001, 9002]


def test_imported_times(spark):
    texts = {"2025-01-01T02:42:35Z": "01 Jan 2025, 10:42 am", "2025-01-01 21:22-03:30": "02 Jan 2025, 08:52 am", "2025-06-01": "01 Jun 2025, 08:00 am", "2025-01-01 00:20:13.780208": "01 Jan 2025, 08:20 am",
             "2025-02-30": "2025-02-30", "yesterday": "yesterday", "2025-06-01T10:00:00+0800": "2025-06-01T10:00:00+0800", "": "", None: None}
    df = spark.createDataFrame([(i, "chat", t) for i, t in enumerate(texts)], "import_id long, source string, created_text string")
    got = messages.localize_timestamps(df).orderBy("import_id").collect()
    assert [r.label for r in got] == list(texts.values())
    assert [r.created_at is not None for r in got] == [True] * 4 + [False] * 5


def test_daily_totals_do_not_depend_on_the_session_zone(spark):
    want = shop.daily_totals(spark, data_dir("sf0.001")).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert shop.daily_totals(spark, data_dir("sf0.001")).collect() == want
        assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_filters_reach_the_scan(spark):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan(shop.flag_checkout_intent(spark, data_dir("sf0.001")))
    assert "EqualTo(kind,sync)" in plan(shop.latest_carts(spark, data_dir("sf0.001")))
