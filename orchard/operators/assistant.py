"""Batch jobs on either side of the shopping assistant's model call.

Before the call: the recent chat history, the checkout-intent flag and the
prompt context (message, priced basket, history, catalogue block). After the
call: parsing the model's raw text into a checked action. The model call
itself is outside this package; its answers arrive as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.joins import bounded_broadcast
from orchard.functions.scan import latest_before
from orchard.functions.text import is_blank, strip_ws
from orchard.operators.carts import explode_cart, parse_cart_syncs
from orchard.sources.cartjson import field_text, numbers_as_text, parse_json_value

# Actions the assistant may answer with.
ACTIONS = ("answer", "add_to_cart", "remove_from_cart", "remove_all_from_cart", "checkout")
# Words that signal a wish to buy; matched anywhere, in any case, without word boundaries.
CHECKOUT_WORDS = ("checkout", "check out", "buy", "pay", "purchase", "place order")

ITEMS_TYPE = "array<struct<id:string,fruitName:string,quantity:string>>"


def recent_turns(chat_turns: DataFrame, n: int = 8, max_chars: int = 500) -> DataFrame:
    """The last ``n`` turns per conversation, then those with text; roles folded, text cut.

    Any role but ``user`` becomes ``assistant``; text is cut to ``max_chars``
    code points. A conversation's turns fit one task.
    """
    w = Window.partitionBy("conv_id").orderBy(F.col("turn").desc())
    return (
        chat_turns.withColumn("__r", F.row_number().over(w))
        .filter((F.col("__r") <= n) & F.col("text").isNotNull())
        .select(
            "conv_id", "turn",
            F.when(F.col("role") == "user", "user").otherwise("assistant").alias("role"),
            F.substring("text", 1, max_chars).alias("text"),
        )
    )


def flag_checkout_intent(chat_turns: DataFrame) -> DataFrame:
    """Flag user turns that mention buying or checking out, so the client can ask for confirmation."""
    pattern = "(?i)(" + "|".join(CHECKOUT_WORDS) + ")"
    return chat_turns.filter(F.col("role") == "user").select(
        "conv_id", "turn", F.coalesce(F.col("text").rlike(pattern), F.lit(False)).alias("needs_confirmation")
    )


def parse_assistant_actions(calls: DataFrame) -> DataFrame:
    """Extract and check the JSON action in each raw model answer.

    The candidate is the text from its first ``{`` to its last ``}``. Without
    one: ``no_object``. Not exactly one strict JSON object: ``invalid_json``.
    An unknown action: ``unsupported_action``. Parsed rows carry ``action``,
    ``reply`` and ``items`` (``id``, ``product_name``, ``quantity`` as text).
    """
    cand = F.regexp_extract(F.coalesce("raw_response", F.lit("")), r"(?s)(\{.*\})", 1)
    obj = parse_json_value(F.col("__cand"))
    c = calls.select("seq", F.when(F.length(cand) > 0, cand).alias("__cand")).withColumn("__obj", obj)
    is_obj = F.coalesce(F.schema_of_variant("__obj").startswith("OBJECT"), F.lit(False))
    action = field_text(F.col("__obj"), "action")
    reason = (
        F.when(F.col("__cand").isNull(), "no_object")
        .when(~is_obj, "invalid_json")
        .when(~F.coalesce(action.isin(*ACTIONS), F.lit(False)), "unsupported_action")
    )
    raw_items = F.from_json(numbers_as_text("__cand", "quantity"), f"struct<items:{ITEMS_TYPE}>", {"allowSingleQuotes": "false"})
    items = F.transform(
        raw_items["items"],
        lambda x: F.struct(x["id"].alias("id"), x["fruitName"].alias("product_name"), x["quantity"].alias("quantity")),
    )
    ok = reason.isNull()
    return c.select(
        "seq",
        F.when(ok, "parsed").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        F.when(ok, action).alias("action"),
        F.when(ok, field_text(F.col("__obj"), "reply")).alias("reply"),
        F.when(ok, items).alias("items"),
    )


def catalogue_block(products: DataFrame) -> DataFrame:
    """The active catalogue as one JSON array of ``{id, name, price, stock}`` by name (one row).

    The catalogue is bounded, so this single row is too; it is written once
    and shared by every prompt rather than copied into each.
    """
    entries = products.filter("is_active").select(
        F.struct(
            F.col("name").cast("binary").alias("k"), F.col("product_id").alias("k2"),
            F.struct(F.col("product_id").alias("id"), "name", F.col("price").cast("double").alias("price"), "stock").alias("v"),
        ).alias("e")
    )
    return entries.agg(F.sort_array(F.collect_list("e")).alias("__l")).select(
        F.to_json(F.transform("__l", lambda x: x["v"])).alias("catalogue_json")
    )


def basket_as_of(calls: DataFrame, session_events: DataFrame) -> DataFrame:
    """For each call (``seq, user_id, ts``): the elements of the user's highest-seq valid sync with ``ts`` at or before it.

    Returns ``seq, elements`` (null when there is none). An as-of lookup by
    time, taking the latest sync by seq among those already made.
    """
    syncs = parse_cart_syncs(session_events).filter(F.col("elements").isNotNull())
    times = syncs.select("user_id", F.unix_micros("ts").alias("__t"), "seq")
    c = calls.select(F.col("seq").alias("__call"), "user_id", F.unix_micros("ts").alias("__t"))
    found = latest_before(c, times, "user_id", "__t", "seq", "__call", "__sync", inclusive=True)
    carts = syncs.select(F.col("seq").alias("__sync"), "elements")
    return found.join(carts, "__sync", "left").select(F.col("__call").alias("seq"), "elements")


def build_assistant_context(
    calls: DataFrame, session_events: DataFrame, chat_turns: DataFrame, products: DataFrame
) -> DataFrame:
    """Per call with a non-blank message: trimmed message, priced basket JSON and recent history JSON.

    Basket entries are ``{name, quantity, price}`` with the active product's
    name and price, or the id as name and no price when there is no active
    match. History entries are ``{role, text}`` of :func:`recent_turns` by
    ascending turn.
    """
    live = calls.filter(~is_blank("message")).select("seq", "user_id", "ts", "conv_id", strip_ws("message").alias("message"))
    baskets = basket_as_of(live, session_events)
    lines = explode_cart(baskets, keep=("seq",)).filter("valid")
    cat = bounded_broadcast(products.filter("is_active").select(
        F.col("product_id").alias("__pid"), F.col("name").alias("__name"), F.col("price").alias("__price")
    ))
    priced = lines.join(cat, F.col("product_id") == F.col("__pid"), "left").select(
        "seq", "pos",
        F.struct(
            F.coalesce("__name", "product_id").alias("name"),
            F.col("quantity").alias("quantity"),
            F.col("__price").cast("double").alias("price"),
        ).alias("__e"),
    )
    basket = priced.groupBy("seq").agg(F.sort_array(F.collect_list(F.struct("pos", "__e"))).alias("__b")).select(
        "seq", F.to_json(F.transform("__b", lambda x: x["__e"])).alias("basket")
    )
    convs = live.select("conv_id").distinct()
    turns = recent_turns(chat_turns.join(convs, "conv_id", "left_semi"))
    history = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", F.struct("role", "text").alias("__t")))).alias("__h")
    ).select("conv_id", F.to_json(F.transform("__h", lambda x: x["__t"])).alias("history"))
    return live.join(basket, "seq", "left").join(history, "conv_id", "left").select(
        "seq", "user_id", "message",
        F.coalesce("basket", F.lit("[]")).alias("basket"),
        F.coalesce("history", F.lit("[]")).alias("history"),
    )
