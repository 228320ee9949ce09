"""Mixed cart commands applied in order: sets, adds, removals and whole-cart clears affect one another.

A cart has one line per product here: repeated lines of a saved cart are first joined into the earliest one. Emptying
a cart starts the account's next cart, so carts are numbered, and each (account, cart, product) has a log of steps on
one quantity (:mod:`orchard.functions.quantities`). A line that comes up from 0 goes to the end of its cart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.quantities import TOP, running_quantity, step
from orchard.functions.scan import running_sum
from orchard.functions.text import whole_number
from orchard.operators.cart_changes import normalize_quantity_entries
from orchard.operators.carts import LINE_COLUMNS, active_products
from orchard.operators.matching import resolve_exact, resolve_fuzzy

CART = ["user_id", "cart"]
LINE = [*CART, "product_id"]
MOVE = ["seq", "user_id", "product_id", "action", "amount"]


def set_moves(commands: DataFrame, products: DataFrame) -> DataFrame:
    """``set`` commands as moves: the cleaned quantity, 0 to take the product out."""
    entries = normalize_quantity_entries(commands, products).filter("action != 'none'")
    return entries.select("seq", "user_id", "product_id", F.lit("set").alias("action"), F.coalesce("quantity", F.lit(0)).cast("bigint").alias("amount"))


def add_moves(commands: DataFrame, products: DataFrame) -> DataFrame:
    """Commands that add a whole number of units; a product outside the catalogue is null."""
    added = commands.withColumn("amount", whole_number("quantity")).filter("amount is not null")
    return resolve_exact(added, products).withColumns({"product_id": F.col("matched_id"), "action": F.lit("add")}).select(MOVE)


def remove_moves(commands: DataFrame, products: DataFrame) -> DataFrame:
    """Commands that take units out, all of them without a whole number; an unknown product is null."""
    found = resolve_fuzzy(commands, products).withColumn("amount", F.coalesce(whole_number("quantity"), F.lit(TOP)))
    return found.withColumns({"product_id": F.col("matched_id"), "action": F.lit("remove")}).select(MOVE)


def replay_moves(lines: DataFrame, moves: DataFrame, ends: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``moves`` (``seq, user_id, product_id, action, amount``) to cart lines; ``ends`` (``seq, user_id``) empty carts.

    Returns ``(carts, notes)``. ``carts`` has the lines of every cart when it was emptied or, for an account's last cart,
    at the end: ``ended_by`` is the ``seq`` that emptied it or null. ``notes`` (``seq, user_id, note``) tells
    ``not_in_catalogue``, ``out_of_stock`` and ``capped`` for adds, ``not_found`` and ``not_in_cart`` for removals.
    A ``seq`` is at least 0 and stands in one of both tables only. Rows without an account do nothing.
    """
    stream = moves.unionByName(ends.select("seq", "user_id", F.lit("end").alias("action")), allowMissingColumns=True)
    stream = stream.filter("user_id is not null").withColumn("__end", (F.col("action") == "end").cast("bigint"))
    stream = running_sum(stream, ["user_id"], "seq", "__end", "cart", inclusive=False).drop("__end").checkpoint()
    ended = stream.filter("action = 'end'").select(*CART, F.col("seq").alias("ended_by"))

    known = stream.filter("action != 'end'").join(active_products(products), F.col("product_id") == F.col("p_id"), "left")
    amount = F.least("amount", F.lit(TOP))
    effect = (
        F.when(F.col("action") == "set", step(0, amount, amount))
        .when(F.col("action") == "add", step(amount, 0, F.col("p_stock")))
        .otherwise(step(-amount, 0, TOP))
    )
    no_stock = (F.col("action") == "add") & (F.col("p_stock") <= 0)
    steps = known.filter(F.col("p_id").isNotNull() & ~no_stock).select(*LINE, "seq", effect.alias("step"))
    saved = lines.groupBy("user_id", "product_id").agg(
        F.min_by(F.struct("pos", "name", "price"), "pos").alias("saved"), F.least(F.sum("quantity"), F.lit(TOP)).alias("units")
    ).withColumn("cart", F.lit(0).cast("bigint"))
    start = saved.select(*LINE, F.lit(-1).cast("bigint").alias("seq"), step(0, F.col("units"), F.col("units")).alias("step"))
    quantities = running_quantity(steps.unionByName(start), LINE, "seq").checkpoint()

    note = (
        F.when(F.col("p_id").isNull(), F.when(F.col("action") == "add", "not_in_catalogue").when(F.col("action") == "remove", "not_found"))
        .when(no_stock, "out_of_stock")
        .when((F.col("action") == "add") & (F.col("before") + F.col("amount") > F.col("p_stock")), "capped")
        .when((F.col("action") == "remove") & (F.col("before") == 0), "not_in_cart")
    )
    notes = known.join(quantities, [*LINE, "seq"], "left").select("seq", "user_id", note.alias("note")).filter("note is not null")

    final = quantities.groupBy(*LINE).agg(
        F.max_by("after", "seq").alias("quantity"),
        F.max(F.when(F.col("before") == 0, F.when(F.col("after") > 0, F.col("seq")))).alias("since"),
        F.max("seq").alias("changed"),
    ).filter("quantity > 0")
    priced = final.join(saved.select(*LINE, "saved"), LINE, "left").join(active_products(products), F.col("product_id") == F.col("p_id"), "left")
    as_saved = F.col("changed") < 0
    place = Window.partitionBy(*CART).orderBy("since", "saved.pos", "product_id")
    carts = priced.select(
        *CART, (F.row_number().over(place) - 1).cast("int").alias("pos"), "product_id",
        F.when(as_saved, F.col("saved.name")).otherwise(F.col("p_name")).alias("name"),
        F.when(as_saved, F.col("saved.price")).otherwise(F.col("p_price")).alias("price"),
        F.col("quantity").cast("int").alias("quantity"),
    )
    return carts.join(ended, CART, "left").select(*LINE_COLUMNS, "ended_by"), notes


def replay_commands(lines: DataFrame, commands: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Carts after all ``set``, ``add``, ``remove`` and ``clear`` commands in ``seq`` order, and notes on what could not be done."""
    of = lambda op: commands.filter(F.col("op") == op)
    moves = set_moves(of("set"), products).unionByName(add_moves(of("add"), products)).unionByName(remove_moves(of("remove"), products))
    carts, notes = replay_moves(lines, moves, of("clear").select("seq", "user_id"), products)
    return carts.filter("ended_by is null").drop("ended_by"), notes
