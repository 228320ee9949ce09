"""Saved carts: the current cart per account and what the catalogue makes of it.

A cart sync replaces an account's whole saved cart, so the current cart is the
last valid sync by ``seq``. The jobs here read those lines and compare them
with today's catalogue: enrichment, reconciliation (drop, refresh, cap), the
notices a reconciliation would raise, cart totals, interest of other
customers, and carts ready for checkout.

Cart lines have the columns ``user_id, pos, product_id, name, price, quantity``
(plus ``valid`` straight out of :func:`latest_carts`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.joins import bounded_broadcast
from orchard.functions.text import money, money_text
from orchard.sources.cartjson import cart_line_fields, field_text, numbers_as_text, parse_json_array
from orchard.sources.tables import MONEY

LINE_COLUMNS = ["user_id", "pos", "product_id", "name", "price", "quantity"]


def parse_cart_syncs(session_events: DataFrame) -> DataFrame:
    """Cart syncs of signed-in accounts with their decoded cart.

    Returns ``seq, ts, user_id, elements`` where ``elements`` is the array of
    cart elements, or null when ``cart_json`` is not a JSON array (such a sync
    is rejected and changes nothing).
    """
    return session_events.filter((F.col("kind") == "sync") & F.col("user_id").isNotNull()).select(
        "seq", "ts", "user_id", parse_json_array("cart_json").alias("elements")
    )


def explode_cart(df: DataFrame, elements: str = "elements", keep: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """One row per cart element with ``pos`` and the decoded line fields."""
    exploded = df.select(*keep, F.posexplode(elements).alias("pos", "__e"))
    fields = cart_line_fields(F.col("__e"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        fields["product_id"].alias("product_id"),
        fields["name"].alias("name"),
        fields["price"].alias("price"),
        fields["quantity"].alias("quantity"),
        fields["valid"].alias("valid"),
    )


def latest_carts(session_events: DataFrame) -> DataFrame:
    """Each account's current cart, one row per element of its last valid sync.

    The choice of the last sync is a ``max_by`` aggregate, which Spark
    combines map-side, so an account with many syncs costs one partial
    aggregate per task rather than one task holding all of its syncs.
    Columns: ``user_id, pos, product_id, name, price, quantity, valid``.
    """
    syncs = parse_cart_syncs(session_events).filter(F.col("elements").isNotNull())
    current = syncs.groupBy("user_id").agg(F.max_by("elements", "seq").alias("elements"))
    return explode_cart(current)


def current_lines(session_events: DataFrame) -> DataFrame:
    """The current cart lines: rows of :func:`latest_carts` with ``valid`` true."""
    return latest_carts(session_events).filter("valid").select(*LINE_COLUMNS)


def active_products(products: DataFrame) -> DataFrame:
    """Active catalogue entries, size-checked for broadcast."""
    return bounded_broadcast(
        products.filter("is_active").select(
            F.col("product_id").alias("p_id"),
            F.col("name").alias("p_name"),
            F.col("price").alias("p_price"),
            F.col("stock").alias("p_stock"),
        )
    )


def _with_active(lines: DataFrame, products: DataFrame) -> DataFrame:
    cat = active_products(products)
    return lines.join(cat, lines["product_id"] == cat["p_id"], "left")


def enrich_carts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines with the current catalogue name and price; ``''`` and 0.00 without an active match."""
    j = _with_active(lines, products)
    return j.select(
        "user_id", "pos", "product_id", "quantity",
        F.coalesce("p_name", F.lit("")).alias("name"),
        F.coalesce("p_price", F.lit(0).cast(MONEY)).alias("price"),
    )


def _reconciled(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Join of priced lines to the catalogue with the keep decision and new values."""
    priced = lines.filter(F.col("price").isNotNull()).withColumn("name", F.coalesce("name", F.lit("")))
    j = _with_active(priced, products)
    kept = F.coalesce(F.col("p_stock") > 0, F.lit(False))
    return j.select(
        "user_id", "pos", "product_id",
        F.col("name").alias("old_name"), F.col("price").alias("old_price"), F.col("quantity").alias("old_quantity"),
        kept.alias("kept"),
        F.when(kept, F.col("p_name")).alias("new_name"),
        F.when(kept, F.col("p_price")).alias("new_price"),
        F.when(kept, F.least("quantity", "p_stock")).alias("new_quantity"),
        F.col("p_stock"),
    )


def _line_changed() -> Column:
    return ~F.col("kept") | (F.col("new_name") != F.col("old_name")) | (F.col("new_price") != F.col("old_price")) | (
        F.col("new_quantity") != F.col("old_quantity")
    )


def reconcile_carts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Bring cart lines in line with today's catalogue.

    Lines without a price are dropped first (a missing name counts as
    ``''``). A line is kept when its product is active with stock above 0,
    taking the current name and price and ``min(quantity, stock)``; repeated
    lines of one product are capped separately. ``changed`` marks every line of
    a cart in which any line was removed or altered. Carts are small, so the
    per-account window holds one cart.
    """
    r = _reconciled(lines, products)
    per_user = Window.partitionBy("user_id")
    return r.select(
        "user_id", "pos", "product_id", "kept",
        F.col("new_name").alias("name"),
        F.col("new_price").alias("price"),
        F.col("new_quantity").alias("quantity"),
        F.max(_line_changed().cast("int")).over(per_user).cast("boolean").alias("changed"),
    )


def _change(kind: str, old: Column, new: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), old.alias("old"), new.alias("new"))


def cart_change_notices(lines: DataFrame, products: DataFrame) -> DataFrame:
    """What reconciling each line would change: ``removed``, or ``renamed``, ``repriced``, ``capped``.

    One row per change with old and new values as text (prices with two
    decimals); ``seqno`` numbers a line's changes from 1 in that order.
    """
    r = _reconciled(lines, products)
    kinds = F.array_compact(
        F.array(
            F.when(~F.col("kept"), _change("removed", F.col("old_name"), F.lit(None).cast("string"))),
            F.when(F.col("kept") & (F.col("new_name") != F.col("old_name")),
                   _change("renamed", F.col("old_name"), F.col("new_name"))),
            F.when(F.col("kept") & (F.col("new_price") != F.col("old_price")),
                   _change("repriced", money_text("old_price"), money_text("new_price"))),
            F.when(F.col("kept") & (F.col("old_quantity") > F.col("p_stock")),
                   _change("capped", F.col("old_quantity").cast("string"), F.col("p_stock").cast("string"))),
        )
    )
    return r.select("user_id", "pos", F.posexplode(kinds).alias("i", "c")).select(
        "user_id", "pos", F.col("c.kind").alias("kind"), F.col("c.old").alias("old"), F.col("c.new").alias("new"),
        (F.col("i") + 1).cast("int").alias("seqno"),
    )


def cart_totals(lines: DataFrame) -> DataFrame:
    """Per account: line count, priced lines and the total at the prices stored in the cart."""
    return lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("price").alias("priced_lines"),
        money(F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0))).alias("total"),
    )


def customer_lines(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Cart lines of accounts whose role is ``customer``."""
    customers = users.filter(F.col("role") == "customer").select("user_id")
    return lines.join(customers, "user_id", "left_semi")


def cart_interest(lines: DataFrame, users: DataFrame, viewer: int | None = None) -> DataFrame:
    """Units of each product in customers' carts, leaving out ``viewer``'s own cart.

    No catalogue check: unknown and inactive ids count. Lines are summed per
    account and product before the join to ``users``, so the join sees at most
    one row per cart product.
    """
    per_cart = lines.groupBy("user_id", "product_id").agg(F.sum("quantity").alias("q"))
    if viewer is not None:
        per_cart = per_cart.filter(F.col("user_id") != F.lit(viewer))
    return customer_lines(per_cart, users).groupBy("product_id").agg(
        F.sum("q").cast("bigint").alias("quantity_in_carts")
    )


def cart_interest_by_viewer(lines: DataFrame, users: DataFrame) -> DataFrame:
    """For every customer and product in their cart: own units and units in other customers' carts.

    Two aggregates and one join on product: ``others`` = product total - own,
    so no self-join of carts is needed.
    """
    own = customer_lines(lines, users).groupBy("user_id", "product_id").agg(F.sum("quantity").cast("bigint").alias("own"))
    totals = own.groupBy("product_id").agg(F.sum("own").alias("__total"))
    return own.join(totals, "product_id").select(
        "user_id", "product_id", "own", (F.col("__total") - F.col("own")).cast("bigint").alias("others")
    )


def demand_pressure(products: DataFrame, lines: DataFrame, users: DataFrame, viewer: int) -> DataFrame:
    """For one viewer, each active product's units in other customers' carts and in the viewer's own.

    ``contested`` = stock > 0 and others >= stock; ``at_max`` = own >= stock.
    """
    others = cart_interest(lines, users, viewer).withColumnRenamed("quantity_in_carts", "others")
    own = lines.filter(F.col("user_id") == F.lit(viewer)).groupBy("product_id").agg(F.sum("quantity").alias("own"))
    active = products.filter("is_active").select("product_id", "stock")
    j = active.join(others, "product_id", "left").join(own, "product_id", "left")
    o = F.coalesce("others", F.lit(0)).cast("bigint")
    w = F.coalesce("own", F.lit(0)).cast("bigint")
    return j.select(
        "product_id", "stock", o.alias("others"), w.alias("own"),
        ((F.col("stock") > 0) & (o >= F.col("stock"))).alias("contested"),
        (w >= F.col("stock")).alias("at_max"),
    )


def checkout_ready_carts(lines: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Customers' reconciled carts as checkout requests: ``ready`` when unchanged, else ``held``.

    ``items`` holds the kept lines by position as ``(id, quantity)`` with the
    reconciled quantity.
    """
    rec = customer_lines(reconcile_carts(lines, products), users)
    return rec.groupBy("user_id").agg(
        F.max(F.col("changed").cast("int")).alias("__changed"),
        F.sort_array(
            F.collect_list(F.when(F.col("kept"), F.struct("pos", F.col("product_id").alias("id"), "quantity")))
        ).alias("__items"),
    ).select(
        "user_id",
        F.when(F.col("__changed") == 1, F.lit("held")).otherwise(F.lit("ready")).alias("status"),
        F.transform("__items", lambda x: F.struct(x["id"].alias("id"), x["quantity"].alias("quantity"))).alias("items"),
    )


def device_carts(session_events: DataFrame) -> DataFrame:
    """Each device's final cart after replaying edits, logins and logouts in seq order.

    A cart is a ``cart_json`` that is a JSON array; other values are ignored.
    An account's cart is that of its latest sync or logout so far. ``edit``
    sets the device cart; ``logout`` sets both the device cart and the
    account cart; a ``customer`` login loads the account cart as of that
    moment (empty if none, no merge). Only the last cart-setting event of a
    device matters, and a login's account cart is an as-of lookup.
    One row per element: ``device_id, pos, product_id, quantity`` (raw text).
    """
    from orchard.functions.scan import latest_before

    ev = session_events.select("seq", "device_id", "user_id", "kind", "role", F.when(parse_json_array("cart_json").isNotNull(), parse_json_array(numbers_as_text("cart_json", "quantity"))).alias("cart"))
    setting = ev.filter(
        (F.col("kind").isin("edit", "logout") & F.col("cart").isNotNull())
        | ((F.col("kind") == "login") & (F.col("role") == "customer"))
    )
    last = setting.groupBy("device_id").agg(F.max_by(F.struct("seq", "kind", "user_id", "cart"), "seq").alias("__e")).select(
        "device_id", F.col("__e.seq").alias("seq"), F.col("__e.kind").alias("kind"),
        F.col("__e.user_id").alias("user_id"), F.col("__e.cart").alias("cart"),
    )
    updates = ev.filter(F.col("kind").isin("sync", "logout") & F.col("cart").isNotNull() & F.col("user_id").isNotNull())
    logins = last.filter(F.col("kind") == "login").select("device_id", "user_id", "seq")
    upd = updates.select("user_id", "seq", F.col("seq").alias("__useq"))
    picked = latest_before(logins, upd, "user_id", "seq", "__useq", "device_id", "__acc", inclusive=False)
    loaded = picked.join(updates.select(F.col("seq").alias("__acc"), F.col("cart").alias("__loaded")), "__acc", "left").select(
        "device_id", "__loaded"
    )
    final = last.join(loaded, "device_id", "left").select(
        "device_id", F.when(F.col("kind") == "login", F.col("__loaded")).otherwise(F.col("cart")).alias("cart")
    )
    e = final.select("device_id", F.posexplode("cart").alias("pos", "__e"))
    return e.select(
        "device_id", F.col("pos").cast("int").alias("pos"),
        field_text(F.col("__e"), "id").alias("product_id"), field_text(F.col("__e"), "quantity").alias("quantity"),
    )
