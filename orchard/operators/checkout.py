"""Checkout: decode raw order requests, allocate stock all-or-nothing in seq order, write orders.

Allocation is sequential in meaning - a request fits only if the requests
accepted before it left enough stock, and a rejected request uses none - but
it is computed in rounds over all requests at once:

1. Requests with a malformed line, an unknown product, no lines or a
   forbidden actor are rejected up front. The rest become demand rows
   ``(seq, product, q)`` with ``q`` summed over the request's lines.
2. Per product in seq order, ``lo`` is the demand of earlier accepted
   requests and ``hi`` adds that of earlier undecided ones.
3. An undecided request is rejected when some product has ``lo + q >
   stock`` (more acceptances can only lower what is left) and accepted when
   every product has ``hi + q <= stock`` (nothing still open can get in its
   way).
4. Repeat with what is still open and the stock that is left. The earliest
   undecided request always has ``lo == hi`` and is settled, so the loop ends.

Once a product has run out, every later request for it fails at sight. A long
log is therefore settled in stretches, each with the stock that the one before
leaves: late requests don't wait through the rounds of early ones, and the work
grows with the log, not with the log times its rounds.

While many requests are open, running totals per product use the blocked scan
of :mod:`orchard.functions.scan`, so a best-selling product is spread over many
tasks; checkpoints between rounds cut the plan's lineage. The reason of a
rejection is its first failing line, found from the final ``lo`` and a
running total inside the request. Lines carry a product's number instead of its
long id and name, which come back only for what is sold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.joins import bounded_broadcast
from orchard.functions.scan import block_width, running_sum
from orchard.functions.text import money, once
from orchard.sources.cartjson import field_quantity, field_text, json_array, parse_json_value
from orchard.sources.tables import MONEY

#: With at most so many open rows, a product's rows are totalled by one task, and several rounds run between checkpoints.
FEW_ROWS = 2_000_000
ROUNDS_A_PASS = 6
#: The first stretch of a longer log has one to four times so many rows; each later one has three times as many as all before it.
FIRST_STRETCH = 250_000
#: Running totals cut the log into so many blocks: enough to spread a best-seller, and few next to a product's rows.
BLOCKS = 64

OUTCOME_COLUMNS = ["seq", "user_id", "status", "reason", "failed_pos", "total_amount"]


def decode_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Decode raw request bodies and actors.

    Returns ``seq, ts, user_id, actor, lines`` with ``actor`` one of
    ``customer``, ``guest`` or ``owner``. Customers keep their id; a null or
    unknown id is a guest with a null id. ``lines`` is the array under
    ``items`` unless that key is absent or null, else under ``cart``; it is
    null unless that value is a non-empty JSON array.
    """
    roles = users.select(F.col("user_id").alias("__uid"), F.col("role").alias("__role"))
    r = requests.join(roles, requests["user_id"] == F.col("__uid"), "left")

    def ordered(body: Column) -> Column:
        items = F.try_variant_get(body, "$.items", "variant")
        chosen = F.when(items.isNotNull() & ~F.is_variant_null(items), items).otherwise(
            F.try_variant_get(body, "$.cart", "variant")
        )
        return once(json_array(chosen), lambda lines: F.when(F.size(lines) > 0, lines))

    actor = F.when(F.col("__role") == "owner", "owner").when(F.col("__role") == "customer", "customer").otherwise("guest")
    return r.select(
        "seq", "ts",
        F.when(actor == "guest", F.lit(None).cast("bigint")).otherwise(F.col("user_id")).alias("user_id"),
        actor.alias("actor"),
        once(parse_json_value(F.col("body")), ordered).alias("lines"),
    )


def line_entries(decoded: DataFrame) -> DataFrame:
    """``seq, pos, product_id, quantity`` of each line, before it meets the catalogue."""
    exploded = decoded.filter(F.col("lines").isNotNull()).select("seq", F.posexplode("lines").alias("pos", "__e"))
    pid = field_text(F.col("__e"), "id")
    qty = field_quantity(F.col("__e"))
    return exploded.select("seq", F.col("pos").cast("int").alias("pos"), pid.alias("product_id"), qty.alias("quantity"))


def numbered_products(products: DataFrame) -> DataFrame:
    """``products`` with a number for each, ``item``, which stands for the long id while requests are settled."""
    return products.select("product_id", "name", "price", "stock").withColumn("item", F.monotonically_increasing_id()).checkpoint()


def shelved_entries(entries: DataFrame, items: DataFrame) -> DataFrame:
    """Line entries with the columns of their product in ``items`` instead of its id, and no quantity where the id is missing."""
    known = bounded_broadcast(items.withColumnRenamed("product_id", "__pid"))
    quantity = F.when(F.length("product_id") > 0, F.col("quantity"))
    return entries.withColumn("quantity", quantity).join(known, F.col("product_id") == F.col("__pid"), "left").drop("product_id", "__pid")


def checked_lines(lines: DataFrame) -> DataFrame:
    """``seq, pos, item, quantity, price, stock`` of each line of the well-formed requests, with its ``error`` if any.

    ``error`` is ``invalid_quantity`` (no id, or not a whole number of at least 1) before ``not_found`` (nothing on the
    shelf has the id).
    """
    error = F.when(F.col("quantity").isNull(), "invalid_quantity").when(F.col("item").isNull(), "not_found")
    return lines.select("seq", "pos", "item", "quantity", "price", "stock", error.alias("error"))


def _decide(demand: DataFrame, before: DataFrame) -> DataFrame:
    """One allocation round over ``seq, product_id, q, stock, state`` (A accepted, R rejected, U undecided).

    ``before`` is ``demand`` with the earlier accepted and undecided demand of each row's product, ``__lo`` and ``__und``.
    """
    request = Window.partitionBy("seq")
    rejected = F.max(F.col("__lo") + F.col("q") > F.col("stock")).over(request)
    accepted = F.min(F.col("__lo") + F.col("__und") + F.col("q") <= F.col("stock")).over(request)
    decided = F.when(F.col("state") != "U", F.col("state")).when(rejected, "R").when(accepted, "A").otherwise("U")
    return before.withColumn("state", decided).select(demand.columns)


def _allocation_pass(demand: DataFrame, width: int, small: bool) -> DataFrame:
    """The next round, or the next ``ROUNDS_A_PASS`` where few rows are open and a product's rows fit one task."""
    units = {"__qa": F.when(F.col("state") == "A", F.col("q")).otherwise(0), "__qu": F.when(F.col("state") == "U", F.col("q")).otherwise(0)}
    if not small:
        return _decide(demand, running_sum(demand.withColumns(units), ["product_id"], "seq", list(units), ["__lo", "__und"], width=width, inclusive=False))
    earlier = Window.partitionBy("product_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    for _ in range(ROUNDS_A_PASS):
        sums = [F.coalesce(F.sum(q).over(earlier), F.lit(0)).alias(name) for name, q in zip(("__lo", "__und"), units.values())]
        demand = _decide(demand, demand.select("*", *sums))
    return demand


def _still_open(demand: DataFrame) -> DataFrame:
    """Undecided demand for products that can't serve all of it, with the stock that accepted requests leave.

    A request is accepted only if it fits behind everything open before it, so its units can be taken off the stock for
    earlier requests too.
    """
    units = lambda state: F.coalesce(F.sum(F.when(F.col("state") == state, F.col("q"))), F.lit(0))
    left = demand.groupBy("product_id").agg((F.first("stock") - units("A")).alias("stock"), units("U").alias("wanted"))
    scarce = left.filter("wanted > stock").select("product_id", "stock")
    return demand.filter("state = 'U'").drop("stock").join(scarce, "product_id").select(demand.columns)


def _stretches(demand: DataFrame) -> list[DataFrame]:
    """``demand`` cut by ``seq`` where 1/4, 1/16, 1/64 ... of its rows come before."""
    shares = [0.25**i for i in range(8, 0, -1)]
    rows, places = demand.agg(F.count(F.lit(1)), F.percentile_approx("seq", shares)).first()
    cuts = sorted({place for place, share in zip(places or [], shares) if rows * share >= FIRST_STRETCH})
    if not cuts:
        return [demand]
    stretch = sum((F.when(F.col("seq") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    return [demand.filter(stretch == i) for i in range(len(cuts) + 1)]


def _refused(demand: DataFrame, max_rounds: int | None) -> DataFrame:
    """The ``seq`` of each request that the stock doesn't reach; see :func:`allocate_stock`."""
    refused = demand.select("seq").limit(0)
    width, rounds = None, 0
    demand = _still_open(demand).checkpoint()
    while waiting := demand.filter("state = 'U'").count():
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"stock allocation did not settle within {max_rounds} rounds")
        small = waiting <= FEW_ROWS
        if not small and width is None:
            width = block_width(demand, "seq", BLOCKS)
        # What the pass before has settled leaves the table within the same step.
        demand = _still_open(demand) if rounds else demand
        rounds += ROUNDS_A_PASS if small else 1
        demand = _allocation_pass(demand, width, small).checkpoint()
        refused = refused.unionByName(demand.filter("state = 'R'").select("seq"))
    return refused.distinct()


def allocate_stock(lines: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Decide well-formed requests all-or-nothing in seq order.

    ``lines`` has ``seq, pos, product_id, quantity, error, stock``; requests
    with any line error are left out here. Returns ``seq, accepted`` for every
    request without line errors. Requests that want more of a product than
    earlier stretches of the log have left are refused before the rounds of
    their stretch. Each round settles at least the earliest open request, so
    the loop ends. Settled requests and products with enough for everyone who
    is still waiting leave the table after each pass, so passes shrink as they
    go; a request that is never rejected is accepted. ``max_rounds`` only
    guards each stretch against a runaway loop; raising is preferred to
    guessing.
    """
    bad = lines.filter(F.col("error").isNotNull()).select("seq").distinct()
    good = lines.join(bad, "seq", "left_anti")
    demand = good.groupBy("seq", "product_id").agg(F.sum("quantity").alias("q"), F.first("stock").cast("bigint").alias("stock"))
    demand = demand.withColumn("state", F.lit("U")).checkpoint()
    served = demand.select("seq", "product_id", "q").limit(0)
    for i, stretch in enumerate(_stretches(demand)):
        if i:
            sold = bounded_broadcast(served.groupBy("product_id").agg(F.sum("q").alias("sold")).checkpoint())
            stretch = stretch.join(sold, "product_id", "left").withColumn("stock", F.col("stock") - F.coalesce("sold", F.lit(0)))
        hopeless = stretch.filter("q > stock").select("seq").distinct()
        stretch = stretch.select(demand.columns).join(hopeless, "seq", "left_anti").select(demand.columns).checkpoint()
        fits = stretch.join(_refused(stretch, max_rounds), "seq", "left_anti")
        served = served.unionByName(fits.select(served.columns).checkpoint())
    accepted = served.select("seq").distinct().withColumn("accepted", F.lit(True))
    requests = demand.select("seq").distinct()
    return requests.join(accepted, requests["seq"].eqNullSafe(accepted["seq"]), "left").select(
        requests["seq"], F.coalesce("accepted", F.lit(False)).alias("accepted")
    ).checkpoint()


def _short_lines(lines: DataFrame) -> DataFrame:
    """``seq, pos`` of the refused requests' lines that want more than earlier requests and their own earlier lines leave."""
    sold = F.when(F.col("accepted"), F.col("quantity")).otherwise(0)
    rows = lines.filter("error is null").withColumn("block", F.floor(F.col("seq") / F.lit(block_width(lines, "seq", BLOCKS))))
    blocks = rows.groupBy("item", "block").agg(F.sum(sold).alias("sold"))
    before = Window.partitionBy("item").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("item", "block", F.coalesce(F.sum("sold").over(before), F.lit(0)).alias("before"))
    # A refused request has sold nothing itself, so its own lines don't count twice.
    earlier = Window.partitionBy("item", "block").orderBy("seq", "pos").rowsBetween(Window.unboundedPreceding, 0)
    own = Window.partitionBy("item", "block", "seq").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("earlier", F.sum(sold).over(earlier)).withColumn("own", F.sum("quantity").over(own))
    return rows.filter("not accepted").join(blocks, ["item", "block"]).filter("before + earlier + own > stock").select("seq", "pos")


def checkout_outcomes(decoded: DataFrame, lines: DataFrame) -> DataFrame:
    """Status, reason, failing line and total of every decoded request, and its ``ts``; ``lines`` tell what was ``accepted``.

    The first failing line of a rejected request is the first line that has
    an error or that asks for more than the stock left by earlier accepted
    requests and the request's own earlier lines.
    """
    failing = lines.filter("error is not null").select("seq", "pos", F.col("error").alias("reason")).unionByName(
        _short_lines(lines).withColumn("reason", F.lit("insufficient_stock"))
    )
    first_fail = failing.groupBy("seq").agg(F.min("pos").alias("__pos"), F.min_by("reason", "pos").alias("__reason"))
    totals = lines.filter("accepted").groupBy("seq").agg(money(F.sum(F.col("price") * F.col("quantity"))).alias("__total"), F.lit(True).alias("__ok"))
    heads = decoded.select("seq", "ts", "user_id", "actor", F.col("lines").isNull().alias("__empty"))
    o = heads.join(first_fail, "seq", "left").join(totals, "seq", "left")
    reason = (
        F.when(F.col("actor") == "owner", "forbidden")
        .when(F.col("__empty"), "empty")
        .when(F.col("__ok"), F.lit(None))
        .otherwise(F.col("__reason"))
    )
    accepted = reason.isNull()
    return o.select(
        "seq", "user_id",
        F.when(accepted, "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        F.when(~accepted & (F.col("actor") != "owner") & ~F.col("__empty"), F.col("__pos")).cast("int").alias("failed_pos"),
        F.when(accepted, F.col("__total")).cast(MONEY).alias("total_amount"),
        "ts",
    )


def order_id_for(seq: Column) -> Column:
    """A UUID-shaped order id derived from the request's seq, so a rerun gives the same ids."""
    h = F.sha2(F.concat(F.lit("order:"), seq.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def place_orders(
    requests: DataFrame, products: DataFrame, users: DataFrame, require_active: bool = False
) -> dict[str, DataFrame]:
    """The whole checkout over a table of raw requests.

    Returns a dict with ``outcomes`` (``seq, user_id, status, reason,
    failed_pos, total_amount``), ``orders`` and ``order_items`` of the
    accepted requests (catalogue name and price, one item per request line),
    ``products`` with the closing stock and ``units`` sold per product.
    """
    decoded = decode_requests(requests, users).checkpoint()
    items = numbered_products(products.filter("is_active") if require_active else products)
    lines = checked_lines(shelved_entries(line_entries(with_lines(decoded)), items.drop("name"))).checkpoint()
    result = settle_requests(decoded, lines, items)
    units = result.pop("sold").join(items, "item").select("product_id", F.col("sold").alias("units_sold"))
    closing = products.join(units, "product_id", "left").select(
        "product_id", "name", "price",
        F.greatest(F.col("stock") - F.coalesce("units_sold", F.lit(0)), F.lit(0)).cast("int").alias("stock"),
        "is_active",
    )
    return {**result, "products": closing, "units": units}


def with_lines(decoded: DataFrame) -> DataFrame:
    """The decoded requests that may buy something: lines, and not from an owner."""
    return decoded.filter((F.col("actor") != "owner") & F.col("lines").isNotNull())


def settle_requests(decoded: DataFrame, lines: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """``outcomes``, ``orders`` and ``order_items`` of decoded requests with checked lines, and the units ``sold`` per ``item``.

    Only numbers travel with the lines; ``items`` has the ``product_id`` and ``name`` of each ``item`` for what is sold.
    """
    decisions = allocate_stock(lines.withColumnRenamed("item", "product_id"))
    lines = lines.join(decisions, "seq", "left").withColumn("accepted", F.coalesce("accepted", F.lit(False))).checkpoint()
    outcomes = checkout_outcomes(decoded, lines).checkpoint()
    orders = outcomes.filter(F.col("status") == "accepted").select(
        order_id_for(F.col("seq")).alias("order_id"), "user_id", F.col("ts").alias("created_at"), "seq",
    )
    bought = lines.filter("accepted")
    order_items = bought.join(bounded_broadcast(items.select("item", "product_id", "name")), "item").select(
        F.concat_ws("-", order_id_for(F.col("seq")), F.col("pos").cast("string")).alias("order_item_id"),
        order_id_for(F.col("seq")).alias("order_id"),
        "pos", "product_id", "name", F.col("price").alias("price_at_purchase"), F.col("quantity").cast("int").alias("quantity"),
    )
    sold = bought.groupBy("item").agg(F.sum("quantity").alias("sold"))
    return {"outcomes": outcomes.drop("ts"), "orders": orders, "order_items": order_items, "sold": sold}


def decrement_stock(products: DataFrame, units: DataFrame) -> DataFrame:
    """Closing stock per product: ``stock_before - units_sold``, never below 0."""
    return products.join(units, "product_id", "left").select(
        "product_id",
        F.col("stock").alias("stock_before"),
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.greatest(F.col("stock") - F.coalesce("units_sold", F.lit(0)), F.lit(0)).cast("int").alias("stock_after"),
    )
