"""The product catalogue: listings, stock labels, paging and owner commands.

Owner commands (``catalogue_changes``) are applied as whole-table plans that
give the same result as applying them one at a time in ``seq`` order:

* ``update`` and ``delete`` name an existing id; ids made by ``create`` are
  new, so no command can name them, and an id is known exactly when it is in
  the starting table.
* ``create`` matches by trimmed, lower-cased name. A match is overwritten with
  the command's trimmed name, which has the same key, so only ``update``
  changes a product's name key. Each create therefore finds its match with an
  interval join against the name-key history built from updates, and the
  first create of a key with no match inserts the one product that later
  creates of that key can also match.
* The final row of a product is its last accepted write (``max_by`` on seq).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.ranking import number_rows
from orchard.functions.scan import lowest_covering
from orchard.functions.text import INT_MAX, decimal_text, is_blank, money, strip_ws, whole_number
from orchard.sources.tables import MONEY

PRODUCT_COLUMNS = ["product_id", "name", "price", "stock", "is_active"]


def ranked_by_name(products: DataFrame) -> DataFrame:
    """Add ``rank``: by name as binary string (code-point order, white space counts), ties by id, from 1."""
    return number_rows(products, [F.col("name").cast("binary"), "product_id"], "rank")


def active_catalogue(products: DataFrame) -> DataFrame:
    """Active products, sold-out ones included, with their ``rank`` in name order."""
    return ranked_by_name(products.filter("is_active").select("product_id", "name", "price", "stock"))


def out_of_stock(products: DataFrame) -> DataFrame:
    """Active products with stock of 0 or less, ranked by name."""
    return active_catalogue(products.filter(F.col("stock") <= 0))


def stock_status(products: DataFrame, low: int = 5) -> DataFrame:
    """``out`` at stock <= 0, ``low`` from 1 to ``low``, else ``in_stock``, for active products."""
    s = F.col("stock")
    return products.filter("is_active").select(
        "product_id", "stock",
        F.when(s <= 0, "out").when(s <= low, "low").otherwise("in_stock").alias("status"),
    )


def paginate(ranked: DataFrame, position: str, page: int, size: int) -> DataFrame:
    """One page of rows already numbered from 1 in ``position``; the page is clamped to ``[1, total_pages]``.

    Adds ``page, total_pages, start_item, end_item, total_items``. The count
    is one aggregate joined back as a single row, so the page filter is a
    plain predicate on the numbered rows.
    """
    stats = ranked.agg(F.count(F.lit(1)).alias("total_items")).select(
        "total_items",
        F.greatest(F.lit(1), F.ceil(F.col("total_items") / F.lit(size))).cast("int").alias("total_pages"),
    ).select(
        "total_items", "total_pages",
        F.least(F.greatest(F.lit(page), F.lit(1)), F.col("total_pages")).cast("int").alias("page"),
    )
    stats = stats.select(
        "*",
        F.when(F.col("total_items") == 0, F.lit(0)).otherwise((F.col("page") - 1) * size + 1).cast("bigint").alias("start_item"),
        F.least(F.col("page").cast("bigint") * size, F.col("total_items")).cast("bigint").alias("end_item"),
    )
    return ranked.crossJoin(F.broadcast(stats)).filter(
        (F.col(position) >= F.col("start_item")) & (F.col(position) <= F.col("end_item"))
    )


def paginate_catalogue(products: DataFrame, page: int = 3, size: int = 8) -> DataFrame:
    """One page of the active catalogue in name order."""
    ranked = active_catalogue(products).withColumnRenamed("rank", "position")
    return paginate(ranked, "position", page, size).select(
        "product_id", "name", "price", "position", "page", "total_pages", "start_item", "end_item", "total_items"
    )


# --- owner commands -------------------------------------------------------

def _typed_price_and_stock() -> tuple[Column, Column]:
    """The typed price and stock as numbers; null where they aren't any or don't fit the catalogue's columns."""
    price, stock = decimal_text("price"), whole_number("stock", minimum=0)
    return F.when(money(price).isNotNull(), price), F.when(stock <= INT_MAX, stock.cast("int"))


def validate_product_changes(changes: DataFrame) -> DataFrame:
    """Check create and update commands: a non-blank name, price > 0, whole stock >= 0.

    ``reason`` is the first failing check (``invalid_name``, ``invalid_price``,
    ``invalid_stock``); ``price`` and ``stock`` are the parsed values of valid
    commands. Numbers that the catalogue can't store are invalid too.
    """
    price, stock = _typed_price_and_stock()
    bad_name = is_blank("name")
    bad_price = price.isNull() | (price <= 0)
    bad_stock = stock.isNull()
    reason = F.when(bad_name, "invalid_name").when(bad_price, "invalid_price").when(bad_stock, "invalid_stock")
    valid = reason.isNull()
    return changes.filter(F.col("kind").isin("create", "update")).select(
        "seq", "kind", valid.alias("valid"), reason.alias("reason"),
        F.when(valid, money(price)).alias("price"),
        F.when(valid, stock).alias("stock"),
    )


def _owner_flag(changes: DataFrame, users: DataFrame) -> DataFrame:
    owners = users.filter(F.col("role") == "owner").select(F.col("user_id").alias("__owner"))
    return changes.join(owners, changes["user_id"] == owners["__owner"], "left").withColumn(
        "is_owner", F.col("__owner").isNotNull()
    ).drop("__owner")


def _prepared(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Commands with owner flag, parsed fields and validity."""
    price, stock = _typed_price_and_stock()
    fields_ok = ~is_blank("name") & price.isNotNull() & (price > 0) & stock.isNotNull()
    return _owner_flag(changes, users).select(
        "seq", "kind", "user_id", "product_id", "is_owner",
        F.col("name").alias("raw_name"),
        strip_ws("name").alias("trimmed_name"),
        F.lower(strip_ws("name")).alias("key"),
        money(price).alias("new_price"),
        stock.alias("new_stock"),
        F.when(F.col("kind") == "delete", F.lit(True)).otherwise(fields_ok).alias("fields_ok"),
    )


def new_product_id(seq: Column) -> Column:
    """A UUID-shaped id for the product inserted by command ``seq``; stable across reruns."""
    h = F.sha2(F.concat(F.lit("product:"), seq.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def resolve_changes(products: DataFrame, changes: DataFrame, users: DataFrame) -> DataFrame:
    """Owner commands with the ``reason`` of a rejection, else the product they change as ``target_id``.

    ``inserts`` marks the create that adds its product. Where several products have a create's name, the lowest id is
    taken, and products that the log itself has added come last.
    """
    cmds = _prepared(changes.filter(F.col("kind").isin("create", "update", "delete")), users)
    known = products.select(F.col("product_id").alias("__known"))
    cmds = cmds.join(known, cmds["product_id"] == known["__known"], "left").withColumn(
        "id_known", F.col("__known").isNotNull()
    ).drop("__known")
    reason = (
        F.when(~F.col("is_owner"), "forbidden")
        .when(~F.col("fields_ok"), "invalid")
        .when((F.col("kind") != "create") & ~F.col("id_known"), "not_found")
    )
    cmds = cmds.withColumn("reason", reason)
    accepted = cmds.filter(F.col("reason").isNull())

    # Name-key history of existing products: the starting key, then each accepted update.
    history = products.select("product_id", F.lit(-1).cast("bigint").alias("from_seq"),
                              F.lower(strip_ws("name")).alias("key")).unionByName(
        accepted.filter(F.col("kind") == "update").select("product_id", F.col("seq").alias("from_seq"), "key")
    )
    nxt = Window.partitionBy("product_id").orderBy("from_seq")
    # A command sees the names given before it, up to the next renaming.
    named = history.select("product_id", "key", (F.col("from_seq") + 1).alias("start"), F.lead("from_seq").over(nxt).alias("end"))
    creates = accepted.filter(F.col("kind") == "create").select("seq", "key")
    existing = lowest_covering(creates, named, "key", "seq", "product_id", "existing_id")
    first_insert = existing.filter(F.col("existing_id").isNull()).groupBy("key").agg(F.min("seq").alias("insert_seq"))
    matched = existing.join(first_insert, "key", "left").select(
        "seq",
        F.when(F.col("seq") == F.col("insert_seq"), new_product_id(F.col("seq")))
        .when(F.col("insert_seq").isNotNull() & (F.col("seq") > F.col("insert_seq")),
              F.coalesce(F.col("existing_id"), new_product_id(F.col("insert_seq"))))
        .otherwise(F.col("existing_id")).alias("target_id"),
        (F.col("seq") == F.col("insert_seq")).alias("inserts"),
    )
    return cmds.join(matched, "seq", "left").withColumn(
        "target_id", F.when(F.col("kind") == "create", F.col("target_id")).otherwise(F.col("product_id"))
    )


def change_outcomes(resolved: DataFrame) -> DataFrame:
    """``seq, kind, status, reason, product_id`` of each resolved command."""
    return resolved.select(
        "seq", "kind",
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("target_id")).otherwise(F.col("product_id")).alias("product_id"),
    )


def product_writes(resolved: DataFrame) -> DataFrame:
    """``product_id, seq, name, price, stock`` of every accepted create and update."""
    return resolved.filter(F.col("reason").isNull() & (F.col("kind") != "delete")).select(
        F.col("target_id").alias("product_id"), "seq",
        F.when(F.col("kind") == "create", F.col("trimmed_name")).otherwise(F.col("raw_name")).alias("name"),
        F.col("new_price").alias("price"), F.col("new_stock").alias("stock"),
    )


def changed_products(products: DataFrame, resolved: DataFrame) -> DataFrame:
    """The catalogue after all resolved commands: last write and last activation of each product."""
    ok = resolved.filter(F.col("reason").isNull())
    writes = product_writes(resolved).select("product_id", "seq", F.struct("name", "price", "stock").alias("w"))
    flags = ok.filter(F.col("kind") != "update").select(
        F.col("target_id").alias("product_id"), "seq", (F.col("kind") == "create").alias("f")
    )
    last_write = writes.groupBy("product_id").agg(F.max_by("w", "seq").alias("w"))
    last_flag = flags.groupBy("product_id").agg(F.max_by("f", "seq").alias("f"))
    inserted = ok.filter(F.col("inserts")).select(
        F.col("target_id").alias("product_id"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast(MONEY).alias("price"),
        F.lit(None).cast("int").alias("stock"), F.lit(True).alias("is_active"),
    )
    base = products.select(*PRODUCT_COLUMNS).unionByName(inserted)
    return base.join(last_write, "product_id", "left").join(last_flag, "product_id", "left").select(
        "product_id",
        F.coalesce("w.name", "name").alias("name"),
        F.coalesce("w.price", "price").alias("price"),
        F.coalesce("w.stock", "stock").alias("stock"),
        F.coalesce("f", "is_active").alias("is_active"),
    )


def apply_catalogue_changes(products: DataFrame, changes: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply create, update and delete commands as if one at a time by ``seq``.

    Returns ``(new_products, outcomes)``; outcomes have ``seq, kind, status,
    reason, product_id``. Rules: a non-owner is ``forbidden``; create and
    update need valid fields (``invalid``); update and delete of an unknown
    id are ``not_found``. Create upserts by trimmed lower-cased name (lowest
    id among several, active or not); update overwrites name (untrimmed),
    price and stock; delete deactivates.
    """
    resolved = resolve_changes(products, changes, users).checkpoint()
    return changed_products(products, resolved), change_outcomes(resolved)


def upsert_products(products: DataFrame, changes: DataFrame, users: DataFrame) -> DataFrame:
    """Apply only the valid owner ``create`` commands as upserts by trimmed, lower-cased name."""
    new, _ = apply_catalogue_changes(products, changes.filter(F.col("kind") == "create"), users)
    return new


def update_products(products: DataFrame, changes: DataFrame, users: DataFrame) -> DataFrame:
    """Overwrite name (untrimmed), price and stock by id from the last valid owner ``update``; unknown ids change nothing."""
    new, _ = apply_catalogue_changes(products, changes.filter(F.col("kind") == "update"), users)
    return new


def deactivate_products(products: DataFrame, changes: DataFrame, users: DataFrame) -> DataFrame:
    """Soft-delete products named by owner ``delete`` commands; name, price and stock stay."""
    owners = users.filter(F.col("role") == "owner").select("user_id")
    ids = (
        changes.filter(F.col("kind") == "delete")
        .join(owners, "user_id", "left_semi")
        .select("product_id")
        .distinct()
        .withColumn("__del", F.lit(True))
    )
    return products.join(ids, "product_id", "left").select(
        "product_id", "name", "price", "stock",
        F.when(F.col("__del"), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
    )
