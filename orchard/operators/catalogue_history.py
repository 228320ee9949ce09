"""Every version of each product with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.scan import latest_before
from orchard.operators.catalogue import product_writes, resolve_changes
from orchard.operators.shop_log import command_times


def catalogue_history(products: DataFrame, changes: DataFrame, users: DataFrame) -> DataFrame:
    """The products as given, and the state of a product after each accepted owner command on it.

    A version holds from its command's time (null for the products as given) to the time of the product's next version;
    the last ones have no ``valid_to`` and are the catalogue after all commands. Each command looks up the last write,
    the last change of availability and the last version before it, so that a product with very many versions is
    followed in blocks.
    """
    resolved = resolve_changes(products, changes, users).checkpoint()
    steps = resolved.filter(F.col("reason").isNull()).select(F.col("target_id").alias("product_id"), "seq", "kind")
    steps = steps.join(command_times(changes), "seq").checkpoint()
    writes = product_writes(resolved).checkpoint()
    switches = steps.filter(F.col("kind") != "update")
    states = latest_before(steps, writes, "product_id", "seq", "seq", "seq", "written", inclusive=True)
    states = latest_before(states, switches, "product_id", "seq", "seq", "seq", "switched", inclusive=True)
    states = latest_before(states, steps, "product_id", "seq", "seq", "seq", "previous", inclusive=False).checkpoint()

    given = products.select("product_id", "name", "price", "stock", "is_active")
    written = writes.select(F.col("seq").alias("written"), F.struct("name", "price", "stock").alias("w"))
    switched = switches.select(F.col("seq").alias("switched"), (F.col("kind") == "create").alias("active"))
    changed = states.join(written, "written", "left").join(switched, "switched", "left").join(given, "product_id", "left").select(
        "product_id", "seq",
        # A write replaces all three values, so an absent one is kept only where nothing was written.
        *[F.when(F.col("w").isNotNull(), F.col(f"w.{c}")).otherwise(F.col(c)).alias(c) for c in ("name", "price", "stock")],
        F.coalesce("active", "is_active").alias("is_active"), F.timestamp_micros("at").alias("valid_from"),
    )
    versions = given.withColumns({"seq": F.lit(None).cast("bigint"), "valid_from": F.lit(None).cast("timestamp")}).unionByName(changed)
    ends = states.select(F.col("product_id").alias("ended"), "previous", F.timestamp_micros("at").alias("valid_to"))
    follows = (F.col("product_id") == F.col("ended")) & F.col("seq").eqNullSafe(F.col("previous"))
    return versions.join(ends, follows, "left").select(
        "product_id", "seq", "name", "price", "stock", "is_active", "valid_from", "valid_to"
    )
