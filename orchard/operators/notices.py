"""Notices shown to customers when their cart was adjusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.scan import block_width


def dedupe_notices(notice_log: DataFrame) -> DataFrame:
    """Drop a notice whose text and resulting cart equal the same user's previous notice, by ``seq``.

    Texts and carts compare exactly, and null equals null. Users with very many
    notices are compared in blocks of ``seq``: the first notice of a block
    meets the last one of the user's block before. Columns stay as they are.
    """
    said = F.struct("notice", "cart_json")
    rows = notice_log.withColumns({"__block": F.floor(F.col("seq") / block_width(notice_log, "seq")), "__said": said})
    ends = rows.groupBy("user_id", "__block").agg(F.max_by("__said", "seq").alias("__last"))
    ends = ends.withColumn("__carried", F.lag("__last").over(Window.partitionBy("user_id").orderBy("__block"))).drop("__last")
    before = F.lag("__said").over(Window.partitionBy("user_id", "__block").orderBy("seq"))
    compared = rows.withColumn("__before", before).join(ends.withColumnsRenamed({"user_id": "__user", "__block": "__b"}), F.col("user_id").eqNullSafe(F.col("__user")) & (F.col("__block") == F.col("__b")))
    return compared.filter(~F.col("__said").eqNullSafe(F.coalesce("__before", "__carried"))).select(notice_log.columns)
