"""Row numbers over a total order without funnelling rows into one task.

``row_number().over(Window.orderBy(...))`` sorts the whole table in a single
partition, and ``Window.partitionBy(key)`` puts a hot key's rows into one
task. :func:`number_rows` instead range-partitions the table on the complete
order, so that rows with one timestamp or one key still spread over tasks:

1. every partition holds one stretch of the order, sorted, and is saved;
2. a row's place in the whole table is its place in the partition plus the
   rows of earlier partitions, of which only the counts are gathered;
3. a key's rows are one stretch too, so a place within the key is the
   distance from its first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint_root

#: Spark numbers the rows of partition ``p`` from ``p << 33``.
PARTITION_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column | str], out: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = 1-based row number within ``keys`` by ``order``.

    ``order`` must be total within a key (end it with a unique column). Rows
    without a key are left out. The rows are checkpointed, which fixes them and their numbers.
    """
    spark, cols, keys = df.sparkSession, df.columns, list(keys)
    checkpoint_root(spark)
    whole = [*keys, *order]
    rows = df.repartitionByRange(*whole).sortWithinPartitions(*whole).checkpoint().withColumn("__at", F.monotonically_increasing_id())
    rows = rows.withColumn("__part", F.shiftright("__at", PARTITION_BITS).cast("int"))
    before, offsets = 0, []
    for part, n in sorted(map(tuple, rows.groupBy("__part").count().collect())):  # one row per partition
        offsets.append((part, before - (part << PARTITION_BITS)))
        before += n
    offsets = spark.createDataFrame(offsets, "__part int, __shift long")
    placed = rows.join(F.broadcast(offsets), "__part").withColumn("__at", F.col("__at") + F.col("__shift") + 1)
    if not keys:
        return placed.select(*cols, F.col("__at").alias(out))
    first = placed.groupBy(*keys).agg(F.min("__at").alias("__first"))
    return placed.join(first, keys).select(*cols, (F.col("__at") - F.col("__first") + 1).alias(out))
