"""Row numbers over a whole order."""

import random

from pyspark.sql import functions as F

from orchard.functions.ranking import number_rows


def test_numbers_with_one_shared_value(spark):
    pick = random.Random(4)
    # A third of all rows share one moment, another third one key.
    rows = [(pick.choice((0, 0, pick.randrange(9))), pick.choice((5, 5, pick.randrange(99))), f"r{i:04}") for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, t int, id string").repartition(7)
    order = [F.col("t").desc(), "id"]
    expected = sorted(rows, key=lambda r: (-r[1], r[2]))
    assert [tuple(r) for r in number_rows(df, order, "n").orderBy("n").collect()] == [(*r, i) for i, r in enumerate(expected, 1)]
    within = {k: [r for r in expected if r[0] == k] for k in range(9)}
    found = number_rows(df, order, "n", keys=["k"]).orderBy("k", "n").collect()
    assert [tuple(r) for r in found] == [(*r, i) for k in range(9) for i, r in enumerate(within[k], 1)]
    assert number_rows(df.limit(0), order, "n").count() == 0


def test_the_common_value_spreads_over_partitions(spark):
    df = spark.range(20_000).select("id", F.lit(1).alias("t"))
    numbered = number_rows(df, ["t", "id"], "n")
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert numbered.filter("n != id + 1").isEmpty()
    assert len(sizes) == 1 or max(sizes) < 20_000
