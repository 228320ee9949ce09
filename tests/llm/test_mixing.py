"""Rates that meet targets, and a classifier that tells made-up languages apart."""

import random

import pytest
from pyspark.sql import functions as F

from orchard.llm.mixing import document_rate, mixed_documents

SCHEMA = "doc_id long, text string, rate string, lang string"


def texts(n, seed):
    """Made-up languages: their words differ in the endings."""
    pick = random.Random(seed)
    endings = {"x": ("ing", "ed", "er"), "y": ("ung", "ich", "en"), "z": ("eux", "ment", "oi")}
    for i in range(n):
        lang = pick.choice("xxxxyyz")
        yield i, " ".join(pick.choice("abcdefg") + pick.choice(endings[lang]) for _ in range(pick.randrange(20, 60))), None, lang


def test_domains_reach_their_weights(spark):
    docs = spark.createDataFrame([*texts(400, 1), (900, None, None, "x"), (901, " ", None, "y"), (None, "a b", None, None)], SCHEMA)
    labelled = spark.createDataFrame(list(texts(300, 2)), SCHEMA).withColumnRenamed("lang", "domain")
    for with_text in (True, False):
        got = mixed_documents(docs, labelled, {"x": 1, "y": 1, "z": 2, "unheard of": 3}, with_text=with_text).cache()
        assert got.count() == 403 and got.filter("rate < 0 or abs(copies - rate) >= 1").isEmpty()
        sums = got.agg(*(F.sum(F.expr(f"n_tokens * rate * posteriors['{d}']")) for d in "xyz")).first()
        assert [s / sum(sums) for s in sums] == pytest.approx([0.25, 0.25, 0.5], abs=0.01)
        right = got.filter("doc_id < 900").filter(F.expr("posteriors[lang] > 0.8")).count()
        assert right > 390
    assert mixed_documents(docs.limit(0), labelled, {"x": 1}).count() == 0


def test_rates_equal_the_exact_solution_for_sure_domains(spark):
    rows = spark.createDataFrame([(30, [1.0, 0.0]), (10, [0.0, 1.0]), (0, [0.5, 0.5])], "n_tokens long, posteriors array<double>")
    got = rows.select(document_rate(rows, [0.5, 0.5], tolerance=1e-9)).collect()
    assert [r[0] for r in got[:2]] == pytest.approx([1.0, 3.0])
    least = rows.select(document_rate(rows, [1.0, 0.0], least_rate=0.5)).collect()
    assert [r[0] for r in least[:2]] == pytest.approx([1.0, 0.5])


def test_overlapping_domains_reach_weights_at_the_edge_of_what_can_be_met(spark):
    rows = spark.createDataFrame([(100, [0.55, 0.45]), (100, [0.45, 0.55])], "n_tokens long, posteriors array<double>")
    got = [r[0] for r in rows.select(document_rate(rows, [0.55, 0.45])).collect()]
    assert got == pytest.approx([2.222, 0.0], abs=0.01)
    rows = spark.createDataFrame([(50 + i, [0.3 + i / 250, 0.5 - i / 250, 0.2]) for i in range(100)], "n_tokens long, posteriors array<double>")
    rate = document_rate(rows, [0.6, 0.2, 0.2])
    sums = rows.agg(*(F.sum(F.col("n_tokens") * F.col("posteriors")[k] * rate) for k in range(3))).first()
    assert [s / sum(sums) for s in sums] == pytest.approx([0.6, 0.2, 0.2], abs=0.001)


def test_topics_clashing_columns_and_missing_labels(spark):
    pick = random.Random(6)
    topics = {"sea": "ship sail wave harbour tide".split(), "farm": "barn field cow plough seed".split()}
    made = [(i, " ".join(pick.choice(topics[t] + ["the", "and", "old"]) for _ in range(30)), t) for i, t in enumerate(["sea", "farm", "farm"] * 60)]
    docs = spark.createDataFrame([(*m, 1, 2, 3, 4) for m in made], "doc_id long, text string, topic string, features int, probability int, words int, document int")
    labelled = docs.filter("doc_id < 60").select("text", F.col("topic").alias("domain"))
    got = mixed_documents(docs, labelled, {"sea": 1, "farm": 1})
    assert got.filter("posteriors[topic] < 0.8 or features != 1 or probability != 2 or words != 3 or document != 4").isEmpty()
    assert got.count() == 180
    alone = mixed_documents(docs, labelled.limit(0), {"sea": 1})
    assert [tuple(r) for r in alone.select("rate", "copies", F.size("posteriors")).distinct().collect()] == [(1.0, 1, 0)]
