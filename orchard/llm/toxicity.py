"""Toxicity scores: boosted trees over a few dense measures of a text, calibrated to probabilities."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint_root

#: Common English insults; further stems, of any language, are learned from the labelled rows.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown", "dumb", "ugly", "filthy", "bastard", "bitch")
SECOND_PERSON = ("you", "your", "yourself", "u", "ur", "du", "dich", "dein", "deine", "tu", "toi", "ton", "ta", "te", "vous", "usted", "eres")
STEM = 4
#: Learned stems at most.
MOST_STEMS = 80


def learned_stems(labelled: DataFrame) -> list[str]:
    """The first letters of words that stand in many more toxic texts than other texts of `labelled` (text, toxic).

    A stem has to show in both halves of the rows, so that a few copied texts or rare words don't bring it in.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    stems = F.array_distinct(F.transform(F.filter(words, lambda w: F.length(w) >= STEM), lambda w: F.substring(w, 1, STEM)))
    seen = labelled.select("toxic", (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("half"), F.explode(stems).alias("stem"))
    n_toxic, n_other = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counts = seen.groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"), F.sum(F.when(F.col("half"), F.col("toxic")).otherwise(0)).alias("h"))
    lift = (F.col("t") + 0.5) / (n_toxic + 1) / ((F.col("o") + 0.5) / (n_other + 1))
    often = counts.filter((F.col("t") >= max(3, 0.015 * n_toxic)) & (F.col("h") > 0) & (F.col("t") > F.col("h")) & (lift >= 10))
    return sorted(r["stem"] for r in often.orderBy(F.desc("t"), "stem").limit(MOST_STEMS).collect())


def measures(text: Column, stems: list[str]) -> dict[str, Column]:
    """The dense features of a text; all are zero for an empty one."""
    lower, size = F.lower(text), F.length(text) + 1.0
    insults = "|".join([*(f"{w}s?(?!\\p{{L}})" for w in INSULTS), *stems])
    insult = rf"(?<!\p{{L}})(?:{insults})"
    count = lambda of, pattern: F.regexp_count(of, F.lit(pattern)).cast("double")
    hits = count(lower, insult)
    addressed = rf"(?<!\p{{L}})(?:{'|'.join(SECOND_PERSON)})(?!\p{{L}})(?:[^\p{{L}}]+\p{{L}}+){{0,4}}?[^\p{{L}}]+(?:{insults})"
    return {
        "insults": hits,
        "insult_density": hits * 1000 / size,
        "addressed": F.when(hits > 0, count(lower, addressed)).otherwise(0.0),
        "capitals": count(text, r"\p{Lu}") / size,
        "exclamations": (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))) / size,
        "obfuscations": count(lower, r"\p{L}[@$*0-9]+\p{L}") * 1000 / size,
    }


def toxicity_scores(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000, trees: int = 12) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), predicted (1 from 0.5 on).

    `labels` (doc_id, toxic) marks some documents with 0 or 1; other values and unknown ids are passed over. The stems,
    the trees and the calibration are fitted on about `fit_rows` labelled documents, chosen by a hash of their id; all
    documents are scored on their whole text and on nothing else. Null texts score as empty ones, repeated rows score
    each on their own. Without labels of both kinds every score is that of the kind there is, or 0.
    """
    checkpoint_root(docs.sparkSession)
    known = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, fit_rows / max(1, known.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 48))
    chosen = known.filter(draw < int(share * (1 << 48))).dropDuplicates(["doc_id"])
    text = F.coalesce("text", F.lit(""))
    fit = docs.select("doc_id", text.alias("text")).join(chosen, "doc_id").select("text", "toxic").checkpoint()
    kinds = sorted(r[0] for r in fit.select("toxic").distinct().collect())
    if len(kinds) < 2:
        return docs.select("doc_id", F.lit(float(sum(kinds))).alias("score"), F.lit(sum(kinds)).alias("predicted"))

    stems = learned_stems(fit)
    names = list(measures(text, stems))
    dense = VectorAssembler(inputCols=names, outputCol="features")
    measured = dense.transform(fit.withColumns(measures(F.col("text"), stems))).select("toxic", "features", (F.pmod(F.xxhash64("text"), F.lit(4)) == 1).alias("held")).checkpoint()
    kinds_in = {r["held"]: r["kinds"] for r in measured.groupBy("held").agg(F.count_distinct("toxic").alias("kinds")).collect()}
    # Too few rows to set some aside: both fits take all of them.
    part = lambda held: measured.filter(F.col("held") == held) if kinds_in.get(held) == 2 else measured
    model = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=3, stepSize=0.3, seed=1, checkpointInterval=-1).fit(part(False))
    raw = vector_to_array("probability")[1].alias("raw")
    calibrated = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="level").fit(model.transform(part(True)).select("toxic", raw))

    rows = docs.select("doc_id", text.alias("text")).withColumns(measures(F.col("text"), stems)).drop("text")
    scored = calibrated.transform(model.transform(dense.transform(rows)).select("doc_id", raw))
    # A little of the trees' own probability keeps an order among texts of one calibration step.
    score = F.col("level") * 0.99 + F.col("raw") * 0.01
    return scored.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def in_fold(doc_id: str | Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == 0
