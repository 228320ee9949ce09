"""From raw documents to a training mix: each stage reads what the one before has kept and written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.decontamination import benchmark_hits
from orchard.llm.queries import mixed_to_targets, table
from orchard.llm.secret_scans import mask_secrets
from orchard.llm.simhash import drop_near_duplicates
from orchard.llm.toxicity import in_fold, toxicity_scores
from orchard.session import output_folder


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` without the rows whose doc_id is in `rejected`; rows without one stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    labels = table(spark, sf_dir, "labels").filter(~in_fold("doc_id"))
    return without(docs, toxicity_scores(docs, labels).filter("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: four-word shingles, four bits apart at most."""
    return drop_near_duplicates(docs, shingle=4, most_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without(docs, benchmark_hits(docs, table(spark, sf_dir, "benchmark")).filter("contaminated"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked and n_chars brought up to date."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with how often to read each; every one is read at least once."""
    return mixed_to_targets(docs, table(spark, sf_dir, "labels"), least_rate=1.0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written as Parquet and read again."""
    docs, folder = table(spark, sf_dir, "documents"), output_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
