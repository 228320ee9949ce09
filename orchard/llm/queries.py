"""Runnable jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.decontamination import benchmark_hits, hit_digests
from orchard.llm.licences import licence_notices
from orchard.llm.mixing import mixed_documents
from orchard.llm.repeats import without_repeats
from orchard.llm.secret_scans import secret_digests, secret_spans
from orchard.llm.simhash import near_duplicate_groups
from orchard.llm.similar_sets import similar_groups
from orchard.llm.token_counts import token_counts
from orchard.llm.top_matches import quantized, top_matches
from orchard.llm.toxicity import in_fold, toxicity_scores

#: Shares of the tokens of a training mix; text of low quality is not raised with the rest.
MIX = {"en": 0.48, "de": 0.15, "es": 0.11, "fr": 0.15, "low": 0.11}


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    return near_duplicate_groups(table(spark, tables, "documents"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return similar_groups(table(spark, tables, "documents"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score of every document; a fifth of the documents, by a checksum of the id, is never learned from."""
    labels = table(spark, tables, "labels").filter(~in_fold("doc_id"))
    scores = toxicity_scores(table(spark, tables, "documents"), labels)
    return scores.select("doc_id", in_fold("doc_id").alias("held_out"), "score", "predicted")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold ten-word passages of which benchmark items, and how many of their words."""
    return hit_digests(benchmark_hits(table(spark, tables, "documents"), table(spark, tables, "benchmark")))


def documents_with_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where credentials stand in every document."""
    return secret_digests(secret_spans(table(spark, tables, "documents")))


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Examples of domains (text, domain): the language of documents labelled good, `low` for the others."""
    known = labels.filter("quality in (0, 1)").select("doc_id", "quality")
    return docs.join(known, "doc_id").select("text", F.when(F.col("quality") == 0, "low").otherwise(F.col("lang")).alias("domain"))


def mixed_to_targets(docs: DataFrame, labels: DataFrame, least_rate: float = 0.0, with_text: bool = True) -> DataFrame:
    """`docs` with rates for the standard mix."""
    return mixed_documents(docs, labelled_domains(docs, labels), MIX, least_rate, with_text=with_text)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often to read each document so that the corpus meets the standard mix of domains."""
    return mixed_to_targets(table(spark, tables, "documents"), table(spark, tables, "labels"), with_text=False)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document under the lower-casing word vocabulary in $TOKENIZER_DIR."""
    return token_counts(table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices in every document."""
    return licence_notices(table(spark, tables, "documents"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that start earlier in the corpus are gone."""
    return without_repeats(table(spark, tables, "documents"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = table(spark, tables, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("terms"))
    return top_matches(vectors, F.col("vec_id") % 100 == 0)
