"""From raw documents to packed training sequences, in stages that each keep a table.

``run`` writes every stage's result as Parquet in the session's shared work
folder and reads it again for the next stage, so a lost executor never costs
more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.llm import mixing, ngram_join, packing, queries, secret_scan, toxicity
from seawake.llm.key_filter import without_keys
from seawake.sources.store import materialize
from seawake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models accept."""
    score = toxicity.toxicity_scorer(docs, read_table(spark, sf_dir, "labels"))
    return docs.withColumn("_score", score("text")).filter(F.col("_score") < queries.TOXIC_SCORE).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = materialize(spark, ngram_join.link_groups(docs), "near-duplicate-groups")
    return without_keys(docs, groups.filter("doc_id <> component_id"), "doc_id")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with marks in place of secrets."""
    return secret_scan.redact(docs, secret_scan.scan_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents cut or repeated so that every source reaches its target weight."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in full sequences, each window with the sources' proportions."""
    return packing.pack(docs, queries.default_tokenizer()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
