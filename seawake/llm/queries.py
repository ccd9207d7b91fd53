"""The corpus operators over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.llm import (document_likelihood, graph_search, minhash_groups, mixing, ngram_join, packing,
                         personal_data, product_search, secret_scan, toxicity)
from seawake.sources.tables import read_table

#: Documents from this score on count as toxic.
TOXIC_SCORE = 0.3


def held_out(parts: int):
    """Whether a document is kept from fitting: the remainder of its id's checksum is 2."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def spans_text(spans, kinds: tuple[str, ...]):
    """Spans as ``kind:start:end``, comma-joined in their order."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, (s["kind"] + 1).cast("int")), s["start"], s["end"])), ",")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from the fit."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out(4))
    score = toxicity.toxicity_scorer(docs, labels)
    return docs.select("doc_id", held_out(4).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by three quarters."""
    return ngram_join.link_groups(read_table(spark, data_dir, "documents"))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by 85 percent, and which document of each stays."""
    return minhash_groups.duplicate_groups(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; a document is a repository and its source the owner."""
    spans = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(spans_text(base, secret_scan.KINDS), 256).alias("base_sha256"),
        spans_text(F.col("spans"), secret_scan.KINDS).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    documents, parts = mixing.mix(read_table(spark, data_dir, "documents"))
    taken = parts.groupBy("doc_id").agg(F.sum(F.col("words") * F.col("repeats")).alias("taken"))
    return documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in full sequences of 1024 tokens, with a checksum of their ids."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window")


def _searched(vectors: DataFrame, every: int) -> tuple[DataFrame, DataFrame]:
    """All vectors, and as queries those whose id is divisible by ``every``."""
    return vectors, vectors.filter(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings by cosine of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return graph_search.nearest(*_searched(vectors, 50), k=5)


def largest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest inner products of every twentieth embedding, in whole 64ths."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.when(usable, steps).alias("vector"))
    return product_search.largest_products(*_searched(vectors, 20), k=20)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of the documents is held out from training."""
    tokens = document_likelihood.tokenized(read_table(spark, data_dir, "documents"))
    scores = document_likelihood.score_documents(tokens, tokens.filter(~held_out(7)))
    return scores.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document; the patterns label the table that the random field learns from."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.labelled_texts(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)),
        F.sha2(spans_text(F.col("base"), personal_data.KINDS), 256).alias("base_sha256"),
        spans_text(F.col("spans"), personal_data.KINDS).alias("spans"))
