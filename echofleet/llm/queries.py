"""Corpus jobs over a folder of tables, each taking (spark, sf_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echofleet.llm import (
    decontamination,
    exact_copies,
    language_id,
    near_copies,
    repeated_lines,
    repeated_passages,
    source_mixing,
    token_alignment,
    toxicity,
    vector_clusters,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold the same text, and which one of each group stays."""
    return exact_copies.copy_groups(_table(spark, sf_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with every passage of three or more lines cut that an earlier document has."""
    return repeated_lines.drop_repeated_lines(_table(spark, sf_dir, "documents"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A training mix in which small sources weigh more than their size."""
    return source_mixing.mix_sources(_table(spark, sf_dir, "documents"))


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that are linked by a shingle similarity of 80% or more."""
    return near_copies.similar_documents(_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    hits = decontamination.benchmark_hits(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, from models of the labelled documents outside the held-out fifth."""
    docs = _table(spark, sf_dir, "documents")
    models = language_id.fit_languages(docs.filter(~language_id.held_out(F.col("doc_id"))))
    return language_id.identify_languages(docs, models).withColumn("held_out", language_id.held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labels outside the held-out fifth."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~language_id.held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeated_passages.repeated_passages(_table(spark, sf_dir, "documents"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, with exact distances and a digest of each centroid."""
    clusters = vector_clusters.cluster_vectors(_table(spark, sf_dir, "embeddings"))
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def tokenizer_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer fall together in each document.

    ``tokenizers`` is the folder of their files, by default that of TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokenizers(_table(spark, sf_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return aligned.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
