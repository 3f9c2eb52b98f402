"""The corpus operators applied to whole stored tables.

Every job takes a session and the folder with ``documents.parquet``,
``labels.parquet``, ``benchmark.parquet``, ``embeddings.parquet`` and ``conversations.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm import (alignment, centroids, decontamination, fertility, licences, packing, pieces, ranking,
                            secrets, simhash, suffixes, toxicity)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 100 bytes or more that came earlier."""
    return suffixes.remove_repeats(_read(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents are or that their lines name."""
    return licences.find_licences(_read(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.scan_secrets(_read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in the packed training sequences."""
    return packing.pack(_read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learnt quality score of every document."""
    return ranking.score_quality(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learnt toxicity of every document."""
    return toxicity.score_toxicity(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    found = fertility.check_quality(_read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "chars_per_token", "fallback_share", "token_entropy")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.find_benchmark_words(_read(spark, folder, "documents").select("doc_id", "text"),
                                                 _read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the inertia and a digest of its centroid."""
    return centroids.cluster_report(*centroids.cluster_vectors(_read(spark, folder, "embeddings")))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the SentencePiece pieces of every document, the bytes they cover, and what they spell."""
    encoded = pieces.encode_pieces(_read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "piece_ids", F.element_at("piece_ends", -1).cast("long").alias("covered_bytes"))
    return pieces.digest_pieces(encoded).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document."""
    return alignment.align_tokens(_read(spark, folder, "documents"))
