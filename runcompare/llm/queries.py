"""The corpus operators applied to a folder of tables; each function takes (spark, tables_dir)."""

from __future__ import annotations

import os
import string
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runcompare.llm import (decontamination, exact_copies, filter_audit, language_id, language_model, merkle,
                            near_copies, nearest_vectors, personal_data, pieces, secret_scan, spans, token_files)

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts; the document with the largest id stays."""
    return exact_copies.copy_groups(_documents(spark, tables_dir))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose four-word shingles reach a Jaccard similarity of 0.85."""
    return near_copies.near_copies(_documents(spark, tables_dir), width=4, threshold=Fraction(85, 100))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three of four id folds; the other fold is held out."""
    docs = _documents(spark, tables_dir)
    held_out = language_id.fold("doc_id", 4) == 2
    return (language_id.predict(docs, language_id.train(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the SentencePiece ids of every document and of the text decoded from them."""
    return pieces.encoding_digests(_documents(spark, tables_dir), tokenizer_file(PIECE_MODEL))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    docs = _documents(spark, tables_dir)
    found = secret_scan.scan(docs, secret_scan.train(secret_scan.labelled_samples(docs)))
    return found.select("doc_id", *(spans.count(F.col("base"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(spans.listed(F.col("base")), 256).alias("base_sha256"),
                        spans.listed(F.col("spans")).alias("spans"))


def personal_data_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed kinds' spans, all spans and scores."""
    found = personal_data.scan(_documents(spark, tables_dir))
    return found.select("doc_id", *(spans.count(F.col("base"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")),
                        F.sha2(spans.listed(F.col("base")), 256).alias("base_sha256"),
                        spans.listed(F.col("spans")).alias("spans"), "scores")


def packed_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token files and report each document's place, length and checksum from them."""
    folder = token_files.new_folder(spark, "token-files")
    token_files.write(_documents(spark, tables_dir), tokenizer_file(BYTE_VOCABULARY), folder)
    return token_files.read(spark, folder)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under word counts and a neural model; one of five id folds is held out."""
    held_out = language_id.fold("doc_id", 5) == 1
    return language_model.score(_documents(spark, tables_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word benchmark passages, and the items they come from."""
    found = decontamination.contamination(_documents(spark, tables_dir),
                                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, checked after one text in three has lost its capitals."""
    docs = _documents(spark, tables_dir)
    changed = language_id.fold("doc_id", 3) == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    folder = token_files.new_folder(spark, "manifest")
    merkle.write(docs, folder, {"text": F.when(changed, lowered).otherwise(F.col("text"))})
    return merkle.proofs(*merkle.read(spark, folder)).withColumnRenamed("id", "doc_id")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, at every step of all their orders."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return filter_audit.interactions(filter_audit.failure_counts(_documents(spark, tables_dir), labels))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector, among all vectors."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    found = nearest_vectors.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
    return found.select("query_id", "rank", "vec_id", "score")
