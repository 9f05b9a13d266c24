"""Prepare a document table for language-model training.

The stages keep documents in a known language, one of each group of identical texts, one of each group
of near copies, and those without benchmark passages; the last stage encodes what is left. Each stage
works on all that the one before it kept, written as Parquet in between, so a lost executor never costs
more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runcompare.llm import decontamination, exact_copies, language_id, near_copies, pieces
from runcompare.llm.queries import PIECE_MODEL, tokenizer_file
from runcompare.llm.token_files import new_folder


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts without letters or in no such language go.

    Null and empty texts go. Rows without a language are judged like the others.
    """
    return language_id.in_known_language(docs, language_id.train(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of identical texts, the document with the largest id, once if its row is repeated.

    Other texts under the same id stay.
    """
    row, folder = ["doc_id", "text_sha256"], new_folder(spark, "copies")
    (exact_copies.copy_groups(docs).groupBy(*row).agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
     .where(~F.col("kept") | (F.col("rows") > 1)).select(*row, "kept").write.parquet(f"{folder}/changed"))
    changed = spark.read.parquet(f"{folder}/changed")
    changed.where("kept").select(row).write.parquet(f"{folder}/repeated")
    # Written tables have a known size: few keys are sent to the texts, which then stay where they are.
    named = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    repeated = named.join(spark.read.parquet(f"{folder}/repeated"), row, "left_semi").dropDuplicates(row)
    return named.join(changed, row, "left_anti").union(repeated).select(docs.columns)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near copies (five-word shingles, similarity 0.8 or more, over links), the smallest id.

    Texts without words have no near copies. Texts that share an id go or stay together.
    """
    copies = near_copies.near_copies(docs).where("component_id <> doc_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any ten-word passage of the benchmark; null and empty texts and items hold none."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, with begin and end ids, and the text decoded from them; null is empty."""
    return pieces.encode_documents(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_contents),
    ("benchmark decontamination", without_benchmarks),
    ("token encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what each one keeps is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
