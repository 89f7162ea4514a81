"""Prepare a corpus for training: five stages, each written as a table for the next.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.byte_bpe import encode_texts
from tillsight.llm.language_id import fit_languages, identify_languages
from tillsight.llm.mixing import in_training_order, training_positions
from tillsight.llm.near_duplicates import near_duplicates
from tillsight.llm.queries import rank_file
from tillsight.llm.secret_scan import redact_secrets, scan_secrets
from tillsight.llm.tables import written


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the labelled languages."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return identify_languages(rows, fit_languages(docs)).where("not rejected").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal or similar texts."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("id_"), F.col("text_key").alias("key_"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.unhex(F.md5("text")).alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("id_")) & F.col("row_key").eqNullSafe(F.col("key_"))
    return rows.join(kept, same).dropDuplicates(["id_", "key_"]).select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a placeholder for credentials that few owners have; all documents stay."""
    found = scan_secrets(docs, repository=F.col("doc_id"), owner=F.col("source"))
    clean = redact_secrets(docs, found)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents for the mix of sources, in training order."""
    return in_training_order(docs, training_positions(docs))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the text."""
    return encode_texts(docs, rank_file())


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_copies),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
