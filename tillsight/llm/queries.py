"""Queries that apply the operators to the sample tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.byte_bpe import decode_ids, encode_texts
from tillsight.llm.collocations import collocations
from tillsight.llm.hard_negatives import hard_negatives
from tillsight.llm.language_id import fit_languages, identify_languages
from tillsight.llm.license_scan import scan_licenses
from tillsight.llm.mixing import training_positions
from tillsight.llm.near_duplicates import near_duplicates
from tillsight.llm.outliers import quality_verdicts
from tillsight.llm.secret_scan import KINDS, scan_secrets
from tillsight.llm.sharding import shard_documents
from tillsight.llm.token_counts import lines, section_token_counts
from tillsight.llm.vector_search import build_index, nearest
from tillsight.llm.warc import normalised, read_pages, write_pages
from tillsight.session import run_dir


def rank_file() -> str:
    """The rank file in the folder of tokenizers, which TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_token_counts(_documents(spark, data_dir), lines("text"), rank_file())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(build_index(vectors, copies=6), vectors.where("vec_id % 50 = 0"), k=5)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal and similar documents that each document belongs to."""
    return near_duplicates(_documents(spark, data_dir)).drop("text_key")


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of sources takes of each document, and when."""
    return training_positions(_documents(spark, data_dir)).drop("text_key")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    encoded = encode_texts(_documents(spark, data_dir).select("doc_id", "text"), rank_file())
    joined = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode_ids(encoded, rank_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; each document is a repository and each source an owner."""
    found = scan_secrets(_documents(spark, data_dir), repository=F.col("doc_id"), owner=F.col("source"))

    def listed(spans: Column) -> Column:
        kind = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s.kind), s.start, s.stop)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"), number("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s.kind < 3)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        listed(F.filter("spans", lambda s: s.live)).alias("live_spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in the documents."""
    return scan_licenses(_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality_verdicts(_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of nearly equal bytes."""
    docs = _documents(spark, data_dir)
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    sharded = shard_documents(docs.select("doc_id", "text", checksum))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by models that a quarter of the documents take no part in."""
    docs = _documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    models = fit_languages(docs.where("not held_out").where("lang is not null"))
    return identify_languages(docs, models).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def hard_negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five hard negatives for each of the five positives of every hundredth vector.

    Every seventh vector counts with the label after its own, as wrongly labelled rows do.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("id") % 100 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from web archives whose records can be read one by one."""
    folder = run_dir(spark, "web_archives")
    archives = write_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{folder}/streams")
    pages = read_pages(normalised(archives, f"{folder}/members"))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 2,000 phrases of each language."""
    return collocations(_documents(spark, data_dir))
