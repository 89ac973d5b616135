"""The text operators applied to a folder of tables: each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicpulse.llm import bpe, divergence, exact_dedup, packing, quality, repeats, simhash, source_mix, token_counts
from topicpulse.sources.tables import table_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file, from ``folder`` or else from ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that people marked as good and not toxic."""
    return spark.read.parquet(table_path(tables_dir, "labels")).where("quality = 1 and toxic = 0").select("doc_id")


def quality_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The perplexity of every document, and whether it reads like trusted text of its language."""
    docs = read_documents(spark, tables_dir)
    return quality.classify(docs, read_trusted(spark, tables_dir)).select("doc_id", "lang", "perplexity", "kept")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to."""
    return exact_dedup.report_exact_copies(read_documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document enter the weighted mix of sources."""
    return source_mix.plan_mix(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, marking those beyond 1,024 tokens."""
    return token_counts.count_tokens(read_documents(spark, tables_dir), tokenizer_definition("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4,096 tokens."""
    return packing.pack_documents(read_documents(spark, tables_dir), tokenizer_definition("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return simhash.near_duplicates(read_documents(spark, tables_dir))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages that occurred earlier are removed."""
    return repeats.remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return divergence.audit_sources(read_documents(spark, tables_dir))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of every document, and of the text that they decode to."""
    definition = tokenizer_definition("byte_bpe_50k.json")
    decoded = bpe.decode_texts(bpe.encode_texts(read_documents(spark, tables_dir), definition), definition)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
