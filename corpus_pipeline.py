"""Prepare a corpus for training: filter, drop copies, mix the sources and pack.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept. ``run`` writes each result under the shared checkpoint
folder and reads it back, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.llm import exact_dedup, packing, quality, simhash, source_mix
from topicpulse.llm.frames import saved
from topicpulse.llm.queries import read_documents, read_trusted, tokenizer_definition


def keep_quality_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    return quality.classify(docs, read_trusted(spark, tables_dir)).where("kept").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of linked fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return source_mix.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return packing.pack_documents(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_quality_text),
    ("exact copies", drop_exact_copies),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the packed sequences."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
