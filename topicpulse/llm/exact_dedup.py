"""Exact copies of documents, found with a two-pass Bloom filter.

The first pass hashes every text to a few slots of a bit table and keeps the
slots that more than one row hits. In the second pass a row whose slots are
not all marked cannot have a copy, so it passes straight through; only the rest
is shuffled and grouped by the SHA-256 of the text. Everything runs as
DataFrame functions.

Texts are equal when they agree after every run of ASCII white space is
replaced by one space. A NULL text equals an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.frames import single_spaced

#: Bits in one row of the filter, as ``bitmap_construct_agg`` lays them out.
_ROW_BITS = 32768
REPORT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def _slots(text_hash: Column, bits: int) -> list[Column]:
    """Two slots, from 1, that a text of this hash hits in a filter of ``bits`` bits."""
    return [F.pmod(F.xxhash64(text_hash, F.lit(salt)), F.lit(bits)) + 1 for salt in (1, 2)]


def repeated_slots(docs: DataFrame, text: str, bits: int) -> DataFrame:
    """The filter: rows ``(bucket, marks)`` whose set bits are the slots hit at least twice."""
    hashes = docs.select(F.xxhash64(single_spaced(F.col(text))).alias("hash"))
    hit = hashes.select(F.explode(F.array(*_slots(F.col("hash"), bits))).alias("slot"))
    twice = hit.groupBy("slot").count().where("count > 1")
    return (twice.groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("marks")))


def _with_filter(docs: DataFrame, text: str, bits_per_row: int, max_filter_bytes: int) -> DataFrame:
    """Add ``text_sha256`` and ``__maybe``: whether the text may occur more than once."""
    bits = min(max_filter_bytes * 8, max(_ROW_BITS, docs.count() * bits_per_row))
    marks = repeated_slots(docs, text, bits)
    out = docs.withColumn("__spaced", single_spaced(F.col(text)))
    out = out.withColumns({"__hash": F.xxhash64("__spaced"), "text_sha256": F.sha2("__spaced", 256)}).drop("__spaced")
    out = out.withColumns({f"__slot{i}": slot for i, slot in enumerate(_slots(F.col("__hash"), bits))})
    maybe = F.lit(True)
    for i in (0, 1):
        # At most ``max_filter_bytes`` of marks, whatever the number of documents.
        side = F.broadcast(marks.select(F.col("bucket").alias(f"__bucket{i}"), F.col("marks").alias(f"__marks{i}")))
        out = out.join(side, F.expr(f"bitmap_bucket_number(__slot{i})") == F.col(f"__bucket{i}"), "left")
        byte = f"conv(hex(substring(__marks{i}, bitmap_bit_position(__slot{i}) div 8 + 1, 1)), 16, 10)"
        bit = F.expr(f"getbit(cast({byte} as int), cast(bitmap_bit_position(__slot{i}) % 8 as int)) = 1")
        maybe = maybe & F.coalesce(bit, F.lit(False))
    return (out.withColumn("__maybe", maybe)
            .drop("__hash", *(f"__{name}{i}" for name in ("slot", "bucket", "marks") for i in (0, 1))))


def report_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bits_per_row: int = 16,
                        max_filter_bytes: int = 64 << 20) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Adds ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` and
    ``text_sha256``; input columns of these names are replaced. Rows that repeat
    the text and the smallest id are all marked as kept. A NULL id is kept only
    if its group has no other. An empty table gives an empty result.

    ``max_filter_bytes`` bounds the broadcast filter. A fuller filter lets more
    rows through to the exact grouping and never changes the result.
    """
    marked = _with_filter(docs.drop(*REPORT_COLUMNS), text, bits_per_row, max_filter_bytes)
    alone = marked.where(~F.col("__maybe")).withColumns(
        {"keep_id": F.col(doc_id), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    shared = marked.where("__maybe")
    groups = shared.groupBy(F.col("text_sha256").alias("__sha")).agg(
        F.min(doc_id).alias("keep_id"), F.count("*").alias("group_size"))
    joined = (shared.join(groups, F.col("text_sha256") == F.col("__sha"))
              .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("keep_id"))))
    return alone.drop("__maybe").unionByName(joined.drop("__maybe", "__sha"))


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bits_per_row: int = 16,
                      max_filter_bytes: int = 64 << 20) -> DataFrame:
    """One row of each group of equal texts, the one with the smallest id, with its columns unchanged.

    Of rows that repeat both the text and the smallest id, one stays. The rows
    are spread by text and id together, so a group of very many copies does not
    meet in one task.
    """
    columns = docs.columns
    named = docs.withColumnsRenamed({c: f"__c{i}" for i, c in enumerate(columns)})
    own_id, own_text = (f"__c{columns.index(c)}" for c in (doc_id, text))
    marked = _with_filter(named, own_text, bits_per_row, max_filter_bytes)
    shared = marked.where("__maybe")
    groups = shared.groupBy(F.col("text_sha256").alias("__sha")).agg(F.min(own_id).alias("__keep"))
    first = (shared.join(groups, (F.col("text_sha256") == F.col("__sha")) & F.col(own_id).eqNullSafe(F.col("__keep")),
                         "left_semi").dropDuplicates(["text_sha256", own_id]))
    rows = marked.where(~F.col("__maybe")).unionByName(first)
    return rows.select(*(F.col(f"__c{i}").alias(c) for i, c in enumerate(columns)))
