"""Near-duplicate texts by SimHash fingerprints.

A fingerprint's 64 bits are cut into segments and mapped to the number of set
bits in each. The Manhattan distance of two such points is never larger than
the number of differing bits, so texts that link lie in the same or nearby grid
cells. Every distinct fingerprint is entered in its own cell and the cells one
step away; two points at most two steps apart then meet in some cell, where the
differing bits are counted exactly.

A cell in which very many fingerprints meet is not paired up. Its members are
entered under every value that differs from them in at most one bit instead:
two fingerprints share such a value exactly if at most two bits differ, so each
value links its members in a star.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.components import connected_components
from topicpulse.llm.frames import saved

_SEED = 42
#: Shingles whose bits are unpacked at once.
_BLOCK = 1 << 16
#: Fingerprints that are compared pair by pair in one cell; fuller cells take the exact way without pairs.
PAIRED_IN_CELL = 32
MAX_BITS = 2


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the word shingles of ``text``, with A-Z in lower case; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    parts = zip(starts, ends[shingle - 1:].tolist()) if len(words) > shingle else [(0, len(line))]
    hashes = np.array([digest(line[s:e], _SEED) for s, e in parts], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the 64 bits as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(v.as_py() or b"", shingle) for v in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        compute, f"doc_id {kind}, fingerprint long")


def _cells(bits: Column, segments: int) -> Column:
    """The grid cell of a fingerprint and the cells one step away, each as one number."""
    width = 64 // segments
    counts = [F.bit_count(F.shiftrightunsigned(bits, i * width).bitwiseAND((1 << width) - 1)).cast("long") for i in range(segments)]
    place = width.bit_length()
    own = sum((c * (1 << place * i) for i, c in enumerate(counts[1:], 1)), counts[0])
    near = [F.when(c > 0, own - (1 << place * i)) for i, c in enumerate(counts)]
    near += [F.when(c < width, own + (1 << place * i)) for i, c in enumerate(counts)]
    return F.array_compact(F.array(own, *near))


def link_fingerprints(distinct: DataFrame, segments: int = 16) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints reachable over at most two differing bits.

    ``distinct`` has one row per ``fingerprint``.
    """
    entered = saved(distinct.select("fingerprint", F.explode(_cells(F.col("fingerprint"), segments)).alias("cell")), "cells")
    size = entered.groupBy("cell").count()
    small = size.where(f"count between 2 and {PAIRED_IN_CELL}").select("cell")
    paired = entered.join(small, "cell").groupBy("cell").agg(F.collect_list("fingerprint").alias("of"))
    pairs = (paired.select("of", F.explode("of").alias("a")).select("a", F.explode("of").alias("b"))
             .where("a < b").where(f"bit_count(a ^ b) <= {MAX_BITS}"))
    crowded = entered.join(size.where(f"count > {PAIRED_IN_CELL}").select("cell"), "cell", "left_semi").select("fingerprint").distinct()
    flipped = F.array(F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), i)) for i in range(64)))
    near = crowded.select("fingerprint", F.explode(flipped).alias("value"))
    least = near.groupBy("value").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("most")).where("b != most").drop("most")
    stars = near.join(least, "value").where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Groups of texts linked by fingerprints that differ in at most two bits.

    One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over any number of links. Words are
    runs free of ASCII white space. Texts without words, NULL included, have
    fingerprint zero and link like any other. Rows with equal fingerprints, and so
    repeated rows, are always together.
    """
    rows = saved(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(link_fingerprints(distinct.select("fingerprint")))
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = saved(named.join(smallest, "component").select(F.col("fingerprint").alias("of"), "component_id"), "components")
    return rows.join(ids, rows.fingerprint == ids.of).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The rows of ``docs`` without those that link to a smaller id: one document of each group stays, unchanged."""
    groups = near_duplicates(docs, doc_id, text, shingle)
    others = saved(groups.where("doc_id != component_id").select(F.col("doc_id").alias("__other")), "near-duplicates")
    return docs.join(others, F.col(doc_id) == F.col("__other"), "left_anti")
