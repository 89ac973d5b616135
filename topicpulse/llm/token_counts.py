"""Token counts per document without shuffling pre-tokens.

A first pass finds the most frequent space-separated chunks of all texts: each
task counts its own and hands on only its most frequent ones. Their token
counts are broadcast as a small table. The second pass adds up the counts of
each text; chunks outside the table are encoded once per worker and cached.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.tokens import ChunkCounts

#: Distinct chunks that a task counts before it forgets the rarest.
_COUNTED = 500_000


def frequent_chunks(docs: DataFrame, text: str, size: int) -> list[bytes]:
    """The ``size`` most frequent space-separated chunks, from every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update((value.as_py() or b"").split(b" ")[1:])
                if len(seen) > _COUNTED:
                    seen = Counter(dict(seen.most_common(_COUNTED // 4)))
        top = seen.most_common(size)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["chunk", "n"])

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "chunk binary, n long")
    top = counted.groupBy("chunk").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "chunk").limit(size)
    return [bytes(r.chunk) for r in top.select("chunk").collect()]


def count_tokens(docs: DataFrame, definition: str, limit: int = 1024, doc_id: str = "doc_id", text: str = "text",
                 table_size: int = 20_000) -> DataFrame:
    """Tokens of every text: ``(doc_id, n_bytes, n_tokens, over_limit)``.

    ``definition`` is the text of a byte-level tokenizer's JSON file. No begin,
    end or padding tokens are added; special tokens inside texts count as the
    library counts them. A NULL text counts as empty. Repeated rows and NULL ids
    give one row each. ``table_size`` bounds the broadcast table; it changes the
    speed only.
    """
    chunks = frequent_chunks(docs, text, table_size)
    counter = ChunkCounts(definition, {})
    table = dict(zip(chunks, counter.lengths([" " + c.decode() for c in chunks]), strict=True)) if chunks else {}
    shared = docs.sparkSession.sparkContext.broadcast((definition, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = ChunkCounts(*shared.value)
        for batch in batches:
            counts = [counter.count(value.as_py() or b"") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema[doc_id].dataType.simpleString()
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    sized = docs.select(F.col(doc_id).alias("doc_id"), content.alias("text"), F.octet_length(content).cast("long").alias("n_bytes"))
    return (sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
