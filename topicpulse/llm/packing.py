"""Pack tokenized documents into sequences of a fixed capacity.

Documents longer than a sequence are cut first. Pieces above one third of the
capacity are matched: the longest with the longest that still fits beside it,
at most two per sequence. Shorter pieces then go, longest first, into the
smallest gap that holds them.

A sequence's layout depends only on the lengths in it, and there are at most
``capacity`` different lengths. So the layout is worked out on the number of
pieces of each length, whatever the number of documents, and comes as runs:
pieces ``first`` to ``first + count`` of one length fill the sequences from
``sequence`` on. Each piece then finds its place from its rank among the pieces
of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.frames import bucket_starts, numbered, salts_for, saved
from topicpulse.llm.tokens import WordIds


@dataclass(frozen=True)
class Run:
    """``count`` pieces of one length from rank ``first`` on, ``each`` of them side by
    side from ``offset`` in every sequence from ``sequence`` on."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def plan_layout(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs that place ``counts[length]`` pieces of every length, with few sequences."""
    left = {n: c for n, c in counts.items() if c > 0}
    done = dict.fromkeys(left, 0)
    runs: list[Run] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, number of sequences)
    sizes: list[int] = []  # the keys of gaps, sorted
    used = 0

    def put(length: int, count: int, each: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, done[length], count, each, sequence, offset))
        done[length] += count
        left[length] -= count

    def free(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((sequence, number))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fits = bisect_left(large, capacity - longest + 1) - 1
        partner = large[fits] if fits >= 0 else None
        if partner == longest and left[longest] == 1:
            partner = large[fits - 1] if fits else None
        if partner is None:
            number = left[longest]
            put(longest, number, 1, used, 0)
        elif partner == longest:
            number = left[longest] // 2
            put(longest, 2 * number, 2, used, 0)
        else:
            number = min(left[longest], left[partner])
            put(longest, number, 1, used, 0)
            put(partner, number, 1, used, longest)
        free(capacity - longest - (partner or 0), used, number)
        used += number
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-left[length] // (capacity // length))
                free(capacity, used, number)
                used += number
                continue
            gap = sizes[at]
            sequence, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = gap // length
            full, rest = min(number, left[length] // each), 0
            if full:
                put(length, full * each, each, sequence, capacity - gap)
                free(gap - each * length, sequence, full)
            if full < number and left[length]:
                rest = left[length]
                put(length, rest, rest, sequence + full, capacity - gap)
                free(gap - rest * length, sequence + full, 1)
            untouched = full + (rest > 0)
            free(gap, sequence + untouched, number - untouched)
    return runs


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int, doc_id: str, text: str) -> DataFrame:
    """Token ids of every text and an end token, cut into pieces: ``(doc_id, piece, start, length, ids_crc32)``."""
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(definition)
        for batch in batches:
            rows, found = [], []
            for row, value in enumerate(batch.column(1)):
                ids = words.encode(value.as_py() or b"") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append(row)
                    found.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
            numbers = np.array(found, np.int64).reshape(-1, 4)
            columns = [pa.array(numbers[:, i], pa.int32() if i == 0 else pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], names)

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"))


def pack_documents(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The place of every document in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    integers), ``sequence_id`` and ``offset`` (its place there, without gaps).
    ``definition`` is the text of the tokenizer's JSON file. NULL and empty texts
    are one end token. Equal rows are packed one by one. Other columns of ``docs``
    are not carried.
    """
    pieces = saved(token_pieces(docs, definition, end_id, capacity, doc_id, text), "token-pieces")
    salts = salts_for(pieces.count(), 1)
    pieces = pieces.withColumn("__bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    counts = saved(pieces.groupBy("length", "__bucket").agg(F.count("*").alias("__rows")), "piece-lengths")
    # At most ``capacity`` rows, one per length.
    per_length = counts.groupBy("length").agg(F.sum("__rows").alias("n")).collect()
    runs = plan_layout({r.length: r.n for r in per_length}, capacity)
    runs.sort(key=lambda r: (r.length, r.first))
    table = np.array([astuple(r) for r in runs], np.int64).reshape(-1, 6)
    shared = docs.sparkSession.sparkContext.broadcast(table)
    ranked = numbered(pieces, ["length"], "__bucket", [F.col("doc_id"), F.col("piece")],
                      bucket_starts(counts, ["length"], "__bucket", "__rows").drop("__rows"), "__rank").drop("__bucket")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        from_length = np.searchsorted(runs[:, 0], np.arange(capacity + 2))
        keys = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "__rank"))
            at = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            assert (at >= from_length[length]).all()
            _, first, _, each, sequence, offset = runs[at].T
            nth = rank - first
            placed = [pa.array(sequence + nth // each, pa.int64()), pa.array(offset + nth % each * length, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *placed], [*batch.schema.names[:5], "sequence_id", "offset"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.drop("__bucket").schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
