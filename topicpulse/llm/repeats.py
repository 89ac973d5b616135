"""Remove passages that already occurred earlier in the corpus.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts earlier.
Comparing such a string at every position would need several times the size of
the corpus, so windows are handled in runs. Each window belongs to the
``GRAM``-byte string in it whose hash is smallest. Neighbouring windows that
belong to the same place form a run. Equal windows always belong to equal
grams, so:

* runs whose gram occurs once in the corpus hold nothing repeated and are dropped
  with a bit table, before any text moves;
* of equal runs, all but the earliest are repeats as a whole;
* only where one gram occurs in different runs, at the ends of a shared passage,
  are the windows of the earliest such runs compared one by one. Their texts are
  read in a further pass and meet by gram; the windows of a gram with very many
  different runs are spread by their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicpulse.llm.frames import saved

WINDOW, GRAM = 100, 32
_SPREAD = WINDOW - GRAM + 1
#: Positions handled at once; their numbers fit into the low bits of a key.
_BITS = 20
_BLOCK = (1 << _BITS) - 2 * WINDOW
_ROW_BITS = 32768
#: Different runs of one gram that are compared in one place.
_TOGETHER = 20_000
#: Spreads the places of a document over the bit table.
_STRIDE = 1_000_003
_RANDOM = np.random.default_rng(9)
_BYTES = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    factors = np.full(1 << _BITS, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


class Hashes:
    """Hashes of any substring of a block of bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _POWERS[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _INVERSE[start])

    def all_of(self, length: int) -> np.ndarray:
        return _mixed((self.sums[length:] - self.sums[:-length]) * _INVERSE[:len(self.sums) - length])


def find_runs(data: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows in a block: first window, number of windows, hash of the gram, hash of the run's text.

    ``valid`` tells for each position whether a window may start there.
    """
    hashes = Hashes(data)
    grams = hashes.all_of(GRAM)
    low = np.uint64((1 << _BITS) - 1)
    least = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width < _SPREAD:
        step = min(width, _SPREAD - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.flatnonzero(valid[:len(least)])
    own = least[starts]
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (np.diff(starts) != 1)]) if len(own) else [])
    first, number = starts[new], np.diff(np.append(new, len(starts)))
    place = (own[new] & low).astype(np.int64)
    text = hashes.of(first, first + number + WINDOW - 1) + _mixed((place - first).astype(np.uint64))
    return first, number, grams[place], text


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to blocks: bytes, where windows may start, and the row and position in the text of each byte."""
    parts, valid, rows, places, size = [], [], [], [], 0

    def block() -> tuple[np.ndarray, ...]:
        return np.frombuffer(b"".join(parts), np.uint8), *(np.concatenate(x) for x in (valid, rows, places))

    for row, value in enumerate(texts):
        text = value.as_py() or b""
        for at in range(0, len(text) - WINDOW + 1, _BLOCK):
            part = text[at:at + _BLOCK + WINDOW - 1]
            if parts and size + len(part) >= 1 << _BITS:
                yield block()
                parts, valid, rows, places, size = [], [], [], [], 0
            parts.append(part)
            valid.append(np.arange(len(part)) <= len(part) - WINDOW)
            rows.append(np.full(len(part), row))
            places.append(np.arange(at, at + len(part)))
            size += len(part)
    if parts:
        yield block()


def _table_size(wanted: int, max_filter_bytes: int) -> int:
    """Slots of a bit table: about as many as wanted, in whole rows, and within the bound."""
    return min(wanted // _ROW_BITS + 1, max(1, max_filter_bytes * 8 // _ROW_BITS)) * _ROW_BITS


def repeated_grams(docs: DataFrame, text: str, max_filter_bytes: int) -> np.ndarray:
    """A bit table of the slots that the grams of more than one run fall into: some four slots for each run."""
    size = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    slots = _table_size(size // 8, max_filter_bytes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, valid, _, _ in _blocks(batch.column(0)):
                slot, n = np.unique(find_runs(data, valid)[2] % np.uint64(slots), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int64)), pa.array(np.minimum(n, 2).astype(np.int32))], ["slot", "n"])

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "slot long, n int").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1")
    return _bit_table(counted, slots)


def _bit_table(rows: DataFrame, slots: int) -> np.ndarray:
    """The ``slot`` values of ``rows`` as set bits; ``slots / 8`` bytes, however many rows."""
    marks = (rows.withColumn("slot", F.col("slot") + 1).groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("marks")).toArrow())
    table = np.zeros((slots // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for bucket, row in zip(marks["bucket"].to_pylist(), marks["marks"], strict=True):
        table[bucket - 1] = np.frombuffer(row.as_py(), np.uint8)
    return table.reshape(-1)


def _marked(table: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _runs(docs: DataFrame, doc_id: str, text: str, repeated: np.ndarray, places: np.ndarray | None = None) -> DataFrame:
    """Runs whose gram is marked in ``repeated``: ``(gram, run, doc_id, start, windows)``.

    With ``places``, only runs at marked places, and with their ``text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((repeated, places))
    names = ["gram", "run", "doc_id", "start", "windows"] + ["text"] * (places is not None)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, places = shared.value
        for batch in batches:
            ids = batch.column(2).to_numpy()
            for data, valid, rows, at in _blocks(batch.column(1)):
                first, number, gram, run = find_runs(data, valid)
                kept = _marked(repeated, (gram % np.uint64(8 * len(repeated))).astype(np.int64))
                if places is not None:
                    slots = 8 * len(places)
                    kept &= _marked(places, (ids[rows[first]] % slots + at[first] * _STRIDE) % slots)
                first, number, gram, run = (x[kept] for x in (first, number, gram, run))
                columns = [pa.array(gram.view(np.int64)), pa.array(run.view(np.int64)), batch.column(0).take(pa.array(rows[first])),
                           pa.array(at[first]), pa.array(number.astype(np.int32))]
                if places is not None:
                    whole, end = data.tobytes(), first + number + WINDOW - 1
                    columns.append(pa.array([whole[s:e] for s, e in zip(first.tolist(), end.tolist(), strict=True)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"), F.xxhash64(doc_id).alias("hash")).mapInArrow(
        find, f"gram long, run long, doc_id {kind}, start long, windows int" + ", text binary" * (places is not None))


def _window_hashes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every window of some runs: its hash, the row of its run, and its number there."""
    number = part["windows"].to_numpy()
    data = np.frombuffer(b"".join(part["text"].to_pylist()), np.uint8)
    begin = np.cumsum(number + WINDOW - 1) - number - WINDOW + 1
    nth = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    start = np.repeat(begin, number) + nth
    return Hashes(data).of(start, start + WINDOW), np.repeat(np.arange(len(part)), number), nth


def _all_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and place of every window of the given runs."""
    for batch in batches:
        for at in range(0, len(batch), 4096):
            part = batch.slice(at, 4096)
            window, row, nth = _window_hashes(part)
            yield pa.RecordBatch.from_arrays([pa.array(window.view(np.int64)), part["doc_id"].take(pa.array(row)),
                                              pa.array(part["start"].to_numpy()[row] + nth)], ["window", "doc_id", "start"])


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that came before under the same gram, from runs sorted by gram and place."""
    gram, seen = None, np.zeros(0, np.uint64)
    for batch in batches:
        for at in range(0, len(batch), 4096):
            part = batch.slice(at, 4096)
            window, row, nth = _window_hashes(part)
            grams = part["gram"].to_numpy()
            # A window's gram is part of it, so windows of different grams never mix.
            before = np.isin(window, seen) if gram == grams[0] else np.zeros(len(window), bool)
            again = np.ones(len(window), bool)
            again[np.unique(window, return_index=True)[1]] = False
            last = window[grams[row] == grams[-1]]
            seen = np.union1d(seen, last) if gram == grams[-1] else np.unique(last)
            gram = grams[-1]
            found = np.flatnonzero(before | again)
            # Neighbouring windows go on as one row.
            new = np.flatnonzero(np.concatenate([[True], (np.diff(row[found]) != 0) | (np.diff(nth[found]) != 1)])) if len(found) else found
            first = found[new]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].take(pa.array(row[first])), pa.array(part["start"].to_numpy()[row[first]] + nth[first]),
                pa.array(np.diff(np.append(new, len(found))).astype(np.int32))], ["doc_id", "start", "windows"])


def repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_filter_bytes: int = 32 << 20) -> DataFrame:
    """Places where windows start that occurred earlier: ``(doc_id, start, windows)``, in runs of neighbours."""
    repeated = repeated_grams(docs, text, max_filter_bytes)
    runs = saved(_runs(docs, doc_id, text, repeated), "runs")
    kind = runs.schema["doc_id"].dataType.simpleString()
    place = F.struct("doc_id", "start")
    firsts = saved(runs.groupBy("gram", "run").agg(F.min(place).alias("first")), "first-runs")
    copies = runs.join(firsts, ["gram", "run"]).where(place != F.col("first")).select("doc_id", "start", "windows")
    variants = firsts.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    ends = saved(firsts.join(variants, "gram", "left_semi").select("first.*"), "varied-runs")
    slots = _table_size(16 * ends.count(), max_filter_bytes)
    slot = F.pmod(F.pmod(F.xxhash64("doc_id"), F.lit(slots)) + F.col("start") * _STRIDE, F.lit(slots))
    # A few other runs come along, as the table is not exact; they are real places too and do no harm.
    texts = saved(_runs(docs, doc_id, text, repeated, _bit_table(ends.select(slot.alias("slot")).distinct(), slots)).drop("run"), "varied-texts")
    crowded = saved(variants.where(f"n > {_TOGETHER}").select("gram"), "crowded-grams")
    together = (texts.join(crowded, "gram", "left_anti").repartition("gram").sortWithinPartitions("gram", "doc_id", "start")
                .mapInArrow(_later_windows, f"doc_id {kind}, start long, windows int"))
    spread = texts.join(crowded, "gram", "left_semi").mapInArrow(_all_windows, f"window long, doc_id {kind}, start long")
    earliest = spread.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = spread.join(earliest, "window").where(place != F.col("first")).select("doc_id", "start", F.lit(1).alias("windows"))
    return copies.unionByName(together).unionByName(later)


_LEFT = T.StructType([T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())])


@F.pandas_udf(_LEFT)
def _cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, repeats, strict=True):
        if found is None or not len(found):
            rows.append((len(text), 0, 0, text))
            continue
        change = np.zeros(len(text) + 1, np.int64)
        start, number = (np.array([r[name] for r in found], np.int64) for name in ("start", "windows"))
        np.add.at(change, start, 1)
        np.add.at(change, start + number + WINDOW - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
        rows.append((len(text), int(gone.sum()), int(spans), np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_filter_bytes: int = 32 << 20) -> DataFrame:
    """The texts without repeated passages: ``(doc_id, n_bytes, n_removed, n_spans, kept)``.

    ``kept`` holds the remaining bytes. Earlier means a smaller id, or an earlier
    place in the same text; matches do not cross documents. A NULL text counts as
    empty. Rows with the same id count as one document, and rows without an id lose
    nothing. ``max_filter_bytes`` bounds the broadcast bit table; it changes
    the speed only.
    """
    found = repeated_windows(docs.where(F.col(doc_id).isNotNull()), doc_id, text, max_filter_bytes)
    of_doc = found.groupBy(F.col("doc_id").alias("__of")).agg(F.collect_list(F.struct("start", "windows")).alias("__found"))
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    joined = docs.select(F.col(doc_id).alias("doc_id"), content.alias("text")).join(of_doc.hint("shuffle_hash"), F.col("doc_id") == F.col("__of"), "left")
    return joined.select("doc_id", _cut("text", "__found").alias("cut")).select("doc_id", "cut.*")
