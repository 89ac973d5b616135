"""How the vocabulary of each source differs from that of its language and of other sources.

Texts are factored into white-space chunks. A task counts the chunks of its
documents, language by language, and saves them as blocks: a list of the block's
different chunks, and how often each document has each of them. Every chunk of the
corpus is then split into terms once, and its terms are joined back to the blocks
that list it, where documents and occurrences are counted. A chunk takes one row per block
however often it occurs, so frequent words are no burden to the join.

A term is a run of letters and non-ASCII characters, with A to Z in lower case.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.llm.frames import saved

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Words of a task that are counted together.
_BLOCK_WORDS = 8_000_000
#: Enough for the documents of a block that have a term, and for the number of a source in its language.
_DOC_BITS, _SOURCE_BITS = 24, 20
#: Shares are whole billionths.
_PARTS = 1_000_000_000
_BLOCK = "block long, lang string, sources array<string>, chunks array<string>, n_docs array<int>, entries long, counted binary"


def _packed(values: np.ndarray) -> bytes:
    """32-bit numbers, compressed byte by byte since their high bytes are mostly zero."""
    return pa.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


class _Counts:
    """Chunk counts of the documents of one language, as parallel lists."""

    def __init__(self):
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.sources: list[str] = []
        self.sizes: list[int] = []
        self.chunk: list[int] = []
        self.n: list[int] = []

    def add(self, source: str, chunks: dict[bytes, int]) -> None:
        self.sources.append(source)
        self.sizes.append(len(chunks))
        self.chunk.extend(map(self.numbers.__getitem__, chunks))
        self.n.extend(chunks.values())

    def block(self, number: int, lang: str) -> pa.RecordBatch:
        chunk, n = np.array(self.chunk, np.int64), np.array(self.n, np.int64)
        place = np.repeat(np.arange(len(self.sizes)), self.sizes) << 32 | chunk
        order = np.argsort(place)
        # Differences of neighbours are small, and wrap around where a new document begins.
        steps = [np.diff(part, prepend=0) for part in (place[order] >> 32, chunk[order])]
        counted = _packed(np.concatenate([*steps, n[order]]))
        n_docs = np.bincount(chunk, minlength=len(self.numbers))
        row = {"block": number, "lang": lang, "sources": self.sources, "chunks": [c.decode() for c in self.numbers],
               "n_docs": n_docs.tolist(), "entries": len(chunk), "counted": counted}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("block", pa.int64()), ("lang", pa.string()), ("sources", pa.list_(pa.string())), ("chunks", pa.list_(pa.string())),
            ("n_docs", pa.list_(pa.int32())), ("entries", pa.int64()), ("counted", pa.binary())]))


def count_chunks(docs: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    """Blocks of documents of one language with their chunk counts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        langs: defaultdict[str, _Counts] = defaultdict(_Counts)
        words = 0
        for batch in batches:
            for of_lang, of_source, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                chunks = value.as_py().split()
                langs[of_lang].add(of_source, Counter(chunks))
                words += len(chunks)
                if words >= _BLOCK_WORDS:
                    yield from (c.block(next(numbers), name) for name, c in langs.items())
                    langs.clear()
                    words = 0
        yield from (c.block(next(numbers), name) for name, c in langs.items())

    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source, text)]
    return docs.select(*filled[:2], filled[2].cast("binary")).mapInArrow(counted, _BLOCK)


def terms_of(chunk: Column) -> Column:
    """The terms of a chunk in order, repeats included."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(chunk, capitals, capitals.lower()), F.lit(TERM), F.lit(0))


def _count_block(numbers: dict[str, dict[str, int]], block: pa.Table, terms: pa.Table) -> pa.Table:
    """Documents and occurrences of each term of a block, the latter also by number of source, from the terms of its chunks.

    Occurrences share 64 bits with the documents or the source in front of them, since these rows are most of what is moved.
    """
    entries = block["entries"][0].as_py()
    doc, chunk, n = _unpacked(block["counted"][0].as_py(), 3 * entries).reshape(3, -1).astype(np.int64)
    doc, chunk = (np.cumsum(steps) & 0xFFFFFFFF for steps in (doc, chunk))
    sources = block["sources"].combine_chunks().flatten().dictionary_encode()
    names = terms["term"].combine_chunks().dictionary_encode()
    at = terms["number"].to_numpy()
    by_chunk = np.argsort(at, kind="stable")
    term_of = names.indices.to_numpy()[by_chunk].astype(np.int64)
    number_of_terms = np.bincount(at, minlength=int(chunk.max(initial=0)) + 1)
    first = np.cumsum(number_of_terms) - number_of_terms
    # One row for each document, chunk and term of the chunk.
    repeats = number_of_terms[chunk]
    nth = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    term = term_of[np.repeat(first[chunk], repeats) + nth]
    doc, n = np.repeat(doc, repeats), np.repeat(n, repeats)
    source_of = sources.indices.to_numpy().astype(np.int64)
    number_of = np.array([numbers[block["lang"][0].as_py()][source] for source in sources.dictionary.to_pylist()], np.int64)
    n_docs, n_sources = len(source_of), len(sources.dictionary)
    different = np.unique(term * n_docs + doc)
    groups, docs = np.unique(different // n_docs * n_sources + source_of[different % n_docs], return_counts=True)
    total = np.bincount(np.searchsorted(groups, term * n_sources + source_of[doc]), n, len(groups)).astype(np.int64)
    # The sources of a term are neighbours, and go into one row.
    starts = np.flatnonzero(np.diff(groups // n_sources, prepend=-1))
    offsets = pa.array(np.append(starts, len(groups)).astype(np.int32))
    found = np.add.reduceat(total << _DOC_BITS | docs, starts) if len(starts) else total
    return pa.table({"lang": pa.repeat(block["lang"][0], len(starts)), "term": names.dictionary.take(pa.array(groups[starts] // n_sources)),
                     "found": found, "of_sources": pa.ListArray.from_arrays(offsets, pa.array(total << _SOURCE_BITS | number_of[groups % n_sources]))})


def _apart(both: Column, bits: int) -> tuple[Column, Column]:
    """The number in the lowest bits, and the one above it."""
    return both.bitwiseAND((1 << bits) - 1), F.shiftright(both, bits)


def count_terms(blocks: DataFrame, sources: DataFrame, least_docs: int) -> DataFrame:
    """``(lang, number, term, n, lang_n)``, with the number of the source in its language, for the terms that at least ``least_docs`` documents of a language have."""
    listed = blocks.select("block", F.posexplode(F.arrays_zip("chunks", "n_docs")).alias("number", "of"))
    chunks = listed.select("block", "number", "of.chunks", "of.n_docs").withColumnRenamed("chunks", "chunk")
    split = chunks.groupBy("chunk").agg(F.sum("n_docs").alias("n_docs")).select("chunk", "n_docs", F.explode(terms_of(F.col("chunk"))).alias("term"))
    # All chunks with a term together have at least as many documents as the term, so what is dropped here is too rare anywhere.
    enough = F.sum("n_docs").over(Window.partitionBy("term")) >= least_docs
    frequent = split.withColumn("enough", enough).where("enough").select("chunk", "term")
    found = chunks.drop("n_docs").join(frequent, "chunk").select(F.col("block").alias("in_block"), "number", "term")
    numbers: defaultdict[str, dict[str, int]] = defaultdict(dict)
    for row in sources.collect():
        numbers[row.lang][row.source] = row.number
    counted = (blocks.select("block", "lang", "sources", "entries", "counted").groupBy("block").cogroup(found.groupBy("in_block"))
               .applyInArrow(lambda block, terms: _count_block(numbers, block, terms), "lang string, term string, found long, of_sources array<long>"))
    of_term = Window.partitionBy("lang", "term")
    docs, lang_n = (F.sum(part).over(of_term) for part in _apart(F.col("found"), _DOC_BITS))
    # Rows are moved first, as Spark would otherwise take the numbers apart before.
    kept = counted.repartition("lang", "term").withColumns({"docs": docs, "lang_n": lang_n}).where(F.col("docs") >= least_docs)
    number, n = _apart(F.col("of"), _SOURCE_BITS)
    return (kept.select("lang", "term", "lang_n", F.explode("of_sources").alias("of")).groupBy("lang", number.cast("int").alias("number"), "term")
            .agg(F.sum(n).alias("n"), F.first("lang_n").alias("lang_n")))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, never 0, in exact arithmetic."""
    return F.call_function("div", (n + 2).cast("decimal(20,0)") * F.lit(_PARTS).cast("decimal(10,0)"), (total + 2 * terms).cast("decimal(20,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(rows: DataFrame) -> DataFrame:
    """Differences of every two sources of a language, summed over all terms: ``(lang, a, b, value)`` with a < b.

    ``rows`` has one row per language and term: the numbers of the sources with the term,
    their shares, and the share of a source without it for every source of the language.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.filter(pa.compute.equal(langs.indices, code))
                numbers, shares = own.column(1), own.column(2)
                table = np.tile(own.column(3)[0].values.to_numpy(), (len(own), 1))
                row = np.repeat(np.arange(len(own)), numbers.value_lengths().to_numpy())
                table[row, numbers.flatten().to_numpy()] = shares.flatten().to_numpy()
                total = sums.setdefault(lang, np.zeros((table.shape[1],) * 2, np.int64))
                for a in range(table.shape[1]):
                    p, q = table[:, a:a + 1], table[:, a + 1:]
                    total[a, a + 1:] += ((p - q) ** 2 // (p + q)).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.triu_indices(len(total), 1)
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(a)), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(total[a, b])],
                                             ["lang", "a", "b", "value"])

    return rows.mapInArrow(add_up, "lang string, a int, b int, value long")


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_docs: int = 10, top: int = 10) -> DataFrame:
    """Where sources differ: ``(lang, source, part, item, value, rank)``.

    Rows of part ``pair`` compare a source with each other source of its language over all
    kept terms. Those of part ``term`` name the ``top`` terms that the source uses more than
    its language does. A term is kept if at least ``least_docs`` documents of the language have
    it. With p and q the two smoothed shares in billionths, a difference is (p - q)² / (p + q),
    rounded down. The largest comes first; ties go by item.

    NULL texts, languages and sources count as empty strings, and each row is a document of its own.
    Sources without any kept term still have their ``pair`` rows. An empty table gives an
    empty result. Other columns are ignored.
    """
    blocks = saved(count_chunks(docs, lang, source, text), "chunk-counts", compression="zstd")
    # One row per language and source. The result has one for each pair of them, so they are few.
    number = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number")
    sources = saved(blocks.select("lang", F.explode(F.array_distinct("sources")).alias("source")).distinct().select("*", number), "sources")
    counts = saved(count_terms(blocks, sources, least_docs), "term-counts")
    sums = counts.groupBy("lang", "number").agg(F.sum("n").alias("total"))
    kept = counts.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    nothing = {"total": 0, "terms": 0, "lang_total": 0}
    groups = saved(sources.join(sums, ["lang", "number"], "left").join(kept, "lang", "left").fillna(nothing), "source-totals")
    shares = counts.join(groups, ["lang", "number"]).select(
        "lang", "source", "number", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))

    without = F.transform(F.array_sort(F.collect_list(F.struct("number", "total", "terms"))), lambda g: _share(F.lit(0), g["total"], g["terms"]))
    by_term = shares.groupBy("lang", "term").agg(F.collect_list("number").alias("numbers"), F.collect_list("p").alias("shares"))
    absent = saved(groups.where("terms > 0").groupBy("lang").agg(without.alias("without")), "absent-shares")
    half = _pair_sums(by_term.join(absent, "lang").select("lang", "numbers", "shares", "without")).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = half.unionByName(half.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    pairs = (groups.select("lang", "source", F.col("number").alias("a")).join(others, "lang").where("a != b")
             .join(both, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))
