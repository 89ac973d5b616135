"""Quality classifier: keep texts that read like trusted text.

An n-gram model over UTF-8 bytes with interpolated modified Kneser-Ney smoothing
is counted on trusted text. Counts of all orders, and of how many bytes follow
each context, are sharded tables that are joined to give every n-gram its
probability. The finished model is a table too. It is joined to the documents
inside the tasks, in parts of bounded size that each hold all n-grams of a range of
contexts, so no n-gram is left out and none of a document is shuffled.
There are two models, each of one half of the trusted text. A document is scored
by the model of the half it does not belong to, so a text never vouches for
itself and the scores of all documents compare.

A document is kept if its perplexity lies as near to the usual one of its
language as that of most trusted text, between two quantiles: gibberish and
symbols are too surprising, endless repetition often not enough. The fewer
trusted texts a language has, the more the limits of all trusted text count for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.frames import likely_members, saved

ORDER = 5
#: N-grams and contexts of both models that are in memory at once, 12 bytes each.
MAX_NGRAMS = 8_000_000
#: Bytes that are looked up at once.
_BLOCK = 1 << 20
#: Below about so many bytes, perplexity varies by chance, and a deviation counts for less.
_SHORT = 500
#: With fewer trusted texts than this, extreme quantiles are just the smallest and largest value.
_ENOUGH = 200
#: Stands before the first byte of a text.
_START = b"\n" * (ORDER - 1)


def _codes(data: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes up to each position as one number, from the first full context on."""
    codes = np.zeros(len(data) - ORDER + 1, np.int64)
    for back in range(order - 1, -1, -1):
        codes = codes << 8 | data[ORDER - 1 - back:len(data) - back]
    return codes


def _blocks(texts: Iterator[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pieces of texts with their contexts, joined to blocks: the bytes, and the row of each position.

    Positions whose context reaches into another piece have row -1.
    """
    parts: list[bytes] = []
    rows: list[np.ndarray] = []
    size = 0
    for row, text in enumerate(texts):
        padded = _START + text
        for at in range(0, len(text), _BLOCK):
            part = padded[at:at + _BLOCK + ORDER - 1]
            owner = np.full(len(part), row, np.int64)
            owner[:ORDER - 1] = -1
            parts.append(part)
            rows.append(owner)
            size += len(part)
            if size >= _BLOCK:
                yield np.frombuffer(b"".join(parts), np.uint8), np.concatenate(rows)[ORDER - 1:]
                parts, rows, size = [], [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.concatenate(rows)[ORDER - 1:]


def count_ngrams(texts: DataFrame, text: str) -> DataFrame:
    """How often every run of ``ORDER`` bytes occurs in the texts of each ``half``: ``(half, ngram, n)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = batch.column(1).to_numpy().astype(np.int64)
            for data, rows in _blocks(v.as_py() or b"" for v in batch.column(0)):
                own = rows >= 0
                codes, n = np.unique(halves[rows[own]] << 8 * ORDER | _codes(data, ORDER)[own], return_counts=True)
                half, ngram = codes >> 8 * ORDER, codes & (1 << 8 * ORDER) - 1
                yield pa.RecordBatch.from_arrays([pa.array(half.astype(np.int32)), pa.array(ngram), pa.array(n.astype(np.int64))], ["half", "ngram", "n"])

    counted = texts.select(F.col(text).cast("binary"), "half").mapInArrow(count, "half int, ngram long, n long")
    return counted.groupBy("half", "ngram").agg(F.sum("n").alias("n"))


def count_orders(longest: DataFrame) -> DataFrame:
    """Counts of every order, ``(half, order, ngram, n)``: shorter n-grams count the different bytes that come before them."""
    each = longest.select("half", "ngram", F.explode(F.sequence(F.lit(1), F.lit(ORDER - 1))).alias("order")).select(
        "half", "order", F.expr("ngram & (shiftleft(1L, 8 * order) - 1)").alias("ngram"), F.expr("shiftright(ngram, 8 * order) & 255").alias("before"))
    # The bytes seen before an n-gram are the set bits of four numbers, so they are combined before the shuffle.
    seen = [F.bit_or(F.expr(f"if(before div 64 = {i}, shiftleft(1L, cast(before % 64 as int)), 0L)")).alias(f"seen{i}") for i in range(4)]
    different = sum(F.bit_count(f"seen{i}") for i in range(4)).cast("long")
    shorter = each.groupBy("half", "order", "ngram").agg(*seen).select("half", "order", "ngram", different.alias("n"))
    return shorter.unionByName(longest.withColumn("order", F.lit(ORDER)))


def _discounts(counts: DataFrame) -> DataFrame:
    """What is taken off counts of 1, 2, and 3 or more of each half and order, from how many n-grams occur once to four times."""
    n = [F.col(f"n{i}") for i in range(1, 5)]
    share = F.try_divide(n[0], n[0] + 2 * n[1])
    taken = [F.greatest(F.lit(0.01), i - (i + 1) * share * F.try_divide(n[i], n[i - 1])) for i in (1, 2, 3)]
    few = counts.groupBy("half", "order").agg(*(F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)))
    return few.select("half", "order", *(F.when(F.least(*n) > 0, t).otherwise(0.75).alias(f"taken{i}") for i, t in enumerate(taken, 1)))


def _of_contexts(rows: DataFrame, context: Column) -> DataFrame:
    """Add the range of full contexts that end in ``context``: from ``low`` up to below ``high``.

    Contexts are numbered by their last byte first, so those with a common end are neighbours.
    """
    low = sum(F.shiftleft(F.shiftright(context, 8 * i).bitwiseAND(255), 8 * (ORDER - 2 - i)) for i in range(ORDER - 1))
    return rows.withColumn("low", low).withColumn("high", F.expr(f"low + shiftleft(1L, 8 * ({ORDER} - order))"))


def _arrays(rows: DataFrame, value: str) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """A bounded table as two arrays for each half and order, sorted by key."""
    table = rows.select(F.col("half").cast("byte"), F.col("order").cast("byte"), "key", value).toArrow()
    half, order, keys, values = (column.to_numpy() for column in table.columns)
    found = {}
    for part in product((0, 1), range(1, ORDER + 1)):
        own = np.flatnonzero((half == part[0]) & (order == part[1]))
        own = own[np.argsort(keys[own])]
        found[part] = keys[own], values[own]
    return found


@dataclass
class Models:
    """A model of each half, as tables of all n-grams and contexts, and the ranges of contexts that fit into memory."""

    ngrams: DataFrame
    contexts: DataFrame
    ranges: list[tuple[int, int]]

    def part(self, low: int, high: int) -> list[dict[str, list[np.ndarray]]]:
        """What scores every byte whose context is in the range, for half 0 and 1.

        Sorted arrays by order: ``ngrams`` with their ``logs``, ``contexts`` with what they ``leave`` to shorter ones.
        """
        inside = (F.col("low") < high) & (F.col("high") > low)
        logs, leave = _arrays(self.ngrams.where(inside), "log"), _arrays(self.contexts.where(inside), "leave")
        return [{name: [arrays[half, order][i] for order in range(1, ORDER + 1)]
                 for name, arrays, i in (("ngrams", logs, 0), ("logs", logs, 1), ("contexts", leave, 0), ("leave", leave, 1))} for half in (0, 1)]


def _ranges(ngrams: DataFrame, contexts: DataFrame, most: int) -> list[tuple[int, int]]:
    """Ranges that cover all contexts, with about ``most`` rows of both tables in each."""
    end = 1 << 8 * (ORDER - 1)
    parts = -(-(ngrams.count() + contexts.count()) // most)
    if parts <= 1:
        return [(0, end)]
    shares = [i / parts for i in range(1, parts)]
    inner = ngrams.select("low").unionByName(contexts.select("low")).agg(F.percentile_approx("low", shares, max(10_000, 100 * parts))).first()[0]
    return list(pairwise(sorted({0, *inner, end})))


def fit_models(trusted: DataFrame, text: str = "text", max_ngrams: int = MAX_NGRAMS) -> Models:
    """A model of the texts of each ``half`` (0 and 1) of ``trusted``, with every n-gram in them.

    About ``max_ngrams`` n-grams and contexts are in memory at once when texts are scored.
    """
    counts = saved(count_orders(saved(count_ngrams(trusted, text), "ngrams")), "ngrams")
    taken = F.when(F.col("n") == 1, F.col("taken1")).when(F.col("n") == 2, F.col("taken2")).otherwise(F.col("taken3"))
    # One row of discounts for each half and order.
    counted = counts.join(F.broadcast(saved(_discounts(counts), "discounts")), ["half", "order"]).select(
        "half", "order", "ngram", "n", taken.alias("taken"), F.shiftright("ngram", 8).alias("context"))
    contexts = saved(counted.groupBy("half", "order", "context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("left")), "contexts")
    orders: list[DataFrame] = []
    for order in range(1, ORDER + 1):
        of_order = counted.where(F.col("order") == order).join(contexts.where(F.col("order") == order).drop("order"), ["half", "context"])
        if orders:
            shorter = orders[-1].select("half", F.col("ngram").alias("suffix"), F.col("p").alias("below"))
            of_order = of_order.withColumn("suffix", F.col("ngram").bitwiseAND((1 << 8 * (order - 1)) - 1)).join(shorter, ["half", "suffix"])
        else:
            of_order = of_order.withColumn("below", F.lit(1 / 256))
        p = (F.col("n") - F.col("taken")) / F.col("total") + F.col("left") * F.col("below")
        orders.append(saved(of_order.select("half", "order", "ngram", "n", p.alias("p")), "probabilities"))
    ngrams = _of_contexts(reduce(DataFrame.unionByName, orders), F.shiftright("ngram", 8)).select(
        "half", "order", F.col("ngram").alias("key"), F.log("p").cast("float").alias("log"), "low", "high")
    left = _of_contexts(contexts, F.col("context")).select(
        "half", "order", F.col("context").alias("key"), F.log("left").cast("float").alias("leave"), "low", "high")
    return Models(ngrams, left, _ranges(ngrams, left, max_ngrams))


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each wanted key exists, and its value or 0."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.float32)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, np.where(found, values[at], np.float32(0))


def log_probabilities(model: dict[str, list[np.ndarray]], data: np.ndarray, low: int, high: int) -> np.ndarray:
    """Log probability of every byte after the first context; 0 where the context is not in the range of the model."""
    result = np.zeros(len(data) - ORDER + 1, np.float64)
    open_ = np.arange(len(result))
    codes = _codes(data, ORDER)
    if high - low < 1 << 8 * (ORDER - 1):
        contexts = (codes >> 8).astype(np.uint32).byteswap()
        open_ = np.flatnonzero((contexts >= low) & (contexts < high))
        codes = codes[open_]
    for order in range(ORDER, 0, -1):
        codes &= (1 << 8 * order) - 1
        found, logs = _find(model["ngrams"][order - 1], model["logs"][order - 1], codes)
        result[open_] += logs
        open_, codes = open_[~found], codes[~found]
        result[open_] += _find(model["contexts"][order - 1], model["leave"][order - 1], codes >> 8)[1]
    result[open_] -= np.log(256)
    return result


def _half(text: str) -> Column:
    """Which half a text belongs to: 0 or 1, the same for equal texts."""
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def _log_sums(docs: DataFrame, models: Models, text: str, low: int, high: int) -> Column:
    """Sum of the log probabilities of a text's bytes whose context is in the range, by the model of the other half."""
    shared = docs.sparkSession.sparkContext.broadcast(models.part(low, high))

    @F.pandas_udf("double")
    def score(texts: pd.Series, halves: pd.Series) -> pd.Series:
        sums = np.zeros(len(texts))
        for half, model in enumerate(shared.value):
            members = np.flatnonzero(halves.to_numpy() != half)
            for data, rows in _blocks(iter(texts.iloc[members])):
                own = rows >= 0
                sums[members] += np.bincount(rows[own], log_probabilities(model, data, low, high)[own], len(members))
        return pd.Series(sums)

    return score(F.coalesce(F.col(text), F.lit("")).cast("binary"), _half(text))


def with_perplexity(docs: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """Add the ``perplexity`` per byte of each text by the model of the other half; NULL for NULL and empty texts.

    If the models don't fit into memory at once, the texts are read once for each part
    of them, and the sums of the parts are joined to the texts.
    """
    size = F.nullif(F.octet_length(text), F.lit(0))
    if len(models.ranges) == 1:
        return docs.withColumn("perplexity", F.exp(-_log_sums(docs, models, text, *models.ranges[0]) / size))
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    parts = [saved(docs.select(digest.alias("__digest"), _log_sums(docs, models, text, *part).alias("sum")), "partial-scores").withColumn("part", F.lit(i))
             for i, part in enumerate(models.ranges)]
    # Equal texts have equal sums, which count once.
    sums = reduce(DataFrame.unionByName, parts).groupBy("__digest", "part").agg(F.min("sum").alias("sum")).groupBy("__digest").agg(F.sum("sum").alias("__sum"))
    joined = docs.withColumn("__of", digest).join(sums, F.col("__of") == F.col("__digest"))
    return joined.withColumn("perplexity", F.exp(-F.col("__sum") / size)).drop("__of", "__digest", "__sum")


def classify(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
             quantiles: tuple[float, float] = (0.005, 0.995), max_ngrams: int = MAX_NGRAMS) -> DataFrame:
    """Every row of ``docs`` with its ``perplexity`` and whether it is ``kept``.

    ``labels`` has a row ``doc_id`` for each trusted document. Columns of ``docs``
    named like the added ones are replaced. A language without trusted text, NULL
    included, is judged by the quantiles of all trusted text. Empty and NULL texts
    are rejected. Without any trusted text nothing else is rejected.

    A model that has read little of a language finds it the less surprising the more
    of it is in the half it was counted on. So with few trusted texts, everything from
    the usual perplexity of the language towards that of all trusted text is usual.
    """
    docs = docs.drop("perplexity", "kept")
    ids = labels.select(F.col("doc_id").alias("__trusted"))
    # Texts that are surely not trusted are dropped where they lie, so only the trusted ones are moved.
    likely = likely_members(docs.select(doc_id, text, lang), doc_id, ids)
    # (An inner join, as Spark would move a semi-join before that step.)
    trusted = saved(likely.join(ids.distinct(), F.col(doc_id) == F.col("__trusted")).drop("__trusted").withColumn("half", _half(text)), "trusted-text")
    models = fit_models(trusted, text, max_ngrams)
    scored = saved(with_perplexity(trusted, models, text).select(F.col(lang).alias("__lang"), F.log("perplexity").alias("log"), F.octet_length(text).alias("size")), "trusted-scores")
    median = F.percentile_approx("log", 0.5, 10_000)
    every, number = scored.agg(median, F.count("log")).first()
    every = every or 0.0
    own_share = F.least(F.lit(1.0), F.col("__number") / _ENOUGH)
    towards = own_share * F.col("__usual") + (1 - own_share) * every
    usual = saved(scored.where("__lang is not null").groupBy("__lang").agg(median.alias("__usual"), F.count("log").alias("__number"))
                  .withColumns({"__least": F.least("__usual", towards), "__most": F.greatest("__usual", towards)}), "usual-perplexity")

    def deviation(log: Column, size: Column) -> Column:
        nearest = F.greatest(F.coalesce("__least", F.lit(every)), F.least(log, F.coalesce("__most", F.lit(every))))
        return (log - nearest) * F.sqrt(size / (size + _SHORT))

    deviations = scored.join(usual, "__lang", "left").select("__lang", deviation(F.col("log"), F.col("size")).alias("deviation"))
    limits = F.percentile_approx("deviation", list(quantiles), 10_000)
    overall = [-math.inf, math.inf]
    if number:
        share = min(1.0, number / _ENOUGH)
        # With little trusted text at all, half to twice the usual perplexity passes.
        overall = [share * limit + (1 - share) * wide for limit, wide in zip(deviations.agg(limits).first()[0], (-math.log(2), math.log(2)), strict=True)]
    own = deviations.groupBy("__lang").agg(limits.alias("__own"))
    mixed = F.array(*(own_share * F.get("__own", F.lit(i)) + (1 - own_share) * overall[i] for i in (0, 1)))
    by_lang = saved(usual.join(own, "__lang").select("__lang", "__least", "__most", mixed.alias("__limits")), "limits")
    low, high = (F.coalesce(F.get("__limits", F.lit(i)), F.lit(overall[i])) for i in (0, 1))
    return (with_perplexity(docs, models, text).join(by_lang, F.col(lang) == F.col("__lang"), "left")
            .withColumn("kept", F.coalesce(deviation(F.log("perplexity"), F.octet_length(text)).between(low, high), F.lit(False)))
            .drop("__lang", "__least", "__most", "__limits"))
