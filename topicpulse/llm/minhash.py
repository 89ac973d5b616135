"""MinHash fingerprints of texts.

A text's word shingles are hashed, and each of many universal hash functions
keeps its smallest value over them. Two texts agree in a value as often as
their sets of shingles overlap, so the share of equal values estimates their
Jaccard similarity. Texts that share all values of some band of neighbouring hash
functions are candidates for a search, and their shingles are then compared.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicpulse.llm.frames import likely_members, saved

FUNCTIONS, SHINGLE = 128, 5
#: Hash functions in a band. Of texts with a similarity of 0.8, one in 20,000 shares no band.
BAND = 5
#: Shingles that all hash functions take at once.
_BLOCK = 4096
_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 1 << 31, (FUNCTIONS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _RANDOM.integers(0, 1 << 32, (FUNCTIONS, 1), np.uint32)
_PLACES = _RANDOM.integers(0, 1 << 62, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: bytes) -> np.ndarray:
    """A 32-bit hash of every run of five words; of all words if there are fewer."""
    words = np.array(list(map(crc32, text.split())), np.uint64) + np.uint64(1)
    number = max(1, len(words) - SHINGLE + 1)
    mixed = np.zeros(number, np.uint64)
    for i in range(min(SHINGLE, len(words))):
        mixed += words[i:i + number] * _PLACES[i]
    return ((mixed ^ mixed >> np.uint64(29)) * _PLACES[0] >> np.uint64(32)).astype(np.uint32)


def signature(text: bytes) -> bytes:
    """The smallest value of every hash function over the shingles, 32 bits each.

    The longer a text, the nearer its smallest values lie to zero, so their high bits alone would agree by chance.
    """
    hashes = shingle_hashes(text)
    least = np.full(FUNCTIONS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(hashes), _BLOCK):
        np.minimum(least, (hashes[at:at + _BLOCK] * _FACTORS + _TERMS).min(axis=1), out=least)
    return least.astype("<u4").tobytes()


@F.pandas_udf(T.BinaryType())
def _signatures(texts: pd.Series) -> pd.Series:
    return texts.map(signature)


@F.pandas_udf(T.DoubleType())
def _agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    one, other = (np.frombuffer(b"".join(side), "<u4").reshape(-1, FUNCTIONS) for side in (left, right))
    return pd.Series((one == other).mean(axis=1))


@F.pandas_udf(T.DoubleType())
def _jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    def of(one: bytes, other: bytes) -> float:
        a, b = (np.unique(shingle_hashes(text)) for text in (one, other))
        common = len(np.intersect1d(a, b, assume_unique=True))
        return common / (len(a) + len(b) - common)

    return pd.Series([of(*pair) for pair in zip(left, right, strict=True)], dtype=float)


def _bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def fingerprint(text: Column) -> Column:
    """The MinHash signature of a text, as binary. NULL counts as empty; texts without words are all alike."""
    return _signatures(_bytes(text))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of the texts behind two fingerprints, from 0 to 1."""
    return _agreement(one, other)


def _bands(signature: Column) -> Column:
    """A key for each band of a signature."""
    width = 4 * BAND
    return F.array(*(F.xxhash64(F.lit(i), F.substring(signature, 1 + i * width, width)) for i in range(FUNCTIONS // BAND)))


def _texts(rows: DataFrame, side: str, doc_id: str, text: str) -> DataFrame:
    """``(<side>_id, <side>_text, <side>_sha)`` of every row."""
    return (rows.select(F.col(doc_id).alias(f"{side}_id"), _bytes(F.col(text)).alias(f"{side}_text"))
            .withColumn(f"{side}_sha", F.unhex(F.sha2(f"{side}_text", 256))))


def _entered(rows: DataFrame, side: str, doc_id: str, text: str) -> DataFrame:
    """A row for each text and band: ``(<side>_sha, <side>_id, band, <side>_earlier)``, the last being the bands before this one."""
    signed = _texts(rows, side, doc_id, text).select(f"{side}_sha", f"{side}_id", _signatures(f"{side}_text").alias("signature"))
    return (signed.select(f"{side}_sha", f"{side}_id", _bands(F.col("signature")).alias("bands"))
            .select("*", F.posexplode("bands").alias("place", "band"))
            .select(f"{side}_sha", f"{side}_id", "band", F.slice("bands", F.lit(1), F.col("place")).alias(f"{side}_earlier")))


def _one_each(bands: DataFrame, side: str) -> DataFrame:
    return bands.groupBy("band", f"{side}_sha").agg(F.min(f"{side}_id").alias(f"{side}_id"), F.any_value(f"{side}_earlier").alias(f"{side}_earlier"))


def _meet(asked: DataFrame, met: DataFrame) -> DataFrame:
    """Pairs of texts that share a band. Near copies share most bands, and meet in the first of these only."""
    same = (asked.band == met.band) & ~F.arrays_overlap("query_earlier", "doc_earlier")
    return asked.join(met, same).select("query_sha", "query_id", "doc_sha", "doc_id")


def find_similar(queries: DataFrame, docs: DataFrame, similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts of ``docs`` whose word shingles overlap with those of a text of ``queries``: ``(query_id, doc_id, similarity)``.

    ``similarity`` is the exact Jaccard similarity of the pair. Rows of equal text are
    one text, and the smallest id stands for them. Texts without words, NULL included,
    are all alike. Bands and texts that surely match no query are dropped where they
    lie, so what is moved grows with the queries and their matches.
    """
    asked = saved(_one_each(_entered(queries, "query", doc_id, text), "query"), "query-bands")
    met = _one_each(likely_members(_entered(docs, "doc", doc_id, text), "band", asked.select("band").distinct()), "doc")
    pairs = saved(_meet(asked, met), "candidates")
    compared = pairs
    for rows, side in ((queries, "query"), (docs, "doc")):
        sha = f"{side}_sha"
        wanted = pairs.select(F.col(sha).alias("__wanted")).distinct()
        # (An inner join, as Spark would move a semi-join before the step that drops most texts.)
        texts = (likely_members(_texts(rows, side, doc_id, text).drop(f"{side}_id"), sha, wanted)
                 .dropDuplicates([sha]).join(wanted, F.col(sha) == F.col("__wanted")).drop("__wanted"))
        compared = compared.join(texts, sha)
    return (compared.select("query_id", "doc_id", _jaccard("query_text", "doc_text").alias("similarity"))
            .where(F.col("similarity") >= similarity))


def count_similar(queries: DataFrame, docs: DataFrame, similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``queries`` with how many other texts of ``docs`` are similar: ``(doc_id, similar_texts)``.

    ``docs`` must hold the queries too. Equal texts count once, and a text doesn't count for itself.
    """
    asked = saved(_texts(queries, "query", doc_id, text).select("query_id", "query_sha"), "queries")
    first = asked.groupBy("query_sha").agg(F.min("query_id").alias("__first"))
    found = find_similar(queries, docs, similarity, doc_id, text).groupBy("query_id").agg((F.count("*") - 1).alias("similar_texts"))
    numbers = first.join(found.withColumnRenamed("query_id", "__found"), F.col("__first").eqNullSafe(F.col("__found"))).select("query_sha", "similar_texts")
    return saved(asked.join(numbers, "query_sha").select(F.col("query_id").alias("doc_id"), "similar_texts"), "similar-texts")
