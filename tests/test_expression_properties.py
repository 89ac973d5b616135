"""Column expressions against plain-Python versions of the same rules, on
random texts drawn from an alphabet full of separators and white space."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topicpulse.functions.text import parse_number, slug_of, word_tokens
from topicpulse.operators.search import match_queries

ALPHABET = st.sampled_from(list("ab/?# \t\n.-+0123456789é,"))
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=14)), min_size=1, max_size=60)
ASCII_SPACE = " \t\n\r\x0b\x0c"


def slug_rule(text):
    if text is None:
        return None
    s = text.strip(ASCII_SPACE)
    if s.endswith("/"):
        s = s[:-1]
    s = s.rsplit("/", 1)[-1]
    s = s.split("?", 1)[0].strip(ASCII_SPACE)
    return s or None


def number_rule(text):
    if text is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text):
        return None
    return float(text)


def _apply(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    return [r[1] for r in df.select("i", expr(F.col("x"))).orderBy("i").collect()]


@settings(max_examples=25, deadline=None)
@given(TEXTS)
def test_slug_matches_rule(spark, texts):
    assert _apply(spark, texts, slug_of) == [slug_rule(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(TEXTS)
def test_number_matches_rule(spark, texts):
    assert _apply(spark, texts, parse_number) == [number_rule(t) for t in texts]


WORDS = st.sampled_from(["pinot", "noir", "PINOT", "ipa", "brew", "brew,", "cold", "Cold"])
SEPARATORS = st.sampled_from([" ", "  ", "\t", "\n "])


@st.composite
def phrase(draw):
    words = draw(st.lists(WORDS, min_size=1, max_size=4))
    seps = draw(st.lists(SEPARATORS, min_size=len(words) + 1, max_size=len(words) + 1))
    return seps[0] + "".join(w + s for w, s in zip(words, seps[1:]))


@settings(max_examples=20, deadline=None)
@given(st.lists(phrase(), min_size=1, max_size=12, unique=True), st.lists(phrase(), min_size=1, max_size=4, unique=True))
def test_matching_is_word_set_containment(spark, queries, names):
    groups = sorted({n.strip().upper() for n in names})
    q = spark.createDataFrame([(x,) for x in queries], "query string")
    g = spark.createDataFrame([(x,) for x in groups], "grp string")
    got = sorted((r.query, r.grp) for r in match_queries(q, g).collect())
    want = sorted((x, n) for x in queries for n in groups if set(n.lower().split()) <= set(x.lower().split()))
    assert got == want
    tokens = _apply(spark, queries, word_tokens)
    assert tokens == [x.lower().split() for x in queries]
