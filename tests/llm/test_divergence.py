"""The source audit against a plain count of every document, on made-up rows with odd ones among them."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from topicpulse.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n string, block string"


def plain_audit(rows, least, top):
    """The report from whole dictionaries of terms, without blocks or chunks."""
    docs, n, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang].add(source)
        docs[lang].update(set(terms))
        n[lang, source].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, d in docs[lang].items() if d >= least]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        everywhere = shares(sum((n[lang, s] for s in sources), Counter()))
        own = {s: shares(n[lang, s]) for s in sources}
        for s in sources:
            parts = {"pair": [(sum((own[s][t] - own[o][t])**2 // (own[s][t] + own[o][t]) for t in kept), o) for o in sources if o != s],
                     "term": [((p - everywhere[t])**2 // (p + everywhere[t]), t) for t, p in own[s].items() if n[lang, s][t] and p > everywhere[t]]}
            for part, found in parts.items():
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found, 1) if part == "pair" or i <= top]
    return sorted(out)


def made_up_rows():
    random = np.random.default_rng(4)
    words = ["Mill", "mill,", "mill", "RIVER", "river-mill", "é", "Éa", "ÀB", "42", "a1b", "don't", "x y", "—", "𝒳z", "old", "old's", "new"]
    rows = [(" ".join(random.choice(words, random.integers(0, 30))), str(random.choice(["en", "de"])), f"s{random.integers(0, 5)}") for _ in range(150)]
    return rows + [(None, None, None), ("", "en", "quiet"), ("mill " * 500, "en", "s1"), ("42 --", "xx", "a"), (None, "xx", "b"), *rows[:20]]


@pytest.mark.parametrize("words", [8_000_000, 60])
def test_audit_equals_plain_count(spark, monkeypatch, words):
    monkeypatch.setattr(divergence, "_BLOCK_WORDS", words)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *r, "x", "y", "z") for i, r in enumerate(rows)], SCHEMA)
    got = sorted(tuple(r) for r in divergence.audit_sources(docs, least_docs=10, top=3).collect())
    assert got == plain_audit(rows, 10, 3)


def test_audit_of_nothing(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
