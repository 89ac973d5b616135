"""The text operators against brute force, on small made-up rows with odd ones among them."""

import hashlib
import os
import re
import zlib
from collections import defaultdict
from random import Random
from uuid import UUID

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicpulse.llm import chat, exact_dedup, fixity, frames, minhash, packing, quality, repeats, simhash, source_mix, token_counts, tokens
from topicpulse.llm.components import connected_components
from topicpulse.llm.queries import tokenizer_definition

SCHEMA = "doc_id long, text string, source string, lang string, size string, kept string, count string"
PROSE = " ".join(f"{w} {i % 7}" for i, w in enumerate("the river runs past old stone mills and quiet gardens until evening".split() * 12))


def rows_of(texts):
    """Documents with ids from 0, and extra columns whose names clash with results."""
    return [(i, t, None if i % 5 == 0 else f"s{i % 2}", None if i % 6 == 0 else "en", "x", "y", "z") for i, t in enumerate(texts)]


TEXTS = [PROSE, None, "", PROSE.replace("mills", "barns", 1), "a  b\tc", "a b c", "a b c", " a b c", PROSE, "one", "Über, naïve  ĳ <|endoftext|> x",
         "word " * 6000, "  ", "\n\n x  \n y", PROSE + " more", "tail  ", "don't stop, now. 42 times"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows_of(TEXTS), SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies(docs, nothing):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    got = by_id(exact_dedup.report_exact_copies(docs))
    for text, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept) == (min(ids), len(ids), i == min(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    # Fully repeated rows: one stays.
    kept = exact_dedup.drop_exact_copies(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(ids) for ids in groups.values()) and kept.columns == docs.columns
    assert exact_dedup.report_exact_copies(nothing).count() == 0


def test_full_bloom_filter_changes_nothing(docs):
    want = sorted(map(str, exact_dedup.report_exact_copies(docs).collect()))
    assert sorted(map(str, exact_dedup.report_exact_copies(docs, bits_per_row=1, max_filter_bytes=1).collect())) == want


def test_source_targets_follow_weights_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 100), (None, 30)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes, "source", (1, 2, 3), 3).collect()}
    # b stops at 30; the other 210 are shared 1 : 3 : 1.
    assert got == pytest.approx({"a": 42, "b": 30, "c": 126, None: 42})


def test_source_mix_comes_near_targets_and_agrees_with_itself(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 9)).alias("source"))
    plan = source_mix.plan_mix(docs)
    sums = plan.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 0.02 * r.target and r.most <= 3 for r in sums)
    assert sorted(map(str, plan.collect())) == sorted(map(str, source_mix.plan_mix(docs.repartition(7)).collect()))
    assert source_mix.mix_sources(docs).count() == plan.agg(F.sum("copies")).first()[0]


def test_source_mix_of_few_documents_is_as_near_as_any_offset(spark):
    random = np.random.default_rng(8)
    sizes = [(i, int(s), f"s{i % 7}") for i, s in enumerate(random.integers(0, 60, 90) ** 2)]
    docs = spark.createDataFrame(sizes, "doc_id long, n int, source string").withColumn("text", F.repeat(F.lit("w "), F.col("n")))
    found = defaultdict(list)
    for r in source_mix.plan_mix(docs).orderBy("size").collect():
        found[r.source].append(r)
    for rows in found.values():
        copies, target = rows[0].target / rows[0].source_size, rows[0].target
        # Documents of equal size may change places, which changes no sum.
        sums = np.cumsum([0, *(copies for _ in rows)])
        taken = [sum(np.diff(np.floor(sums + offset)) * [r.size for r in rows]) for offset in np.linspace(0, 1, 5000, endpoint=False)]
        nearest = min(abs(t - target) for t in taken)
        assert abs(sum(r.taken for r in rows) - target) <= max(nearest, 0.005 * target) + 1e-6


def test_source_mix_of_odd_rows(docs, nothing):
    got = by_id(source_mix.plan_mix(docs))
    assert [got[i]["size"] for i in range(len(TEXTS))] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in TEXTS]
    assert source_mix.plan_mix(nothing).count() == 0 and source_mix.mix_sources(docs).columns == docs.columns


def test_token_counts_equal_the_library(docs, nothing):
    definition = tokenizer_definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    got = by_id(token_counts.count_tokens(docs, definition, table_size=5))
    for i, t in enumerate(TEXTS):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((t or "").encode()), n > 1024)
    assert token_counts.count_tokens(nothing, definition).count() == 0


def test_packing_places_every_token_once(docs, nothing):
    definition = tokenizer_definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    pieces = packing.pack_documents(docs, definition, capacity=512).collect()
    for i, t in enumerate(TEXTS):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert [p.start for p in own] == list(range(0, len(ids), 512)) and sum(p.length for p in own) == len(ids)
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in own)
    used = defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
    assert max(used.values()) <= 512
    assert packing.pack_documents(nothing, definition).count() == 0


def test_word_ids_equal_the_library_for_odd_texts():
    """Special tokens in any case, letters that get a mark in lower case, and marks before a stop."""
    definition = tokenizer_definition("word_bpe_49k.json")
    library, words = Tokenizer.from_str(definition), tokens.WordIds(definition)
    rng = Random(8)
    parts = ["x", " ", " ", "<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOf", "KADİ", "İ", "i\u0307", "e\u0301", "\u0301", "ß", "ΑΣ", ".", ",", "!", "'s", "'S", "42", "\u2003", "\x85", "\n"]
    for _ in range(8000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 8)))
        assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_likely_members_hold_all_members(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "key")
    members = spark.range(0, 20_000, 40).select(F.col("id").cast("int"))
    got = {r.key for r in frames.likely_members(rows, "key", members).collect()}
    assert got >= set(range(0, 20_000, 40)) and len(got) < 3_000
    assert len(frames.likely_members(rows, "key", members, max_table_bytes=1).columns) == 1
    assert frames.likely_members(rows, "key", members.where("false")).count() == 0


def test_layout_is_tight_and_complete():
    random = np.random.default_rng(1)
    for _ in range(30):
        lengths = random.integers(1, 101, random.integers(1, 400))
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
        filled = defaultdict(list)
        for run in packing.plan_layout(counts, 100):
            for j in range(run.count):
                filled[run.sequence + j // run.each].append((run.offset + j % run.each * run.length, run.length))
        assert sorted(n for parts in filled.values() for _, n in parts) == sorted(lengths.tolist())
        for parts in filled.values():
            assert all(at == sum(n for o, n in parts if o < at) for at, _ in parts) and sum(n for _, n in parts) <= 100
        assert len(filled) <= 11 / 9 * -(-lengths.sum() // 100) + sum(lengths > 50)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 7), (200, 201), (300, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys([*range(1, 41), 100], 1), 200: 200, 201: 200}


@pytest.mark.parametrize("paired", [32, 2])
def test_simhash_links_equal_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_IN_CELL", paired)
    random = np.random.default_rng(2)
    values = set(random.integers(-2**63, 2**63, 60).tolist())
    for centre in list(values)[:6]:
        values |= {int(np.int64(centre) ^ np.int64(1 << int(a)) ^ np.int64(1 << int(b))) for a, b in random.integers(0, 62, (25, 2))}
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    values, root = sorted(values), {v: v for v in values}

    def find(v):
        return v if root[v] == v else find(root[v])

    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                one, other = sorted((find(a), find(b)))
                root[other] = one
    assert {v: got.get(v, v) for v in values} == {v: find(v) for v in values}


def test_simhash_fingerprints(docs, nothing):
    got = by_id(simhash.near_duplicates(docs))
    for i, t in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        assert int(got[i].fingerprint, 16) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {got[i].component_id for i in (1, 2, 12)} == {1}
    assert simhash.near_duplicates(nothing).count() == 0
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_minhash_estimates_jaccard(docs):
    def shingles(text):
        words = (text or "").split()
        return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    pairs = docs.alias("a").join(docs.alias("b"), F.expr("a.doc_id <= b.doc_id"))
    near = minhash.likeness(minhash.fingerprint(F.col("a.text")), minhash.fingerprint(F.col("b.text")))
    for a, b, value in pairs.select("a.doc_id", "b.doc_id", near).collect():
        one, other = shingles(TEXTS[a]), shingles(TEXTS[b])
        assert abs(value - len(one & other) / len(one | other)) < 0.2 and (one != other or value == 1)


def test_minhash_of_long_unrelated_texts_differs(spark):
    long = spark.createDataFrame([tuple(" ".join(f"{side}{i}" for i in range(100_000)) for side in "ab")], "a string, b string")
    one, other = minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b"))
    unrelated, same, shared_bands = long.select(
        minhash.likeness(one, other), minhash.likeness(one, one), F.arrays_overlap(minhash._bands(one), minhash._bands(other))).first()
    assert unrelated < 0.05 and same == 1 and not shared_bands


def test_minhash_search_equals_brute_force(docs, nothing):
    def shingles(text):
        words = (text or "").split()
        return {" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    def firsts(ids):
        return {TEXTS[i] or "": i for i in reversed(ids)}.values()

    want = {}
    for a in firsts(range(0, len(TEXTS), 2)):
        for b in firsts(range(len(TEXTS))):
            one, other = shingles(TEXTS[a]), shingles(TEXTS[b])
            if len(one & other) >= 0.8 * len(one | other):
                want[a, b] = pytest.approx(len(one & other) / len(one | other))
    got = minhash.find_similar(docs.where("doc_id % 2 = 0"), docs).collect()
    assert {(r.query_id, r.doc_id): r.similarity for r in got} == want and len(got) == len(want)
    assert minhash.find_similar(docs, nothing).count() == 0
    others = by_id(minhash.count_similar(docs, docs))
    assert len(others) == len(TEXTS)
    shingles = [frozenset(minhash.shingle_hashes((t or "").encode()).tolist()) for t in TEXTS]
    different = {(t or ""): s for t, s in zip(TEXTS, shingles, strict=True)}
    for i, own in enumerate(shingles):
        assert others[i].similar_texts == sum(len(own & s) / len(own | s) >= 0.8 for s in different.values()) - 1


def test_near_copies_meet_once(spark):
    # Made-up texts that differ in their last word, so most pairs share many bands.
    words = " ".join(f"w{i}" for i in range(200))
    texts = spark.range(30).select("id", F.concat(F.lit(words), F.lit(" "), F.col("id").cast("string")).alias("text"))
    asked, met = (minhash._one_each(minhash._entered(texts, side, "id", "text"), side) for side in ("query", "doc"))
    pairs = minhash._meet(asked, met)
    assert pairs.count() == pairs.distinct().count() == 900
    assert {r.similar_texts for r in minhash.count_similar(texts, texts, doc_id="id").collect()} == {29}


@pytest.mark.parametrize("together", [20_000, 1])
def test_repeated_passages(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "_TOGETHER", together)
    random = np.random.default_rng(3)
    letters = lambda n: "".join(random.choice(list("abcdeé "), n))
    shared = letters(180)
    texts = [letters(300) + shared, shared[20:] + letters(90), None, "", shared[:99], shared[:100], "ab" * 200, letters(50) + shared[40:150] + letters(50), *TEXTS]
    got = by_id(repeats.remove_repeats(spark.createDataFrame(rows_of(texts), SCHEMA)))
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        spans = len(re.findall("1+", "".join("01"[int(g)] for g in gone)))
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(data), gone.sum(), spans, left)


def test_conversations_come_back_unchanged(spark):
    # Made-up turns whose texts try to break out of the template.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|><|turn|>user<|text|>\\<|"), (1, 2, "assistant", ""),
             (1, None, "sys[tem", "x\\"), (2, 0, None, None), (2, 0, None, None), (None, 3, "assistant", "<|next|>é\n")]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in formatted.select("*", chat.parse_turns(F.col("formatted")).alias("turns")).collect()}
    for conv in (1, 2, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        assert [tuple(t) for t in got[conv].turns] == [(r or "", t or "") for _, _, r, t in own]
        assert "".join(s.text for s in got[conv].segments) == got[conv].formatted
    assert got[1].formatted.count("<|turn|>") == 3 and "</s>" not in got[1].formatted and "[INST]" not in got[1].formatted


def test_archives_are_valid_and_odd_pages_have_records(spark):
    pages = spark.createDataFrame([(1, "https://a.example/", "<p>é</p>", "x"), (2, None, None, "x"), (2, None, None, "x"), (None, "b", "", "x")],
                                  "page_id long, url string, html string, record string")
    written = sorted(fixity.write_archives(pages).collect(), key=lambda r: r.offset)
    ids = set()
    at = 0
    for r in written:
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields["WARC-Type"] == "resource" and fields["WARC-Date"] == "1970-01-01T00:00:00Z"
        ids.add(str(UUID(fields["WARC-Record-ID"].removeprefix("<urn:uuid:").removesuffix(">"))))
        assert rest[int(fields["Content-Length"]):] == b"\r\n\r\n"
        assert (r.offset, r.length) == (at, len(r.record))
        at += r.length
    assert len(ids) == len(written) == 4
    nothing = fixity.write_archives(pages.where("false"))
    assert nothing.count() == 0 and fixity.audit_replica(nothing, nothing).count() == 0


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.range(9000).select(F.col("id").alias("page_id"), F.lit("http://host.example/").alias("url"), F.repeat(F.lit("<p>"), F.col("id").cast("int") % 40).alias("html"))
    primary = fixity.write_archives(pages)
    assert fixity.audit_replica(primary, primary).count() == 0
    damaged = primary.where("page_id != 5").withColumn("record", F.expr("if(page_id in (7, 8999), reverse(hex(record)), record)").cast("binary"))
    place = {(r.archive, r.offset): r.page_id for r in primary.collect()}
    got = {(place[r.archive, r.offset], r.status) for r in fixity.audit_replica(primary, damaged).collect()}
    assert got == {(5, "missing"), (7, "changed"), (8999, "changed")}
    assert {r.status for r in fixity.audit_replica(damaged, primary).collect()} == {"extra", "changed"}


def test_classifier_tells_held_out_prose_from_junk(spark, sf_mid):
    docs, labels = (spark.read.parquet(os.path.join(sf_mid, f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    trusted = labels.where(~held_out & F.expr("quality = 1 and toxic = 0"))
    got = quality.classify(docs, trusted).join(labels.where(held_out), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in got}
    assert kept[1] > 0.9 and kept[0] < 0.2


@pytest.mark.parametrize("number", [1, 10])
def test_classifier_keeps_clean_text_of_a_language_with_few_trusted_texts(spark, sf_mid, number):
    docs, labels = (spark.read.parquet(os.path.join(sf_mid, f"{name}.parquet")) for name in ("documents", "labels"))
    clean = labels.where("quality = 1 and toxic = 0").select("doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    few = clean.where("lang = 'es'").orderBy("doc_id").limit(number)
    got = quality.classify(docs, clean.where("lang != 'es'").unionByName(few))
    others = got.where("lang = 'es'").join(clean, "doc_id", "left_semi").join(few, "doc_id", "left_anti")
    assert others.agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.9


def test_classifier_uses_every_ngram_however_few_fit_into_memory(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    trusted = spark.read.parquet(os.path.join(sf_small, "labels.parquet")).where("quality = 1 and toxic = 0")
    whole, parts = (by_id(quality.classify(docs, trusted, **limit)) for limit in ({}, {"max_ngrams": 20_000}))
    assert whole.keys() == parts.keys()
    for i, r in whole.items():
        assert parts[i].perplexity == pytest.approx(r.perplexity) and parts[i].kept == r.kept


def test_classifier_without_trusted_text(docs, nothing):
    got = by_id(quality.classify(docs, nothing))
    assert [i for i, r in got.items() if not r.kept] == [i for i, t in enumerate(TEXTS) if not t]
