"""The encoder against the tokenizers library, on made-up and random texts."""

import json
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicpulse.llm import bpe
from topicpulse.llm.queries import tokenizer_definition

PARTS = ["a", "b", "aa", " ", " ", "  ", "\n", "\n\n", "\t", " ", " ", "é", "é", "İ", "ß", "日本", "\U0001f600", "\U0001f468‍\U0001f469", "1", "42",
         "'s", "'LL", "don't", ".", ",", "!!", "--", "the", "The", "ation", "=" * 40, "<|endoftext|>", "<|ENDOFTEXT|>", "<|endof", "՘", "\U00010940x", "\x00", "\x1f", "ing"]


def odd_texts():
    rng = random.Random(6)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(4000)]
    # Few letters give many ways to merge, and long runs of one letter only merges of a kind.
    dense = ["".join(rng.choices("aest", k=rng.randint(1, 60))) for _ in range(2000)]
    return [*mixed, *dense, *("a" * n for n in range(70)), " " * 300, *("=" * n + "-" for n in range(50, 140, 9)), "-" * 3001, "word " * 30_000, "x" * 40_000, "tail ", "", None]


def test_ids_and_decoded_texts_equal_the_library(spark):
    definition = tokenizer_definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, kept string")
    got = {r.doc_id: r for r in bpe.decode_texts(bpe.encode_texts(docs, definition, entries=3000), definition).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids, text
        assert got[i].text == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_decoding_of_cut_characters_and_missing_ids(spark):
    definition = tokenizer_definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    ids = library.encode("日本\U0001f600", add_special_tokens=False).ids
    rows = spark.createDataFrame([(1, ids[1:]), (2, ids[:-1]), (3, None), (4, [])], "doc_id long, ids array<int>")
    got = {r.doc_id: r.text for r in bpe.decode_texts(rows, definition).collect()}
    assert got == {1: library.decode(ids[1:], skip_special_tokens=False), 2: library.decode(ids[:-1], skip_special_tokens=False), 3: "", 4: ""}


def test_repeated_rows_and_empty_tables(spark):
    definition = tokenizer_definition("byte_bpe_50k.json")
    docs = spark.createDataFrame([(None, "one"), (1, "one"), (1, "one")], "doc_id long, text string")
    assert bpe.encode_texts(docs, definition).groupBy("ids").agg(F.count("*").alias("n")).first().n == 3
    assert bpe.decode_texts(bpe.encode_texts(docs.where("false"), definition), definition).count() == 0


def test_decoding_needs_no_merges(spark):
    # Decoders keep a table of tokens only; the merges of an encoder would take several times its memory.
    definition = tokenizer_definition("byte_bpe_50k.json")
    encoded = bpe.encode_texts(spark.createDataFrame([(1, "the ends of words<|endoftext|>")], "doc_id long, text string"), definition)
    tokens = json.loads(definition)
    del tokens["model"]["merges"]
    assert bpe.decode_texts(encoded, json.dumps(tokens)).first().text == "the ends of words<|endoftext|>"
