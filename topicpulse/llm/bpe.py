"""Encode texts with a byte-level BPE vocabulary, and decode them again.

Every prefix of a word has one encoding, and all but its last token encode a shorter
prefix. So the last token of each prefix is all that an encoding needs. New words of
a batch are put into a trie, and a depth-first walk finds the last token of every node
from those above it: words that begin alike share that work. A token fits behind
another if no merge would have joined the two before each was complete.

Tasks work on their own rows. A worker keeps the ids of the chunks it has met, in a
cache of bounded size, so most words are looked up.
"""

from __future__ import annotations

import gc
import json
import math
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby
from struct import pack
from unicodedata import category

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.tokens import CACHE_ENTRIES, load_tokenizer, make_room, worker_cache

_BYTES = [bytes([b]) for b in range(256)]
#: Texts whose new words share a trie.
_TOGETHER = 500
#: The smallest code point without a meaning.
_FIRST_UNASSIGNED = "\u0378"
#: How byte-level vocabularies cut texts into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _bytes_by_letter() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}


def _unassigned() -> str:
    """A character class of code points that have no meaning yet here. Another library may already know them as letters."""
    free = groupby(range(0x110000), lambda c: category(chr(c)) == "Cn")
    # Most code points are free, so only the ends of a run are kept.
    spans = [(next(run), deque(run, 1)) for is_free, run in free if is_free]
    return "[" + "".join(rf"\U{a:08x}-\U{b[0] if b else a:08x}" for a, b in spans) + "]"


def token_bytes(parsed: dict) -> dict[int, bytes]:
    """The bytes of every token of a parsed tokenizer file, by id. Special tokens are left out."""
    byte_of = _bytes_by_letter()
    return {i: bytes(map(byte_of.__getitem__, token)) for token, i in parsed["model"]["vocab"].items()}


def special_tokens(parsed: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in parsed["added_tokens"]}


class Vocabulary:
    """Tokens, merges and special tokens of a parsed tokenizer file.

    Each token must come from one merge of earlier ones, as trained vocabularies have it.
    """

    def __init__(self, parsed: dict):
        ids = parsed["model"]["vocab"]
        self.special = special_tokens(parsed)
        self.id_of = {token: i for i, token in token_bytes(parsed).items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {ids[a + b]: (ids[a], ids[b]) for a, b in pairs}
        sizes = defaultdict(set)
        for token in self.id_of:
            sizes[token[-3:]].add(len(token))
        #: Bytes of each token; -1 stands before the first one.
        self.size_of = {-1: 0, **{i: len(token) for token, i in self.id_of.items()}}
        self.longest = max(self.size_of.values())
        #: Sizes of the tokens with the same last three bytes, longest first.
        self.sizes = {end: sorted(found, reverse=True) for end, found in sizes.items()}
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.fitting: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stood at one end (0: start, 1: end) of ``token`` while it grew, each with the merge that ended it."""
        if (token, side) not in self.edges:
            found, inner = [], token
            while inner in self.parts:
                used = self.ranks[self.parts[inner]]
                inner = self.parts[inner][side]
                found.append((inner, used))
            self.edges[token, side] = found
        return self.edges[token, side]

    def fits(self, left: int, right: int, until: float = math.inf) -> bool:
        """Whether both tokens are complete before any merge (of a rank below ``until``) joins them at their border."""
        for a, a_used in ((left, until), *self._edge(left, 1)):
            for b, b_used in ((right, until), *self._edge(right, 0)):
                # Of equal merges the leftmost comes first.
                rank = self.ranks.get((a, b), math.inf)
                if rank < a_used and rank <= b_used:
                    return False
        return True

    def stands_alone(self, token: int) -> bool:
        """Whether the bytes of a token are encoded as this token."""
        if token not in self.parts:
            return True
        left, right = self.parts[token]
        return self.fits(left, right, self.ranks[left, right]) and self.stands_alone(left) and self.stands_alone(right)

    def _follows(self, left: int, token: int) -> bool:
        """Whether ``token`` comes next in an encoding after ``left``, or first of all after -1."""
        fits = self.fitting.get((left, token))
        if fits is None:
            make_room(self.fitting, CACHE_ENTRIES // 2)
            fits = self.fitting[left, token] = self.stands_alone(token) if left < 0 else self.fits(left, token)
        return fits

    def last_token(self, end: bytes, last: list[int]) -> int:
        """The last token of the encoding of a prefix that ends in ``end``, given the last tokens of the shorter ones."""
        # Mostly the token of the prefix before just grows. No other token can be right then.
        grown = self.size_of[last[-1]] + 1
        token = self.id_of.get(end[-grown:]) if grown <= len(end) else None
        if token is not None and self._follows(last[-grown], token):
            return token
        for size in (*self.sizes.get(end[-3:], ()), 2, 1):
            token = self.id_of.get(end[-size:]) if size <= len(end) else None
            if token is not None and self._follows(last[-size], token):
                return token
        raise ValueError(f"the vocabulary cannot encode {end!r}")

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of each word as little-endian 32-bit numbers."""
        trie: dict = {}
        for word in words:
            node = trie
            for byte in word.encode():
                node = node.get(byte) or node.setdefault(byte, {})
            node[-1] = word
        found, last = {}, [-1]
        # Each open node with its depth and the bytes that lead to it, as many as a token can have.
        open_ = [(1, _BYTES[byte], node) for byte, node in trie.items() if byte >= 0]
        while open_:
            depth, end, node = open_.pop()
            del last[depth:]
            last.append(self.last_token(end, last))
            for following, child in node.items():
                if following >= 0:
                    open_.append((depth + 1, (end + _BYTES[following])[-self.longest:], child))
                else:
                    ids, at = [], depth
                    while at:
                        ids.append(last[at])
                        at -= self.size_of[last[at]]
                    found[child] = pack(f"<{len(ids)}I", *reversed(ids))
        return found


class Encoder:
    """Ids of texts, from caches of words and of chunks between single spaces."""

    def __init__(self, definition: str, entries: int):
        parsed = json.loads(definition)
        self.vocabulary, self.entries = Vocabulary(parsed), entries
        # The library only cuts texts here, so it gets no second copy of the vocabulary.
        cutter = {"version": parsed["version"], "pre_tokenizer": parsed["pre_tokenizer"], "added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self.library = load_tokenizer(json.dumps(cutter)).pre_tokenizer
        self.word, self.unassigned = regex.compile(WORD), re.compile(_unassigned())
        special = "|".join(map(re.escape, self.vocabulary.special))
        self.special = re.compile(f"({special})") if special else None
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _cut(self, text: str) -> list[str]:
        if max(text, default="") >= _FIRST_UNASSIGNED and self.unassigned.search(text):
            return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]
        return self.word.findall(text)

    def _ids_of_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of texts that are encoded on their own."""
        cut = [self._cut(piece) for piece in pieces]
        make_room(self.words, self.entries // 4)
        new = set(chain.from_iterable(cut)).difference(self.words)
        # A word behind a space may have been met as a whole chunk.
        met = {word: self.chunks[word[1:]] for word in new if word[0] == " " and word[1:] in self.chunks}
        self.words |= met | self.vocabulary.encode_words(new.difference(met))
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]

    def learn(self, texts: list[str]) -> None:
        """Encode all new chunks of some texts together."""
        make_room(self.chunks, self.entries)
        new = list({chunk for text in texts for chunk in text.split(" ")[1:]}.difference(self.chunks))
        self.chunks.update(zip(new, self._ids_of_pieces([" " + chunk for chunk in new]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        # A special token, or a space followed by more white space, could be cut in another way than its chunks.
        regular = [not (re.search(r" (?:\s|\Z)", text) or self.special and self.special.search(text)) for text in texts]
        self.learn([text for text, is_regular in zip(texts, regular, strict=True) if is_regular])
        return [self._regular(text) if is_regular else self._other(text) for text, is_regular in zip(texts, regular, strict=True)]

    def _regular(self, text: str) -> bytes:
        first, *chunks = text.split(" ")
        return b"".join((*self._ids_of_pieces([first]), *map(self.chunks.__getitem__, chunks)))

    def _other(self, text: str) -> bytes:
        special = self.vocabulary.special
        parts = self.special.split(text) if self.special else [text]
        return b"".join(np.array([special[part]], "<u4").tobytes() if part in special else self._ids_of_pieces([part])[0] for part in parts)


def _worker_encoder(definition: str, entries: int) -> Encoder:
    """The encoder of this Python worker, which keeps its caches between tasks."""
    kept = worker_cache("bpe " + sha256(definition.encode()).hexdigest())
    return kept.get(entries) or kept.setdefault(entries, Encoder(definition, entries))


def _few_at_a_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that their trie, ids and texts stay small whatever the size of a batch."""
    return (batch.slice(at, _TOGETHER) for batch in batches for at in range(0, len(batch), _TOGETHER))


def _worker_bytes(definition: str) -> dict[int, bytes]:
    """What each id decodes to, special tokens included, kept by this Python worker between tasks."""
    kept = worker_cache("bytes " + sha256(definition.encode()).hexdigest())
    if not kept:
        parsed = json.loads(definition)
        kept.update(token_bytes(parsed) | {i: token.encode() for token, i in special_tokens(parsed).items()})
    return kept


def encode_texts(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text", entries: int = CACHE_ENTRIES) -> DataFrame:
    """Token ids of every text: ``(doc_id, ids)``, as the tokenizers library gives them without added special tokens.

    ``definition`` is the text of a byte-level tokenizer's JSON file. Special tokens inside
    texts get their own id. NULL and empty texts have no ids. Repeated rows and NULL ids give
    one row each; other columns are ignored. ``entries`` bounds the caches of a worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(shared.value, entries)
        # A trie has no cycles, and looking for some in it again and again takes a quarter of the time.
        gc.disable()
        for batch in _few_at_a_time(batches):
            found = encoder.encode(batch.column(1).to_pylist())
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
            ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids)], ["doc_id", "ids"])
        gc.enable()

    kind = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .mapInArrow(encode, f"doc_id {kind}, ids array<int>"))


def decode_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """Add the ``text`` behind the ``ids`` of each row, special tokens included: ``(doc_id, ids, text)``.

    Ids that cut a character apart give the replacement character, and unknown ones nothing.
    NULL ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = defaultdict(bytes, _worker_bytes(shared.value))
        for batch in _few_at_a_time(batches):
            texts = [b"".join(map(bytes_of.__getitem__, ids.values.to_numpy().tolist() if ids.is_valid else ())).decode(errors="replace")
                     for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")
