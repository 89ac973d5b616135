"""Exact tokenizer results from caches of text chunks.

Both classes cut a text where the tokenizer is sure to cut it too, so the
result of a chunk can be looked up. Chunks come back very often; only new ones
reach the tokenizer, in batches. A chunk of letters and a final comma or full stop
is two chunks to the tokenizer, so its letters are looked up on their own. The
caches belong to the Python worker and serve all its tasks. A full cache forgets
the chunks it met last, as the frequent ones come first, so memory is bounded.
"""

from __future__ import annotations

import os
import re
import sys
from hashlib import sha256
from itertools import islice
from types import ModuleType
from unicodedata import normalize

import numpy as np
from tokenizers import Tokenizer

#: White space that byte-level pre-tokenizers treat as such, in UTF-8.
_SPACE = rb"(?:[\t-\r ]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)"
#: A space that stands inside or ends a run of white space.
_SPACE_IN_RUN = re.compile(rb" (?:" + _SPACE[3:-1] + rb"|\Z)")
CACHE_ENTRIES = 400_000


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the text of its JSON file, without truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def worker_cache(owner: str) -> dict:
    """A dictionary that outlives the task. Code sent with a job is new in every task, so it hangs on a module."""
    caches = sys.modules.setdefault("topicpulse_worker_caches", ModuleType("topicpulse_worker_caches"))
    return vars(caches).setdefault(owner, {})


def make_room(known: dict, entries: int) -> None:
    if len(known) > entries:
        first = dict(islice(known.items(), entries // 2))
        known.clear()
        known.update(first)


def _without_stop(chunk: bytes) -> bytes | None:
    """The letters before a final comma or full stop, if the chunk has nothing else.

    Some letters get a mark of their own in lower case, which would join the stop. They don't count.
    """
    return chunk[:-1] if chunk[-1:] in (b",", b".") and normalize("NFC", chunk[:-1].decode()).lower().isalpha() else None


class WordIds:
    """Token ids of texts under a tokenizer that drops white space and case, as little-endian 32-bit integers."""

    def __init__(self, definition: str, entries: int = CACHE_ENTRIES):
        self.tokenizer, self.entries = load_tokenizer(definition), entries
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = worker_cache("ids " + sha256(definition.encode()).hexdigest())

    def _learn(self, words: list[bytes]) -> None:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(words, found, strict=True))

    def encode(self, text: bytes) -> bytes:
        lower = text.lower()
        if any(token in lower for token in self.special):
            # Case and neighbours decide whether this is a special token.
            return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        words = lower.split()
        if set(words).difference(self.known):
            make_room(self.known, self.entries)
            new = set(words).difference(self.known)
            bodies = {w: body for w in new if (body := _without_stop(w))}
            self._learn(list((new - bodies.keys() | set(bodies.values()) | {b",", b"."}).difference(self.known)))
            self.known.update((w, self.known[body] + self.known[w[-1:]]) for w, body in bodies.items())
        return b"".join(map(self.known.__getitem__, words))


class ChunkCounts:
    """Number of tokens of texts under a byte-level tokenizer.

    Texts are cut before single spaces. Where a space stands inside a longer run
    of white space, or the text holds a special token, the cut could differ from
    the tokenizer's, so such a text is encoded as a whole.
    ``frequent`` maps common chunks, without their leading space, to their counts.
    """

    def __init__(self, definition: str, frequent: dict[bytes, int], entries: int = CACHE_ENTRIES):
        self.tokenizer, self.entries = load_tokenizer(definition), entries + len(frequent)
        self.known: dict[bytes, int] = worker_cache("counts " + sha256(definition.encode()).hexdigest())
        if not self.known:
            self.known.update(frequent)
        special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special))) if special else None

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def is_regular(self, text: bytes) -> bool:
        return not (_SPACE_IN_RUN.search(text) or self.special and self.special.search(text))

    def count(self, text: bytes) -> int:
        if not self.is_regular(text):
            return self.lengths([text.decode()])[0]
        first, *chunks = text.split(b" ")
        if set(chunks).difference(self.known):
            make_room(self.known, self.entries)
            new = set(chunks).difference(self.known)
            bodies = {c: body for c in new if (body := _without_stop(c))}
            missing = list((new - bodies.keys() | set(bodies.values())).difference(self.known))
            self.known.update(zip(missing, self.lengths([" " + c.decode() for c in missing]), strict=True))
            stops = dict(zip((b",", b"."), self.lengths([",", "."]), strict=True)) if bodies else {}
            self.known.update((c, self.known[body] + stops[c[-1:]]) for c, body in bodies.items())
        return sum(map(self.known.__getitem__, chunks)) + (self.lengths([first.decode()])[0] if first else 0)
