"""Token ids of whole texts with a byte-level tokenizer of the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Characters that are encoded at once; a longer text is cut before a word.
SEGMENT_CHARS = 1 << 20
#: Distinct words whose ids are remembered in a Python worker before it starts afresh.
REMEMBERED_WORDS = 1_200_000

_NEXT_WORD = re.compile(r" (?=\S)")
_ENCODERS: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    A byte-level tokenizer with the usual split pattern never joins what stands on the two sides
    of a space that a visible character follows: the space opens the next word. So each such
    piece is encoded once by the library and its ids are reused, which gives the ids of the
    whole text and is several times faster on natural text.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _segment(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        new = set(rest).difference(self.known)
        if any(not w or w[0].isspace() for w in new):
            first, *rest = _NEXT_WORD.split(text)
            new = set(rest).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = set(rest)
        if new:
            words = list(new)
            self.known.update(zip(words, self._ids([" " + w for w in words])))
        return b"".join([*self._ids([first]), *map(self.known.__getitem__, rest)])

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; null is empty."""
        text, out, start = text or "", [], 0
        while len(text) - start > SEGMENT_CHARS:
            cut = _NEXT_WORD.search(text, start + SEGMENT_CHARS)
            if not cut:
                break
            out.append(self._segment(text[start:cut.start()]))
            start = cut.start()
        out.append(self._segment(text[start:]))
        return b"".join(out)


def share_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """The tokenizer's definition (a few MB) for the executors, which need no copy of the file."""
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    return spark.sparkContext.broadcast((hashlib.sha256(text.encode()).hexdigest(), text))


def encoder_of(shared: Broadcast) -> WordEncoder:
    """The worker's encoder; it outlives a task, so later tasks find the words of earlier ones."""
    key, text = shared.value
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(text)
    return _ENCODERS[key]


def forget_words() -> None:
    """Free the memory of the worker's encoder once encoding is over."""
    _ENCODERS.clear()
