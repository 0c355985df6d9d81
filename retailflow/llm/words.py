"""Words of UTF-8 texts of any length."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Bytes of a text whose words are split at once.
BLOCK_BYTES = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def text_blocks(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about ``BLOCK_BYTES`` that cut no word."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + BLOCK_BYTES)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words between ASCII white space, in lists of a bounded length; never an empty list."""
    for block in text_blocks(text):
        if words := block.split():
            yield words
