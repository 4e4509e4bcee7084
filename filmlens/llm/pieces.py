"""Pre-tokens: the stretches of text inside which byte-level BPE merges symbols."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import regex

# The published split pattern of the byte-level BPE vocabularies.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

LONG_TEXT = 1 << 18
BLOCK = 1 << 17
# Distinct pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 300_000


def blocks(text: str) -> Iterator[list[str]]:
    """The pre-tokens of ``text`` in order; a very long text comes in blocks, to bound memory."""
    if len(text) <= LONG_TEXT:
        yield SPLIT.findall(text)
        return
    found = SPLIT.finditer(text)
    while block := [m.group() for m in islice(found, BLOCK)]:
        yield block
