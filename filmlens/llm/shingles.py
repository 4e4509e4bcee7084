"""The word shingles of a text as sorted 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORDS = 5
BLOCK = 1 << 17


@lru_cache(maxsize=4)
def _multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(29).integers(1, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64 (the finaliser of a well-known pseudo-random generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word: a random linear function of its bytes."""
    out = []
    for at in range(0, len(words), BLOCK):
        part = words[at : at + BLOCK]
        lengths = np.fromiter(map(len, part), np.int64, len(part))
        starts = np.cumsum(lengths) - lengths
        size = 1 << int(lengths.max()).bit_length()
        place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
        terms = (np.frombuffer(b"".join(part), np.uint8).astype(np.uint64) + np.uint64(1)) * _powers(size)[place]
        out.append(_mix(np.add.reduceat(terms, starts)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _powers(size: int) -> np.ndarray:
    # The same position must always get the same multiplier, whatever the longest word is.
    return _multipliers(max(size, 64))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted.

    Words are split at ASCII white space and A to Z lower-cased.  A text with
    fewer than ``WORDS`` words has its whole sequence as its only shingle.
    """
    words = [(t or "").encode().lower().split() for t in texts]
    ends = np.cumsum([0, *map(len, words)])
    hashes = hash_words([w for own in words for w in own])
    factors = _multipliers(64)[:WORDS]
    sets = []
    for start, end in zip(ends[:-1], ends[1:]):
        own, n = hashes[start:end], min(WORDS, end - start)
        if n == 0:
            sets.append(np.zeros(0, np.uint64))
            continue
        joined = sum(own[i : len(own) - n + 1 + i] * factors[i] for i in range(n))
        sets.append(np.unique(_mix(joined + np.uint64(n))))
    return sets
