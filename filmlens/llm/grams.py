"""Hashed letter n-grams of whole texts, counted in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 2048
TEXTS_AT_ONCE = 256
SEGMENT = 1 << 20
# ASCII bytes other than letters become spaces; letters of every script stay.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def gram_counts(texts: list[str | None]) -> np.ndarray:
    """A row of ``WIDTH`` hashed 3-byte-gram counts for each text (lower-cased; null: zeros)."""
    counts = np.zeros((len(texts), WIDTH), np.float32)
    segments: list[bytes] = []
    owners: list[int] = []
    waiting = 0
    for i, text in enumerate(texts):
        data = b" " + (text or "").lower().encode().translate(LETTERS) + b" "
        for start in range(0, max(len(data) - 2, 1), SEGMENT):
            segments.append(data[start : start + SEGMENT + 2])
            owners.append(i)
            waiting += len(segments[-1])
            if waiting > SEGMENT:
                _add(counts, segments, owners)
                segments, owners, waiting = [], [], 0
    if segments:
        _add(counts, segments, owners)
    return counts


def _add(counts: np.ndarray, segments: list[bytes], owners: list[int]) -> None:
    data = np.frombuffer(b"".join(segments), np.uint8).astype(np.uint32)
    lengths = np.array([len(s) for s in segments])
    gram = (data[:-2] << 16) + (data[1:-1] << 8) + data[2:]
    cell = ((gram * np.uint32(2654435761)) >> np.uint32(32 - WIDTH.bit_length() + 1)).astype(np.int64)
    first = owners[0]
    cell += np.repeat((np.array(owners) - first) * WIDTH, lengths)[:-2]
    inside = np.ones(len(data), bool)  # no gram spans two segments
    ends = np.cumsum(lengths)
    inside[ends - 1] = inside[ends - 2] = False
    # Grams of a space and its neighbours only say how much isn't letters.
    inside[:-2] &= gram != 0x202020
    found = np.bincount(cell[inside[:-2]], minlength=(owners[-1] - first + 1) * WIDTH)
    counts[first : owners[-1] + 1] += found.reshape(-1, WIDTH)


def in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough for dense arrays."""
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)
