"""Remove long stretches of text that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes covers it that also starts
somewhere else, in the same text or in another one.  Strings are judged on the
texts as given and never reach from one text into the next.  With
``keep_first``, the first copy in the order of ``doc_id`` stays.

Sorting all suffixes of a corpus would copy each text many times.  So strings
are first brought together by an anchor: the 32-byte gram with the smallest
hash inside them.  Equal strings have equal anchors.  All strings with one
anchor form a window.  Most windows are settled by counting:

* a window whose anchor occurs once holds nothing that repeats;
* a window that occurs twice or more repeats as a whole.

What is left are different windows with one anchor, found where a repeated
passage begins and ends.  One copy of each is cut out of its text and sorted
by suffixes.  The previous and the next smaller position in that order give
each position's longest previous factor.  Where it reaches ``length``, an
earlier copy exists.  An anchor with very many different windows doesn't fit
into one task: its strings are counted one by one instead.

Null texts are empty.  Texts shorter than ``length`` keep all bytes.  Every
row is a text of its own: repeated rows are copies of each other, and rows
without ``doc_id`` come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlens.llm.tables import read, written

LENGTH = 200
GRAM = 32
SORTED_WINDOWS = 2048  # different windows of an anchor that one task sorts
BLOCK = 1 << 18  # bytes of text that a task works on at a time
PLACE_BITS = 20  # enough for a position in two blocks and what overlaps
FACTOR = 0x9E3779B97F4A7C15 | 5


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash's factor, their inverses and two random numbers for each byte."""
    factors = np.full((2, 1 << PLACE_BITS), FACTOR, np.uint64)
    factors[1] = pow(FACTOR, -1, 1 << 64)
    factors[:, 0] = 1
    powers = np.multiply.accumulate(factors, axis=1)
    return powers[0], powers[1], np.random.default_rng(7).integers(1, 1 << 64, (2, 256), np.uint64)


class Substrings:
    """Hashes of any substrings of ``data``, by one of two functions."""

    def __init__(self, data: np.ndarray, function: int):
        powers, self.inverse, numbers = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(numbers[function][data] * powers[: len(data)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.inverse[start]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``values[i : i + width]`` for each i."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    until = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[: len(values) - width + 1], until[width - 1 : len(values)])


def anchored_windows(pieces: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The windows of some pieces of text: piece, first start, number of starts, anchor's hash, window's hash.

    Each piece has at least ``length`` bytes.
    """
    sizes = np.array([len(p) for p in pieces])
    bases = np.r_[0, np.cumsum(sizes)[:-1]]
    data = np.frombuffer(b"".join(pieces), np.uint8)
    place = np.arange(len(data) - GRAM + 1)
    grams = Substrings(data, 0).hash(place, place + GRAM)
    # Of equally small grams the last one counts, so equal strings have the same anchor.
    low = np.uint64((1 << PLACE_BITS) - 1)
    anchors = sliding_minimum((grams & ~low) | (low - place.astype(np.uint64)), length - GRAM + 1)
    anchors = (low - (anchors & low)).astype(np.int64)

    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, bases, 1)
    np.add.at(inside, bases + sizes - length + 1, -1)
    starts = np.flatnonzero(inside.cumsum())
    anchor = anchors[starts]
    new = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)])
    first, last = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
    piece = np.searchsorted(bases, first, "right") - 1
    whole = Substrings(data, 1).hash(first, last + length)
    return piece, first - bases[piece], last - first + 1, grams[anchor[new]].view(np.int64), whole.view(np.int64)


def find_windows(rows: DataFrame, length: int) -> DataFrame:
    """``row``, ``start``, ``n_starts``, ``anchor`` and ``window`` of each window of ``rows``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[tuple[int, int, bytes]] = []
        held = 0
        for row, text in ((r, t) for b in batches for r, t in zip(b.column(0), b.column(1))):
            data, row = text.as_py().encode(), row.as_py()
            for start in range(0, len(data) - length + 1, BLOCK):
                pieces.append((row, start, data[start : start + BLOCK + length - 1]))
                held += len(pieces[-1][2])
                if held >= BLOCK:
                    yield windows(pieces)
                    pieces, held = [], 0
        if pieces:
            yield windows(pieces)

    def windows(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        piece, start, n_starts, anchor, window = anchored_windows([p[2] for p in pieces], length)
        start = start + np.array([p[1] for p in pieces])[piece]
        columns = [np.array([p[0] for p in pieces], np.int64)[piece], start, n_starts.astype(np.int32), anchor, window]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "n_starts", "anchor", "window"])

    return rows.select("row", "text").mapInArrow(find, "row bigint, start bigint, n_starts int, anchor bigint, window bigint")


def cut_out(rows: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Add to each wanted window its ``part`` of the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, windows in zip(*(batch.column(c) for c in ("row", "text", "windows"))):
                data, found = text.as_py().encode(), [tuple(w.values()) for w in windows.as_py()]
                parts = [data[start : start + n - 1 + length] for start, n, _ in found]
                columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([pa.array([row.as_py()] * len(parts), pa.int64()), *columns, pa.array(parts, pa.binary())], names)

    names = ["row", "start", "n_starts", "anchor", "part"]
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "n_starts", "anchor")).alias("windows"))
    return rows.join(lists, "row").mapInArrow(cut, "row bigint, start bigint, n_starts int, anchor bigint, part binary")


def single_strings(parts: DataFrame, length: int) -> DataFrame:
    """``row``, ``start``, ``anchor`` and a hash of each single string of some windows."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, n, anchor, part in zip(*(c.to_pylist() for c in batch.columns)):
                at = np.arange(n)
                strings = Substrings(np.frombuffer(part, np.uint8), 1).hash(at, at + length).view(np.int64)
                columns = [np.full(n, row), start + at, np.full(n, anchor), strings]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "anchor", "string"])

    return parts.mapInArrow(split, "row bigint, start bigint, anchor bigint, string bigint")


def previous_smaller(positions: np.ndarray) -> np.ndarray:
    """For each i the nearest earlier index with a smaller position, or -1."""
    before = np.arange(-1, len(positions) - 1)
    open_ = np.flatnonzero((before >= 0) & (positions[before] > positions))
    while len(open_):
        before[open_] = before[before[open_]]
        open_ = open_[(before[open_] >= 0) & (positions[before[open_]] > positions[open_])]
    return before


def sorted_keys(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of keys of at most ``bits`` bits, and where a new key starts in it."""
    place = len(keys).bit_length()
    if bits + place <= 64:  # sorting numbers that hold their own index is several times faster
        ordered = np.sort((keys << np.uint64(place)) | np.arange(len(keys), dtype=np.uint64))
        order, ordered = (ordered & np.uint64((1 << place) - 1)).astype(np.int64), ordered >> np.uint64(place)
    else:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
    return order, np.r_[True, ordered[1:] != ordered[:-1]]


def longest_previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start the length of its longest match with an earlier start, up to ``length``, and that start's index.

    ``starts`` ascend, and ``length`` bytes follow each of them.
    """

    # Names of all substrings of 1, 2, 4, ... bytes, in their order.
    names, width, bits = np.r_[data, np.zeros(length, np.uint8)].astype(np.uint64), 1, 8
    levels = [(width, names)]
    while width * 2 <= length:
        names = (names << np.uint64(bits)) | np.r_[names[width:], np.zeros(width, np.uint64)]
        width, bits = width * 2, bits * 2
        if width > 2:  # names of two bytes are short enough as they are
            order, new = sorted_keys(names, bits)
            names[order], bits = new.cumsum() - 1, len(names).bit_length()
        levels.append((width, names))
    order, _ = sorted_keys((names[starts] << np.uint64(bits)) | names[starts + length - width], 2 * bits)

    def shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = np.zeros(len(a), np.int64)
        for width, names in reversed(levels):
            same = (n + width <= length) & (names[starts[a] + n] == names[starts[b] + n])
            n += width * same
        return n

    found, sources = np.zeros(len(starts), np.int64), np.full(len(starts), -1)
    for turned in (order, order[::-1]):
        before = previous_smaller(turned)
        at = np.flatnonzero(before >= 0)
        own, earlier = turned[at], turned[before[at]]
        match = shared(own, earlier)
        better = match > found[own]
        found[own[better]], sources[own[better]] = match[better], earlier[better]
    return found, sources


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true flags."""
    edges = np.diff(np.r_[False, flags, False].astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def sort_windows(parts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``row``, ``start`` and ``end`` of what repeats among the windows of each anchor."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(r[4]) for r in rows])
        counts = np.array([r[2] for r in rows])
        bases = np.r_[0, sizes.cumsum()[:-1]]
        offset = np.arange(counts.sum()) - np.repeat(np.r_[0, counts.cumsum()[:-1]], counts)
        starts = np.repeat(bases, counts) + offset
        found, sources = longest_previous_factors(np.frombuffer(b"".join(r[4] for r in rows), np.uint8), starts, length)
        repeats = found >= length
        if not keep_first:
            repeats[sources[repeats]] = True
        # Strings of two windows never touch here: each but the first start of a window follows the one before.
        runs = [(r[0], r[1] + a, r[1] + b + length) for r, own in zip(rows, np.split(repeats, counts.cumsum()[:-1])) for a, b in zip(*_runs(own))]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in runs], pa.int64()) for i in range(3)], ["row", "start", "end"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for row in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
            if held >= BLOCK and row[3] != rows[-1][3]:
                yield spans(rows)
                rows, held = [], 0
            rows.append(row)
            held += len(row[4])
        if rows:
            yield spans(rows)

    ordered = parts.repartition("anchor").sortWithinPartitions("anchor", "row", "start")
    return ordered.mapInArrow(sort, "row bigint, start bigint, end bigint")


def find_repeats(rows: DataFrame, length: int = LENGTH, keep_first: bool = False, sorted_windows: int = SORTED_WINDOWS) -> DataFrame:
    """``row``, ``start`` and ``end`` (in bytes) of repeated stretches of ``text``; they may overlap.

    All joins with ``rows`` take all of its columns, so that they share one shuffle of the texts.
    """
    windows = written(find_windows(rows, length))
    if keep_first:
        first = [F.min(F.struct("row", "start", "n_starts")).alias("first")]
    else:  # any copy will do, and numbers aggregate without sorting
        first = [F.min("row").alias("row"), F.min_by("start", "row").alias("start"), F.min("n_starts").alias("n_starts")]
    distinct = windows.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n"), *first)
    if keep_first:
        distinct = distinct.select("anchor", "window", "n", "first.*")
    anchors = distinct.groupBy("anchor").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds")).where("total > 1")
    known = written(distinct.join(anchors.select("anchor", "kinds"), "anchor"))

    several = known.where("n > 1")
    if keep_first:
        several = several.select("anchor", "window", F.struct("row", "start").alias("first"))
        copies = windows.join(several, ["anchor", "window"]).where("row <> first.row or start <> first.start")
    else:
        copies = windows.join(several, ["anchor", "window"], "left_semi")
    end = F.col("start") + F.col("n_starts") - 1 + length
    found = copies.select("row", "start", end.alias("end"))

    unlike = known.where("kinds > 1")
    found = found.unionByName(sort_windows(cut_out(rows, unlike.where(F.col("kinds") <= sorted_windows), length), length, keep_first))
    strings = single_strings(cut_out(rows, unlike.where(F.col("kinds") > sorted_windows), length), length)
    # Copies lie side by side in this order, so each string is compared with its neighbours only.
    copies = Window.partitionBy("anchor", "string").orderBy("row", "start")
    repeats = F.lag("row").over(copies).isNotNull()
    if not keep_first:
        repeats |= F.lead("row").over(copies).isNotNull()
    strings = strings.withColumn("repeats", repeats).where("repeats")
    return found.unionByName(strings.select("row", "start", (F.col("start") + length).alias("end")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = False, sorted_windows: int = SORTED_WINDOWS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (stretches with ``start`` and ``end`` in bytes) and ``kept`` (the other bytes).

    ``length`` must be more than 32.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    if keep_first:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = written(rows.withColumn("row", F.monotonically_increasing_id())).where("row is not null")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip((x.as_py().encode() for x in batch.column("text")), batch.column("found")):
                merged: list[list[int]] = []
                for span in sorted((s["start"], s["end"]) for s in found.as_py() or []):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span[1])
                    else:
                        merged.append(list(span))
                edges = [0, *(x for span in merged for x in span), len(text)]
                sizes.append(len(text))
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in merged])
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    found = find_repeats(rows, length, keep_first, sorted_windows)
    found = found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    return rows.join(found, "row", "left").mapInArrow(remove, "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")


def strip_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without stretches of 200 bytes that occur elsewhere, as figures and a digest."""
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
