"""Count the tokens of every text without building token lists.

Distinct pre-tokens are merged together in flat numpy arrays.  In every round
each pre-token applies its own lowest-ranked pair, all of them at once, and
pre-tokens without a pair left drop out with their number of symbols.  A
worker remembers the counts, so a pre-token costs a dictionary lookup after
its first appearance.

Null and empty texts have 0 tokens.  Every row gives one row, repeated rows
included.  A special token's text counts as one token.
"""

from __future__ import annotations

import json
import os
import posixpath
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.pieces import LONG_TEXT, REMEMBERED, blocks
from filmlens.llm.tables import read

TOKEN_LIMIT = 512
NO_MERGE = np.iinfo(np.int32).max
TEXTS_AT_ONCE = 256


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the code points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Merges:
    """The merge table of a byte-level BPE tokenizer, looked up for whole arrays of pairs."""

    def __init__(self, definition: bytes):
        content = json.loads(definition)
        vocabulary = content["model"]["vocab"]
        self.special = [t["content"] for t in content["added_tokens"]]
        self.of_byte = np.array([vocabulary[c] for _, c in sorted(byte_letters().items())], np.int64)
        self.size = max(vocabulary.values()) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.counts: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_MERGE)

    def count_symbols(self, pieces: list[bytes]) -> np.ndarray:
        """The number of symbols that each piece keeps after all its merges."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        counts = lengths.copy()
        ids = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        ranks = np.full(len(ids), NO_MERGE, np.int32)  # of the pair that starts at each symbol
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self.rank(ids[inside], ids[inside + 1])
        while len(ids):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(ids)])
            lowest = np.minimum.reduceat(ranks, starts)
            counts[owner[starts]] = sizes
            going = np.repeat(lowest < NO_MERGE, sizes)
            hit = (ranks == np.repeat(lowest, sizes)) & going
            at = np.flatnonzero(hit)
            # Of overlapping equal pairs (aaa), every second one merges, from the left.
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1]) if len(at) else at
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            ids[at] = self.made[ranks[at]]
            going[at + 1] = False
            place = np.cumsum(going) - 1
            at = place[at]
            ids, owner, ranks = ids[going], owner[going], ranks[going]
            changed = np.unique(np.r_[at, at[at > 0] - 1])
            ranks[changed] = NO_MERGE
            changed = changed[changed + 1 < len(ids)]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self.rank(ids[changed], ids[changed + 1])
        return counts

    def parts(self, text: str) -> tuple[list[str], int]:
        """The stretches of ordinary text, and the number of special tokens between them."""
        found, n = [text], 0
        for special in self.special:
            found = [x for part in found for x in part.split(special)]
        return found, len(found) - 1

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        totals = []
        split = []
        for text in texts:
            parts, special = self.parts(text)
            totals.append(special)
            split.append((b for part in parts for b in blocks(part)))
        short = [list(b) if len(t) < LONG_TEXT else None for t, b in zip(texts, split)]
        self.learn({p for b in short if b for pieces in b for p in pieces})
        for i, lists in enumerate(short):
            for pieces in split[i] if lists is None else lists:
                if lists is None:
                    self.learn(set(pieces))
                totals[i] += sum(map(self.counts.__getitem__, pieces))
        return totals

    def learn(self, pieces: set[str]) -> None:
        """Add the counts of pieces that aren't remembered."""
        new = list(pieces - self.counts.keys())
        if new:
            self.counts.update(zip(new, self.count_symbols([p.encode() for p in new]).tolist()))

    def tidy(self) -> None:
        if len(self.counts) > REMEMBERED:
            self.counts.clear()


@lru_cache(maxsize=2)
def merges(definition: bytes) -> Merges:
    """The merge table of a definition, built once for each worker."""
    return Merges(definition)


def count_tokens(docs: DataFrame, definition: bytes) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``definition`` is the content of a tokenizer's JSON file.  It travels with
    the tasks, so executors need no copy of the file.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merges(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                counts = table.count(part.column(1).to_pylist())
                table.tidy()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
                )

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    return rows.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, and whether they exceed a context of ``TOKEN_LIMIT`` tokens."""
    path = posixpath.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, "rb") as file:
        counted = count_tokens(read(spark, tables_dir, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
