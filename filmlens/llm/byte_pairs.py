"""Byte-level BPE encoding and decoding.

Most pre-tokens are a few bytes long.  They are merged side by side: each round
merges the pair of the lowest rank in every one of them.

A long pre-token's bytes form a linked list.  Each neighbouring pair that the
vocabulary can merge waits in the bucket of its rank, and a two-level bitmap
of the non-empty buckets gives the next rank by find-first-set.  Entries
whose pair has changed since are skipped.  A pre-token of n bytes thus takes
about n steps, however long it is.

Null and empty texts encode to no tokens.  Every row gives one row, repeated
rows included.
"""

from __future__ import annotations

import base64
import os
import posixpath
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.pieces import LONG_TEXT, REMEMBERED, SPLIT, blocks
from filmlens.llm.tables import read

TEXTS_AT_ONCE = 256
LEAF_BITS = 8
SHORT = 64  # bytes; longer pre-tokens are merged one by one
NEVER = np.iinfo(np.int64).max


class RankQueue:
    """Positions by merge rank, with the lowest rank found through two levels of bitmaps."""

    def __init__(self, ranks: list[int | None]) -> None:
        buckets: dict[int, list[int]] = {}
        for position, rank in enumerate(ranks):
            if rank is not None:
                if rank in buckets:
                    buckets[rank].append(position)
                else:
                    buckets[rank] = [position]
        self.buckets = buckets
        self.leaves: dict[int, int] = {}
        self.top = 0
        for rank in buckets:
            self._mark(rank)

    def _mark(self, rank: int) -> None:
        leaf = rank >> LEAF_BITS
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & (1 << LEAF_BITS) - 1)
        self.top |= 1 << leaf

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(position)
        else:
            self.buckets[rank] = [position]
            self._mark(rank)

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank and its positions, from left to right."""
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        rank = leaf << LEAF_BITS | (bits & -bits).bit_length() - 1
        bits &= bits - 1
        self.leaves[leaf] = bits
        if not bits:
            self.top &= self.top - 1
        positions = self.buckets.pop(rank)
        positions.sort()
        return rank, positions


class Vocabulary:
    """Ranks of byte strings; a token's id is its rank."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines()) if a}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        # For merging side by side: ids of single bytes and of their absence, and the pairs that form a token.
        size = len(self.tokens)
        ids = {bytes([b]): size + b for b in range(256)} | self.ranks
        self.symbols = np.array([ids[bytes([b])] for b in range(256)] + [size + 256])
        self.base = size + 257
        pairs = {
            ids[token[:i]] * self.base + ids[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in ids and token[i:] in ids
        }
        self.pairs = np.array([*sorted(pairs), NEVER])
        self.merged = np.array([*(pairs[p] for p in sorted(pairs)), 0])
        self.known: dict[str, bytes] = {}

    def merge(self, joined: bytes) -> list[bytes]:
        """The tokens that the bytes end up in, in order."""
        rank_of = self.ranks.get
        n = len(joined)
        after = list(range(1, n + 1))  # where the symbol that starts here ends
        after.append(n)
        before = list(range(-1, n))
        pair = [rank_of(joined[i : i + 2]) for i in range(n - 1)]
        pair.append(None)
        queue = RankQueue(pair)
        while queue.top:
            rank, positions = queue.pop()
            for k, i in enumerate(positions):
                if pair[i] != rank:
                    continue  # stale: this pair has changed or gone
                gone = after[i]
                end = after[i] = after[gone]
                before[end] = i
                pair[gone] = None
                right = pair[i] = rank_of(joined[i : after[end]]) if end < n else None
                if right is not None:
                    queue.push(right, i)
                left = None
                if i:
                    j = before[i]
                    left = pair[j] = rank_of(joined[j:end])
                    if left is not None:
                        queue.push(left, j)
                if (right is not None and right < rank) or (left is not None and left < rank):
                    for j in positions[k + 1 :]:  # these wait until the lower rank is done
                        queue.push(rank, j)
                    break
        tokens, i = [], 0
        while i < n:
            tokens.append(joined[i : after[i]])
            i = after[i]
        return tokens

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each of many short byte strings."""
        sizes = np.array([len(p) for p in pieces])
        starts = sizes.cumsum() - sizes
        n = int(sizes.sum())  # also the place of the neighbour that the first and the last byte of a string lack
        symbols = np.append(self.symbols[np.frombuffer(b"".join(pieces), np.uint8)], self.symbols[-1])
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[starts + sizes - 1] = before[starts] = n

        def waiting(left: np.ndarray) -> np.ndarray:
            """The rank and place of the pairs that start at ``left``."""
            pair = symbols[left] * self.base + symbols[after[left]]
            found = np.searchsorted(self.pairs, pair)
            return np.where(self.pairs[found] == pair, self.merged[found] * n + left, NEVER)

        queue = waiting(np.arange(n))
        kept = np.ones(n, bool)
        while True:
            lowest = np.minimum.reduceat(queue, starts)
            lowest = lowest[lowest < NEVER]
            if not len(lowest):
                break
            rank, left = np.divmod(lowest, n)
            gone = after[left]
            symbols[left], after[left] = rank, after[gone]
            before[after[left]] = left
            kept[gone], queue[gone] = False, NEVER
            queue[left] = waiting(left)
            left = before[left]
            left = left[left < n]
            queue[left] = waiting(left)
        ids = symbols[:n][kept]
        if len(ids) and ids.max() >= len(self.tokens):
            raise KeyError("the vocabulary lacks a byte")
        packed = ids.astype("<u4").tobytes()
        ends = (4 * np.add.reduceat(kept, starts, dtype=np.int64).cumsum()).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, pieces: set[str]) -> None:
        """Encode pre-tokens that aren't remembered."""
        short: dict[str, bytes] = {}
        for piece in pieces.difference(self.known):
            data = piece.encode()
            if (whole := self.packed.get(data)) is not None:
                self.known[piece] = whole
            elif len(data) <= SHORT:
                short[piece] = data
            else:
                self.known[piece] = b"".join([self.packed[t] for t in self.merge(data)])
        if short:
            self.known.update(zip(short, self.merge_many(list(short.values()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        short = [SPLIT.findall(t) if len(t) < LONG_TEXT else None for t in texts]
        self.learn(set().union(*(pieces for pieces in short if pieces)))
        out = []
        for text, pieces in zip(texts, short):
            if pieces is None:
                ids = []
                for block in blocks(text):
                    self.learn(set(block))
                    ids += map(self.known.__getitem__, block)
                out.append(b"".join(ids))
            else:
                out.append(b"".join(map(self.known.__getitem__, pieces)))
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that encoded ids stand for."""
        numbers = array("I", ids)
        if numbers.itemsize != 4:
            raise RuntimeError("this platform has no 4-byte unsigned integers")
        return b"".join(map(self.tokens.__getitem__, numbers))


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    """The vocabulary of a rank file, built once for each worker."""
    return Vocabulary(ranks)


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``ids`` (binary, 4 bytes a token, little-endian) and ``decoded`` (binary) of every row.

    ``ranks`` is the content of a vocabulary's rank file.  It travels with the
    tasks, so executors need no copy of the file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = words.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(words.decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"],
                )

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids binary, decoded binary")


def digest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every row; return token counts and digests of the ids and the decoded bytes."""
    path = posixpath.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        coded = encode_and_decode(docs, file.read())
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table."""
    return digest(read(spark, tables_dir, "documents"))
