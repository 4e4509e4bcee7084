"""Find sets that link by Jaccard similarity, with trees of token bitmaps."""

from __future__ import annotations

import numpy as np

# Two sets link when 100 x intersection >= PERCENT x union.
PERCENT = 75
SMALLEST_BITMAP = 256
LARGEST_BITMAP = 1 << 16


def links(one: np.ndarray, other: np.ndarray) -> bool:
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= PERCENT * (len(one) + len(other) - both)


class Node:
    """A group of sets: the bits that any of them has, the bits that all have, and their range of sizes."""

    __slots__ = ("any", "all", "least", "most", "children", "first", "whole")

    def __init__(self, any_bits: int, all_bits: int, least: int, most: int, children: tuple, first: int):
        self.any, self.all, self.least, self.most = any_bits, all_bits, least, most
        self.children, self.first = children, first
        self.whole = not children  # whether all sets below are known to be connected


def may_link(x: Node, y: Node) -> bool:
    """Whether a set of ``x`` and a set of ``y`` can overlap enough.

    A bit that every set of ``x`` has and none of ``y`` has stands for at
    least one token outside the overlap.
    """
    overlap = min(x.most - (x.all & ~y.any).bit_count(), y.most - (y.all & ~x.any).bit_count())
    return (100 + PERCENT) * overlap >= PERCENT * (x.least + y.least)


class Forest:
    """Connected groups of sets; remembers the links that joined them."""

    def __init__(self, n: int):
        self.parent = list(range(n))
        self.found: list[tuple[int, int]] = []

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        self.found.append((i, j))
        self.parent[self.root(i)] = self.root(j)

    def connected(self, x: Node) -> bool:
        if not x.whole:
            left, right = x.children
            x.whole = self.connected(left) and self.connected(right) and self.root(left.first) == self.root(right.first)
        return x.whole


def build(sets: list[np.ndarray], members: list[int], bits: int) -> Node | None:
    """A binary tree over ``members``; sets with the same smallest tokens become neighbours."""
    row = []
    for i in sorted(members, key=lambda i: (sets[i][:4].tolist(), len(sets[i]))):
        flags = np.zeros(bits, np.uint8)
        flags[sets[i] & np.uint64(bits - 1)] = 1
        bitmap = int.from_bytes(np.packbits(flags).tobytes(), "big")
        row.append(Node(bitmap, bitmap, len(sets[i]), len(sets[i]), (), i))
    while len(row) > 1:
        pairs = [
            Node(a.any | b.any, a.all & b.all, min(a.least, b.least), max(a.most, b.most), (a, b), a.first)
            for a, b in zip(row[::2], row[1::2])
        ]
        row = pairs + row[len(pairs) * 2 :]
    return row[0] if row else None


def connect(sets: list[np.ndarray], left: list[int], right: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets which any chain of links connects.

    Compares the sets numbered ``left`` with each other, or with ``right`` if
    given.  Pairs that are connected already aren't compared, so a group of
    near copies costs about one comparison per member.
    """
    largest = max((len(s) for s in sets), default=1)
    bits = min(max(SMALLEST_BITMAP, 1 << (2 * largest - 1).bit_length()), LARGEST_BITMAP)
    forest = Forest(len(sets))
    top = build(sets, left, bits)
    waiting = [(top, top if right is None else build(sets, right, bits))]
    while waiting:
        x, y = waiting.pop()
        if x is None or y is None:
            continue
        if x is y:
            if x.children:
                a, b = x.children
                waiting += [(a, b), (b, b), (a, a)]  # the last comes first
            continue
        if forest.root(x.first) == forest.root(y.first) and forest.connected(x) and forest.connected(y):
            continue
        if not may_link(x, y):
            continue
        if not x.children and not y.children:
            if links(sets[x.first], sets[y.first]):
                forest.join(x.first, y.first)
        elif not y.children or (x.children and x.most - x.least >= y.most - y.least):
            waiting += [(child, y) for child in x.children]
        else:
            waiting += [(x, child) for child in y.children]
    return forest.found
