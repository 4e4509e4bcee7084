"""The tree of shared beginnings against a plain dictionary of prefixes.  All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from filmlens.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string, node string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _expected(conversations):
    """Nodes from the sequences of (role, text) of each conversation id."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[n] for n in below)
        out.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def _conversations():
    random = np.random.default_rng(2)
    turns = [("user", "hello there"), ("user", "hi"), ("assistant", "how can I help"), ("assistant", ""), ("", "one two  three\n")]
    found = {i: [turns[j] for j in random.integers(0, len(turns), random.integers(1, 6))] for i in range(120)}
    found |= {1000 + i: [turns[0], turns[2]] for i in range(60)}  # many copies
    found[500] = [turns[1]] * 300  # a long one
    return found | {2000: [], 2001: []}


@pytest.mark.parametrize(("range_rows", "cells"), [(4096, 1 << 21), (7, 1 << 21), (2, 30), (1, 1), (64, 500)])
def test_tree_matches_a_dictionary_of_prefixes(spark, range_rows, cells):
    conversations = _conversations()
    rows = [(c, None if d == 0 else d, r or None, t or None, "x", "y") for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation", None, None)]
    turns = spark.createDataFrame(rows, SCHEMA).orderBy(F.rand(3))
    members = spark.createDataFrame([(c,) for c in [*conversations, None, 2000]], "conv_id long")
    got = prefix_tree.build(turns, members, range_rows, cells).select(COLUMNS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_expected(conversations), key=str)


def test_cut_ranges_cover_all_rows():
    rows = pd.DataFrame({"own": [False] + [True] * 30, "words": [[1] * (20 if i == 9 else 2) for i in range(31)], "place": range(31)})
    parts = list(prefix_tree.cut_ranges(rows, 40))
    assert [p for r in parts for p in r["place"][r["own"]]] == list(range(1, 31))
    assert all(not r["own"].iloc[0] and r["own"].iloc[1:].all() for r in parts)


def test_no_conversations(spark):
    assert prefix_tree.build(spark.createDataFrame([], SCHEMA)).isEmpty()
