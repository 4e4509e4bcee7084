"""Removing repeated stretches against a plain dictionary of all strings.  The texts are made up for the test."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlens.llm import repeated_text


def _texts():
    random = np.random.default_rng(4)

    def prose(n):
        return "".join(random.choice(list("abcdefgh é"), n))

    passage, edited = prose(400), prose(700)
    texts = [prose(random.integers(0, 500)) for _ in range(30)]
    texts += [prose(random.integers(0, 90)) + passage + prose(random.integers(0, 90)) for _ in range(40)]
    texts += [edited[:i] + "漢" + edited[i + 1 :] for i in range(0, 700, 90)] + [edited] * 5
    texts += [None, "", "a" * 700, "ab" * 300, "a" * 59, "a" * 60, passage[:61], "x" + passage[:60], "\x00" * 200]
    return texts + [prose(100) + texts[0] + prose(50) + texts[0]]


def _expected(rows, length, keep_first):
    places = defaultdict(list)
    for i, (_, text) in enumerate(rows):
        data = (text or "").encode()
        for s in range(len(data) - length + 1):
            places[data[s : s + length]].append((i, s))
    covered = defaultdict(set)
    for found in places.values():
        if len(found) > 1:
            for i, s in found[keep_first:]:
                covered[i].update(range(s, s + length))
    return [(d, len((t or "").encode()), bytes(b for p, b in enumerate((t or "").encode()) if p not in covered[i])) for i, (d, t) in enumerate(rows)]


@pytest.mark.parametrize(("sorted_windows", "length"), [(4096, 60), (3, 60), (4096, 200), (4096, 33)])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_match_a_dictionary_of_strings(spark, sorted_windows, length, keep_first):
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x")).withColumn("start", F.lit(None))
    got = repeated_text.remove_repeats(docs.repartition(3), length, keep_first, sorted_windows).collect()
    assert sorted((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in got) == _expected(rows, length, keep_first)
    for r in got:
        assert r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"])
        assert all(a["end"] < b["start"] for a, b in zip(r["removed"], r["removed"][1:]))


def test_single_strings_are_made_once(spark):
    """There are up to 169 of them for each window, too many to make and shuffle for both sides of a join."""
    rows = spark.createDataFrame([(i, t or "") for i, t in enumerate(_texts())], "row long, text string")
    plan = repeated_text.find_repeats(rows, 60, sorted_windows=3)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow split(") == 1


def test_rows_with_missing_and_repeated_ids(spark):
    text = _texts()[30]
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, "short")], "doc_id long, text string")
    kept = [(r["doc_id"], bytes(r["kept"]).decode()) for r in repeated_text.remove_repeats(docs, 60).collect()]
    assert sorted(kept, key=str) == [(1, ""), (1, "short"), (None, ""), (None, "")]
    assert repeated_text.remove_repeats(docs.where("false")).isEmpty()


def test_longest_previous_factors_match_a_search():
    random = np.random.default_rng(8)
    data = random.integers(0, 2, 400).astype(np.uint8)
    starts = np.arange(0, 360, 2)
    lengths, sources = repeated_text.longest_previous_factors(data, starts, 40)

    def shared(a, b):
        return next((i for i in range(40) if data[a + i] != data[b + i]), 40)

    for i, start in enumerate(starts):
        best = max((shared(start, s) for s in starts[:i]), default=0)
        assert lengths[i] == best
        assert best == 0 or (sources[i] < i and shared(start, starts[sources[i]]) == best)


def test_windows_hold_every_start_once():
    random = np.random.default_rng(9)
    data = random.integers(97, 123, 5000).astype(np.uint8).tobytes()
    piece, first, count, *_ = repeated_text.anchored_windows([data[:100], data, data], 60)
    starts = [(p, s + i) for p, s, n in zip(piece, first, count) for i in range(n)]
    assert starts == [(p, s) for p, n in ((0, 100), (1, 5000), (2, 5000)) for s in range(n - 59)]


def test_texts_longer_than_a_block(spark):
    text = np.random.default_rng(10).integers(97, 123, 2 * repeated_text.BLOCK + 999).astype(np.uint8).tobytes().decode()
    docs = spark.createDataFrame([(1, text), (2, "start " + text + " end"), (3, "unlike " * 9)], "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.remove_repeats(docs).collect()}
    assert got == {1: b"", 2: b"start  end", 3: b"unlike " * 9}
