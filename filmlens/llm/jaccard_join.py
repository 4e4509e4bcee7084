"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when 100 x shared shingles >= 75 x all their shingles.
The join finds the groups that links connect, exactly, in four steps:

1. A document can only link if three quarters of its shingles occur elsewhere.
   Shingle hashes are dealt into buckets as packed arrays and counted there,
   which leaves few candidates.  A shingle that a task meets twice is sent
   once, so a passage that every document shares stays small.
2. Documents with equal sets become one.
3. Two linked sets share one of their rarest quarter of shingles.  Sets
   that share one, directly or through others, form a block.
4. Signature trees compare the sets of a block (see ``signature_tree``).  A
   block beyond ``CHUNK`` sets is cut into chunks, and every pair of chunks is
   a task of its own.

No step writes out pairs of documents: tasks return one row per set.

Texts without words have no shingles and link with nothing.  Rows without a
``doc_id`` are left out.  Rows with the same ``doc_id`` count as one document
that has all their links; its ``n_shingles`` is the largest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.grams import in_groups
from filmlens.llm.shingles import shingle_sets
from filmlens.llm.signature_tree import PERCENT, connect
from filmlens.llm.tables import read, written
from filmlens.operators.graph import connected_components

BUCKET_SHINGLES = 2_000_000
SHINGLES_AT_ONCE = 1_000_000
CHUNK = 4000
PART_SETS = 20_000
# A sample of about this many sets shows which shingles are frequent: those that it has this often.
RANKED_SETS = 4000
FREQUENT = 4


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Ids and shingle sets of many documents at a time."""
    ids: list[int] = []
    sets: list[np.ndarray] = []
    waiting = 0
    for part in in_groups(batches):
        ids += part.column(0).to_pylist()
        sets += shingle_sets(part.column(1).to_pylist())
        waiting += sum(map(len, sets[len(sets) - part.num_rows :]))
        if waiting > SHINGLES_AT_ONCE:
            yield ids, sets
            ids, sets, waiting = [], [], 0
    if ids:
        yield ids, sets


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    out = np.zeros(len(values), bool)
    out[order] = np.r_[False, same] | np.r_[same, False]
    return out


def _packed(kind: str, to: np.ndarray, ids: np.ndarray, values: np.ndarray, counts: np.ndarray | None = None) -> list[tuple]:
    """Rows of ``PACKED`` that take each entry of the arrays to its part."""
    order = np.argsort(to, kind="stable")
    parts, starts = np.unique(to[order], return_index=True)
    columns = [ids, values, np.zeros(0, np.int32) if counts is None else counts.astype(np.int32)]
    split = [np.split(c[order], starts[1:]) if len(c) else [c] * len(parts) for c in columns]
    return [(int(p), kind, *(c[i].tobytes() for c in split)) for i, p in enumerate(parts)]


def _table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "kind", "ids", "values", "counts"])


PACKED = "part int, kind string, ids binary, values binary, counts binary"


def _unpacked(table: pa.Table, kind: str, *types: type) -> list[np.ndarray]:
    """The ids, values and counts of one kind of rows, joined."""
    rows = table.filter(pa.compute.equal(table["kind"], kind))
    names = ("ids", "values", "counts")
    return [np.frombuffer(b"".join(rows[name].to_pylist()), t) for name, t in zip(names, (np.int64, *types))]


def shared_shingles(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and at least the number ``shared`` of them that other documents have too."""
    letters, total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    buckets, parts = letters // 6 // BUCKET_SHINGLES + 16, total // PART_SETS + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _sets(batches):
            sizes = np.array([len(s) for s in sets])
            names, values = np.array(ids, np.int64), np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), sizes)
            again = _repeated(values)
            bucket = ((values >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            short = values.astype(np.uint32)  # two shingles may look equal here; that only adds candidates
            first = np.unique(values[again], return_index=True)[1]
            rows = _packed("single", bucket[~again], names[owner[~again]], short[~again])
            rows += _packed("repeated", bucket[again][first], np.zeros(0, np.int64), short[again][first])
            known = np.bincount(owner[again], minlength=len(sets))
            rows += _packed("sizes", names % buckets, names, sizes.astype(np.uint32), known)
            yield from _table(rows).to_batches()

    def count(table: pa.Table) -> pa.Table:
        ids, single = _unpacked(table, "single", np.uint32)
        shared = _repeated(single) | np.isin(single, np.unique(_unpacked(table, "repeated", np.uint32)[1]))
        names, found = np.unique(ids[shared], return_counts=True)
        own, sizes, known = _unpacked(table, "sizes", np.uint32, np.int32)
        return _table(_packed("found", names % parts, names, found.astype(np.uint32)) + _packed("sizes", own % parts, own, sizes, known))

    def add_up(table: pa.Table) -> pa.Table:
        own, sizes, known = _unpacked(table, "sizes", np.uint32, np.int32)
        names, place = np.unique(own, return_inverse=True)
        largest, shared = np.zeros(len(names), np.int64), np.bincount(place, known, len(names))
        np.maximum.at(largest, place, sizes.astype(np.int64))
        ids, found = _unpacked(table, "found", np.uint32)
        shared += np.bincount(np.searchsorted(names, ids), found, len(names))
        return pa.table({"doc_id": names, "n_shingles": largest, "shared": shared.astype(np.int64)})

    counted = docs.mapInArrow(deal, PACKED).groupBy("part").applyInArrow(count, PACKED)
    return counted.groupBy("part").applyInArrow(add_up, "doc_id bigint, n_shingles bigint, shared bigint")


def _distinct_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members (``doc_id``, ``digest``) and one set for each digest (``digest``, ``id``, ``n``, ``shingles``)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_groups(batches):
            sets = [s.tobytes() for s in shingle_sets(part.column(1).to_pylist())]
            digests = [blake2b(s, digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(digests, pa.binary()), pa.array(sets, pa.binary())], ["doc_id", "digest", "shingles"])

    members = written(docs.mapInArrow(encode, "doc_id bigint, digest binary, shingles binary"))
    chosen = members.groupBy("digest").agg(F.min("doc_id").alias("id"))
    one = members.join(chosen.withColumnRenamed("digest", "_digest"), (F.col("doc_id") == F.col("id")) & (F.col("digest") == F.col("_digest")))
    one = one.dropDuplicates(["digest"]).select("digest", "id", "shingles")
    return members.select("doc_id", "digest"), written(one)


def _groups(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id connected with it, for edges ``hub``, ``id``."""
    stars = edges.select(F.col("hub").alias("film_id"), F.col("id").alias("person_id"))
    hubs = edges.select(F.col("hub").alias("film_id"), F.col("hub").alias("person_id"))
    return connected_components(stars.union(hubs).distinct()).select(F.col("person_id").alias("id"), "component")


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """``key``, ``id``: the shared shingles that a set must have one of in common with each set it links with.

    These are the rarest ones.  Shingles that are frequent in a sample take
    their rank from it; all others are counted exactly.  Any ranking finds the
    same links, if all sets use it.
    """
    letters, total = sets.agg(F.coalesce(F.sum(F.octet_length("shingles")), F.lit(0)), F.count("*")).first()
    buckets, parts = letters // 8 // BUCKET_SHINGLES + 16, total // PART_SETS + 16
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1, RANKED_SETS / max(total, 1)) * (1 << 30))
    sample = [np.frombuffer(r[0], np.uint64) for r in sets.where(drawn).select("shingles").collect()]
    often, seen = np.unique(np.concatenate([np.zeros(0, np.uint64), *sample]), return_counts=True)
    often, seen = often[seen >= FREQUENT], seen[seen >= FREQUENT] * max(1, total // max(len(sample), 1))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_groups(batches):
            own = [np.frombuffer(s, np.uint64) for s in part.column(1).to_pylist()]
            names, sizes = np.array(part.column(0).to_pylist(), np.int64), np.array([len(s) for s in own])
            ids, values = np.repeat(names, sizes), np.concatenate(own)
            at = np.minimum(np.searchsorted(often, values), max(len(often) - 1, 0))
            known = often[at] == values if len(often) else np.zeros(len(values), bool)
            rows = _packed("count", (values[~known] >> np.uint64(32)) % np.uint64(buckets), ids[~known], values[~known])
            rows += _packed("known", ids[known] % buckets, ids[known], values[known], seen[at[known]] if known.any() else None)
            yield from _table(rows + _packed("sizes", names % buckets, names, sizes.astype(np.uint64))).to_batches()

    def count(table: pa.Table) -> pa.Table:
        ids, values = _unpacked(table, "count", np.uint64)
        _, place, n = np.unique(values, return_inverse=True, return_counts=True)
        n = n[place]
        rows = _packed("known", ids[n > 1] % parts, ids[n > 1], values[n > 1], n[n > 1])
        ids, values, n = _unpacked(table, "known", np.uint64, np.int32)
        rows += _packed("known", ids % parts, ids, values, n)
        ids, sizes = _unpacked(table, "sizes", np.uint64)
        return _table(rows + _packed("sizes", ids % parts, ids, sizes))

    def choose(table: pa.Table) -> pa.Table:
        names, sizes = _unpacked(table, "sizes", np.uint64)
        order = np.argsort(names)
        names, sizes = names[order], sizes[order].astype(np.int64)
        ids, values, n = _unpacked(table, "known", np.uint64, np.int32)
        order = np.lexsort((values, n, ids))
        ids, values = ids[order], values[order]
        starts = np.searchsorted(ids, names)
        shared = np.diff(np.r_[starts, len(ids)])
        # Shingles of no other set rank first and need no key.
        wanted = np.clip(shared - -(-PERCENT * sizes // 100) + 1, 0, shared)
        chosen = np.arange(len(ids)) - np.repeat(starts, shared) < np.repeat(wanted, shared)
        return pa.table({"key": values[chosen].view(np.int64), "id": ids[chosen]})

    counted = sets.select("id", "shingles").mapInArrow(deal, PACKED).groupBy("part").applyInArrow(count, PACKED)
    return counted.groupBy("part").applyInArrow(choose, "key bigint, id bigint")


def blocks(sets: DataFrame) -> DataFrame:
    """``id`` and ``block`` of every set that may link with another one."""
    keys = written(rarest_shingles(sets))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("key", "hub")
    edges = keys.join(hubs, "key").where("id != hub").select("hub", "id").distinct()
    return _groups(edges).withColumnRenamed("component", "block")


def linked_groups(sets: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every set that links with another one; a component is its smallest id."""
    placed = written(blocks(sets))
    sizes = placed.groupBy("block").agg(F.count("*").alias("members"))
    chunks = F.ceil(F.col("members") / CHUNK)
    own = F.pmod(F.xxhash64("id"), chunks)
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), chunks - 1))
    together = max(1, placed.count() // CHUNK)  # small blocks share tasks
    task: Column = F.when(chunks > 1, F.col("block")).otherwise(-1 - F.pmod(F.xxhash64("block"), F.lit(together)))
    dealt = placed.join(sizes, "block").select("id", "block", task.alias("task"), own.alias("own"), other.alias("other"))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    dealt = dealt.join(sets.select("id", "shingles"), "id").select("task", "low", "high", "block", "own", "id", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        ids, own = table["id"].to_numpy(), table["own"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        block = table["block"].to_numpy()
        order = np.argsort(block, kind="stable")
        hubs, members = [], []
        for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].take(part).to_pylist()]
            left = np.flatnonzero(own[part] == low).tolist()
            pairs = connect(sets, left, None if low == high else np.flatnonzero(own[part] == high).tolist())
            hubs += [ids[part[i]] for i, _ in pairs]
            members += [ids[part[j]] for _, j in pairs]
        return pa.table({"hub": pa.array(hubs, pa.int64()), "id": pa.array(members, pa.int64())})

    links = dealt.groupBy("task", "low", "high").applyInArrow(compare, "hub bigint, id bigint")
    return _groups(written(links))


def join_by_shingles(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for every document."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    counted = written(shared_shingles(docs))
    candidates = counted.where((F.col("n_shingles") > 0) & (100 * F.col("shared") >= PERCENT * F.col("n_shingles"))).select("doc_id")
    members, sets = _distinct_sets(docs.join(candidates.hint("shuffle_hash"), "doc_id", "left_semi"))
    found = linked_groups(sets)
    named = sets.select("digest", "id").join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    # A repeated doc_id can stand for several sets, which it connects.
    placed = members.distinct().join(named, "digest").select("doc_id", "component_id")
    return counted.join(_joined(placed), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _joined(placed: DataFrame) -> DataFrame:
    """One component for each ``doc_id``; components that one document belongs to become one."""
    placed = written(placed)
    several = placed.groupBy("doc_id").agg(F.min("component_id").alias("hub"), F.max("component_id").alias("id")).where("hub != id")
    if several.isEmpty():
        return placed
    edges = placed.join(several.select("doc_id", "hub"), "doc_id").select("hub", F.col("component_id").alias("id"))
    merged = _groups(edges).withColumnRenamed("id", "component_id")
    return placed.join(merged, "component_id", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "component_id")).alias("component_id"))


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the whole ``documents`` table."""
    return join_by_shingles(read(spark, tables_dir, "documents"))
