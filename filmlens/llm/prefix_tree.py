"""The tree of shared beginnings of conversations.

Each distinct sequence of first turns is a node, from the root without any
turn on.  A node counts the conversations that start with it and the words
that a model needn't read again when these conversations share its result.

Conversations become rows of turn ids.  Equal rows are merged first, so a
conversation held by a third of the corpus is one row with a count.  Spark
puts the rows in order and cuts them into ranges.  For each range, a padded
matrix of turn ids is sorted with ``numpy.lexsort``.  A column differs from
the row above, or an earlier column does: there a node starts.  All figures
of a node are sums over its rows, so ``reduceat`` gives those of a whole depth
at once, and nodes cut by the edge of a range are summed again by Spark.

Turns are ordered by ``turn``, nulls first; of turns with the same number, the
order is fixed by their content.  Null roles and texts are read as empty.
Rows without ``conv_id`` belong to no conversation and are left out.  Repeated
rows are turns of their own.  Without conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlens.llm.tables import written
from filmlens.operators.ordering import number_in_order

RANGE_ROWS = 4096
CELLS = 1 << 21  # turn ids in one padded matrix
PADDING = np.iinfo(np.int64).min
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256().hexdigest()

NODE = "depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint"
NODE += ", saved_tokens bigint, ends_sha256 string, node bigint, parent_node bigint"


def turn_rows(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``ids`` (two numbers for each turn) and ``words`` (one number for each turn)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    ids = [F.greatest(F.xxhash64(F.lit(seed), role, text), F.lit(PADDING + 1)) for seed in (1, 2)]
    turn = F.struct("turn", ids[0].alias("a"), ids[1].alias("b"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), turn.alias("turn"))
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if members is not None:
        rows = members.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct().join(rows, "conv_id", "left")
    pairs = F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"])))
    nothing = F.array().cast("array<bigint>")
    return rows.select("conv_id", F.coalesce(pairs, nothing).alias("ids"), F.coalesce(F.col("turns.words"), nothing).alias("words"))


def merge_equal(rows: DataFrame) -> DataFrame:
    """One row for each distinct sequence: ``n`` conversations, the ``first`` id and the digest of all ids in order.

    The ids stream through the digest, so a group of any size needs no memory.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, ids, words in zip(*(c.to_pylist() for c in batch.columns)):
                if current is not None and current[0] == ids:
                    current[2] += 1
                    digest.update(b",%d" % conv_id)
                    continue
                if current is not None:
                    done.append([*current, digest.hexdigest()])
                current, digest = [ids, words, 1, conv_id], hashlib.sha256(b"%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip([*current, digest.hexdigest()], types)], names)

    names = ["ids", "words", "n", "first", "ends"]
    types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
    rows = rows.repartition("ids").sortWithinPartitions("ids", "conv_id")
    return rows.mapInArrow(merge, "ids array<bigint>, words array<bigint>, n bigint, first bigint, ends string")


def range_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one range of distinct sequences.

    The row before the range comes along with ``own`` false.  ``node`` names a
    node that may go on in another range; ``parent_node`` names such a parent.
    """
    lengths = rows["words"].map(len).to_numpy()
    columns = np.arange(max(lengths.max(), 1))
    filled = columns < lengths[:, None]
    ids = np.full((*filled.shape, 2), PADDING)
    ids[filled] = np.concatenate([np.asarray(x, np.int64) for x in rows["ids"]]).reshape(-1, 2)
    words = np.zeros(filled.shape, np.int64)
    words[filled] = np.concatenate([np.asarray(x, np.int64) for x in rows["words"]])

    order = np.lexsort(ids.reshape(len(ids), -1).T[::-1])
    ids, words, filled, lengths, rows = ids[order], words[order], filled[order], lengths[order], rows.iloc[order]
    changed = np.ones(filled.shape, bool)
    changed[1:] = np.logical_or.accumulate((ids[1:] != ids[:-1]).any(axis=2), axis=1)
    shared = (~changed).sum(axis=1)  # turns shared with the row above
    extends = np.r_[False, shared[1:] == lengths[:-1]]
    own = rows["own"].to_numpy()
    first_of_all = bool(own[0])
    rows, ids, words, filled, changed = rows[own], ids[own], words[own], filled[own], changed[own]
    lengths, shared, extends = lengths[own], shared[own], extends[own]

    left = np.zeros((len(rows), len(columns) + 2), np.int64)  # words from each depth on
    left[:, 1:-1] = words[:, ::-1].cumsum(axis=1)[:, ::-1]
    left[:, 0] = left[:, 1]
    copies, firsts, ends = rows["n"].to_numpy(), rows["first"].to_numpy(), rows["ends"].to_numpy(object)
    name = np.full(len(rows), 1, np.uint64)
    levels, above = [], None
    for depth in range(int(lengths.max()) + 1):
        at = np.flatnonzero(lengths >= depth)
        if depth:
            for part in ids[:, depth - 1].astype(np.uint64).T:
                name = (name ^ part) * np.uint64(0x9E3779B97F4A7C15)
                name ^= name >> np.uint64(29)
            begins = changed[at, depth - 1]
        else:
            begins = np.zeros(len(at), bool)
            begins[0] = first_of_all
        cut_before = not begins[0]
        begins[0] = True
        starts = np.flatnonzero(begins)
        top = at[starts]
        is_open = np.zeros(len(starts), bool)
        is_open[0] |= cut_before
        is_open[-1] |= at[-1] == len(rows) - 1
        level = {
            "depth": np.full(len(starts), depth),
            "conv_id": np.minimum.reduceat(firsts[at], starts),
            "n_convs": np.add.reduceat(copies[at], starts),
            "n_children": np.add.reduceat(((shared[at] <= depth) & (lengths[at] > depth)).astype(np.int64), starts),
            "n_leaves": np.add.reduceat(1 - (extends[at] & (shared[at] >= depth)).astype(np.int64), starts),
            "saved_tokens": np.add.reduceat(copies[at] * left[at, depth] - left[at, np.maximum(depth, shared[at] + 1)], starts),
            "ends_sha256": np.where(lengths[top] == depth, ends[top], None),
            "node": pd.array(name[top].view(np.int64), "Int64"),
        }
        level["node"][~is_open] = pd.NA
        if above is None:
            level["parent_conv_id"] = level["parent_node"] = pd.array([pd.NA] * len(starts), "Int64")
        else:
            parent = np.searchsorted(above[0], top, "right") - 1
            level["parent_conv_id"] = pd.array(above[1]["conv_id"][parent], "Int64")
            level["parent_node"] = above[1]["node"][parent]
        levels.append(pd.DataFrame(level))
        above = top, level
    return pd.concat(levels)


def cut_ranges(rows: pd.DataFrame, cells: int) -> Iterator[pd.DataFrame]:
    """Cut a range until its padded matrix fits, so that one very long conversation doesn't pad thousands."""
    if rows["own"].sum() <= 1 or len(rows) * rows["words"].map(len).max() <= cells:
        yield rows
        return
    middle = len(rows) // 2 + 1
    yield from cut_ranges(rows.iloc[:middle], cells)
    yield from cut_ranges(rows.iloc[middle - 1 :].assign(own=[False] + [True] * (len(rows) - middle)), cells)


def build(turns: DataFrame, members: DataFrame | None = None, range_rows: int = RANGE_ROWS, cells: int = CELLS) -> DataFrame:
    """One row for each node of the tree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``members``
    lists conversations (``conv_id``) that count even if they have no turn.
    A node's ``conv_id`` is the smallest one that starts with it; with
    ``depth`` it names the node, as ``parent_conv_id`` names its parent.
    ``ends_sha256`` digests the ids that end at the node.  A task sorts ranges
    of ``range_rows`` sequences in matrices of at most ``cells`` turns.
    """
    rows = number_in_order(merge_equal(turn_rows(turns, members)), [F.col("ids")], "place", "bigint")
    part = F.floor((F.col("place") - 1) / range_rows)
    also_next = F.when(F.col("place") % range_rows == 0, F.array(part, part + 1)).otherwise(F.array(part))
    rows = rows.select("*", part.alias("home"), F.explode(also_next).alias("part")).withColumn("own", F.expr("home = part"))

    def nodes(rows: pd.DataFrame) -> pd.DataFrame:
        if not rows["own"].any():
            return pd.DataFrame(columns=[c.split()[0] for c in NODE.split(", ")])
        return pd.concat([range_nodes(r) for r in cut_ranges(rows.sort_values("place"), cells)])

    found = written(rows.groupBy("part").applyInPandas(nodes, NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    cut = found.where("node is not null").groupBy("depth", "node").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent_node").alias("parent_node")
    )
    whole = found.where("node is null").unionByName(cut, allowMissingColumns=True)
    parents = cut.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_node"), F.col("conv_id").alias("cut_parent"))
    return whole.join(parents, ["depth", "parent_node"], "left").select(
        "conv_id", "depth", F.coalesce("cut_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
