"""Ranking helpers: top-k lists and positions in a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlens.operators.lineage import cut_lineage

_LOCAL_INDEX_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order.  The limit runs first (Spark plans it as
    a per-partition top-k followed by a merge of k rows per partition), so the
    numbering window only ever sees k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def number_in_order(df: DataFrame, order: Sequence[Column], pos_col: str = "pos", pos_type: str = "int") -> DataFrame:
    """Number every row 1..n by a total ``order`` without gathering rows in one task.

    The rows are range-partitioned and sorted on the order keys; each row's
    position is its index within its partition plus the sizes of all earlier
    partitions.  Only the per-partition sizes (one row per partition) meet in
    a single task.  The partitioned rows and their indexes are checkpointed
    once, so the sizes and the rows they are added to come from the same
    materialised data (range bounds are sampled, and a second evaluation
    could draw different ones).
    """
    ranged = cut_lineage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_INDEX_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_INDEX_BITS) - 1)))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(pos_col, (F.col("_offset") + F.col("_local") + 1).cast(pos_type)).drop(
        "_mid", "_part", "_local", "_offset"
    )


def number_within_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], pos_col: str = "pos"
) -> DataFrame:
    """Number rows 1..n within each group of ``keys`` by ``order``, splitting hot groups.

    A window partitioned by the keys would put a group's rows in one task.
    Here rows are range-partitioned on (keys, order), so one huge group
    spreads over many partitions.  Each (group, partition) chunk learns how
    many rows of its group lie in earlier partitions from a small table with
    at most one row per chunk, and adds its local index to that count.
    """
    key_cols = [F.col(k) for k in keys]
    ranged = cut_lineage(
        df.repartitionByRange(*key_cols, *order)
        .sortWithinPartitions(*key_cols, *order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_INDEX_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_INDEX_BITS) - 1)))
    )
    chunks = ranged.groupBy(*keys, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_part").alias("_k_part"),
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    match = F.col("_part") == F.col("_k_part")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    numbered = ranged.join(chunks, match)
    position = (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("int")
    helper = ["_mid", "_part", "_local", "_k_part", "_first", "_before"] + [f"_k_{k}" for k in keys]
    return numbered.withColumn(pos_col, position).drop(*helper)
