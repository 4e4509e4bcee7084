"""Reading input tables and materialising intermediate ones."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
# Python's bytes.split() splits at exactly these bytes.
WORD_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later passes then read columns from storage that every executor reaches,
    instead of computing them again, and a lost executor costs one task.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="filmlens-checkpoints-"))
    path = posixpath.join(context.getCheckpointDir(), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key as text, modulo ``folds`` (null keys: fold 0)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
