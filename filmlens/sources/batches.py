"""Append-only tables that keep what a stream has read, on plain Parquet.

A table is a folder with one part per micro-batch.  A part is written under a
hidden name and renamed when it is complete, so readers only see whole parts.
A micro-batch that runs again after a stop finds its part and adds nothing.

Unlike a state store, such a table takes no memory between micro-batches, and
joins with it spill to disk.  Ten parts of the same span are merged into one,
which stands for them from then on; the old ones stay for earlier readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREFIX = "batches="
MERGE_AFTER = 10


def _folder(path: str, first: int, last: int) -> str:
    return f"{path}/{PREFIX}{first}-{last}"


def _files(spark: SparkSession, path: str):
    """The folder as a Hadoop path, and its file system."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(context._jsc.hadoopConfiguration())


def _parts(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """(first, last) micro-batch of the parts that hold each row once, in order."""
    folder, files = _files(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    spans = [tuple(map(int, name.removeprefix(PREFIX).split("-"))) for name in names if name.startswith(PREFIX)]
    parts: list[tuple[int, int]] = []
    for first, last in sorted(spans, key=lambda span: (span[0], -span[1])):
        if not parts or first > parts[-1][1]:
            parts.append((first, last))
    return parts


def _write(rows: DataFrame, path: str, first: int, last: int) -> None:
    hidden = f"{path}/_{uuid.uuid4().hex}"
    rows.write.parquet(hidden)
    source, files = _files(rows.sparkSession, hidden)
    target, _ = _files(rows.sparkSession, _folder(path, first, last))
    if not files.rename(source, target):
        raise OSError(f"could not rename {hidden} to {target}")


def _read(spark: SparkSession, path: str, schema: T.StructType, parts: list[tuple[int, int]]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*[_folder(path, *part) for part in parts])


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of all micro-batches, or of those before one."""
    return _read(spark, path, schema, [p for p in _parts(spark, path) if before is None or p[1] < before])


def add_batch(rows: DataFrame, path: str, batch: int) -> DataFrame:
    """Store the rows of one micro-batch, unless they are there, and return them as stored."""
    spark = rows.sparkSession
    parts = _parts(spark, path)
    if (batch, batch) not in parts:
        while len(tail := parts[-MERGE_AFTER:]) == MERGE_AFTER and len({last - first for first, last in tail}) == 1:
            _write(_read(spark, path, rows.schema, tail), path, tail[0][0], tail[-1][1])
            parts = _parts(spark, path)
        _write(rows, path, batch, batch)
    return _read(spark, path, rows.schema, [(batch, batch)])
