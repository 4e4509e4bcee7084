"""Writers for the outputs of the jobs.

Writers refuse to touch an existing path unless called with
``mode="overwrite"``.  The jobs pass it for the folders they name themselves
under the output root, so a rerun after a failure replaces its own earlier
output and produces the same files; a path a caller hands in directly is
never replaced by default.  Spark writes through a staging area and commits
a job's files only when it succeeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlens.functions.dates import date_epoch_ms
from filmlens.sources.tables import REPORT_CSV_OPTIONS


def write_report_csv(
    df: DataFrame,
    path: str,
    headers: Sequence[str],
    order_by: Sequence[str] = (),
    mode: str = "errorifexists",
    one_file: bool = True,
) -> None:
    """Write a report as CSV with display headers.

    Reports of a known small size (top-k lists and per-year rows) are written
    as a single sorted part file.  Pass ``one_file=False`` for a list without
    a limit: many tasks then sort and write it.  Each part file has the
    headers, and the files follow each other in the order of their names.
    Display headers may repeat; the DataFrame keeps unique names and the
    headers are applied only here.  A ``rank`` column without a header only
    sorts the rows.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if len(headers) < len(out.columns):
        out = out.drop("rank")
    if one_file:
        out = out.coalesce(1)
    out.toDF(*headers).write.mode(mode).options(**REPORT_CSV_OPTIONS).csv(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per row, keeping NULL fields; dates as epoch ms."""
    cols = [
        date_epoch_ms(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "date" else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode(mode).option("ignoreNullFields", "false").json(path)


def year_line(year_col) -> F.Column:
    """A year right-aligned in four characters; NULL gives ' nan'."""
    return F.when(year_col.isNull(), F.lit(" nan")).otherwise(F.format_string("%4d", year_col))


def write_lines(
    df: DataFrame, path: str, column: str = "line", partition_by: Sequence[str] = (), mode: str = "errorifexists"
) -> None:
    """Write one text line per row, optionally in one folder per partition value."""
    writer = df.select(column, *partition_by).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def word_count_line(word_col, count_col) -> F.Column:
    """A word in double quotes, a tab and its count."""
    return F.format_string('"%s"\t%d', word_col, count_col)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
