"""Compare a Spark result with equivalent SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("movies", "credits", "movie_revisions", "votes", "users")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):  # a struct
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches_sql(df, tables_dir: str, sql: str) -> None:
    """The Spark DataFrame and the SQL give the same rows (any order) and columns."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = normalised([tuple(r) for r in df.collect()])
    want = normalised(expected)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from SQL; missing {missing}; unexpected {extra}"
        )
