"""Readers for the raw catalogue and for the files the pipelines write.

All readers declare their schema.  Raw tables are read from a folder holding
one ``<name>.parquet`` per table, or from CSV exports with embedded JSON.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlens import schemas
from filmlens.functions.dates import epoch_ms_to_date

# CSV dialect of the raw exports: a header, double quotes that are doubled
# inside values, and values that may span lines.  Text is kept exactly,
# surrounding spaces included; an empty cell is a missing value.
RAW_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Dialect of the written reports: '|' quotes values that need it, LF line
# ends, and the text None stands for NULL.
REPORT_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": "|",
    "escape": "|",
    "nullValue": "None",
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table (movies, credits, movie_revisions, votes) with its schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def read_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "credits")


def read_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_revisions")


def read_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "votes")


def read_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "users")


def _read_raw_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # A CSV schema binds by position, so every column is read as text and then
    # cast by name; columns the schema does not know pass through as text.
    raw = spark.read.options(**RAW_CSV_OPTIONS).csv(path)
    present = set(raw.columns)
    cols = [
        (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in set(schema.fieldNames())]
    return raw.select(*cols, *extra)


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a movies CSV export; JSON cells stay text until normalisation."""
    return _read_raw_csv(spark, path, schemas.MOVIES)


def read_credits_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a credits CSV export; cast and crew stay JSON text."""
    return _read_raw_csv(spark, path, schemas.CREDITS)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _json_field_type(f: T.StructField) -> T.DataType:
    # Years may have been written with a fraction (2009.0) and dates as epoch
    # milliseconds; both are read as doubles and converted after parsing,
    # because an integer or date schema would silently give NULL.
    if isinstance(f.dataType, (T.IntegerType, T.DateType)):
        return T.DoubleType()
    return f.dataType


def read_film_half(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported films half back with the types of the films table."""
    wire = T.StructType([T.StructField(f.name, _json_field_type(f)) for f in schema.fields])
    df = spark.read.schema(wire).json(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = epoch_ms_to_date(c)
        elif isinstance(f.dataType, T.IntegerType):
            c = c.cast("int")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text corpus: one row per line in column ``value``."""
    return spark.read.text(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written report CSV; header names are matched by position."""
    return spark.read.options(**REPORT_CSV_OPTIONS).option("enforceSchema", "true").schema(schema).csv(path)


def read_year_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the one-year-per-line text file; ' nan' and junk read as NULL."""
    return spark.read.text(path).select(F.trim("value").try_cast("int").alias("year"))
