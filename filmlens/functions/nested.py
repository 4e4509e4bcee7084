"""Column functions over the JSON list cells of the raw catalogue.

The raw rows keep lists of records (genres, keywords, cast, crew, ...) as JSON
text.  These helpers validate and parse that text with Spark's JSON reader and
pull out the few fields the analyses use, all as built-in expressions so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's JSON reader accepts single-quoted text by default; list cells must be
# real JSON, so that leniency is switched off everywhere.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
FAILFAST_JSON = {"allowSingleQuotes": "false", "mode": "FAILFAST"}

NAMED = T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))

NAMED_WITH_ID = T.ArrayType(
    T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
)

CREW = T.ArrayType(
    T.StructType([T.StructField("job", T.StringType()), T.StructField("name", T.StringType())])
)

CAST = T.ArrayType(
    T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
)

_RAW_ITEMS = T.ArrayType(T.StringType())
_MEMBER = T.StructType([T.StructField("v", _RAW_ITEMS)])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_cell(c: Column | str) -> Column:
    """True for NULL or empty text, which counts as a missing value."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def is_json_array(c: Column | str) -> Column:
    """True when the whole text is one JSON array.

    Spark's reader stops at the end of the first value.  Inside an object and
    inside a list, text after the array's closing bracket is an error.
    """
    member = F.from_json(F.concat(F.lit('{"v":'), _col(c), F.lit("}")), _MEMBER, STRICT_JSON)["v"]
    items = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), _RAW_ITEMS, STRICT_JSON)
    return member.isNotNull() & (F.size(items) == 1)


def json_cell_is_valid(c: Column | str) -> Column:
    """A list cell is valid when it is missing or holds a JSON array.

    Never NULL, so it can be used directly in filters and flags.
    """
    return F.coalesce(is_blank_cell(c) | is_json_array(c), F.lit(False))


def parse_json_list(c: Column | str, schema: T.DataType = NAMED, strict: bool = False) -> Column:
    """Parse a list cell into an array of structs.

    Missing text gives NULL.  With ``strict`` malformed text raises an error
    at run time; otherwise it gives NULL as well.  A lone JSON object is read
    as a one-entry list, so callers that must reject it validate first with
    :func:`json_cell_is_valid`, as the catalogue does.
    """
    c = _col(c)
    options = FAILFAST_JSON if strict else STRICT_JSON
    parsed = F.from_json(c, schema, options)
    # A valid array whose entries are not objects parses as NULL; it then
    # counts as a list with no named entries.  Malformed text stays NULL.
    present = ~is_blank_cell(c)
    return F.when(present & parsed.isNotNull(), parsed).when(present & is_json_array(c), F.array().cast(schema))


def join_names(arr: Column | str, sep: str = "|") -> Column:
    """Names of the entries in list order joined by ``sep``.

    Entries without a name are skipped; an empty list gives '' and a missing
    list gives NULL.
    """
    arr = _col(arr)
    return F.array_join(F.transform(arr, lambda e: e["name"]), sep)


def first_name(arr: Column | str) -> Column:
    """Name of the first entry of a list, NULL when the list is empty."""
    return F.get(_col(arr), 0)["name"]


def name_at(arr: Column | str, position: int) -> Column:
    """Name of the entry at a zero-based position, NULL past the end."""
    return F.get(_col(arr), position)["name"]


def first_with_job(crew: Column | str, job: str = "Director") -> Column:
    """Name of the first crew entry whose job equals ``job`` exactly."""
    return F.get(F.filter(_col(crew), lambda e: e["job"] == F.lit(job)), 0)["name"]


def names_with_job(crew: Column | str, job: str = "Director") -> Column:
    """Names of every crew entry whose job equals ``job``, in crew order."""
    return F.transform(F.filter(_col(crew), lambda e: e["job"] == F.lit(job)), lambda e: e["name"])


def split_names(text: Column | str, sep: str = "|") -> Column:
    """Split a pipe-joined name list into trimmed, lower-cased, non-empty names."""
    parts = F.split(_col(text), "\\" + sep if sep in ".|*+?^$()[]{}\\" else sep)
    cleaned = F.transform(parts, lambda p: F.lower(F.trim(p)))
    return F.filter(cleaned, lambda p: p != F.lit(""))
