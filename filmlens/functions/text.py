"""Tokenising column functions for keyword and plot text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters other than ASCII white space (space, tab, line feed,
# carriage return, vertical tab, form feed).
TOKEN_PATTERN = r"[^ \t\n\r\x0B\f]+"

# Words: maximal runs of Unicode letters, digits, underscore or apostrophe.
WORD_PATTERN = r"[\p{L}\p{N}_']+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keywords_to_text(c: Column | str, sep: str = "|") -> Column:
    """Pipe-joined keywords as space-separated text; NULL gives ''."""
    return F.translate(F.coalesce(_col(c), F.lit("")), sep, " ")


def split_whitespace(c: Column | str) -> Column:
    """Tokens separated by ASCII white space; empty text gives an empty list."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def extract_words(c: Column | str) -> Column:
    """Lower-cased words of a text; NULL text gives an empty list.

    Each letter is lower-cased by itself.  The two letters for which Spark
    looks at the neighbours or makes two characters are mapped first.
    """
    words = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(WORD_PATTERN), 0)
    return F.transform(words, lambda w: F.lower(F.translate(w, "\u03a3\u0130", "\u03c3i")))
