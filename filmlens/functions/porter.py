"""Porter suffix-stripping stemmer and its Spark wrappers.

Follows M. F. Porter, "An algorithm for suffix stripping", Program 14(3),
1980: the word is lower-cased, then steps 1a to 5b strip suffixes.  A letter
is a vowel when it is a, e, i, o or u, or a y that follows a consonant; every
other character, including letters outside a to z, is a consonant.  Within
each step only the longest matching suffix is considered, and if its condition
fails the step leaves the word alone.

The stemmer is plain Python.  Spark jobs call it through an Arrow-batched
pandas UDF, and only on distinct tokens: the jobs first reduce a corpus to
its vocabulary, so Python handles each distinct word once per batch.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VOWELS = frozenset("aeiou")

# Step 2 and step 3 suffix replacements, as listed in the paper.
_STEP2 = (
    ("ational", "ate"),
    ("tional", "tion"),
    ("enci", "ence"),
    ("anci", "ance"),
    ("izer", "ize"),
    ("abli", "able"),
    ("alli", "al"),
    ("entli", "ent"),
    ("eli", "e"),
    ("ousli", "ous"),
    ("ization", "ize"),
    ("ation", "ate"),
    ("ator", "ate"),
    ("alism", "al"),
    ("iveness", "ive"),
    ("fulness", "ful"),
    ("ousness", "ous"),
    ("aliti", "al"),
    ("iviti", "ive"),
    ("biliti", "ble"),
)

_STEP3 = (
    ("icate", "ic"),
    ("ative", ""),
    ("alize", "al"),
    ("iciti", "ic"),
    ("ical", "ic"),
    ("ful", ""),
    ("ness", ""),
)

# Step 4 suffixes removed when the measure of the stem exceeds 1.
_STEP4 = (
    "al",
    "ance",
    "ence",
    "er",
    "ic",
    "able",
    "ible",
    "ant",
    "ement",
    "ment",
    "ent",
    "ion",
    "ou",
    "ism",
    "ate",
    "iti",
    "ous",
    "ive",
    "ize",
)


def _is_consonant(word: str, i: int) -> bool:
    ch = word[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _is_consonant(word, i - 1)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]: the number of vowel-consonant sequences."""
    m = 0
    previous_vowel = False
    for i in range(len(stem)):
        consonant = _is_consonant(stem, i)
        if consonant and previous_vowel:
            m += 1
        previous_vowel = not consonant
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _ends_double_consonant(stem: str) -> bool:
    return len(stem) >= 2 and stem[-1] == stem[-2] and _is_consonant(stem, len(stem) - 1)


def _ends_cvc(stem: str) -> bool:
    """*o: consonant, vowel, consonant at the end, the last not w, x or y."""
    n = len(stem)
    if n < 3:
        return False
    return (
        _is_consonant(stem, n - 3)
        and not _is_consonant(stem, n - 2)
        and _is_consonant(stem, n - 1)
        and stem[-1] not in "wxy"
    )


def _longest(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _ends_double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _ends_cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _replace_step(w: str, rules, min_measure: int) -> str:
    suffix = _longest(w, [s for s, _ in rules])
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) > min_measure:
        return stem + dict(rules)[suffix]
    return w


def _step4(w: str) -> str:
    suffix = _longest(w, _STEP4)
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) <= 1:
        return w
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            w = stem
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w


def porter_stem(word: str | None) -> str | None:
    """Porter (1980) stem of a word, after lower-casing it."""
    if word is None:
        return None
    w = word.lower()
    w = _step1a(w)
    w = _step1b(w)
    w = _step1c(w)
    w = _replace_step(w, _STEP2, 0)
    w = _replace_step(w, _STEP3, 0)
    w = _step4(w)
    w = _step5(w)
    return w


def _stem_series(tokens: pd.Series) -> pd.Series:
    unique = pd.unique(tokens)
    stems = {t: porter_stem(t) for t in unique if t is not None}
    return tokens.map(stems)


def _stem_lists(lists: pd.Series) -> pd.Series:
    cache: dict[str, str] = {}

    def stem_one(t: str) -> str:
        s = cache.get(t)
        if s is None:
            s = porter_stem(t)
            cache[t] = s
        return s

    return lists.map(lambda ts: None if ts is None else [stem_one(t) for t in ts])


# Ship this module's code with the UDFs, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_stem_udf = F.pandas_udf(_stem_series, T.StringType())
_stem_lists_udf = F.pandas_udf(_stem_lists, T.ArrayType(T.StringType()))


def stem(c: Column | str) -> Column:
    """Porter stem of a string column (vectorised through Arrow)."""
    return _stem_udf(F.col(c) if isinstance(c, str) else c)


def stem_tokens(c: Column | str) -> Column:
    """Porter stem of every token of an array column, order and repeats kept."""
    return _stem_lists_udf(F.col(c) if isinstance(c, str) else c)
