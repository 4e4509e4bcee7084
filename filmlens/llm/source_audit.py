"""Audit how far the vocabulary of each source diverges within its language.

A language keeps the terms found in enough of its documents.  A source's
share of a term is smoothed and scaled to whole numbers, and two shares p and
q differ by floor((p - q)^2 / (p + q)).  The audit gives two parts:

* ``pair``: for each pair of sources of a language, the summed difference
  over all kept terms, ranked for each source;
* ``term``: the terms that a source uses most above its language, ranked.

The leading terms come from a skyband.  A term is dominated by another with
at least its count in the source, at most its count in the language and an
earlier spelling: that one ranks before it whatever the totals are.  So every
task keeps only the terms that fewer than ``top`` others dominate, the bands
are merged, and the few terms left are ranked exactly.

Terms are runs of letters, where every character outside ASCII counts as a
letter and only A to Z are lower-cased.  Null texts, languages and sources
are read as empty strings.  Sources without any term take part with count 0,
and a language without kept terms has differences of 0.  Repeated rows count
as documents of their own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlens.llm.tables import read, written

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SMOOTHING = 2
SCALE_STEPS = 3  # shares are scaled by 1000 to this power

# Bytes of a text as its terms see them: letters in lower case, other ASCII as spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
TEXT_BLOCK = 1 << 22
REMEMBERED = 400_000  # terms that a task counts before it passes them on
CELLS = 1 << 20
BLOCK = 512
MERGERS = 64


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in blocks so that a very long text needs little memory."""
    letters, start = text.encode().translate(LETTERS), 0
    while start < len(letters):
        end = letters.find(b" ", start + TEXT_BLOCK)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with it), one row each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, holders) in found.items():
                terms = list(n)
                columns = [[lang] * len(terms), [source] * len(terms), [t.decode() for t in terms]]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.string()) for c in columns), *(pa.array([c[t] for t in terms], pa.int64()) for c in (n, holders))],
                    ["lang", "source", "term", "n", "docs"],
                )
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                n, holders = found[lang, source]
                distinct: set[bytes] = set()
                for terms in terms_of(text):
                    n.update(terms)
                    distinct.update(terms)
                holders.update(distinct)
            if sum(len(n) for n, _ in found.values()) > REMEMBERED:
                yield from flush()
        yield from flush()

    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = rows.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def scaled_share(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 (n + 2) / (total + 2 terms)), exactly, in 64-bit steps."""
    rest, base = n + SMOOTHING, total + SMOOTHING * terms
    share = np.zeros_like(rest)
    for _ in range(SCALE_STEPS):
        rest = rest * 1000
        share = share * 1000 + rest // base
        rest = rest % base
    return share + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / (p + q))."""
    return (p - q) ** 2 // (p + q)


def pair_differences(terms: DataFrame, totals: dict[str, tuple[list[str], np.ndarray, int]]) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, summed over all terms.

    A task holds one number for each pair of sources, as the result does.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            frame = batch.to_pandas()
            for lang, part in frame.groupby("lang", sort=False):
                sources, total, kept = totals[lang]
                place = {s: i for i, s in enumerate(sources)}
                at_once = max(1, CELLS // len(sources))
                for start in range(0, len(part), at_once):
                    some = part.iloc[start : start + at_once]
                    counts = np.zeros((len(some), len(sources)), np.int64)
                    lengths = some["sources"].map(len)
                    columns = [place[s] for row in some["sources"] for s in row]
                    counts[np.repeat(np.arange(len(some)), lengths), columns] = np.concatenate(some["counts"].to_list())
                    shares = scaled_share(counts, total, kept)
                    found = sums.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                    for i in range(len(sources)):
                        found[i] += difference(shares[:, i : i + 1], shares).sum(axis=0)
        for lang, found in sums.items():
            sources = totals[lang][0]
            for i, source in enumerate(sources):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(sources)), pa.array([source] * len(sources)), pa.array(sources), pa.array(found[i])],
                    ["lang", "source", "item", "value"],
                )

    rows = terms.select("lang", F.col("by_source.source").alias("sources"), F.col("by_source.n").alias("counts"))
    parts = rows.mapInArrow(compare, "lang string, source string, item string, value bigint")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def skyband(counts: np.ndarray, lang_counts: np.ndarray, spelling: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the terms that fewer than ``k`` others dominate.

    ``spelling`` holds distinct numbers in the order of the terms' bytes.
    """
    order = np.lexsort((spelling, lang_counts, -counts))  # whatever dominates a term comes before it
    band = order[:0]
    for start in range(0, len(order), BLOCK):
        block = order[start : start + BLOCK]
        rivals = np.r_[band, block]
        above = (lang_counts[rivals] <= lang_counts[block, None]) & (spelling[rivals] < spelling[block, None])
        above[:, len(band) :] &= np.tri(len(block), k=-1, dtype=bool)
        band = np.r_[band, block[above.sum(axis=1) < k]]
    return band


def _band(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    spelling = np.empty(len(rows), np.int64)
    spelling[np.argsort(np.array([t.encode() for t in rows["term"]], object), kind="stable")] = np.arange(len(rows))
    return rows.iloc[skyband(rows["n"].to_numpy(), rows["lang_n"].to_numpy(), spelling, k)]


def leading_terms(terms: DataFrame, totals: dict[str, tuple[list[str], np.ndarray, int]], top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value`` and ``rank`` of the terms that each source uses most above its language."""
    schema = "lang string, source string, shard int, term string, n bigint, lang_n bigint"

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: dict[tuple[str, str], pd.DataFrame] = {}
        for batch in batches:
            for key, rows in batch.to_pandas().groupby(["lang", "source"], sort=False):
                bands[key] = _band(pd.concat([bands[key], rows]) if key in bands else rows, top)
        for rows in bands.values():
            yield pa.RecordBatch.from_pandas(rows, preserve_index=False)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return _band(rows, top)

    def rank(rows: pd.DataFrame) -> pd.DataFrame:
        rows = _band(rows, top)
        lang, source = rows["lang"].iloc[0], rows["source"].iloc[0]
        sources, total, kept = totals[lang]
        p = scaled_share(rows["n"].to_numpy(), total[sources.index(source)], kept)
        q = scaled_share(rows["lang_n"].to_numpy(), total.sum(), kept)
        scored = sorted((-v, t.encode(), t) for v, t, more in zip(difference(p, q).tolist(), rows["term"], p > q) if more)[:top]
        values = [(lang, source, t, -v, i) for i, (v, _, t) in enumerate(scored, 1)]
        return pd.DataFrame(values, columns=["lang", "source", "item", "value", "rank"])

    rows = terms.select("lang", "term", "lang_n", F.explode("by_source").alias("own"))
    rows = rows.select("lang", "own.source", (F.spark_partition_id() % MERGERS).alias("shard"), "term", "own.n", "lang_n")
    bands = rows.mapInArrow(narrow, schema).groupBy("lang", "source", "shard").applyInPandas(merge, schema)
    return bands.groupBy("lang", "source").applyInPandas(rank, "lang string, source string, item string, value bigint, rank int")


def audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (see the module's description)."""
    by_source = F.collect_list(F.struct("source", "n"))  # one entry for each source at most
    terms = count_terms(docs).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), by_source.alias("by_source"))
    terms = written(terms.where(F.col("docs") >= min_documents).drop("docs"))

    # The sources of the languages are few: the result has a row for each pair of them.
    groups = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    used = terms.select("lang", F.explode("by_source").alias("own")).groupBy("lang", "own.source").agg(F.sum("own.n").alias("total"))
    kept = {row["lang"]: row["count"] for row in terms.groupBy("lang").count().collect()}
    found: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.join(used, ["lang", "source"], "left").collect():
        found[row["lang"]][row["source"]] = row["total"] or 0
    totals = {lang: (list(t), np.array(list(t.values()), np.int64), kept.get(lang, 0)) for lang, t in found.items()}

    listed = [(lang, source) for lang, t in found.items() for source in t]
    own = docs.sparkSession.createDataFrame(listed, "lang string, source string")
    pairs = own.join(own.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(pair_differences(terms, totals), ["lang", "source", "item"], "left").fillna(0, "value")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", place.alias("rank"))
    leading = leading_terms(terms, totals, top)
    return pairs.unionByName(leading.withColumn("part", F.lit("term")))


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence of the sources of all documents."""
    return audit(read(spark, tables_dir, "documents"))
