"""Fingerprint documents by the terms that tell them apart.

The lexicon holds the terms that occur in at least ``RAREST`` and at most
``COMMONEST`` of the documents; others say too much about typing errors or
too little about the topic.  The lexicon is cut into random subsets, and each
subset's terms in a document are sorted and hashed.  An edit changes the
hashes of the subsets it touches only, so the share of equal hashes tells how
alike two documents are.

The longer a text is, the more subsets the lexicon is cut into, so that every
lexicon term counts and a subset still holds only a few terms of the text.
Each text also has the hashes for four times as many subsets, for comparison
with texts that are a little longer.

Everything is built-in functions.  A lexicon of up to ``BROADCAST_TERMS``
terms is broadcast; a larger one is joined by a shuffle.

Null text is empty text.  Rows with one ``doc_id`` count as one document with
the longest (then greatest) of their texts; rows without a ``doc_id`` are left
out.  A text without a lexicon term is fingerprinted whole, so only an equal
text is like it.  The last document is followed by the first, and a single
document by itself.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlens.llm.tables import read, written

RAREST = 1 / 1000
COMMONEST = 1 / 4
FEWEST_TERMS = 16  # the smallest number of subsets; a text has one to four distinct terms per subset, or fewer if short
BROADCAST_TERMS = 4_000_000  # eight bytes each
BLOCK_DOCUMENTS = 20_000  # neighbouring documents that one task holds at a time, in large tables
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # every ASCII character but letters and digits


def _terms(text: str) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(text), SEPARATORS, -1)), "")


def _term_hashes(text: str | None) -> Column:
    none = F.array().cast("array<bigint>")
    return F.coalesce(F.transform(_terms(text), lambda term: F.xxhash64(term)), none) if text else none


def lexicon(docs: DataFrame) -> DataFrame:
    """``term``: the hashes of the terms inside the document-frequency band."""
    total = docs.count()
    terms = docs.select(F.explode(_terms("text")).alias("term")).select(F.xxhash64("term").alias("term"))
    return terms.groupBy("term").count().where(F.col("count").between(max(2, RAREST * total), COMMONEST * total)).select("term")


def _level(terms: str) -> Column:
    return F.greatest(F.lit(0), F.floor(F.log(4.0, F.greatest(F.size(terms), F.lit(1)) / FEWEST_TERMS))).cast("int")


def _subset_hashes(own: str, bits: str) -> Column:
    """One 24-bit hash per subset that has terms in the sorted hashes ``own``; a subset is the terms that share their first ``bits`` bits."""
    subset = f"shiftright({{}}, 64 - ({bits}))"
    first = f"not ({subset.format('t')} <=> {subset.format(f'get({own}, i - 1)')})"
    starts = f"filter(transform({own}, (t, i) -> if({first}, i + 1, null)), i -> i is not null)"
    part = f"slice({own}, s, coalesce(get(starts, j + 1), size({own}) + 1) - s)"
    # The outer array gives the starts a name, so that they are found once and not once per subset.
    return F.expr(f"transform(array({starts}), starts -> transform(starts, (s, j) -> cast(xxhash64({part}) & 16777215 as int)))[0]")


def fingerprint(texts: DataFrame, terms: DataFrame, keys: list[str], edited: str | None = None) -> DataFrame:
    """``level``, ``hashes`` and ``fine`` for every row of ``texts``, with its other columns but ``text``.

    ``keys`` tell the rows apart.  At ``level`` n the lexicon is cut into 16 x 4^n subsets.  ``hashes`` has
    one number per subset with terms in the text, ``fine`` those of the next level.

    The column ``edited``, if named, holds an edited copy of each text, and becomes a struct of the same three
    for the copy.  Terms that a text shares with its copy are looked up and sorted once for both.
    """
    words = texts.withColumn("_own", _term_hashes("text")).withColumn("_copy", _term_hashes(edited))
    words = words.withColumn("level", _level("_own")).withColumn("_copy_level", _level("_copy")).withColumn("_gone", F.array_except("_own", "_copy"))
    # Terms that only the text has come first, then the shared ones, then those that only the copy has.
    every = F.array_distinct(F.concat("_gone", "_own", "_copy"))
    others = [c for c in words.columns if c not in (*keys, "text", edited, "_own", "_copy", "_gone")]
    # Only a text's first term carries the other columns, so that sorting the terms by text takes little room.
    words = words.select(
        *keys, *others, F.size("_gone").alias("_shared"), F.size("_own").alias("_new"), F.posexplode_outer(every).alias("_at", "_term")
    ).select(
        *keys,
        F.when(F.coalesce("_at", F.lit(0)) == 0, F.struct(*others)).alias("_others"),
        "_term",
        (F.col("_at") < F.col("_new")).alias("_in_text"),
        (F.col("_at") >= F.col("_shared")).alias("_in_copy"),
    )
    terms = terms.withColumnRenamed("term", "_known")
    terms = F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms
    known = words.join(terms, F.col("_term") == F.col("_known"), "left")
    known = known.where(F.col("_known").isNotNull() | F.col("_others").isNotNull())
    own, copy = (F.sort_array(F.collect_list(F.when(F.col(side), F.col("_known")))) for side in ("_in_text", "_in_copy"))
    grouped = known.groupBy(*keys).agg(F.max("_others").alias("_others"), own.alias("_own"), copy.alias("_copy"))
    grouped = grouped.select(*keys, "_others.*", "_own", "_copy")

    def hashes(side: str, level: str) -> list[Column]:
        return [_subset_hashes(side, f"4 + 2 * {level}").alias("hashes"), _subset_hashes(side, f"6 + 2 * {level}").alias("fine")]

    copies = [F.struct(F.col("_copy_level").alias("level"), *hashes("_copy", "_copy_level")).alias(edited)] if edited else []
    return grouped.select(*keys, *[c for c in others if c != "_copy_level"], *hashes("_own", "level"), *copies)


def likeness(one: str, other: str) -> Column:
    """The share of subsets with equal hashes, among those that the two documents have terms in (0 to 1).

    ``one`` and ``other`` are structs of ``level``, ``hashes``, ``fine`` and
    ``whole``.  Texts more than one level apart differ too much in length to be alike.
    """
    shift = F.col(f"{other}.level") - F.col(f"{one}.level")
    first = F.when(shift == 1, F.col(f"{one}.fine")).otherwise(F.col(f"{one}.hashes"))
    second = F.when(shift == -1, F.col(f"{other}.fine")).otherwise(F.col(f"{other}.hashes"))
    subsets = F.size(first) + F.size(second)
    near = F.when((F.abs(shift) <= 1) & (subsets > 0), 2 * F.size(F.array_intersect(first, second)) / subsets).otherwise(0.0)
    return F.when(F.col(f"{one}.whole") == F.col(f"{other}.whole"), 1.0).otherwise(F.least(near, F.lit(1.0)))


def _printed(name: str) -> Column:
    """A fingerprint as text: the level and six hex digits per hash, or the text's own hash."""
    digits = [F.array_join(F.transform(f"{name}.{part}", lambda h: F.lpad(F.hex(h), 6, "0")), "") for part in ("hashes", "fine")]
    none = F.size(f"{name}.hashes") == 0
    return F.when(none, F.concat(F.lit("="), F.hex(f"{name}.whole"))).otherwise(F.lower(F.concat_ws(":", f"{name}.level", *digits)))


def in_blocks(docs: DataFrame) -> DataFrame:
    """``block``, ``extra``, ``doc_id`` and ``text``: neighbours in the order of ``doc_id`` lie in one block, in one partition.

    Each block also has the document that follows its last one, as an ``extra`` row.
    """
    rows = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = rows.count()
    blocks = max(min(n // 100, 200), n // BLOCK_DOCUMENTS, 2)
    cuts = rows.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 1 / (4 * blocks)) or [0.0]
    # Any cuts will do, as long as blocks follow each other in the order of the ids.
    bounds = [-math.inf, *sorted(set(cuts)), math.inf]
    rows = Bucketizer(splits=bounds, inputCol="doc_id", outputCol="block").transform(rows).withColumn("block", F.col("block").cast("int"))
    firsts = rows.groupBy("block").agg(F.min("doc_id").alias("first"))
    before = F.coalesce(F.lag("block").over(Window.orderBy("block")), F.max("block").over(Window.partitionBy()))
    firsts = firsts.select("first", before.alias("before"))
    own, again = F.struct("block", F.lit(False).alias("extra")), F.struct(F.col("before").alias("block"), F.lit(True).alias("extra"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, again))
    placed = rows.join(F.broadcast(firsts), F.col("doc_id") == F.col("first"), "left").select(F.explode(places).alias("p"), "doc_id", "text")
    return placed.select("p.block", "p.extra", "doc_id", "text").repartition("block")


def edited(docs: DataFrame) -> DataFrame:
    """The documents of ``in_blocks`` with ``edited``: the text with its last quarter overwritten by the next one's start."""
    order = Window.partitionBy("block").orderBy("extra", "doc_id", F.desc("n_chars"), F.desc("text"))
    same = F.lag(F.struct("extra", "doc_id")).over(order) == F.struct("extra", "doc_id")
    rows = in_blocks(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    rows = rows.withColumn("_same", F.coalesce(same, F.lit(False))).where("not _same").drop("_same")
    rows = rows.withColumn("_next", F.lead("text").over(order))
    taken = "cast(n_chars div 4 as int)"
    changed = F.expr(f"concat(left(text, cast(n_chars as int) - {taken}), left(_next, {taken}))")
    return rows.withColumn("edited", F.when(~F.col("extra"), changed)).drop("_next")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, and compare it with that text and the next document.

    The texts are shuffled once, into blocks of neighbours; everything else happens inside the blocks.
    """
    terms = written(lexicon(docs.select("text")))
    place = ["block", "extra", "doc_id"]
    both = edited(docs).select(
        *place,
        "n_chars",
        "text",
        "edited",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.xxhash64("text").alias("whole"),
        F.xxhash64("edited").alias("edited_whole"),
    )
    found = fingerprint(both, terms, place, "edited").select(
        *place,
        "n_chars",
        "edited_sha256",
        F.struct("level", "hashes", "fine", "whole").alias("own"),
        F.struct("edited.*", F.col("edited_whole").alias("whole")).alias("changed"),
    )
    following = F.lead("own").over(Window.partitionBy("block").orderBy("extra", "doc_id"))
    return found.withColumn("following", following).where("not extra").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        _printed("own").alias("fingerprint"),
        _printed("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        likeness("own", "following").alias("near_next"),
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint the whole ``documents`` table."""
    return compare_with_edits(read(spark, tables_dir, "documents"))
