"""Quality rules judged together with the host that a document comes from.

Every document is measured with built-in functions only.  A document that
fails a base rule (too short, or mostly repeated wording) is rejected.  The
softer style rules misfire on some hosts, so a host's record decides what a
failure means there.  The failure rate of each host is shrunk towards the
rate of all hosts by a beta prior fitted to the hosts' rates, which keeps a
host with few documents from being judged by chance:

* a *blocked* host (shrunk rate at least ``BLOCKED_RATE``) loses every document;
* at a *trusted* host (shrunk rate at most ``TRUSTED_RATE``) a style failure is forgiven;
* at any other host a document that fails a style rule is rejected.

Null or empty text has no words and fails the base rules.  Documents without
a host count as one host.  Repeated rows are measured and returned each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.tables import WORD_SPACE, read, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Style rules, as shares of a document's words (symbols) or lines (repeated lines).
MAX_SYMBOLS_PER_WORD = 0.2
MAX_REPEATED_LINES = 0.5
MAX_CAPITALS = 0.5
BLOCKED_RATE = 0.8
TRUSTED_RATE = 0.01

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a 3-word window that the text holds at least twice.

    Each window becomes one long: its hash above, its position in the low
    bits.  Sorting puts equal windows side by side without comparing pairs,
    and the union of the repeated windows' spans is the number of words.
    """
    repeated = """
        transform(
            filter(_sorted, (x, i) -> shiftright(x, _bits) = shiftright(get(_sorted, i - 1), _bits)
                or shiftright(x, _bits) = shiftright(get(_sorted, i + 1), _bits)),
            x -> x & (shiftleft(1L, _bits) - 1))"""
    return (
        docs.withColumn("_bits", F.length(F.bin(F.size("_words").cast("bigint"))))
        .withColumn("_starts", F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))))
        .withColumn("_windows", F.expr("transform(_starts, (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2)))"))
        # Most texts repeat no window; only the others are sorted.
        .withColumn("_again", F.size(F.array_distinct("_windows")) < F.size("_windows"))
        .withColumn(
            "_sorted",
            F.when(F.col("_again"), F.sort_array(F.expr("transform(_windows, (h, i) -> shiftleft(h, _bits) | i)"))),
        )
        .withColumn("_repeated", F.when(F.col("_again"), F.sort_array(F.expr(repeated))))
        .withColumn(
            "n_repeat_words",
            F.expr(
                "coalesce(aggregate(transform(_repeated, (p, i) -> least(3L, p - coalesce(get(_repeated, i - 1), p - 3))),"
                " 0L, (total, gained) -> total + gained), 0L)"
            ),
        )
        .drop("_bits", "_starts", "_windows", "_again", "_sorted", "_repeated")
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the measures of every row; the text itself is left behind."""
    lines = F.filter(F.split("_text", "\n", -1), lambda x: F.length(F.trim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    rows = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.withColumn("_words", F.array_remove(F.split("_text", WORD_SPACE, -1), "")).withColumn("_lines", lines)
    rows = _repeated_words(rows)
    without = lambda pattern: F.length("_text") - F.length(F.regexp_replace("_text", pattern, ""))
    return rows.select(
        "doc_id",
        "source",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        without(r"[#*$%&|<>]+").cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("_lines").cast("bigint").alias("n_lines"),
        without(r"\p{Lu}+").cast("bigint").alias("n_capitals"),
    )


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def style_failed() -> Column:
    return (
        (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines"))
        | (F.col("n_capitals") > MAX_CAPITALS * F.col("word_chars"))
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """``source``, ``host_rate``: each host's failure rate, shrunk by an empirical beta prior.

    The prior's strength comes from the hosts' rates by the method of
    moments.  Hosts that agree as closely as chance allows get a strong prior.
    """
    hosts = measured.groupBy("source").agg(
        F.count("*").alias("n"), F.sum((base_failed() | style_failed()).cast("bigint")).alias("failed")
    )
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"),
        F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("n")).alias("noise"),
    ).first()
    mean = prior["mean"] or 0.0
    chance = mean * (1 - mean)
    between = max((prior["spread"] or 0.0) - chance * (prior["noise"] or 0.0), chance / 1000, 1e-9)
    strength = max(chance / between - 1, 0.0)
    return hosts.select("source", ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))


def judge(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the measures, ``base_failed``, ``kept`` and ``host_rate``."""
    measured = written(measure(docs))
    rates = host_rates(measured).withColumnRenamed("source", "_host")
    joined = measured.join(rates, F.col("source").eqNullSafe(F.col("_host")), "left")
    verdict = (F.col("host_rate") < BLOCKED_RATE) & (~style_failed() | (F.col("host_rate") <= TRUSTED_RATE))
    return joined.select(
        "doc_id", *MEASURES, base_failed().alias("base_failed"), (~base_failed() & verdict).alias("kept"), "host_rate"
    )


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    return judge(read(spark, tables_dir, "documents"))
