"""Mix documents so that each domain's share of tokens meets a target.

A document may belong to several domains in part.  A naive Bayes classifier
learned from the labelled rows gives each document a posterior over domains.
The operator then looks for a rate for each document, at least 0, so that the
expected tokens per domain, the sum of rate x tokens x posterior, meet the
targets.  It solves this least-squares problem by projected gradient: a pass
over a narrow table sums the expected tokens, and every document moves its own
rate against the error of its domains.  Rates start at 1, so documents
change no more than the targets ask for.

A rate of 2 means that a document is read twice, 0.5 that every second such
document is read.  Null or empty texts have no tokens and keep rate 1.
Targets of domains without any mass can't be met and are left out.  Without
labelled rows all rates stay 1.  Repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.grams import WIDTH, gram_counts, in_groups
from filmlens.llm.tables import read, unused, written

# Neighbouring n-grams repeat each other's evidence, so a text counts as this many at most.
EVIDENCE = 60
TOLERANCE = 1e-4
MAX_ROUNDS = 60
ROUNDS_PER_TABLE = 10


def domain_profiles(labelled: DataFrame, domain: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Domains in order, their log priors and the log likelihood of each n-gram, from all labelled rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in in_groups(batches):
            names = np.array(part.column(0).to_pylist(), object)
            grams = gram_counts(part.column(1).to_pylist())
            for name in set(names):
                total = totals.setdefault(name, np.zeros(WIDTH + 1))
                total[:-1] += grams[names == name].sum(axis=0)
                total[-1] += (names == name).sum()
        for name, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (WIDTH + 1)), pa.array(range(WIDTH + 1), pa.int32()), pa.array(total)], ["name", "cell", "n"]
            )

    rows = labelled.select(F.col(domain).cast("string").alias("name"), "text").where("name is not null and text is not null")
    counted = rows.mapInArrow(count, "name string, cell int, n double").groupBy("name", "cell").agg(F.sum("n").alias("n")).collect()
    names = sorted({row["name"] for row in counted})
    table = np.zeros((len(names), WIDTH + 1))
    for row in counted:
        table[names.index(row["name"]), row["cell"]] = row["n"]
    likelihood = np.log((table[:, :-1] + 1) / (table[:, :-1] + 1).sum(axis=1, keepdims=True))
    return names, np.log(table[:, -1] / max(table[:, -1].sum(), 1)), likelihood


def domain_posteriors(docs: DataFrame, priors: np.ndarray, likelihood: np.ndarray) -> DataFrame:
    """``doc_id``, ``tokens`` (words) and ``posterior`` (one share for each domain) of every row."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_groups(batches):
            texts = part.column(1).to_pylist()
            grams = gram_counts(texts)
            n = grams.sum(axis=1, keepdims=True)
            logs = grams @ likelihood.T.astype(np.float32) / np.maximum(n, 1) * np.minimum(n, EVIDENCE) + priors
            shares = np.exp(logs - logs.max(axis=1, keepdims=True))
            shares /= shares.sum(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len((t or "").encode().split()) for t in texts], pa.int64()),
                    pa.array(shares.tolist(), pa.list_(pa.float64())),
                ],
                ["doc_id", "tokens", "posterior"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(score, "doc_id bigint, tokens bigint, posterior array<double>")


def fit_rates(members: DataFrame, targets: list[float]) -> DataFrame:
    """Add ``rate`` to rows of ``tokens`` and ``posterior`` so that expected tokens meet the target shares.

    Each document's step is divided by its tokens, which scales the problem:
    the step of a domain then is its error relative to its mass.
    """
    shares = np.array(targets, float)
    rated = members.withColumn("rate", F.lit(1.0))
    expected = [F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[k]).alias(str(k)) for k in range(len(shares))]
    mass = None
    for step in range(1, MAX_ROUNDS + 1):
        now = np.array([x or 0.0 for x in rated.agg(*expected).first()])
        if mass is None:
            mass = now
            shares = np.where(mass > 0, shares, 0)
            if not shares.sum():
                return rated
            wanted = shares / shares.sum() * mass.sum()
        error = now - wanted
        if np.abs(error).max() <= TOLERANCE * mass.sum():
            break
        move = [float(x) for x in error / np.maximum(mass, 1e-9)]
        gradient = sum((F.col("posterior")[k] * x for k, x in enumerate(move)), F.lit(0.0))
        rated = rated.withColumn("rate", F.when(F.col("tokens") > 0, F.greatest(F.lit(0.0), F.col("rate") - gradient)).otherwise(1.0))
        if step % ROUNDS_PER_TABLE == 0:
            rated = written(rated)
    return rated


def mix(docs: DataFrame, labelled: DataFrame, domain: str, targets: dict[str, float] | None = None, flatten: float = 0.0) -> DataFrame:
    """``doc_id``, ``tokens``, ``domain``, ``posterior`` and ``rate`` of every row of ``docs``.

    ``labelled`` holds texts whose ``domain`` column is known.  ``targets``
    gives each domain's share of tokens.  Without it, the domains' present
    shares to the power ``flatten`` are the targets (0: equal, 1: unchanged).
    """
    names, priors, likelihood = domain_profiles(labelled, domain)
    if not names:
        names, priors, likelihood = [""], np.zeros(1), np.zeros((1, WIDTH))
    members = written(domain_posteriors(docs, priors, likelihood))
    if targets is None:
        present = members.agg(*[F.sum(F.col("tokens") * F.col("posterior")[k]).alias(str(k)) for k in range(len(names))]).first()
        weights = [(x or 0.0) ** flatten if x else 0.0 for x in present]
    else:
        weights = [targets.get(name, 0.0) for name in names]
    likeliest = F.array(*map(F.lit, names))[F.array_position("posterior", F.array_max("posterior")).cast("int") - 1]
    return fit_rates(members, weights).select("doc_id", "tokens", likeliest.alias("domain"), "posterior", "rate")


def mix_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that give every language the same share of the corpus's tokens."""
    docs = read(spark, tables_dir, "documents")
    return mix(docs, docs, "lang")


def thin(docs: DataFrame, labelled: DataFrame, domain: str, flatten: float) -> DataFrame:
    """The rows of ``docs`` that a mix keeps when no document may be repeated.

    A row stays if a hash of its id and text falls below its rate, so a rerun keeps the same rows.  Rows with a
    rate of 1 or more always stay: a rare domain keeps what it has, and the others aren't thinned for its sake.
    Each row has a rate of its own, with a missing or repeated id too; equal rows go or stay together.
    """
    row = unused(docs, "row")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()))
    rates = mix(rows.select(F.col(row).alias("doc_id"), "text"), labelled, domain, flatten=flatten)
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    drawn = rows.select(row, draw.alias("draw"))
    dropped = rates.select(F.col("doc_id").alias(row), "rate").join(drawn, row).where("draw >= rate").select(row)
    return rows.join(dropped, row, "left_anti").select(docs.columns)
