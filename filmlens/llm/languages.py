"""Identify the language of a text by its nearest centroid.

A text is a normalised TF-IDF vector of hashed letter n-grams.  Each language
has several centroids, because its texts differ in style.  The language of
the centroid with the highest cosine wins.  A text further from it than
almost all texts of that language were is marked as rejected: it is probably
written in a language that was never learned.

Document frequencies cover every training row.  The centroids are fitted to
``SAMPLE`` labelled rows, spread evenly over the languages.

Null texts and texts without a letter get ``und`` and score 0.  Rows without a
language label are scored but not learned from.  If no row has a label, every
text gets ``und``.  Ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.grams import WIDTH, gram_counts, in_groups
from filmlens.llm.tables import fold, read

SAMPLE = 6000
CENTROIDS = 4
ROUNDS = 12
REJECTED_SHARE = 0.002
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def _vectors(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(gram_counts(texts)) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def inverse_frequencies(train: DataFrame) -> np.ndarray:
    """The inverse document frequency of each hashed n-gram over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WIDTH + 1, np.int64)  # the last cell counts the texts
        for part in in_groups(batches):
            total[:-1] += (gram_counts(part.column(0).to_pylist()) > 0).sum(axis=0)
            total[-1] += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(WIDTH + 1), pa.int32()), pa.array(total)], ["cell", "n"])

    found = np.zeros(WIDTH + 1)
    for row in train.select("text").mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        found[row["cell"]] = row["n"]
    return np.log((found[-1] + 1) / (found[:-1] + 1)).astype(np.float32) + 0.05


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means; starts from texts that are far from each other."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(ROUNDS):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def fit(train: DataFrame) -> dict:
    """Weights, centroids, their languages and rejection limits, from columns ``doc_id``, ``text`` and ``lang``."""
    train = train.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    weights = inverse_frequencies(train)
    sizes = {row["lang"]: row["count"] for row in train.groupBy("lang").count().collect()}
    model = {"weights": weights, "centroids": np.zeros((0, WIDTH), np.float32), "langs": [], "limits": np.zeros(0)}
    if not sizes:
        return model
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, SAMPLE / len(sizes) / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_groups(batches):
            rows = _vectors(part.column(1).to_pylist(), weights).astype(np.float16)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "vector"])

    rows = train.where(draw < share).select("lang", "text").mapInArrow(encode, "lang string, vector binary").collect()
    by_lang: dict[str, list[np.ndarray]] = {}
    for row in sorted(rows):
        by_lang.setdefault(row["lang"], []).append(np.frombuffer(row["vector"], np.float16))
    centroids, limits = [], []
    for lang in sorted(by_lang):
        vectors = np.stack(by_lang[lang]).astype(np.float32)
        found = _cluster(vectors, CENTROIDS)
        centroids.append(found)
        model["langs"] += [lang] * len(found)
        limits += [float(np.quantile((vectors @ found.T).max(axis=1), REJECTED_SHARE))] * len(found)
    return model | {"centroids": np.concatenate(centroids), "limits": np.array(limits)}


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` of every row of ``docs``."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, langs, limits = model["centroids"], np.array([*model["langs"], UNKNOWN], object), model["limits"]
        for part in in_groups(batches):
            texts = part.column(1).to_pylist()
            cosines = np.c_[_vectors(texts, model["weights"]) @ centroids.T, np.full(len(texts), -1.0)]
            best = cosines.argmax(axis=1)
            best[[not (t and LETTER.search(t)) for t in texts]] = len(langs) - 1
            score = np.clip(cosines[np.arange(len(texts)), best], 0, 1)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(langs[best], pa.string()),
                    pa.array(score.astype(float)),
                    pa.array(score < np.r_[limits, 2.0][best]),
                ],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double, rejected boolean")


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of the rows is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    found = identify(docs, fit(docs.where(~held_out).select("doc_id", "text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
