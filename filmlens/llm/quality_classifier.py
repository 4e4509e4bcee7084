"""Score a document's quality from its passages, by attention.

A document is a bag of passages, and only the bag has a label.  Each passage
is encoded by how characters of different kinds follow each other and by its
share of distinct words.  A gated attention layer learns from the document labels which passages matter, and
the weighted mean of the encoded passages gives the document's score.

The model is fitted to at most ``SAMPLE`` labelled documents, which have at
most ``SAMPLE_PASSAGES`` passages together.  It reads all of their passages;
a document too long for what is left of this bound isn't learned from.
Scoring reads every passage of every document.

Null and empty texts are one empty passage and get a score like any other.
Rows whose label is null aren't learned from.  Without any label all scores
are 0.5.  Every row gives one row, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.grams import in_groups
from filmlens.llm.tables import fold, read

SAMPLE = 6000
SAMPLE_PASSAGES = 80_000
PASSAGE = 512  # bytes
AT_ONCE = 1024  # passages whose bytes are counted at a time
HIDDEN = 16
EPOCHS = 30
DOCUMENTS_A_STEP = 128
RATE = 0.01
ACCEPTED = 0.3

KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,", b"!?", b"'\"()-:;", b"|"]
KIND = np.full(256, len(KINDS), np.int64)  # other ASCII: symbols and control characters
for _i, _kind in enumerate(KINDS):
    KIND[list(_kind)] = _i
KIND[128:] = 0  # letters outside ASCII, for the most part
N_KINDS = len(KINDS) + 1
PAIRS = N_KINDS * N_KINDS
FEATURES = PAIRS + 2


def encode_passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The features of every passage of every text, and the number of passages of each text."""
    data = [(t or "").encode() for t in texts]
    sizes = np.array([max(1, -(-len(d) // PASSAGE)) for d in data])
    out, distinct = [], []
    for d, n in zip(data, sizes):
        for start in range(0, n * PASSAGE, PASSAGE):
            words = d[start : start + PASSAGE].split()
            distinct.append(len(set(words)) / max(len(words), 1))
        for first in range(0, n, AT_ONCE):
            passages = min(n - first, AT_ONCE)
            kinds = KIND[np.frombuffer(d[first * PASSAGE : (first + passages) * PASSAGE + 1], np.uint8)]
            cells = kinds[:-1] * N_KINDS + kinds[1:]
            cells += np.arange(len(cells)) // PASSAGE * PAIRS
            out.append(np.bincount(cells, minlength=passages * PAIRS).reshape(passages, -1).astype(np.float32))
    counts = np.concatenate(out)
    total = counts.sum(axis=1, keepdims=True)
    return np.hstack([np.sqrt(counts / np.maximum(total, 1)), total / PASSAGE, np.array(distinct, np.float32)[:, None]]), sizes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(model: dict, passages: np.ndarray, sizes: np.ndarray) -> dict:
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    hidden = np.tanh(passages @ model["encode"] + model["encode_bias"])
    signal, gate = np.tanh(hidden @ model["signal"]), _sigmoid(hidden @ model["gate"])
    weight = (signal * gate) @ model["attend"]
    weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), sizes))
    weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
    bag = np.add.reduceat(hidden * weight[:, None], starts)
    return {
        "hidden": hidden, "signal": signal, "gate": gate, "weight": weight, "bag": bag,
        "score": _sigmoid(bag @ model["judge"] + model["judge_bias"]),
    }


def _gradients(model: dict, passages: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict:
    """The gradient of the mean log loss, for each part of the model."""
    x = _forward(model, passages, sizes)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    error = (x["score"] - labels) / len(labels)
    to_bag = np.repeat(error[:, None] * model["judge"], sizes, axis=0)
    to_weight = (to_bag * x["hidden"]).sum(axis=1)
    mean = np.add.reduceat(to_weight * x["weight"], starts)
    to_logit = x["weight"] * (to_weight - np.repeat(mean, sizes))
    to_signal = to_logit[:, None] * model["attend"] * x["gate"] * (1 - x["signal"] ** 2)
    to_gate = to_logit[:, None] * model["attend"] * x["signal"] * x["gate"] * (1 - x["gate"])
    to_hidden = to_bag * x["weight"][:, None] + to_signal @ model["signal"].T + to_gate @ model["gate"].T
    to_hidden *= 1 - x["hidden"] ** 2
    return {
        "encode": passages.T @ to_hidden,
        "encode_bias": to_hidden.sum(axis=0),
        "signal": x["hidden"].T @ to_signal,
        "gate": x["hidden"].T @ to_gate,
        "attend": (x["signal"] * x["gate"]).T @ to_logit,
        "judge": x["bag"].T @ error,
        "judge_bias": error.sum(),
    }


def train(bags: list[np.ndarray], labels: np.ndarray) -> dict:
    """Fit the attention model to passages of documents with labels 0 and 1, by Adam."""
    random = np.random.default_rng(7)
    shapes = {
        "encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "signal": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
        "attend": (HIDDEN,), "judge": (HIDDEN,), "judge_bias": (),
    }
    model = {k: random.normal(0, 0.3, s) * (not k.endswith("bias")) for k, s in shapes.items()}
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    step = 0
    for epoch in range(EPOCHS if len(bags) else 0):
        order = random.permutation(len(bags))
        for at in range(0, len(order), DOCUMENTS_A_STEP):
            chosen = order[at : at + DOCUMENTS_A_STEP]
            parts = [bags[i] for i in chosen]
            slope = _gradients(model, np.concatenate(parts), np.array([len(p) for p in parts]), labels[chosen])
            step += 1
            for k, g in slope.items():
                g = g + 1e-4 * model[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                fall = RATE * (1 - epoch / EPOCHS) * first[k] / (1 - 0.9**step)
                model[k] = model[k] - fall / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    if not len(bags):
        model = {k: v * 0 for k, v in model.items()}
    return {k: np.asarray(v, np.float32) for k, v in model.items()}


def fit(docs: DataFrame, labels: DataFrame) -> dict:
    """Fit the model to documents (``doc_id``, ``text``) with a label (``doc_id``, ``quality``)."""
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE)
    passages = F.greatest(F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / PASSAGE), F.lit(1)).alias("passages")
    sizes = docs.select("doc_id", passages).join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.sum("passages").alias("passages"))
    learned, left = [], SAMPLE_PASSAGES
    for row in sizes.orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        if row["passages"] <= left:
            learned.append((row["doc_id"],))
            left -= row["passages"]
    chosen = chosen.join(F.broadcast(docs.sparkSession.createDataFrame(learned, "doc_id bigint")), "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_groups(batches):
            bags = [encode_passages([text])[0].astype(np.float16).tobytes() for text in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(bags, pa.binary())], ["doc_id", "label", "bag"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    found = sorted(rows.mapInArrow(encode, "doc_id bigint, label double, bag binary").collect())
    bags = [np.frombuffer(r["bag"], np.float16).astype(np.float32).reshape(-1, FEATURES) for r in found]
    return train(bags, np.array([r["label"] for r in found]))


def score(docs: DataFrame, model: dict) -> DataFrame:
    """All columns of ``docs`` with ``quality_score`` (0 to 1) added, replacing a column of that name."""
    docs = docs.drop("quality_score")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_groups(batches):
            passages, sizes = encode_passages(part.column(at).to_pylist())
            scores = _forward(model, passages, sizes)["score"].astype(float)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, "quality_score"])

    return docs.mapInArrow(run, docs.withColumn("quality_score", F.lit(0.0)).schema)


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the labelled rows is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    model = fit(docs, read(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"),
    )
