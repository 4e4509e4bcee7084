"""Score texts with a hidden Markov language model.

A text is its words in lower case (A to Z) and one end token.  Hidden states,
such as a language or a style, emit word classes: a frequent word is a class
of its own, and other words share a class by their last letters.  A word's
probability within its class comes from its exact count in the corpus.

Training counts every word of the training texts, then repeats Baum-Welch
passes over all of them: each partition sums its expected counts, and Spark
adds the partitions up.  Forward and backward passes run over whole texts.
The first pass starts from a model fitted to a small sample: windows of
``WINDOW`` words of all training texts.
Scoring runs the scaled forward recursion over whole texts, which gives
their exact likelihood under the model.

Vocabularies grow with the corpus, so the counts of rare words are joined,
not broadcast.  Words with at least ``HEAD_SHARE`` of all tokens are looked up
in the tasks; there can be no more than 1 / ``HEAD_SHARE`` of them.

Null text is empty text: only the end token.  Every row gives one row,
repeated rows included.  With nothing to train on, the model is uniform.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlens.llm.grams import in_groups
from filmlens.llm.tables import fold, read, written

STATES = 10
PASSES = 4
HEAD_SHARE = 1e-6
OWN_CLASS_SHARE = 1 / 4000
ENDINGS = 1024
WINDOW = 1024
START_WINDOWS = 2000  # about
START_ROUNDS = 20
STEPS_HELD = 1024  # words of each text whose states are in memory at a time
END = b""  # no word is empty
COUNTED_AT_ONCE = 500_000


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """``token`` and its count ``n`` over all rows, end tokens included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["token", "n"])
            counts.clear()
            return batch

        for part in in_groups(batches):
            for text in part.column(0).to_pylist():
                counts.update(words(text))
            counts[END] += part.num_rows
            if len(counts) > COUNTED_AT_ONCE:
                yield flush()
        yield flush()

    return texts.select("text").mapInArrow(count, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """Frequent words with their classes and counts, and the totals of every class."""

    tokens: list[bytes]
    counts: np.ndarray
    own: int  # the first words, by count, are classes of their own; the end token is class 0
    total: int
    distinct: int
    class_total: np.ndarray
    class_distinct: np.ndarray

    @property
    def classes(self) -> int:
        return self.own + ENDINGS


def make_lexicon(counts: DataFrame) -> Lexicon:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = {bytes(r["token"]): r["n"] for r in counts.where((F.col("n") >= HEAD_SHARE * total) | (F.length("token") == 0)).collect()}
    end = head.pop(END, 0)
    ranked = sorted(head.items(), key=lambda x: (-x[1], x[0]))
    tokens, numbers = [END, *(t for t, _ in ranked)], np.array([end, *(n for _, n in ranked)], np.int64)
    own = 1 + int((numbers[1:] >= OWN_CLASS_SHARE * total).sum())
    shared = counts.where((F.length("token") > 0) & (F.col("n") < OWN_CLASS_SHARE * total))
    ending = F.crc32(F.expr("substring(token, greatest(length(token) - 2, 1), 3)")) % ENDINGS
    class_total, class_distinct = np.r_[numbers[:own], np.zeros(ENDINGS, np.int64)], np.r_[np.zeros(own + ENDINGS, np.int64)]
    for row in shared.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        class_total[own + row["ending"]], class_distinct[own + row["ending"]] = row["n"], row["v"]
    return Lexicon(tokens, numbers, own, total, distinct, class_total, class_distinct)


def encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Texts as class numbers, with what the frequent words add to the scores and the rare words themselves.

    ``head_log`` sums log10(count + 1) over frequent words, ``own_log`` over
    words that are classes of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {t: i for i, t in enumerate(lexicon.tokens)}.get
        logs = np.log10(lexicon.counts + 1.0)
        own = lexicon.own
        class_of = np.array([i if i < own else own + crc32(t[-3:]) % ENDINGS for i, t in enumerate(lexicon.tokens)], np.uint16)
        for part in in_groups(batches):
            columns: list[list] = [[] for _ in range(6)]
            for text in part.column(1).to_pylist():
                tokens = words(text)
                tokens.append(END)
                at = np.fromiter(map(place, tokens, repeat(-1)), np.int64, len(tokens))
                classes = class_of[at]
                rare = np.flatnonzero(at < 0).tolist()
                tail = [tokens[i] for i in rare]
                classes[rare] = [own + crc32(t[-3:]) % ENDINGS for t in tail]
                frequent = at[at >= 0]
                for column, value in zip(
                    columns,
                    (
                        len(tokens),
                        int((lexicon.counts[frequent] > 0).sum()),
                        float(logs[frequent].sum()),
                        float(logs[frequent[frequent < own]].sum()),
                        classes.tobytes(),
                        tail,
                    ),
                ):
                    column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary())]
            names = ["n_tokens", "head_known", "head_log", "own_log", "classes", "tail"]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), *map(pa.array, columns, kinds)], ["doc_id", "held_out", *names]
            )

    rows = docs.select(F.col("doc_id").cast("bigint"), "text", "held_out")
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, head_known bigint, head_log double, own_log double, classes binary, tail array<binary>"
    return rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())


@dataclass
class Markov:
    """Start, transition and emission probabilities; emissions have a row per class."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class Batch:
    """Sequences of classes, longest first, so that those still running at a step are the first ones."""

    def __init__(self, sequences: list[np.ndarray]):
        self.order = np.argsort([-len(s) for s in sequences], kind="stable")
        self.flat = np.concatenate([sequences[i] for i in self.order]).astype(np.int64)
        self.lengths = np.array([len(sequences[i]) for i in self.order])
        self.starts = np.r_[0, np.cumsum(self.lengths)[:-1]]
        self.running = np.searchsorted(-self.lengths, -np.arange(self.lengths[0]), side="left")

    def log_likelihood(self, model: Markov) -> np.ndarray:
        """log10 of each sequence's probability, in the order given."""
        state = np.repeat(model.start[None, :], len(self.lengths), axis=0)
        logs = np.zeros(len(self.lengths))
        for t, n in enumerate(self.running):
            state = (state[:n] @ model.move if t else state) * model.emit[self.flat[self.starts[:n] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            logs[:n] += np.log10(scale)
        out = np.empty(len(logs))
        out[self.order] = logs
        return out

    def expected_counts(self, model: Markov, held: int = STEPS_HELD) -> np.ndarray:
        """Expected emissions (a row per class), then transitions, then starts, by forward and backward passes.

        The states of ``held`` steps are in memory at a time.  For longer texts, a first forward pass keeps the
        states that enter each stretch of steps, and each stretch runs forward again before its backward pass.
        """
        k, steps = len(model.start), len(self.running)
        state = np.repeat(model.start[None, :], len(self.lengths), axis=0)
        entering = [state]
        for t, n in enumerate(self.running[: (steps - 1) // held * held]):
            state = (state[:n] @ model.move if t else state) * model.emit[self.flat[self.starts[:n] + t]]
            state /= state.sum(axis=1)[:, None]
            if (t + 1) % held == 0:
                entering.append(state)
        emitted, moves, back = np.zeros((k, len(model.emit))), np.zeros((k, k)), np.ascontiguousarray(model.move.T)
        backward = np.ones((len(self.lengths), k), np.float32)
        for stretch in range(len(entering) - 1, -1, -1):
            running = self.running[stretch * held : (stretch + 1) * held]
            at = np.r_[0, np.cumsum(running)]
            seen = np.concatenate([self.flat[self.starts[:n] + stretch * held + t] for t, n in enumerate(running)])
            ahead, forward, scales = model.emit[seen], np.empty((at[-1], k), np.float32), np.empty((at[-1], 1), np.float32)
            state = entering[stretch]
            for t, n in enumerate(running):
                own = slice(at[t], at[t + 1])
                state = (state[:n] @ model.move if stretch or t else state) * ahead[own]
                scales[own] = scale = state.sum(axis=1, keepdims=True)
                state /= scale
                forward[own] = state
            ahead /= scales
            behind = np.empty_like(forward)
            for t in range(len(running) - 1, -1, -1):
                n, own = running[t], slice(at[t], at[t + 1])
                behind[own] = backward[:n]
                ahead[own] *= backward[:n]
                if stretch or t:
                    backward[:n] = ahead[own] @ back
            # Every word but a text's first: its place is that of the word before, a step earlier.
            earlier = np.arange(at[1], at[-1]) - np.repeat(running[:-1], running[1:])
            moves += forward[earlier].T @ ahead[at[1] :]
            if stretch:
                moves += entering[stretch][: running[0]].T @ ahead[: at[1]]
            forward *= behind
            emitted += [np.bincount(seen, forward[:, s], minlength=len(model.emit)) for s in range(k)]
        return np.vstack([emitted.T, moves * model.move, forward[: len(self.lengths)].sum(axis=0)])


def batches_of(sequences: Iterator[np.ndarray], size: int = 300_000, long_size: int = 1_200_000) -> Iterator[Batch]:
    """Batches with about ``size`` tokens each, or ``long_size`` for sequences beyond ``STEPS_HELD`` tokens.

    A batch takes as many steps as its longest sequence, so long ones share the steps of few batches.
    """
    groups: dict[bool, list[np.ndarray]] = {False: [], True: []}
    waiting = {False: 0, True: 0}
    for sequence in sequences:
        long = len(sequence) > STEPS_HELD
        groups[long].append(sequence)
        waiting[long] += len(sequence)
        if waiting[long] >= (long_size if long else size):
            yield Batch(groups[long])
            groups[long], waiting[long] = [], 0
    yield from (Batch(group) for group in groups.values() if group)


def model_from(counts: np.ndarray, frequency: np.ndarray) -> Markov:
    """The most likely model for expected counts; the classes' frequencies smooth the emissions."""
    k = counts.shape[1]
    emitted, moves, start = counts[: -k - 1] + 20 * frequency[:, None], counts[-k - 1 : -1] + 0.1, counts[-1] + 0.1
    return Markov(
        (start / start.sum()).astype(np.float32),
        (moves / moves.sum(axis=1, keepdims=True)).astype(np.float32),
        (emitted / emitted.sum(axis=0)).astype(np.float32),
    )


def train(encoded: DataFrame, lexicon: Lexicon) -> Markov:
    """Baum-Welch over all rows of ``encoded`` that aren't held out."""
    rows = encoded.where(~F.col("held_out"))
    frequency = (lexicon.class_total + 0.5) / (lexicon.class_total + 0.5).sum()
    # The starting point: a few passes over a sample, from random emissions.
    last = F.expr(f"(n_tokens - 1) div {WINDOW}")
    total = rows.agg(F.sum(last + 1)).first()[0] or 0
    limit = int(min(1.0, START_WINDOWS / max(total, 1)) * (1 << 30))
    drawn = F.filter(F.sequence(F.lit(0).cast("bigint"), last), lambda i: F.pmod(F.xxhash64("doc_id", "row", i), F.lit(1 << 30)) < limit)
    window = F.expr(f"substring(classes, cast(1 + {2 * WINDOW} * at as int), {2 * WINDOW})")  # two bytes a class
    sample = rows.withColumn("at", F.explode(drawn)).orderBy("doc_id", "row", "at").select(window.alias("classes")).collect()
    random = np.random.default_rng(11)
    emit = frequency[:, None] * np.exp(random.normal(0, 1, (lexicon.classes, STATES)))
    stay = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
    model = Markov(np.full(STATES, 1 / STATES, np.float32), stay.astype(np.float32), (emit / emit.sum(axis=0)).astype(np.float32))
    start = [np.frombuffer(r["classes"], np.uint16) for r in sample]
    for _ in range(START_ROUNDS if start else 0):
        model = model_from(sum(b.expected_counts(model) for b in batches_of(iter(start))), frequency)

    def expect(model: Markov):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sequences = (np.frombuffer(c, np.uint16) for b in batches for c in b.column(0).to_pylist())
            total = np.zeros((len(model.emit) + STATES + 1, STATES))
            for batch in batches_of(sequences):
                total += batch.expected_counts(model)
            cells = np.flatnonzero(total > 1e-6)
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total.ravel()[cells])], ["cell", "n"])

        return run

    for _ in range(PASSES if total else 0):
        summed = rows.select("classes").mapInArrow(expect(model), "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros((lexicon.classes + STATES + 1) * STATES)
        counts[summed["cell"].to_numpy()] = summed["n"].to_numpy()
        model = model_from(counts.reshape(-1, STATES), frequency)
    return model


def score(encoded: DataFrame, counts: DataFrame, lexicon: Lexicon, model: Markov) -> DataFrame:
    """The unigram and the hidden Markov score of every row of ``encoded``."""
    within = np.log10(lexicon.class_total + lexicon.class_distinct + 1.0)
    within[: lexicon.own] = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = [np.frombuffer(c, np.uint16) for c in batch.column(0).to_pylist()]
            if sequences:
                scores = Batch(sequences).log_likelihood(model) - [within[s].sum() for s in sequences]
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores)], [*batch.schema.names[1:], "chain"])

    kept = ["row", "doc_id", "held_out", "n_tokens", "head_known", "head_log", "own_log"]
    chained = encoded.select("classes", *kept).mapInArrow(run, encoded.select(*kept).withColumn("chain", F.lit(0.0)).schema)
    rare = encoded.select("row", F.explode("tail").alias("token")).join(counts, "token")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_log"))
    every_log = F.col("head_log") + F.coalesce("rare_log", F.lit(0.0))
    return chained.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("head_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.total).cast("bigint").alias("train_tokens"),
        (every_log - F.col("n_tokens") * float(np.log10(lexicon.total + lexicon.distinct + 1))).alias("base_score"),
        (F.col("chain") + every_log - F.col("own_log")).alias("score"),
    )


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on the rows of ``docs`` (``doc_id``, ``text``, ``held_out``) that aren't held out, and score all rows."""
    counts = written(count_words(docs.where(~F.col("held_out"))))
    lexicon = make_lexicon(counts)
    encoded = written(encode(docs, lexicon))
    return score(encoded, counts, lexicon, train(encoded, lexicon))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a seventh of the rows is held out from training."""
    docs = read(spark, tables_dir, "documents")
    return score_texts(docs.select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out")))
