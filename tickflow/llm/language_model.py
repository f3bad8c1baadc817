"""Scoring texts with a hidden Markov language model over word classes.

Frequent words are classes of their own; other words share classes by their
endings. Hidden states emit classes, and within its class a word is as likely
as it is frequent in the training texts. So the model's tables are bounded
while the word counts cover the whole vocabulary.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import materialize
from tickflow.sources.files import read_landed

END = b""  # the token that closes every text; no word is empty
FREQUENT_WORDS = 100_000  # looked up in each task; all others are joined
OWN_CLASSES = 4000
ENDING_CLASSES = 1024
CLASSES = OWN_CLASSES + ENDING_CLASSES
STATES = 8
FIRST_SHARES = (64, 8)  # training sets out on one text in 64, then in 8, and ends on all
LEAST_GAIN = 0.001  # natural log likelihood per token that one more training step must bring
SEGMENT_TOKENS = 256
BATCH_TOKENS = 400_000
COUNTED_WORDS = 400_000
SMOOTHING = 0.01


def text_tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end."""
    return [*(text or "").encode().lower().split(), END]


def ending_class(word: bytes) -> int:
    return OWN_CLASSES + zlib.crc32(word[-3:]) % ENDING_CLASSES


@dataclass
class HiddenMarkovModel:
    start: np.ndarray  # (states,)
    move: np.ndarray  # (states, states)
    emit: np.ndarray  # (classes, states): chance of the class in each state

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> HiddenMarkovModel:
        """Shares of the counts, none of them zero."""
        start, move, emit = start + SMOOTHING, move + SMOOTHING, emit + SMOOTHING
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def forward(self, tokens: np.ndarray, lengths: np.ndarray, keep: bool = False, begins: np.ndarray | None = None):
        """Natural log likelihood of each sequence; with `keep`, also the scaled state chances.

        Where `begins` is false, a sequence goes on within a text. Its first state is
        then as likely as that state is anywhere in long texts.

        `tokens` holds the class sequences one after another. All sequences
        advance together, the longest first, and the state chances are scaled
        to 1 at every token, so no length underflows. The chances are kept in the
        order they are computed in: all first tokens, all second ones and so on.
        """
        order = np.argsort(-lengths, kind="stable")
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        ends = np.cumsum(active)
        starts = (np.cumsum(lengths) - lengths)[order]
        ranks = np.arange(len(tokens)) - np.repeat(ends - active, active)
        tokens = tokens[starts[ranks] + np.repeat(np.arange(len(active)), active)]
        total, emit, move = np.zeros(len(lengths)), np.ascontiguousarray(self.emit.T), self.move.T
        states = np.empty((STATES, len(tokens))) if keep else None
        scale = np.empty(len(tokens)) if keep else None
        now = np.repeat(self.start[:, None], len(lengths), axis=1)
        if begins is not None:
            now[:, ~begins[order]] = np.linalg.matrix_power(self.move, 1024).mean(axis=0)[:, None]
        for t, (n, end) in enumerate(zip(active.tolist(), ends.tolist())):
            now = (move @ now[:, :n] if t else now) * emit.take(tokens[end - n : end], axis=1)
            sums = now.sum(axis=0)
            now /= sums
            total[:n] += np.log(sums)
            if keep:
                states[:, end - n : end], scale[end - n : end] = now, sums
        found = np.empty(len(lengths))
        found[order] = total
        return (found, tokens, states, scale, order, active) if keep else found

    def expected_counts(
        self, tokens: np.ndarray, lengths: np.ndarray, begins: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """How often each start, move and emission is expected to have happened (Baum-Welch), and the log likelihood.

        `begins` is as in `forward`; only sequences that begin a text count as starts.
        """
        found, tokens, states, scale, order, active = self.forward(tokens, lengths, keep=True, begins=begins)
        emit = np.ascontiguousarray(self.emit.T)
        after = np.ones((STATES, len(lengths)))
        moves = np.zeros((STATES, STATES))
        end = len(tokens)
        for n, before in zip(active[:0:-1].tolist(), active[-2::-1].tolist()):
            at, start = slice(end - n, end), end - n - before
            coming = after[:, :n] * emit.take(tokens[at], axis=1) / scale[at]
            moves += states[:, start : start + n] @ coming.T
            states[:, at] *= after[:, :n]
            after[:, :n] = self.move @ coming
            end -= n
        states[:, :end] *= after
        emitted = np.column_stack([np.bincount(tokens, s, CLASSES) for s in states])
        first = states[:, :end] if begins is None else states[:, :end][:, begins[order]]
        return first.sum(axis=1), moves * self.move, emitted, found.sum()


def segments(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequences joined, the lengths of their parts of at most SEGMENT_TOKENS, and which parts begin a sequence."""
    parts = [(min(SEGMENT_TOKENS, len(s) - i), i == 0) for s in sequences for i in range(0, len(s), SEGMENT_TOKENS)]
    lengths, begins = zip(*parts)
    return np.concatenate(sequences), np.array(lengths), np.array(begins)


def token_batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches with about BATCH_TOKENS tokens, and their class sequences."""
    for batch in batches:
        sequences = [np.frombuffer(x, "<u2") for x in batch.column(column).to_pylist()]
        first, size = 0, 0
        for i, sequence in enumerate(sequences):
            size += len(sequence)
            if size >= BATCH_TOKENS or i + 1 == len(sequences):
                yield batch.slice(first, i + 1 - first), sequences[first : i + 1]
                first, size = i + 1, 0


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all tokens of `texts` (text); the end is the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(text_tokens(text.as_py()))
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_weights(counts: DataFrame, own: list[tuple[bytes, int]]) -> np.ndarray:
    """Sum of (count + 0.5) over the words of each class, with 0.5 for an unknown word per shared class."""
    names = {word for word, _ in own}

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(CLASSES)
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if word not in names:
                    weights[ending_class(word)] += n + 0.5
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["class", "weight"])

    weights = np.full(CLASSES, 0.5)
    for row in counts.mapInArrow(weigh, "class long, weight double").groupBy("class").agg(F.sum("weight")).collect():
        weights[row[0]] += row[1]
    weights[: len(own)] = [n + 0.5 for _, n in own]
    return weights


def encode_texts(docs: DataFrame, frequent: list[tuple[bytes, int]], weights: np.ndarray) -> DataFrame:
    """Each text as a sequence of classes, with what is known of its words without a join.

    `log_counts` sums log10(count + 0.5) over frequent words, `log_classes`
    log10 of the class weights over all tokens; `rare` lists the other words.
    """
    words = docs.sparkSession.sparkContext.broadcast({word: i for i, (word, _) in enumerate(frequent)})
    logs = np.log10(np.array([n for _, n in frequent], float) + 0.5)
    log_weights = np.log10(weights)
    schema = (
        "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, log_counts double,"
        " log_classes double, classes binary, rare array<binary>"
    )
    names = [field.split()[0] for field in schema.split(",")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, place = TaskContext.get().partitionId() << 40, words.value.get
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch, rows = whole.slice(start, 500), []
                for doc_id, held_out, text in zip(*(c.to_pylist() for c in batch.columns)):
                    tokens = text_tokens(text)
                    found = np.array([place(w, -1) for w in tokens])
                    known = found[found >= 0]
                    shared = np.flatnonzero((found < 0) | (found >= OWN_CLASSES)).tolist()
                    classes = found.copy()
                    classes[shared] = [ending_class(tokens[i]) for i in shared]
                    rare = [tokens[i] for i in np.flatnonzero(found < 0).tolist()]
                    rows.append((
                        row, doc_id, held_out, len(tokens), len(known), float(logs[known].sum()),
                        float(log_weights[classes].sum()), classes.astype("<u2").tobytes(), rare,
                    ))
                    row += 1
                types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(),
                         pa.binary(), pa.list_(pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "held_out", "text").mapInArrow(encode, schema)


def untrained_model(weights: np.ndarray) -> HiddenMarkovModel:
    """States that mostly stay, each with the classes about as frequent as in the corpus."""
    emit = weights[:, None] * np.random.default_rng(0).gamma(2, size=(CLASSES, STATES))
    return HiddenMarkovModel.from_counts(np.ones(STATES), np.ones((STATES, STATES)) + 80 * np.eye(STATES), emit)


def baum_welch(encoded: DataFrame, model: HiddenMarkovModel) -> HiddenMarkovModel:
    """Re-estimate the model from the expected counts over all of `encoded` until that gains less than LEAST_GAIN.

    Each task sums the counts of its texts, in segments; a few tasks then add up
    those sums, whose size does not depend on the corpus.
    """
    shapes = [(STATES,), (STATES, STATES), (CLASSES, STATES), ()]
    cuts = np.cumsum([math.prod(s) for s in shapes])[:-1]

    def expect(model: HiddenMarkovModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, sequences in token_batches(batches, 0):
            counts = model.expected_counts(*segments(sequences))
            total = total + np.concatenate([np.ravel(c) for c in counts])
        if not isinstance(total, int):
            part = TaskContext.get().partitionId() % 16
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [total.tobytes()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c) for c in parts["counts"])
        return pd.DataFrame({"counts": [total.tobytes()]})

    before, gain = -math.inf, math.inf
    while gain >= LEAST_GAIN:
        sums = encoded.select("classes").mapInArrow(partial(expect, model), "part int, counts binary")
        rows = sums.groupBy("part").applyInPandas(add, "counts binary").collect()
        if not rows:
            break
        *counts, likelihood = np.split(sum(np.frombuffer(r.counts) for r in rows), cuts)
        start, move, emit = [c.reshape(s) for c, s in zip(counts, shapes)]
        model = HiddenMarkovModel.from_counts(start, move, emit)
        now = float(likelihood[0] / emit.sum())
        before, gain = now, now - before
    return model


def trained_model(encoded: DataFrame, weights: np.ndarray) -> HiddenMarkovModel:
    """The model fitted to all of `encoded`, after fits to growing shares of it that bring it near at less cost."""
    model = untrained_model(weights)
    for share in FIRST_SHARES:
        model = baum_welch(materialize(encoded.where(F.xxhash64("row") % share == 0), "training-share"), model)
    return baum_welch(encoded, model)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of `docs` (doc_id, text, held_out), learning from those not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 likelihood under smoothed word frequencies)
    and score (the same under the hidden Markov model, by the exact forward
    recursion over the whole text). A null text is an empty one, which has only
    its end. Repeated rows score alike; other columns are ignored.
    """
    counts = materialize(word_counts(docs.where("NOT held_out")), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    frequent = [tuple(r) for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()]
    frequent = [(bytes(word), n) for word, n in frequent]
    weights = class_weights(counts, frequent[:OWN_CLASSES])
    encoded = materialize(encode_texts(docs, frequent, weights), "encoded-texts")
    model = trained_model(encoded.where("NOT held_out"), weights)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sequences in token_batches(batches, 7):
            found = model.forward(np.concatenate(sequences), np.array([len(s) for s in sequences]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:7], pa.array(found / math.log(10))], names)

    names = [*encoded.columns[:7], "log_sequence"]
    schema = ", ".join(f"{n} {t}" for n, t in encoded.dtypes[:7]) + ", log_sequence double"
    scored = encoded.drop("rare").mapInArrow(likelihood, schema)
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_rare"), F.count("n").alias("n_rare")
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    log_total = math.log10(totals.tokens + 0.5 * (totals.words + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("log_sequence") + log_counts - F.col("log_classes")).alias("score"),
    )


def corpus_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every one of `documents`; a fifth of them, by a checksum of doc_id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = read_landed(spark, data_dir, "documents")
    return score_texts(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")))
