"""A document quality classifier trained by co-training two views.

One classifier sees the text, the other what is known about the page: its
language, source and length. Each labels the documents it is sure of for the
other to learn from, over several rounds. Held-back labelled documents then
calibrate both and weigh them against each other.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import materialize
from tickflow.sources.files import read_landed

TEXT_FEATURES = 1024
PAGE_FEATURES = 256
PAGE_COLUMNS = ("lang", "source", "n_chars")


@dataclass(frozen=True)
class CoTraining:
    """`max_labelled` and `max_unlabelled` bound the documents that reach the driver for fitting."""

    max_labelled: int = 8000
    max_unlabelled: int = 4000
    rounds: int = 3
    sure: float = 0.98
    exchanged_per_round: int = 500
    min_score: float = 0.8  # of the tenths, the one with the fewest wrong decisions on held-out labels


def text_features(texts) -> np.ndarray:
    """Hashed byte pairs of each whole text, as square roots of their shares."""
    rows = np.zeros((len(texts), TEXT_FEATURES), np.float32)
    for row, text in zip(rows, texts):
        data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
        if len(data) > 1:
            pairs = (data[:-1] << 8 | data[1:]) * np.uint32(2654435761) >> np.uint32(22)
            row += np.sqrt(np.bincount(pairs, minlength=TEXT_FEATURES) / len(pairs))
    return rows


def page_features(pages: pd.DataFrame) -> np.ndarray:
    """Hashed language and source, and the size class of the text; a null is a value like others."""
    rows = np.zeros((len(pages), PAGE_FEATURES), np.float32)
    sizes = np.log2(pages["n_chars"].fillna(0).clip(lower=0).to_numpy(float) + 1).astype(int)
    for row, lang, source, size in zip(rows, pages["lang"], pages["source"], sizes):
        for feature in (f"lang {lang}", f"source {source}", f"size {size}"):
            row[zlib.crc32(feature.encode()) % PAGE_FEATURES] = 1
    return rows


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights (the last one constant) of a logistic regression, by accelerated gradient descent."""
    x, y = np.hstack([x, np.ones((len(x), 1), x.dtype)]), y.astype(x.dtype)
    rate = 4 / (np.square(x).sum(axis=1).mean() + 1e-9)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        slope = x.T @ (chance(x @ ahead) - y) / max(len(y), 1) + penalty * ahead
        new = ahead - rate * slope
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    return weights


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def logit(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def co_train(views: list[np.ndarray], labels: np.ndarray, options: CoTraining) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of each view and of their combination; `labels` are 1, 0, or NaN where unknown."""
    labelled = np.flatnonzero(~np.isnan(labels))
    held_back, known = labelled[::4], np.setdiff1d(labelled, labelled[::4])
    taught = [np.where(np.isin(np.arange(len(labels)), known), labels, np.nan) for _ in views]
    unknown = np.isnan(labels)
    for round_ in range(options.rounds + 1):
        fitted = []
        for x, y in zip(views, taught):
            has = ~np.isnan(y)
            fitted.append(fit_logistic(x[has], y[has]))
        if round_ == options.rounds:
            break
        for teacher, learner in ((0, 1), (1, 0)):
            p = chance(logit(fitted[teacher], views[teacher]))
            open_ = unknown & np.isnan(taught[learner]) & (np.maximum(p, 1 - p) >= options.sure)
            surest = np.flatnonzero(open_)[np.argsort(-np.abs(p[open_] - 0.5), kind="stable")]
            surest = surest[: options.exchanged_per_round]
            taught[learner][surest] = p[surest] > 0.5
    both = np.column_stack([logit(w, x[held_back]) for w, x in zip(fitted, views)])
    return fitted, fit_logistic(both, labels[held_back], steps=2000)


def train_quality_classifier(docs: DataFrame, labels: DataFrame, options: CoTraining = CoTraining()):
    """Fit on a bounded sample of `docs` and return a column expression factory for scores.

    `labels` has (doc_id, quality). The sample is chosen by a hash of doc_id, so
    reruns agree. Without any labelled document every score is null.
    """
    labels = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    by_chance = F.xxhash64("doc_id")
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    labelled = ids.join(labels, "doc_id").orderBy(by_chance, "doc_id").limit(options.max_labelled)
    others = ids.join(labels, "doc_id", "left_anti").orderBy(by_chance, "doc_id").limit(options.max_unlabelled)
    chosen = materialize(labelled.unionByName(others, allowMissingColumns=True), "training-sample")

    @F.pandas_udf("binary")
    def text_view(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in text_features(texts)])

    sample = docs.select("doc_id", "text", *PAGE_COLUMNS).join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", *PAGE_COLUMNS, text_view("text").alias("features")
    ).toPandas().sort_values("doc_id", ignore_index=True)
    if not sample["quality"].notna().any():
        return lambda: F.lit(None).cast("double")
    text = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(-1, TEXT_FEATURES)
    (text_weights, page_weights), mix = co_train([text, page_features(sample)], sample["quality"].to_numpy(float), options)

    @F.pandas_udf("double")
    def score(texts: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.Series:
        pages = pd.DataFrame({"lang": lang, "source": source, "n_chars": n_chars})
        found = []
        for i in range(0, len(texts), 1000):
            views = [
                logit(text_weights, text_features(texts[i : i + 1000])),
                logit(page_weights, page_features(pages[i : i + 1000])),
            ]
            found.append(chance(logit(mix, np.column_stack(views))))
        return pd.Series(np.concatenate(found) if found else [], dtype=float)

    return lambda: score("text", *PAGE_COLUMNS)


def score_documents(docs: DataFrame, labels: DataFrame, options: CoTraining = CoTraining()) -> DataFrame:
    """`docs` (doc_id, text, lang, source, n_chars, ...) with `quality_score`, the chance of good quality.

    Every row is scored from its whole text; null and empty texts are judged by
    the page alone. Repeated rows score alike. Without labels to learn from, scores
    are null. An empty table gives an empty result.
    """
    return docs.withColumn("quality_score", train_quality_classifier(docs, labels, options)())


def is_good(score: Column, options: CoTraining = CoTraining()) -> Column:
    """Whether to keep a document; one that could not be judged stays."""
    return F.coalesce(score >= options.min_score, F.lit(True))


def keep_good_documents(docs: DataFrame, labels: DataFrame, options: CoTraining = CoTraining()) -> DataFrame:
    """The rows of `docs` that the classifier learned from `labels` takes for good, with their columns unchanged."""
    return docs.where(is_good(train_quality_classifier(docs, labels, options)(), options))


def corpus_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every one of `documents`, learned from `labels`."""
    docs, labels = (read_landed(spark, data_dir, name) for name in ("documents", "labels"))
    scored = score_documents(docs, labels).select("doc_id", "quality_score")
    return scored.withColumn("kept", is_good(F.col("quality_score")))
