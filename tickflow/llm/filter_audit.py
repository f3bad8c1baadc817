"""How a chain of document filters interacts: what each removes in every order they can run in.

A document is described by the set of filters that it fails. In a given order it
is removed by the first filter of that set. Orders are numbered by their Lehmer
rank, which is their place in the alphabet. All orders that begin alike are
neighbours there, so the orders in which a set of documents is removed by the same
filter at the same step form a few runs of ranks. The documents are counted once
per set; each count is added where a run begins and taken off where it ends, and a
running sum over the ranks then gives the figures of all orders.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.session import materialize
from tickflow.sources.files import read_landed

# A: few words. B: few distinct words. C: many capitals. D: markup characters. E: a copy.
FILTERS = "ABCDE"
N = len(FILTERS)
COPY = 1 << FILTERS.index("E")

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKUP = b"#$%&*|"
INSIDE_CHARACTER = bytes(range(0x80, 0xC0))  # UTF-8 bytes that begin no character

AUDIT_DDL = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_rules(text: bytes) -> int:
    """Bit set of the filters that a text fails by itself, the first filter in the lowest bit."""
    words = text.split()  # bytes split at ASCII white space only
    n_chars = len(text.translate(None, INSIDE_CHARACTER))
    n_capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * n_capitals > MAX_CAPITALS_PERCENT * n_chars,
        len(text.translate(None, MARKUP)) < len(text),
    )
    return sum(1 << i for i, failed in enumerate(fails) if failed)


@F.pandas_udf(T.StructType().add("failed", T.IntegerType()).add("digest", T.BinaryType()))
def judge_texts(texts: pd.Series) -> pd.DataFrame:
    """The filters that each text fails by itself, and a digest that only equal texts share."""
    rows = [(failed_rules(t), blake2b(t, digest_size=16).digest()) for t in texts]
    return pd.DataFrame(rows, columns=["failed", "digest"])


def lehmer_rank(start: tuple[int, ...]) -> int:
    """Rank of the first order that begins with the filters in `start`."""
    smaller = (sum(g < f and g not in start[:i] for g in range(N)) for i, f in enumerate(start))
    return sum(n * factorial(N - 1 - i) for i, n in enumerate(smaller))


@lru_cache(maxsize=1)
def removal_runs() -> np.ndarray:
    """Rows (failed, step, first, end): from rank `first` to before `end`, `step` removes who fails `failed`."""
    runs = []
    for step in range(N):
        for start in permutations(range(N), step + 1):
            first = lehmer_rank(start)
            passed = sum(1 << f for f in start[:-1])
            for failed in range(1 << N):
                if failed >> start[-1] & 1 and not failed & passed:
                    runs.append((failed, step, first, first + factorial(N - 1 - step)))
    return np.array(runs)


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """AUDIT_DDL rows of one part from its documents counted per set of failed filters."""
    by_set = np.zeros((1 << N, 3), dtype=np.int64)
    by_set[counts["failed"]] = counts[["n", "good", "toxic"]]
    failed, step, first, end = removal_runs().T
    changes = np.zeros((N, factorial(N) + 1, 3), dtype=np.int64)
    np.add.at(changes, (step, first), by_set[failed])
    np.subtract.at(changes, (step, end), by_set[failed])
    removed = changes.cumsum(axis=1)[:, :-1].swapaxes(0, 1)  # by rank, step, and what is counted

    orders = np.array(list(permutations(range(N))))
    fails = np.array([by_set[np.arange(1 << N) >> f & 1 == 1, 0].sum() for f in range(N)])
    alone = by_set[1 << np.arange(N), 0]
    over_orders = np.bincount(orders.ravel(), removed[:, :, 0].ravel(), N).astype(np.int64)
    return pd.DataFrame(
        {
            "part": counts["part"].iloc[0],
            "filter_order": np.repeat(["".join(FILTERS[f] for f in order) for order in orders], N),
            "step": np.tile(np.arange(1, N + 1), len(orders)),
            "kept": (by_set[:, 0].sum() - removed[:, :, 0].cumsum(axis=1)).ravel(),
            "removed": removed[:, :, 0].ravel(),
            "redundant": (fails[orders] - removed[:, :, 0]).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": removed[:, :, 1].ravel(),
            "toxic_lost": removed[:, :, 2].ravel(),
            "shapley": over_orders[orders].ravel(),
        }
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str | Column = "source") -> DataFrame:
    """AUDIT_DDL rows for each part of `docs` (doc_id, text), every order of the filters and every step.

    `labels` (doc_id, quality, toxic) marks good and toxic documents; a document
    with several labels is either if any of them says so, one without is neither.
    Null texts count as empty, rows without a part as the part named "". The last
    filter removes copies: of rows with equal texts, one with the smallest doc_id
    passes it, rows without an id coming last. An empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    text = F.coalesce("text", F.lit("")).cast("binary")
    part = F.coalesce(part, F.lit("")).alias("part")
    judged = docs.select("doc_id", part, judge_texts(text).alias("judged")).select("doc_id", "part", "judged.*")
    marked = materialize(judged.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]), "judged-texts")

    # Count all rows as copies, then move the first row of each text to where it belongs.
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "part", "failed", "good", "toxic")).alias("first")
    firsts = marked.groupBy("digest").agg(first).select("first.*")
    as_copies = marked.select("part", F.expr(f"failed + {COPY}").alias("failed"), F.lit(1).alias("n"), "good", "toxic")
    moves = firsts.select("part", "good", "toxic", F.explode(F.expr(f"map(failed, 1, failed + {COPY}, -1)")).alias("failed", "n"))
    moves = moves.select("part", "failed", "n", F.expr("n * good").alias("good"), F.expr("n * toxic").alias("toxic"))
    counts = as_copies.unionByName(moves).groupBy("part", "failed").agg(
        *[F.sum(c).alias(c) for c in ("n", "good", "toxic")]
    )
    return counts.groupBy("part").applyInPandas(audit_part, AUDIT_DDL)


def corpus_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' interaction over all `documents`, per source."""
    docs, labels = (read_landed(spark, data_dir, name) for name in ("documents", "labels"))
    return audit_filters(docs, labels)
