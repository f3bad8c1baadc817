"""Heuristic quality rules for web text, judged per document and per host."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.session import materialize
from tickflow.sources.files import read_landed

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RuleLimits:
    """A document breaks a rule beyond these limits."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 50
    max_dup_line_percent: int = 50
    max_mean_word_chars: int = 20
    # A host is rejected when its shrunken share of documents that break a rule reaches this.
    max_host_failure_rate: float = 0.6


def count_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """COUNTS for one whole text; a null text counts as empty."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = bytearray(len(words))
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered[i] = covered[i + 1] = covered[i + 2] = 1
        repeated = sum(covered)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS)


def base_failed(counts: str, limits: RuleLimits) -> Column:
    c = F.col(counts)
    return (c.n_words < limits.min_words) | (
        100 * c.n_repeat_words > limits.max_repeat_percent * c.n_words
    )


def breaks_rule(counts: str, limits: RuleLimits) -> Column:
    """True where any rule is broken, the base rules included."""
    c = F.col(counts)
    return (
        base_failed(counts, limits)
        | (100 * c.n_symbols > limits.max_symbols_per_100_words * c.n_words)
        | (100 * c.n_dup_lines > limits.max_dup_line_percent * c.n_lines)
        | (c.word_chars > limits.max_mean_word_chars * c.n_words)
    )


def host_verdicts(judged: DataFrame, limits: RuleLimits) -> DataFrame:
    """(host, n_documents, failure_rate, host_rejected) from rows of (host, broken).

    Each host's share of broken documents is drawn towards the corpus by a beta
    prior, whose strength is fitted to the spread of the shares between hosts:
    a host with few documents is judged mostly by the corpus. Documents without
    a host are judged by their own rules only.
    """
    hosts = judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n_documents"), F.sum(F.col("broken").cast("long")).alias("n_broken")
    )
    rate = F.col("n_broken") / F.col("n_documents")
    total = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n_documents").alias("n"), F.sum("n_broken").alias("broken"),
        F.sum(F.col("n_documents") * rate * rate).alias("squares"),
    ).first()
    mean, strength = 0.0, 1.0
    if total.n:
        mean = total.broken / total.n
        within = mean * (1 - mean)
        between = total.squares / total.n - mean**2 - within * total.hosts / total.n
        strength = min(max(within / between - 1, 1.0), 1e6) if between > 0 else 1e6
    shrunken = (F.col("n_broken") + mean * strength) / (F.col("n_documents") + strength)
    return hosts.select(
        "host", "n_documents", shrunken.alias("failure_rate"),
        (shrunken >= limits.max_host_failure_rate).alias("host_rejected"),
    )


def judge_documents(docs: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Counts and verdict per row of `docs` (doc_id, text, source), without the text.

    Whole texts are counted; null and empty ones have no words and fail. A
    document is kept if it breaks no rule and its host (`source`) is not
    rejected. Repeated rows are judged alike; other columns are ignored.
    """
    counted = materialize(
        docs.select("doc_id", F.col("source").alias("host"), text_counts("text").alias("counts")),
        "rule-counts",
    )
    broken = breaks_rule("counts", limits)
    hosts = materialize(
        host_verdicts(counted.select("host", broken.alias("broken")), limits), "host-verdicts"
    )
    return counted.join(hosts, "host", "left").select(
        "doc_id", "host", "counts.*", "failure_rate",
        base_failed("counts", limits).alias("base_failed"),
        (~broken & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
    )


def keep_good_documents(docs: DataFrame, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """The rows of `docs` that `judge_documents` keeps, with their columns unchanged.

    The texts are counted twice instead of shuffled: once for the host
    verdicts, and again while the rows are filtered.
    """
    judged = docs.select(
        F.col("source").alias("host"), text_counts("text").alias("counts")
    ).select("host", breaks_rule("counts", limits).alias("broken"))
    rejected = materialize(
        host_verdicts(judged, limits).where("host_rejected").select("host"), "rejected-hosts"
    )
    counted = docs.select(F.struct(*docs.columns).alias("row"), text_counts("text").alias("counts"))
    good = counted.where(~breaks_rule("counts", limits))
    return good.join(rejected, F.col("row.source") == rejected.host, "left_anti").select("row.*")


def corpus_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule counts and verdict of every one of `documents`."""
    return judge_documents(read_landed(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failure_rate",
    )
