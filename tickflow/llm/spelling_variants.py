"""Rare words grouped with the much more frequent words that they are one edit away from.

Words one edit apart stay at most one edit apart when each letter is replaced by
one of a few symbols. Over so few symbols all edits of a word can be listed. Each
word's list is joined with the reduced forms of the whole vocabulary, and the pairs
found are compared letter by letter. Reduced words are written as hashes that a
single edit updates at once, so that the list of a very long word is as cheap per
entry as that of a short one; a chance match only adds a pair to compare.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.session import materialize

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_CHARS = 5
MIN_COUNT = 3
# A word is a variant of a near word that is at least so many times as frequent.
DOMINANCE = 2
LONG_WORD = 50
REMEMBERED_WORDS = 100_000
HASHES_AT_ONCE = 4_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so that products keep their lowest bits apart


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words in `docs` (text) of at least `min_chars` characters that occur `min_count` times.

    Words are runs of Latin letters with A-Z lower-cased. Null and empty texts have
    none; an empty table gives an empty result.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame() -> pd.DataFrame:
            return pd.DataFrame([x for x in seen.items() if len(x[0]) >= min_chars], columns=["word", "n"])

        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                # lower() of bytes changes A-Z only.
                seen.update(WORD.findall((text or b"").lower().decode(errors="replace")))
                if len(seen) > REMEMBERED_WORDS:
                    yield frame()
                    seen.clear()
        yield frame()

    texts = docs.select(F.col("text").cast("binary"))
    counted = texts.mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def reduce_letters(codes: np.ndarray, symbols: int) -> np.ndarray:
    """Each character's symbol, from 1."""
    return (codes.astype(np.uint64) * FACTOR >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)


def running_hash(reduced: np.ndarray) -> np.ndarray:
    """Hashes of the beginnings of each reduced word, from the empty one to the whole word."""
    out = np.zeros((reduced.shape[0], reduced.shape[1] + 1), dtype=np.uint64)
    for i in range(reduced.shape[1]):
        out[:, i + 1] = out[:, i] * FACTOR + reduced[:, i]
    return out


def word_hashes(codes: np.ndarray, symbols: int) -> np.ndarray:
    return running_hash(reduce_letters(codes, symbols))[:, -1].view(np.int64)


def edit_hashes(codes: np.ndarray, symbols: int) -> np.ndarray:
    """Hashes of each reduced word and of all that one deletion, replacement or insertion makes of it."""
    n, length = codes.shape
    before = running_hash(reduce_letters(codes, symbols))
    power = np.cumprod(np.r_[np.uint64(1), np.full(length + 1, FACTOR)], dtype=np.uint64)
    after = before[:, -1:] - before * power[length::-1]  # of the ends of each word, from the whole to the empty one
    letters = np.arange(1, symbols + 1, dtype=np.uint64)[:, None]
    deleted = before[:, :-1] * power[length - 1 :: -1][:length] + after[:, 1:]
    put = letters * power[length::-1]  # a symbol with so many others after it
    replaced = (before[:, None, :-1] * power[length:0:-1] + put[:, 1:] + after[:, None, 1:]).reshape(n, -1)
    inserted = (before[:, None] * power[length + 1 : 0 : -1] + put + after[:, None]).reshape(n, -1)
    return np.concatenate([deleted, replaced, inserted], axis=1).view(np.int64)


def hashed(vocabulary: DataFrame, symbols: int, edits: bool) -> DataFrame:
    """`vocabulary` (word, n) with the `key` of each reduced word or, with `edits`, the `keys` of all its edits."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch.groupby(batch["word"].str.len()):
                rows = max(1, HASHES_AT_ONCE // (2 * (length + 1) * (symbols + 1)))
                for start in range(0, len(same), rows):
                    some = same.iloc[start : start + rows]
                    codes = np.frombuffer("".join(some["word"]).encode("utf-32-le"), dtype="<u4").reshape(len(some), length)
                    yield some.assign(key=word_hashes(codes, symbols)) if not edits else some.assign(
                        keys=list(edit_hashes(codes, symbols))
                    )

    return vocabulary.mapInPandas(add, f"word string, n long, {'keys array<long>' if edits else 'key long'}")


def is_one_edit(a: str, b: str) -> bool:
    start = len(commonprefix([a, b]))
    return a != b and a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


@F.pandas_udf(T.BooleanType())
def one_edit_apart(words: pd.Series, others: pd.Series) -> pd.Series:
    """In time that grows with the length of the words, not with its square."""
    return pd.Series([is_one_edit(a, b) for a, b in zip(words, others)], dtype=bool)


def near_words(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """(word, n, near, near_n) for all pairs of words in `vocabulary` (word, n) that are one edit apart, both ways round.

    The lists of edits are hundreds of times as large as the stored vocabulary, by
    whose size Spark would judge them; the merge hints keep them from being broadcast.
    """
    reduced = hashed(vocabulary, symbols, edits=False).withColumnsRenamed({"word": "near", "n": "near_n"}).hint("merge")
    edited = hashed(vocabulary, symbols, edits=True).withColumn("keys", F.array_distinct("keys"))
    is_long = F.char_length("word") > LONG_WORD
    pairs = edited.where(~is_long).select("word", "n", F.explode("keys").alias("key")).join(reduced, "key")
    # A long word has so many edits that only its hash goes with them; the word is fetched for the pairs found.
    long_words = vocabulary.where(is_long).withColumn("ref", F.xxhash64("word")).hint("merge")
    long_edits = edited.where(is_long).select(F.xxhash64("word").alias("ref"), "keys")
    long_pairs = long_edits.select("ref", F.explode("keys").alias("key")).join(reduced, "key").join(long_words, "ref")
    near = pairs.where(F.levenshtein("word", "near", 1) == 1)
    return near.unionByName(long_pairs.where(one_edit_apart("word", "near")).drop("ref")).drop("key")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following forms ends.

    A form is more frequent than its word, so there are no circles. Each round
    doubles the length of the steps, and is stored.
    """
    step = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-forms")
    while not step.where("moved").isEmpty():
        onward = step.select(F.col("word").alias("root"), F.col("root").alias("further")).hint("merge")
        step = materialize(
            step.join(onward, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")
            ),
            "word-forms",
        )
    return step.drop("moved")


def spelling_variants(vocabulary: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Per row of `vocabulary` (word, n), which holds each word once: (word, form, root, n, n_near, form_n).

    Two words are near if one inserted, deleted or replaced character makes one
    the other. A word's form is its most frequent near word, of equally frequent
    ones the first in code-point order, if that is at least `dominance` times as
    frequent; otherwise it has none. Its root is where following forms ends, the
    word itself if it has no form. The alphabet grows slowly with the vocabulary,
    so that few words share a reduced form. Null words are left out.
    """
    words = materialize(vocabulary.where("word IS NOT NULL").select("word", "n"), "vocabulary")
    symbols = max(4, ceil(words.count() ** 0.1))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best)
    taken = -F.col("best.order") >= dominance * F.col("n")
    judged = materialize(
        words.join(near.hint("merge"), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(taken, F.col("best.near")).alias("form"), F.when(taken, -F.col("best.order")).alias("form_n"),
        ),
        "near-words",
    )
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
