"""Word shingles as sets of 64-bit hashes, made by built-in column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.functions.common import bound

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def words(text: str | Column) -> Column:
    """Words of a text with A-Z lower-cased, split at ASCII white space; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.filter(F.split(lower, WHITE_SPACE), lambda w: w != "")


def word_hashes(text: str | Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def runs(hashes: str | Column, size: int) -> Column:
    """Hashes of all runs of `size` words in order, from the hashes of the words."""
    run = lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)])
    return (
        F.when(F.size(hashes) >= size, F.transform(F.sequence(F.lit(0), F.size(hashes) - size), run))
        .when(F.size(hashes) > 0, F.array(F.xxhash64(hashes)))
        .otherwise(F.array().cast("array<bigint>"))
    )


def shingles(text: str | Column, size: int) -> Column:
    """Hashes of all runs of `size` words in order, repeated ones included.

    A text with fewer words is one shingle; a text without words has none.
    """
    return bound(word_hashes(text), lambda hashes: runs(hashes, size))


def shingle_set(text: str | Column, size: int) -> Column:
    return F.array_distinct(shingles(text, size))
