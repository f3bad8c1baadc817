"""Bottom-k fingerprints of texts, by built-in column functions only.

A sketch holds the SKETCH_SIZE smallest hashes of a text's distinct word
shingles. Sketches of parts merge into the sketch of the whole, and two
sketches estimate how much of their texts is shared.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.shingles import shingles
from tickflow.sources.files import read_landed

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch(text: str | Column, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The `size` smallest distinct shingle hashes in order; empty for a text without words."""
    return F.slice(F.array_distinct(F.sort_array(shingles(text, words))), 1, size)


def merged(one: Column, other: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, size)


def resemblance(one: Column, other: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the joint shingles that both texts have; 1 for two texts without words."""
    shared = lambda least: F.size(F.array_intersect(F.array_intersect(least, one), other)) / F.size(least)
    both = merged(one, other, size)
    return F.when(F.size(one) + F.size(other) == 0, 1.0).otherwise(F.transform(F.array(both), shared)[0])


def distinct_shingles(of: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    share = (F.element_at(of, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(of) < size, F.size(of).cast("double")).otherwise((size - 1) / share)


def containment(part: Column, whole: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of `part`'s shingles that `whole` has; 1 for a part without words."""
    common = resemblance(part, whole, size) * distinct_shingles(merged(part, whole, size), size)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(part, size)))


def as_text(of: Column) -> Column:
    """A sketch as 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(of, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def merge_sketches(parts: DataFrame, key: str, size: int = SKETCH_SIZE) -> DataFrame:
    """(key, sketch) from many rows of (key, sketch), e.g. the parts of each document.

    Only the `size` smallest hashes per key leave each task, so a key with very many parts is no burden.
    """
    hashes = parts.select(key, F.explode("sketch").alias("hash")).distinct()
    least = F.row_number().over(Window.partitionBy(key).orderBy("hash"))
    kept = hashes.withColumn("place", least).where(F.col("place") <= size)
    return kept.groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias("sketch"))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add `next_<column>`: the values of the row with the next larger doc_id; the first follows the last.

    Rows are dealt to ranges of doc_id whose bounds are ids of the table. The
    first row of each range also goes to the end of the range before it, so
    each range finds its successors alone. Rows with equal ids follow each other
    by the given columns; rows without an id come before all others.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(ranges)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] or []
    first = docs.agg(F.min("doc_id")).first()[0]
    bounds = sorted({*bounds, first} - {None})
    step = isqrt(len(bounds)) + 1
    chunks = [bounds[i : i + step] for i in range(0, len(bounds), step)] or [[0]]
    below = lambda of: F.size(F.filter(of, lambda b: b <= F.col("doc_id")))
    long_array = lambda values: F.array(*map(F.lit, values)).cast("array<bigint>")
    ranged = (
        docs.withColumn("chunk", F.greatest(F.lit(0), below(long_array([c[0] for c in chunks])) - 1))
        .withColumn("ids", F.get(F.array(*map(long_array, chunks)), F.col("chunk")))
        .withColumn("place", F.greatest(F.lit(0), below(F.col("ids")) - 1))
        .withColumn("range", F.col("chunk") * step + F.col("place"))
        .withColumn("starts_range", F.coalesce(F.get("ids", F.col("place")) == F.col("doc_id"), F.lit(False)))
    )
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(max(1, len(bounds)))).alias("range"), F.lit(True).alias("guest"))
    dealt = ranged.select(
        *docs.columns, F.explode(F.when(F.col("starts_range"), F.array(own, before)).otherwise(F.array(own))).alias("at")
    )
    order = Window.partitionBy("at.range").orderBy("at.guest", "doc_id", *columns)
    return (
        dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("NOT at.guest").drop("at")
    )


def corpus_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint `documents` and an edited version of each.

    In the edited text the last quarter gives way to the beginning of the next
    document, which shows how far the fingerprints follow a known change.
    """
    docs = read_landed(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("sketch", sketch("text")), ["text", "sketch"])
    n_chars = F.length("text").cast("long")
    replaced = F.floor(n_chars / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - replaced),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), replaced),
    )
    # The sketch is a column of a generator's output, which keeps it from being computed per use.
    sketched = pairs.select(
        "doc_id", n_chars.alias("n_chars"), "sketch", "next_sketch", F.explode(F.array(edited)).alias("edited")
    ).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "sketch", "next_sketch",
        F.explode(F.array(sketch("edited"))).alias("edited_sketch"),
    )
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.coalesce("next_sketch", F.array().cast("array<bigint>"))).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
    )
