"""Ordered scans per key (previous trade, moving windows) without one task per key.

A plain `Window.partitionBy(symbol).orderBy(time)` sends every trade of a
symbol to one task; with a symbol carrying a third of all trades that task
holds a third of the data. Here each key's trades are cut, along time, into
buckets of about `rows_per_bucket` rows (a quiet key keeps a single bucket,
a busy key gets many), and rows are windowed per (key, bucket). Each bucket also
receives copies of the `lookback` rows of its key that precede it ("carry"
rows), so a window frame reaching `lookback` rows back sees exactly what a
per-key window would. A running count over the small per-bucket count table
gives every row its exact 1-based position `_seq` within its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.common import MINUTE_MS, floor_ms

BUCKET = "_bucket"
ROWS_PER_BUCKET = 2_000_000


def with_time_buckets(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    slice_ms: int = MINUTE_MS,
) -> DataFrame:
    """`df` plus `_bucket`: runs of consecutive time slices of a key holding about `rows_per_bucket` rows.

    Rows are counted per (key, slice); a running count per key over that
    small table starts a new bucket every `rows_per_bucket` rows, so buckets
    hold equal numbers of rows however bursty the key's trading is (only a
    single slice busier than the target exceeds it). The bucket never
    decreases as `time_col` grows within a key.
    """
    keys = list(keys)
    sliced = df.withColumn("_slice", floor_ms(time_col, slice_ms))
    counts = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.select(
        *keys, "_slice", F.floor(F.coalesce(F.sum("_c").over(before), F.lit(0)) / F.lit(rows_per_bucket)).alias(BUCKET)
    )
    return sliced.join(buckets, [*keys, "_slice"]).drop("_slice")


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: str,
    lookback: int,
) -> DataFrame:
    """`df` plus carry rows for windowed scans partitioned by `keys + [bucket]`.

    `bucket` must never decrease along `order` within a key. Output columns:
    those of `df`, `_seq` (position of the row within its key in `order`)
    and `_carry` (True for copies brought in from earlier buckets). Window
    over `Window.partitionBy(*keys, bucket).orderBy("_seq")` and keep
    `~_carry` rows afterwards.
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys, bucket)
    rows = df.withColumn("_rn", F.row_number().over(whole.orderBy(*order))).withColumn(
        "_cnt", F.count(F.lit(1)).over(whole)
    )
    # One row per bucket, taken from the same shuffled rows (the exchange is reused).
    counts = rows.where(F.col("_rn") == 1).select(*keys, bucket, "_cnt")
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, bucket, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("long").alias("_off"))

    rows = rows.join(offsets, [*keys, bucket]).withColumn("_seq", F.col("_off") + F.col("_rn"))
    own = rows.drop("_rn", "_cnt", "_off").withColumn("_carry", F.lit(False))
    if lookback <= 0:
        return own

    # The last `lookback` rows of each bucket are the only rows a later bucket can need.
    tails = rows.where(F.col("_rn") > F.col("_cnt") - F.lit(lookback)).drop(bucket, "_rn", "_cnt", "_off")
    wanted = offsets.where(F.col("_off") > 0).select(
        *keys,
        F.col(bucket).alias("_target"),
        F.explode(F.sequence(F.greatest(F.lit(1).cast("long"), F.col("_off") - F.lit(lookback - 1)), F.col("_off"))).alias("_seq"),
    )
    carry = tails.join(wanted, [*keys, "_seq"]).withColumnRenamed("_target", bucket).withColumn("_carry", F.lit(True))
    return own.unionByName(carry)


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    time_col: str,
    columns: dict[str, str],
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """`df` with, for each `{new_name: column}`, that column's value on the previous row of the same key."""
    keys = list(keys)
    scan = with_preceding(with_time_buckets(df, keys, time_col, rows_per_bucket), keys, order, BUCKET, 1)
    w = Window.partitionBy(*keys, BUCKET).orderBy("_seq")
    for new, src in columns.items():
        scan = scan.withColumn(new, F.lag(src).over(w))
    return scan.where(~F.col("_carry")).drop("_carry", "_seq", BUCKET)


def rolling_frame(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    time_col: str,
    lookback: int,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> tuple[DataFrame, Window]:
    """Rows with carry rows, and the window frame spanning each row and the `lookback` rows before it.

    Compute window aggregates over the returned frame, then keep `~_carry` rows.
    """
    keys = list(keys)
    scan = with_preceding(with_time_buckets(df, keys, time_col, rows_per_bucket), keys, order, BUCKET, lookback)
    frame = Window.partitionBy(*keys, BUCKET).orderBy("_seq").rowsBetween(-lookback, 0)
    return scan, frame
