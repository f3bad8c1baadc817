"""Aggregates of a trade stream without state in the stream.

Each micro-batch adds its own small aggregate, the part, to a table, and readers
merge the parts of a key. So late trades reach their group whenever they come, and
a batch that runs again replaces its part. To count no record twice, a table beside
it remembers the positions loaded, at one bit per offset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow import tables
from tickflow.functions.common import MINUTE_MS, floor_ms, is_finite
from tickflow.functions.messages import decode_trade
from tickflow.schemas import POSITION, TRADE_FIELDS
from tickflow.streaming.runner import start_foreach_batch, writer_generation

BUCKET = 32_768  # offsets in one of the bitmaps that Spark builds
BUCKET_KEY = ("topic", "partition", "bucket")


def decoded_positions(records: DataFrame) -> DataFrame:
    """Position, broker time and the five decoded trade fields of each record."""
    decoded = records.select(*POSITION, "timestamp", decode_trade("value").alias("_t"))
    return decoded.select(*POSITION, "timestamp", *[F.col(f"_t.{f}").alias(f) for f in TRADE_FIELDS])


def _in_buckets(records: DataFrame) -> DataFrame:
    return records.withColumn("bucket", F.floor(F.col("offset") / BUCKET))


def loaded_positions(records: DataFrame) -> DataFrame:
    """(topic, partition, bucket, loaded): the offsets of `records` as bitmaps of BUCKET bits."""
    return _in_buckets(records).groupBy(*BUCKET_KEY).agg(F.bitmap_construct_agg(F.col("offset") % BUCKET).alias("loaded"))


def not_loaded(records: DataFrame, loaded: DataFrame) -> DataFrame:
    """Distinct `records` whose offsets are in none of the bitmaps `loaded`.

    Only bitmaps of buckets that the records touch are merged, so records that
    continue their partition meet one bitmap at most. Records without a partition or
    offset are kept.
    """
    rows = _in_buckets(records.dropDuplicates(list(POSITION)))
    touched = _in_buckets(records).select(*BUCKET_KEY).distinct()
    known = loaded.join(touched, list(BUCKET_KEY), "left_semi").groupBy(*BUCKET_KEY).agg(F.bitmap_or_agg("loaded").alias("loaded"))
    bit = F.col("offset") % BUCKET
    byte = F.conv(F.hex(F.substring("loaded", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    seen = F.getbit(byte, (bit % 8).cast("int")) == 1
    return rows.join(known, list(BUCKET_KEY), "left").where(~F.coalesce(seen, F.lit(False))).select(*records.columns)


def start_parts(
    records: DataFrame,
    parts_of: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    generation: str = "g0",
    **trigger,
) -> StreamingQuery:
    """Add `parts_of` the new decoded records of each micro-batch of the topic stream `records` to `table`.

    `table` and `<table>_loaded`, which holds the positions, are created if missing.
    Another checkpoint on the same table adds only what is not in it yet, as long as
    the two do not run at the same time. `trigger` is as in `start_foreach_batch`.
    """
    spark = records.sparkSession
    gen = writer_generation(generation, checkpoint)
    loaded = tables.sibling(table, "_loaded")
    tables.create_table(spark, table, parts_of(decoded_positions(records)).schema)
    tables.create_table(spark, loaded, loaded_positions(records).schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = decoded_positions(batch).persist()
        try:
            # Without the batch itself, in case it runs again.
            before = (F.col(tables.GEN_COL) != gen) | (F.col(tables.BATCH_COL) < batch_id)
            new = not_loaded(rows, spark.table(loaded).where(before))
            tables.write_batch(parts_of(new), table, gen, batch_id)
            tables.write_batch(loaded_positions(rows), loaded, gen, batch_id)
        finally:
            rows.unpersist()

    return start_foreach_batch(records, write, checkpoint, **trigger)


def usable(trades: DataFrame) -> DataFrame:
    return trades.where(
        F.col("symbol").isNotNull() & F.col("timestamp_unix").isNotNull() & is_finite("price") & is_finite("volume")
    )


def bar_parts(trades: DataFrame) -> DataFrame:
    """One-minute bars that can be merged: the first and last trade are kept with what they are ordered by.

    Ties in trade time are broken by broker time, then partition, then offset.
    """
    trade = F.struct("timestamp_unix", "timestamp", "partition", "offset", "price")
    return usable(trades).groupBy("symbol", floor_ms("timestamp_unix", MINUTE_MS).alias("minute_start")).agg(
        F.min(trade).alias("first"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(trade).alias("last"),
        F.sum(F.col("volume").cast("double")).alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )


def merged_bars(parts: DataFrame, width_ms: int = MINUTE_MS, bucket_name: str = "minute_start") -> DataFrame:
    """Bars of `width_ms`, a multiple of a minute, from the parts of one-minute bars."""
    if width_ms <= 0 or width_ms % MINUTE_MS:
        raise ValueError(f"bars of whole minutes only, not of {width_ms} ms")
    return (
        parts.groupBy("symbol", floor_ms("minute_start", width_ms).alias(bucket_name))
        .agg(
            F.min("first").alias("first"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max("last").alias("last"),
            F.sum("volume").alias("volume"),
            F.sum("trades").alias("trades"),
        )
        .select(
            "symbol", bucket_name, F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"),
            "volume", "trades",
        )
    )


def total_parts(trades: DataFrame) -> DataFrame:
    """Trades, volume and last trade time per symbol."""
    volume = F.when(is_finite("volume"), F.col("volume").cast("double"))
    return trades.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum(volume), F.lit(0.0)).alias("volume"),
        F.max("timestamp_unix").alias("last_time"),
    )


def merged_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("symbol").agg(
        F.sum("trades").alias("trades"), F.sum("volume").alias("volume"), F.max("last_time").alias("last_time")
    )


def turnover_parts(trades: DataFrame, width_ms: int = 300_000) -> DataFrame:
    """Turnover, volume and trades per symbol and window of `width_ms`."""
    price, volume = F.col("price").cast("double"), F.col("volume").cast("double")
    return usable(trades).groupBy("symbol", floor_ms("timestamp_unix", width_ms).alias("window_start")).agg(
        F.sum(price * volume).alias("turnover"), F.sum(volume).alias("volume"), F.count(F.lit(1)).alias("trades")
    )


def merged_vwap(parts: DataFrame) -> DataFrame:
    """Volume-weighted average price per symbol and window; null where no volume was traded."""
    sums = [F.sum(c).alias(c) for c in ("turnover", "volume", "trades")]
    merged = parts.groupBy("symbol", "window_start").agg(*sums)
    return merged.select("symbol", "window_start", F.try_divide("turnover", "volume").alias("vwap"), "volume", "trades")


def count_parts(trades: DataFrame, step_ms: int = MINUTE_MS) -> DataFrame:
    """Trades per symbol and slice of `step_ms`."""
    timed = trades.where(F.col("symbol").isNotNull() & F.col("timestamp_unix").isNotNull())
    return timed.groupBy("symbol", floor_ms("timestamp_unix", step_ms).alias("slice_start")).agg(F.count(F.lit(1)).alias("trades"))


def sliding_counts(parts: DataFrame, width_ms: int = 600_000, step_ms: int = MINUTE_MS) -> DataFrame:
    """Counts per symbol in windows [w, w + width) for every w that is a multiple of `step_ms`.

    Each slice adds its count to the width/step windows that cover it, so the
    expansion runs on counts, not on trades.
    """
    slices = parts.groupBy("symbol", "slice_start").agg(F.sum("trades").alias("trades"))
    starts = F.sequence(F.col("slice_start") - F.lit(width_ms - step_ms), F.col("slice_start"), F.lit(step_ms).cast("long"))
    return (
        slices.select("symbol", F.explode(starts).alias("window_start"), "trades")
        .groupBy("symbol", "window_start")
        .agg(F.sum("trades").alias("trades"))
    )
