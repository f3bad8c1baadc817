"""Streams with state bounded by a watermark: duplicates by position, and bars closed once their time has passed.

Aggregates that merge late trades are in `parts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow import tables
from tickflow.schemas import POSITION
from tickflow.streaming.parts import decoded_positions, usable
from tickflow.streaming.runner import start_foreach_batch, writer_generation


def dedup_positions_stream(records: DataFrame, horizon: str = "1 hour", event_time: str = "timestamp") -> DataFrame:
    """Drop records landed more than once at a position, keeping dedup state for `horizon` of event time.

    Copies of a record are identical, so they share the event time and meet
    inside the horizon; state older than the watermark is evicted.
    """
    return records.withWatermark(event_time, horizon).dropDuplicatesWithinWatermark(list(POSITION))


def _write_nonempty(batch: DataFrame, table: str, gen: str, batch_id: int) -> None:
    """Write a micro-batch's rows unless there are none (watermark-only batches emit nothing)."""
    batch = batch.persist()
    try:
        if not batch.isEmpty():
            tables.write_batch(batch, table, gen, batch_id)
    finally:
        batch.unpersist()


def watermarked_bars(records: DataFrame, watermark: str = "1 minute", width: str = "1 minute") -> DataFrame:
    """Bars closed by an event-time watermark (append mode); trades behind the watermark are dropped."""
    trades = usable(decoded_positions(records)).withColumn("event_time", F.timestamp_millis("timestamp_unix"))
    trades = trades.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(list(POSITION))
    order = F.struct("timestamp_unix", "timestamp", "partition", "offset")
    return (
        trades.groupBy("symbol", F.window("event_time", width).alias("w"))
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum(F.col("volume").cast("double")).alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select("symbol", F.unix_millis(F.col("w.start")).alias("minute_start"), "open", "high", "low", "close", "volume", "trades")
    )


def start_append_table(stream: DataFrame, table: str, checkpoint: str, generation: str = "g0") -> StreamingQuery:
    """Append-mode results into `table`, one partition per micro-batch."""
    gen = writer_generation(generation, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_nonempty(batch, table, gen, batch_id)

    return start_foreach_batch(stream, write, checkpoint, output_mode="append")
