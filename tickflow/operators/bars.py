"""Open-high-low-close-volume bars per symbol and time bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.common import MINUTE_MS, floor_ms


def ohlcv_bars(
    trades: DataFrame,
    tiebreak: Sequence[str] = ("id",),
    width_ms: int = MINUTE_MS,
    bucket_name: str = "minute_start",
) -> DataFrame:
    """Bars per (symbol, bucket of `timestamp_unix`).

    open and close are the prices of the first and last trade by
    `timestamp_unix`, then `tiebreak`; high and low the extreme prices;
    volume the sum in double; trades the row count. A plain aggregation:
    partial aggregates are combined map-side, so a busy symbol costs no
    more shuffle than a quiet one.
    """
    order = F.struct("timestamp_unix", *tiebreak)
    return (
        trades.withColumn(bucket_name, floor_ms("timestamp_unix", width_ms))
        .groupBy("symbol", bucket_name)
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum(F.col("volume").cast("double")).alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
    )
