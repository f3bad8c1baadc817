"""Feed frames to trades: selection, typing and frame-level reports.

Every operator parses each distinct frame once (`frames.parse_frame`) and
works on the parsed `data` list with higher-order array functions, so a
frame of 200 trades costs one parse and no shuffle beyond the frame-id
deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import frames as fx
from tickflow.functions.common import MINUTE_MS, epoch_ms, ts_floor
from tickflow.operators.dimensions import active_symbols


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per frame id; a frame landed twice is the same frame.

    A stream remembers every frame id it has seen, so no frame is late and a
    copy is recognised in whichever micro-batch it lands.
    """
    return frames.dropDuplicates(["frame_id"])


def parsed_frames(frames: DataFrame) -> DataFrame:
    """Distinct frames with `_v` (the parsed frame) and `_data` (its data list or null)."""
    v = fx.parse_frame("value")
    return (
        distinct_frames(frames)
        .withColumn("_v", v)
        .withColumn("_data", fx.frame_data(F.col("_v")))
    )


def frame_trade_counts(frames: DataFrame) -> DataFrame:
    p = parsed_frames(frames)
    return p.select(
        "frame_id",
        F.col("_data").isNotNull().alias("is_list"),
        F.coalesce(F.size("_data"), F.lit(0)).cast("int").alias("elements"),
        fx.kept_count(F.col("_data")).alias("trades"),
    )


def explode_frame_trades(frames: DataFrame) -> DataFrame:
    """Every element of every data list as a typed trade row with its position and completeness."""
    p = parsed_frames(frames).select("frame_id", F.posexplode("_data").alias("pos", "_x"))
    x = F.col("_x")
    return p.select("frame_id", F.col("pos").cast("int").alias("pos"), *fx.element_fields(x), fx.is_complete(x).alias("complete"))


def kept_trades(frames: DataFrame, on_incomplete: str = "stop") -> DataFrame:
    """Forwarded elements, one row each: frame_id, received_at, pos and the element `_x`."""
    p = parsed_frames(frames).select(
        "frame_id", "received_at", F.explode(fx.kept_elements(F.col("_data"), on_incomplete)).alias("_e")
    )
    return p.select("frame_id", "received_at", F.col("_e.pos").cast("int").alias("pos"), F.col("_e.x").alias("_x"))


def complete_trades(frames: DataFrame, on_incomplete: str = "stop") -> DataFrame:
    return kept_trades(frames, on_incomplete).select("frame_id", "pos")


def frames_to_messages(frames: DataFrame, subscriptions: DataFrame | None) -> DataFrame:
    """Trade messages of the forwarded trades of subscribed symbols: frame_id, received_at, pos, message.

    `subscriptions=None` forwards every symbol.
    """
    kept = kept_trades(frames, "stop").withColumn("symbol", fx.symbol_text(F.col("_x")))
    if subscriptions is not None:
        kept = kept.join(active_symbols(subscriptions), "symbol", "left_semi")
    return kept.select("frame_id", "received_at", "pos", fx.element_message(F.col("_x")).alias("message"))


def feed_rate_per_minute(frames: DataFrame) -> DataFrame:
    p = parsed_frames(frames)
    is_ping = F.coalesce(
        fx.is_object(F.col("_v")) & (F.try_variant_get(F.col("_v"), "$.type", "string") == "ping")
        & (F.schema_of_variant(F.variant_get(F.col("_v"), "$.type", "variant")) == "STRING"),
        F.lit(False),
    )
    return p.groupBy(ts_floor("received_at", MINUTE_MS).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.when(is_ping, 1).otherwise(0)).cast("long").alias("pings"),
        F.sum(fx.kept_count(F.col("_data"))).cast("long").alias("trades"),
    )


def frame_quality_report(frames: DataFrame) -> DataFrame:
    p = parsed_frames(frames)
    data, v = F.col("_data"), F.col("_v")
    kept = fx.kept_count(data)
    cls = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~fx.is_object(v), F.lit("not_object"))
        .when(data.isNull(), F.lit("no_list"))
        .when(F.size(data) == 0, F.lit("empty_list"))
        .when(kept < F.size(data), F.lit("stopped"))
        .otherwise(F.lit("complete"))
    )
    return p.groupBy(cls.alias("class")).agg(F.count(F.lit(1)).alias("frames"), F.sum(kept).cast("long").alias("trades"))


def late_frames_report(frames: DataFrame, threshold_ms: int = 60_000) -> DataFrame:
    kept = kept_trades(frames, "stop")
    t = F.variant_get(F.col("_x"), "$.t", "variant")
    integral_t = F.when(F.schema_of_variant(t).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$"), F.variant_get(t, "$", "bigint"))
    return (
        kept.withColumn("_t", integral_t)
        .where(F.col("_t").isNotNull())
        .groupBy("frame_id", "received_at")
        .agg(F.max("_t").alias("newest_trade"), F.count(F.lit(1)).cast("int").alias("trades"))
        .withColumn("delay_ms", epoch_ms("received_at") - F.col("newest_trade"))
        .where(F.col("delay_ms") > threshold_ms)
    )
