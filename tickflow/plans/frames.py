"""Jobs over landed feed frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import frames
from tickflow.sources.files import read_landed


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "feed_frames")


def frame_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame: whether it holds a data list, its length and the trades forwarded."""
    return frames.frame_trade_counts(_frames(spark, data_dir))


def explode_frame_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data-list element as a typed trade row with position and completeness."""
    return frames.explode_frame_trades(_frames(spark, data_dir))


def complete_trades_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades the feed client forwards: those before each frame's first incomplete element."""
    return frames.complete_trades(_frames(spark, data_dir), "stop")


def complete_trades_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete trades of every frame, dropping only the incomplete elements."""
    return frames.complete_trades(_frames(spark, data_dir), "skip")


def feed_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames, pings and forwarded trades per minute of arrival."""
    return frames.feed_rate_per_minute(_frames(spark, data_dir))


def frame_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames per shape class and the trades each class forwards."""
    return frames.frame_quality_report(_frames(spark, data_dir))


def late_frames_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that arrived over a minute after their newest trade."""
    return frames.late_frames_report(_frames(spark, data_dir), 60_000).select(
        "frame_id", "received_at", "newest_trade", "trades", "delay_ms"
    )
