"""Streaming jobs run to completion over the landed topics and frames.

Each job reads its source as a stream, processes everything available
(`availableNow`), and returns the table it wrote. Checkpoints and tables of
a run live in a fresh folder under the session's shared checkpoint root and
a fresh catalog namespace.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow import tables
from tickflow.functions.ids import stable_id
from tickflow.functions.messages import decode_trade
from tickflow.operators.commits import skipped_ranges, skipped_records
from tickflow.operators.frames import frames_to_messages
from tickflow.plans import PERSON_TOPIC, TRADE_TOPIC
from tickflow.schemas import POSITION, FRAME_SCHEMA, PERSON_FIELDS, TOPIC_SCHEMA, TRADE_FIELDS
from tickflow.session import new_namespace, new_run_dir
from tickflow.sources.files import landed_path, read_landed, read_landed_stream
from tickflow.sources.topic import read_topic
from tickflow.sources.topic_files import files_with_offsets, index_files
from tickflow.streaming import aggregates as agg
from tickflow.streaming import ingest, parts, persons, publish
from tickflow.streaming.runner import await_completion

TRADE_COLUMNS = ("id", *TRADE_FIELDS)


@dataclass
class Workspace:
    """Folder and namespace of one job run."""

    root: str
    namespace: str

    @classmethod
    def new(cls, spark: SparkSession, name: str) -> "Workspace":
        root = new_run_dir(spark, name)
        ns = new_namespace(name.replace("-", "_"))
        tables.create_namespace(spark, ns, f"{root}/tables")
        return cls(root, ns)

    def table(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def _trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, TRADE_TOPIC, landed_dir=data_dir, landed_name="trade_messages")


def _person_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, PERSON_TOPIC, landed_dir=data_dir, landed_name="person_messages")


def run_trade_ingest(
    spark: SparkSession,
    topic: str,
    table: str | ingest.TableWriter,
    checkpoint: str,
    *,
    ids: str = "random",
    generation: str = "g0",
    commit_log: str | None = None,
    after_commits: DataFrame | None = None,
    dedup_horizon: str | None = None,
    quarantine: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    **source,
) -> None:
    """Load a trade topic into the keyed trade table, from the earliest offset, until caught up.

    With `available_now=False` it runs until it is stopped, with a micro-batch every
    `processing_time`, or at once without one. `table` can also write to an external
    keyed table, and `quarantine` takes malformed records: see `ingest.start_trade_ingest`.

    `source` says where the topic is and how much of it one micro-batch takes, as
    in `read_topic`; `table` is created if missing; progress is kept in `checkpoint`, so a rerun on the
    same checkpoint continues where the last one committed.
    """
    records = read_topic(spark, topic, **source)
    if not callable(table):
        ingest.create_trade_table(spark, table, ids)
    q = ingest.start_trade_ingest(
        records, table, checkpoint, ids=ids, generation=generation, commit_log=commit_log, after_commits=after_commits,
        dedup_horizon=dedup_horizon, quarantine=quarantine, available_now=available_now, processing_time=processing_time,
    )
    await_completion(q)


def trade_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade ingest: topic records decoded into the keyed trade table with random ids."""
    ws = Workspace.new(spark, "trade-ingest")
    table = ws.table("trades")
    run_trade_ingest(
        spark, TRADE_TOPIC, table, ws.checkpoint("ingest"), landed_dir=data_dir, landed_name="trade_messages",
        commit_log=ws.table("ingest_offsets"),
    )
    return tables.scan_table(spark, table).select(*TRADE_COLUMNS)


def trade_topic_to_table_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade ingest with ids derived from source position; rows with an equal id replace each other."""
    ws = Workspace.new(spark, "trade-ingest-stable")
    table = ws.table("trades")
    run_trade_ingest(
        spark, TRADE_TOPIC, table, ws.checkpoint("ingest"), landed_dir=data_dir, landed_name="trade_messages",
        ids="stable", generation="g0",
    )
    return tables.scan_table(spark, table).select(*TRADE_COLUMNS)


def malformed_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only clean records into the trade table; what went to the quarantine instead, with the first reason."""
    ws = Workspace.new(spark, "trade-quarantine")
    quarantine = ws.table("malformed")
    run_trade_ingest(
        spark, TRADE_TOPIC, ws.table("trades"), ws.checkpoint("ingest"), landed_dir=data_dir, landed_name="trade_messages",
        quarantine=quarantine,
    )
    return tables.scan_table(spark, quarantine).select("partition", "offset", "reason", "payload")


def ingest_batch_metrics(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Rows, offsets and wall time per micro-batch and partition of the trade ingest, from its own commit log."""
    ws = Workspace.new(spark, "ingest-metrics")
    log = ws.table("ingest_offsets")
    run_trade_ingest(
        spark, TRADE_TOPIC, ws.table("trades"), ws.checkpoint("ingest"), landed_dir=data_dir, landed_name="trade_messages",
        commit_log=log, max_files_per_trigger=max_files_per_trigger,
    )
    return tables.scan_table(spark, log).select(
        "batch_id", "topic", "partition", "rows", "start_offset", "end_offset", "wall_ms"
    )


def backfill_skipped(records: DataFrame, commits: DataFrame, table: str, generation: str = "g0") -> None:
    """Write the `records` that the ingest behind `commits` jumped over to the keyed trade `table`, under their stable ids."""
    rows = ingest.decode_batch(skipped_records(records, commits), "stable", generation)
    tables.write_batch(rows, table, f"{generation}-backfill", 0)


def skipped_offset_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic records below the committed offsets that no committed batch read."""
    ws = Workspace.new(spark, "skipped-backfill")
    table = ws.table("trades")
    ingest.create_trade_table(spark, table, "stable")
    commits, index = read_landed(spark, data_dir, "ingest_offsets"), ws.table("topic_files")
    index_files(spark, landed_path(data_dir, "trade_messages"), index)
    backfill_skipped(files_with_offsets(spark, index, skipped_ranges(commits)), commits, table)
    position = [F.col(f"source_{c}").alias(c) for c in POSITION]
    return tables.scan_table(spark, table).select(*position, *TRADE_COLUMNS)


def trade_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the trade ingest after a stop: load exactly the records beyond the committed offsets."""
    ws = Workspace.new(spark, "trade-ingest-resume")
    table = ws.table("trades")
    run_trade_ingest(
        spark, TRADE_TOPIC, table, ws.checkpoint("ingest"), landed_dir=data_dir, landed_name="trade_messages",
        commit_log=ws.table("ingest_offsets"), after_commits=read_landed(spark, data_dir, "ingest_offsets"),
    )
    return tables.scan_table(spark, table).select(
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"), *TRADE_COLUMNS
    )


def trade_table_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the trade table while its ingest is stopped, then resume the ingest."""
    ws = Workspace.new(spark, "trade-truncate-reload")
    table = ws.table("trades")
    ingest.create_trade_table(spark, table)
    before = read_landed(spark, data_dir, "trade_store").select(
        *TRADE_COLUMNS,
        F.lit(None).cast("string").alias("source_topic"),
        F.lit(None).cast("int").alias("source_partition"),
        F.lit(None).cast("long").alias("source_offset"),
    )
    tables.write_batch(before, table, "restored", 0)
    tables.truncate(spark, table)
    run_trade_ingest(
        spark, TRADE_TOPIC, table, ws.checkpoint("ingest"), landed_dir=data_dir, landed_name="trade_messages",
        commit_log=ws.table("ingest_offsets"), after_commits=read_landed(spark, data_dir, "ingest_offsets"),
    )
    return tables.scan_table(spark, table).select(*TRADE_COLUMNS)


def micro_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest as a stream, printing each micro-batch instead of writing the table."""
    ws = Workspace.new(spark, "trade-preview")
    seen: list[tuple[int, int]] = []
    records = _trade_stream(spark, data_dir).dropDuplicates(list(POSITION))
    await_completion(ingest.start_preview(records, ws.checkpoint("preview"), seen, rows=20))
    return spark.createDataFrame(seen, "batch_id BIGINT, rows BIGINT")


def stream_dedup_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records landed twice at one position, with dedup state bounded by a one-hour watermark."""
    ws = Workspace.new(spark, "topic-dedup")
    table = ws.table("records")
    tables.create_table(spark, table, TOPIC_SCHEMA)
    stream = agg.dedup_positions_stream(_trade_stream(spark, data_dir), "1 hour")
    await_completion(agg.start_append_table(stream, table, ws.checkpoint("dedup")))
    return tables.scan_table(spark, table).select("topic", "partition", "offset", "value", "timestamp")


def stream_late_trade_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route trades over ten minutes late to a quarantine table and the rest to the trade table."""
    ws = Workspace.new(spark, "late-split")
    table, quarantine = ws.table("trades"), ws.table("late_trades")
    ingest.create_trade_table(spark, table)
    ingest.create_trade_table(spark, quarantine)
    q = ingest.start_late_split(_trade_stream(spark, data_dir), table, quarantine, ws.checkpoint("split"), 600_000)
    await_completion(q)

    def side(name: str, late: bool) -> DataFrame:
        return tables.scan_table(spark, name).select(
            F.col("source_partition").alias("partition"),
            F.col("source_offset").alias("offset"),
            "symbol",
            "timestamp_unix",
            F.lit(late).alias("late"),
        )

    return side(table, False).unionByName(side(quarantine, True))


def _stored_parts(spark: SparkSession, data_dir: str, name: str, parts_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    ws = Workspace.new(spark, name)
    table = ws.table("parts")
    await_completion(parts.start_parts(_trade_stream(spark, data_dir), parts_of, table, ws.checkpoint(name)))
    return tables.scan_table(spark, table)


def stream_symbol_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trade counts, volumes and last trade time per symbol over the trade stream."""
    return parts.merged_totals(_stored_parts(spark, data_dir, "running-totals", parts.total_parts))


def stream_ohlcv_bars_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars updated as trades arrive, late trades merged into their bars."""
    return parts.merged_bars(_stored_parts(spark, data_dir, "bars-final", parts.bar_parts))


def stream_windowed_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute VWAP per symbol over the trade stream."""
    return parts.merged_vwap(_stored_parts(spark, data_dir, "windowed-vwap", parts.turnover_parts))


def stream_sliding_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade counts per symbol in ten-minute windows sliding every minute."""
    return parts.sliding_counts(_stored_parts(spark, data_dir, "sliding-counts", parts.count_parts))


def ohlcv_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars closed by a one-minute event-time watermark; late trades are dropped."""
    ws = Workspace.new(spark, "bars-watermark")
    bars = agg.watermarked_bars(_trade_stream(spark, data_dir), "1 minute")
    table = ws.table("bars")
    tables.create_table(spark, table, bars.schema, key=("symbol", "minute_start"))
    await_completion(agg.start_append_table(bars, table, ws.checkpoint("bars")))
    return tables.scan_table(spark, table)


def feed_frames_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed frames into trade messages of subscribed symbols and publish them to the trade topic."""
    ws = Workspace.new(spark, "frames-publish")
    frames = read_landed_stream(spark, data_dir, "feed_frames", FRAME_SCHEMA)
    messages = frames_to_messages(frames, read_landed(spark, data_dir, "symbol_subscriptions"))
    table = ws.table("market_trades")
    tables.create_table(spark, table, publish.LANDED_TOPIC_SCHEMA)
    await_completion(publish.start_publish_to_table(messages, TRADE_TOPIC, table, ws.checkpoint("publish")))
    return tables.scan_table(spark, table).select("frame_id", "pos", F.col("value").cast("string").alias("message"))


def start_live_feed(
    frames: DataFrame,
    subscriptions: DataFrame,
    topic_table: str,
    table: str | ingest.TableWriter,
    checkpoints: str,
    *,
    ids: str = "random",
    quarantine: str | None = None,
    partitions: int = 1,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Publish the trades of streamed `frames` to a topic table while the ingest loads that topic into `table`.

    Returns both queries, publisher first. They run until stopped and go on from
    `checkpoints` when started again; missing tables are created. The ingest
    starts a micro-batch every `processing_time` (at once by default), of at most
    `max_files_per_trigger` files of the topic. `table`, `ids` and `quarantine` are as
    in `ingest.start_trade_ingest`. The topic gets `partitions` partitions.
    """
    spark = frames.sparkSession
    tables.create_table(spark, topic_table, publish.LANDED_TOPIC_SCHEMA)
    if not callable(table):
        ingest.create_trade_table(spark, table, ids)
    trigger = {"available_now": False, "processing_time": processing_time}
    publisher = publish.start_publish_to_table(
        frames_to_messages(frames, subscriptions), TRADE_TOPIC, topic_table, f"{checkpoints}/publish", partitions=partitions, **trigger
    )
    records = read_topic(spark, TRADE_TOPIC, table=topic_table, max_files_per_trigger=max_files_per_trigger)
    return publisher, ingest.start_trade_ingest(
        records, table, f"{checkpoints}/ingest", ids=ids, quarantine=quarantine, **trigger
    )


def finish_live_feed(publisher: StreamingQuery, loader: StreamingQuery) -> None:
    """Stop both queries once every frame landed so far has reached the trade table."""
    for query in (publisher, loader):
        try:
            query.processAllAvailable()
        finally:
            query.stop()


def live_feed_to_trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole path live: frames to the trade topic, and the topic to the trade table, side by side."""
    ws = Workspace.new(spark, "live-feed")
    frames = read_landed_stream(spark, data_dir, "feed_frames", FRAME_SCHEMA)
    subscriptions = read_landed(spark, data_dir, "symbol_subscriptions")
    table = ws.table("trades")
    finish_live_feed(*start_live_feed(frames, subscriptions, ws.table("market_trades"), table, ws.checkpoint("live")))
    return tables.scan_table(spark, table).select(*TRADE_COLUMNS)


def feed_frames_to_trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frames straight into typed trade rows, without the topic hop."""
    ws = Workspace.new(spark, "frames-ingest")
    frames = read_landed_stream(spark, data_dir, "feed_frames", FRAME_SCHEMA)
    messages = frames_to_messages(frames, read_landed(spark, data_dir, "symbol_subscriptions"))
    rows = messages.select(
        stable_id("frames", F.lit("feed"), F.col("frame_id"), F.col("pos").cast("long")).alias("id"),
        "frame_id",
        "pos",
        decode_trade("message").alias("_t"),
    ).select("id", "frame_id", "pos", *[F.col(f"_t.{f}").alias(f) for f in TRADE_FIELDS])
    table = ws.table("trades")
    tables.create_table(spark, table, rows.schema, key=("id",))
    await_completion(agg.start_append_table(rows, table, ws.checkpoint("ingest")))
    return tables.scan_table(spark, table).select("frame_id", "pos", *TRADE_FIELDS)


def person_topic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the person topic into the person table keyed by full name."""
    ws = Workspace.new(spark, "person-upsert")
    table, quarantine = ws.table("persons"), ws.table("person_quarantine")
    persons.create_person_table(spark, table, quarantine)
    persons.store_persons(read_landed(spark, data_dir, "person_store"), table)
    await_completion(persons.start_person_upsert(_person_stream(spark, data_dir), table, quarantine, ws.checkpoint("upsert")))
    return tables.scan_table(spark, table).select(*PERSON_FIELDS)


def person_relational_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fitting person records to the relational table; quarantine the rest."""
    ws = Workspace.new(spark, "person-relational")
    table, quarantine = ws.table("persons"), ws.table("person_rejects")
    spark.sql(persons.relational_table_ddl(table))
    tables.create_table(spark, quarantine, persons.QUARANTINE_SCHEMA)
    q = persons.start_relational_append(_person_stream(spark, data_dir), table, quarantine, ws.checkpoint("append"))
    await_completion(q)
    return tables.scan_table(spark, table).select("id", *PERSON_FIELDS)
