"""Publishing trade messages to the trade topic (Kafka, or a landed topic folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickflow import tables
from tickflow.schemas import TOPIC_SCHEMA
from tickflow.streaming.runner import start_foreach_batch, writer_generation

# A landed-topic table: topic records plus the frame position each message came from.
LANDED_TOPIC_SCHEMA = T.StructType(
    TOPIC_SCHEMA.fields + [T.StructField("frame_id", T.LongType()), T.StructField("pos", T.IntegerType())]
)
OFFSETS_PER_FRAME = 1 << 20


def topic_records(messages: DataFrame, topic: str, partitions: int = 1) -> DataFrame:
    """Unkeyed topic records of `message` text, with the frame position carried alongside.

    The messages of a frame go to one of `partitions` partitions. That and the offset
    follow from the frame id and the position in the frame, so a message published
    again keeps both; offsets in between stay unused. The record's time is that of the frame's arrival. A position beyond
    the offsets of its frame fails the batch.
    """
    offset = F.when(F.col("pos") < OFFSETS_PER_FRAME, F.col("frame_id") * OFFSETS_PER_FRAME + F.col("pos"))
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode("message", "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod("frame_id", F.lit(partitions)).cast("int").alias("partition"),
        F.coalesce(offset, F.raise_error(F.lit("frame with too many trades")).cast("long")).alias("offset"),
        F.col("received_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
        "frame_id",
        "pos",
    )


def publish_kafka(messages: DataFrame, topic: str, servers: str, checkpoint: str | None = None):
    """Write messages to Kafka (connector jar required); streaming when `messages` is a stream."""
    from tickflow.streaming.connectors import KAFKA_FORMAT, require_connector

    require_connector(messages.sparkSession, KAFKA_FORMAT)
    out = topic_records(messages, topic).select("key", "value")
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    if messages.isStreaming:
        return out.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint).start()
    out.write.format("kafka").options(**opts).save()
    return None


def start_publish_to_table(
    messages: DataFrame, topic: str, table: str, checkpoint: str, generation: str = "g0", partitions: int = 1, **trigger
) -> StreamingQuery:
    """Stream messages into a landed-topic table, one partition per micro-batch (replay-safe).

    `partitions` must stay the same for as long as the topic is kept. `trigger` takes `available_now` and `processing_time`, as in `start_foreach_batch`.
    """
    gen = writer_generation(generation, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(topic_records(batch, topic, partitions), table, gen, batch_id)

    return start_foreach_batch(messages, write, checkpoint, **trigger)


def publish_batch(messages: DataFrame, topic: str, table: str, batch_id: int, generation: str = "g0") -> None:
    """Publish a bounded set of messages to a landed-topic table as one batch partition.

    Re-publishing the same `batch_id` replaces that partition, so a rerun
    after a failure does not duplicate messages.
    """
    tables.write_batch(topic_records(messages, topic), table, f"{generation}-batch", batch_id)
