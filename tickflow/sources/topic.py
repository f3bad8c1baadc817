"""Topic records: from a Kafka cluster, or offline from landed record files.

Both paths yield the columns of `schemas.TOPIC_SCHEMA`. The Kafka path reads
from the earliest offset on first start and does not fail on offsets that
were lost before they were read.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.schemas import TOPIC_SCHEMA
from tickflow.sources.files import read_landed, read_landed_stream


def kafka_options(
    servers: str,
    topic: str,
    starting: str = "earliest",
    ending: str | None = None,
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source subscribed to one topic."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if ending is not None:
        opts["endingOffsets"] = ending
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def between_offsets(records: DataFrame, topic: str, starting: str, ending: str | None) -> DataFrame:
    """The landed `records` that Kafka's source would give for these `startingOffsets` and `endingOffsets`.

    Each is "earliest", "latest" or JSON such as {"market_trades": {"0": 250}}, where
    -2 and -1 stand for earliest and latest. Partitions that it does not name are read whole.
    """

    def bounds(offsets: str) -> dict[int, int]:
        return {int(p): o for p, o in json.loads(offsets).get(topic, {}).items()}

    def bound(offsets: dict[int, int], otherwise: int) -> Column:
        pairs = [F.lit(x) for p, o in offsets.items() for x in (p, otherwise if o < 0 else o)]
        return F.coalesce(F.create_map(*pairs)[F.col("partition")], F.lit(otherwise)) if pairs else F.lit(otherwise)

    latest = 2**63 - 1
    if starting == "latest" or starting != "earliest" and -1 in bounds(starting).values():
        raise ValueError("landed records cannot be read from the latest offset on")
    if ending not in (None, "latest"):
        records = records.where(F.col("offset") < bound(bounds(ending), latest))
    if starting != "earliest":
        records = records.where(F.col("offset") >= bound(bounds(starting), 0))
    return records


def read_topic(
    spark: SparkSession,
    topic: str,
    *,
    landed_dir: str | None = None,
    landed_name: str | None = None,
    servers: str | None = None,
    streaming: bool = True,
    starting: str = "earliest",
    ending: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    table: str | None = None,
) -> DataFrame:
    """Records of `topic`, as a stream or a bounded batch.

    With `servers`, the Kafka source is used (its connector must be on the
    classpath). With `table`, records are those published to that landed-topic
    table. Otherwise records are read from `landed_dir`, where the topic
    is landed as Parquet files named `landed_name` (default: the topic) with the
    topic record columns. A stream takes at most `max_files_per_trigger` files, or
    `max_offsets_per_trigger` Kafka records, into one micro-batch. `starting` and, for
    a batch, `ending` are offsets as the Kafka source takes them; see `between_offsets`.
    """
    if servers:
        from tickflow.streaming.connectors import KAFKA_FORMAT, require_connector

        require_connector(spark, KAFKA_FORMAT)
        opts = kafka_options(
            servers, topic, starting=starting, ending=None if streaming else ending,
            max_offsets_per_trigger=max_offsets_per_trigger if streaming else None,
        )
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**opts).load()
    if table:
        reader = spark.readStream if streaming else spark.read
        if streaming and max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        records = reader.table(table).where(F.col("topic") == topic).select(*TOPIC_SCHEMA.names)
        return between_offsets(records, topic, starting, None if streaming else ending)
    if landed_dir is None:
        raise ValueError("read_topic needs Kafka servers, a table or a landed folder")
    name = landed_name or topic
    if streaming:
        return between_offsets(read_landed_stream(spark, landed_dir, name, TOPIC_SCHEMA, max_files_per_trigger), topic, starting, None)
    return between_offsets(read_landed(spark, landed_dir, name), topic, starting, ending)
