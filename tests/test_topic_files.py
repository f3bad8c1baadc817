"""Landed topic files: the offset index, and topics of several partitions."""

from datetime import datetime

from pyspark.sql import functions as F
from tickflow.schemas import TOPIC_SCHEMA
from tickflow.streaming.publish import topic_records


def land(spark, folder, partition, offsets):
    rows = [(None, b"{}", "t", partition, o, datetime(2024, 1, 1), 0) for o in offsets]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_published_again_records_keep_partition_and_offset(spark):
    frames = spark.range(50).select(F.col("id").alias("frame_id"), F.explode(F.array(F.lit(0), F.lit(1))).alias("pos"))
    messages = frames.select("*", F.lit("{}").alias("message"), F.lit(datetime(2024, 1, 1)).alias("received_at"))
    place = ["frame_id", "pos", "partition", "offset"]
    first = sorted(topic_records(messages, "t", 4).select(place).collect())
    assert first == sorted(topic_records(messages.repartition(7), "t", 4).select(place).collect())
    assert {r.partition for r in first} == {0, 1, 2, 3}
    assert len({(r.partition, r.offset) for r in first}) == 100
    assert {r.partition for r in topic_records(messages, "t").collect()} == {0}
