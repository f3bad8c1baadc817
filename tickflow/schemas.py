"""Declared schemas of the feed, the topics and the stored tables."""

from pyspark.sql import types as T

# Trade message as carried on the trade topic and stored in the trade table.
TRADE_FIELDS = ("symbol", "price", "volume", "timestamp_unix", "conditions")

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.FloatType()),
        T.StructField("volume", T.FloatType()),
        T.StructField("timestamp_unix", T.LongType()),
        T.StructField("conditions", T.StringType()),
    ]
)

# The keyed trade table: primary key `id` first, then the trade fields.
TRADE_TABLE_SCHEMA = T.StructType([T.StructField("id", T.StringType(), False)] + TRADE_SCHEMA.fields)

# Feed trade keys and the trade field each one becomes.
FEED_KEY_TO_FIELD = {"s": "symbol", "p": "price", "v": "volume", "t": "timestamp_unix", "c": "conditions"}
FEED_KEYS = tuple(FEED_KEY_TO_FIELD)

# Columns of a topic record, as a Kafka source delivers them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Source position of a topic record.
POSITION = ("topic", "partition", "offset")

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

PERSON_TEXT_FIELDS = ("full_name", "gender", "location", "city", "country", "postcode", "email")

# The person table keyed by `full_name`.
PERSON_SCHEMA = T.StructType(
    [
        T.StructField("full_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("email", T.StringType()),
    ]
)
PERSON_FIELDS = tuple(f.name for f in PERSON_SCHEMA.fields)

COMMIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Spark DDL text of a schema, e.g. for `from_json` or CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
