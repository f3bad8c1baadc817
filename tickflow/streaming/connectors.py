"""Adapters for external systems: a Kafka topic, a Cassandra table, a JDBC table.

Each adapter checks that its connector is on the classpath and fails with a
clear message when it is not, instead of an opaque class-loading error at
query start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickflow.streaming.runner import start_foreach_batch

KAFKA_FORMAT = "kafka"
CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"

# Classes that must be loadable for each connector.
CONNECTOR_CLASSES = {
    KAFKA_FORMAT: "org.apache.spark.sql.kafka010.KafkaSourceProvider",
    CASSANDRA_FORMAT: "org.apache.spark.sql.cassandra.DefaultSource",
}


class ConnectorMissing(RuntimeError):
    """A data source connector is not on the session's classpath."""


def require_connector(spark: SparkSession, fmt: str) -> None:
    cls = CONNECTOR_CLASSES.get(fmt)
    if cls is None:
        return
    loader = spark.sparkContext._jvm.java.lang.Thread.currentThread().getContextClassLoader()
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(cls, False, loader)
    except Exception as e:
        raise ConnectorMissing(
            f"the {fmt!r} connector is not on the classpath ({cls} not found); "
            "add its package with spark.jars.packages"
        ) from e


def cassandra_options(keyspace: str, table: str) -> dict[str, str]:
    return {"keyspace": keyspace, "table": table}


def start_cassandra_append(df: DataFrame, keyspace: str, table: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to an existing Cassandra table (columns matched by name)."""
    require_connector(df.sparkSession, CASSANDRA_FORMAT)
    return (
        df.writeStream.format(CASSANDRA_FORMAT)
        .outputMode("append")
        .options(**cassandra_options(keyspace, table))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def cassandra_writer(spark: SparkSession, keyspace: str, table: str) -> Callable[[DataFrame, int], None]:
    """For `start_trade_ingest`: writes each micro-batch to an existing Cassandra table, where equal keys replace each other."""
    require_connector(spark, CASSANDRA_FORMAT)

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.format(CASSANDRA_FORMAT).mode("append").options(**cassandra_options(keyspace, table)).save()

    return write


def jdbc_properties(user: str | None = None, password: str | None = None, driver: str | None = None) -> dict[str, str]:
    props = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def start_jdbc_append(df: DataFrame, url: str, table: str, checkpoint: str, properties: dict[str, str]) -> StreamingQuery:
    """Append each micro-batch to a relational table through JDBC.

    The target table owns its generated key and NOT NULL constraints; rows
    that would break them should be split off first (see
    `operators.persons.relational_rows`). A JDBC append is not idempotent,
    so a batch replayed after a crash can be written twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.jdbc(url, table, mode="append", properties=properties)

    return start_foreach_batch(df, write, checkpoint)
