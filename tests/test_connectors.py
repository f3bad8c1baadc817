"""Connector adapters: the options they build and the error when a connector is missing."""

import pytest

from tickflow.sources.topic import kafka_options
from tickflow.streaming import connectors


def test_kafka_options_read_from_earliest_and_tolerate_lost_offsets():
    opts = kafka_options("broker:9092", "market_trades")
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "market_trades",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    bounded = kafka_options("b:1", "t", starting='{"t":{"0":5}}', ending="latest", max_offsets_per_trigger=1000)
    assert bounded["endingOffsets"] == "latest" and bounded["maxOffsetsPerTrigger"] == "1000"


def test_cassandra_and_jdbc_options():
    assert connectors.cassandra_options("ks", "trades") == {"keyspace": "ks", "table": "trades"}
    assert connectors.jdbc_properties("u", "p", "org.postgresql.Driver") == {
        "user": "u", "password": "p", "driver": "org.postgresql.Driver"
    }


@pytest.mark.parametrize("fmt", [connectors.KAFKA_FORMAT, connectors.CASSANDRA_FORMAT])
def test_missing_connector_gives_clear_error(spark, fmt):
    try:
        connectors.require_connector(spark, fmt)
    except connectors.ConnectorMissing as e:
        assert "spark.jars.packages" in str(e)
    else:
        pytest.skip(f"{fmt} connector is installed here")
