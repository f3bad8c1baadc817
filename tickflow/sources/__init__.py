"""Sources: landed tables, topic records (batch or stream) and feed frames."""

from tickflow.sources.files import read_landed, read_landed_stream
from tickflow.sources.topic import kafka_options, read_topic

__all__ = ["read_landed", "read_landed_stream", "read_topic", "kafka_options"]
