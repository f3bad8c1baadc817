"""Topic record positions: one row per (topic, partition, offset)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickflow.schemas import POSITION


def distinct_positions(records: DataFrame) -> DataFrame:
    """Keep one row per source position.

    Rows landed twice at a position are identical copies, so any one is
    kept; a payload re-sent at another offset is another record and stays.
    The shuffle is keyed by the position, which spreads evenly.
    """
    return records.dropDuplicates(list(POSITION))
