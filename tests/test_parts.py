"""Mergeable parts of aggregates, and the positions that keep records from being counted twice."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tickflow.operators.bars import ohlcv_bars
from tickflow.schemas import TOPIC_SCHEMA
from tickflow.streaming import parts
from tickflow.streaming.runner import await_completion


def records(spark, positions):
    """Trades made up for the test, one per (partition, offset)."""
    rows = []
    for partition, offset in positions:
        trade = {"symbol": f"S{offset % 3}", "price": offset * 7 % 50 + 1, "volume": 2, "timestamp_unix": offset * 997 % 900 * 1000}
        rows.append((None, json.dumps(trade).encode(), "t", partition, offset, datetime(2024, 1, 1) + timedelta(seconds=offset % 60), 0))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_bitmaps_hold_exactly_the_loaded_offsets(spark):
    edge = parts.BUCKET
    loaded = [(0, 0), (0, 7), (0, 8), (0, edge - 1), (0, edge), (1, 3 * edge + 5)]
    first = parts.loaded_positions(records(spark, loaded[:3]))
    second = parts.loaded_positions(records(spark, loaded[2:]))
    asked = [*loaded, *loaded, (0, 1), (0, 6), (0, 9), (0, edge - 2), (0, edge + 1), (1, 5), (1, 3 * edge + 4), (2, 0), (2, 0)]
    found = parts.not_loaded(records(spark, asked), first.unionByName(second))
    assert sorted((r.partition, r.offset) for r in found.collect()) == sorted(set(asked) - set(loaded))
    assert parts.not_loaded(records(spark, asked), first.limit(0)).count() == len(set(asked))


def test_bars_over_batches_replays_and_new_checkpoints(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS bar_parts LOCATION '{tmp_path}/tables'")
    landed = f"{tmp_path}/landed"
    batches = [range(40, 90), range(0, 50), range(30, 95), range(200, 260)]
    for batch in batches:
        records(spark, [(o % 2, o) for o in batch]).coalesce(1).write.mode("append").parquet(landed)

    def run(checkpoint):
        stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landed)
        await_completion(parts.start_parts(stream, parts.bar_parts, "bar_parts.bars", f"{tmp_path}/{checkpoint}"))
        return spark.table("bar_parts.bars")

    stored = run("first")
    assert stored.select("_batch").distinct().count() == 4
    every = parts.decoded_positions(records(spark, [(o % 2, o) for o in sorted(set().union(*batches))]))
    for width in (60_000, 300_000):
        expected = ohlcv_bars(every, ("timestamp", "partition", "offset"), width)
        assert sorted(parts.merged_bars(stored, width).collect()) == sorted(expected.collect())
    total = stored.agg(F.sum("trades")).first()
    assert run("second").agg(F.sum("trades")).first() == total, "another checkpoint adds nothing that is there"
    with pytest.raises(ValueError, match="whole minutes"):
        parts.merged_bars(stored, 90_000)
    spark.sql("DROP DATABASE bar_parts CASCADE")
