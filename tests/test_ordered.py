"""Bucketed ordered scans equal plain per-key windows, also when keys span many buckets."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tickflow.operators import market
from tickflow.operators.ordered import previous_values, rolling_frame
from tickflow.sources.files import read_landed

ORDER = ["timestamp_unix", "id"]


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 1000, 10_000_000])
def test_previous_values_match_lag(spark, sf001, rows_per_bucket):
    u = market.usable_trades(read_landed(spark, sf001, "trade_store"))
    got = previous_values(u, ["symbol"], ORDER, "timestamp_unix", {"prev": "price"}, rows_per_bucket).select("id", "prev")
    w = Window.partitionBy("symbol").orderBy(*ORDER)
    want = u.select("id", F.lag("price").over(w).alias("prev"))
    assert_same_rows(spark_rows(got), spark_rows(want))


@pytest.mark.parametrize("rows_per_bucket", [1, 5, 300, 10_000_000])
def test_rolling_frame_matches_window(spark, sf001, rows_per_bucket):
    u = market.usable_trades(read_landed(spark, sf001, "trade_store"))
    scan, frame = rolling_frame(u, ["symbol"], ORDER, "timestamp_unix", 19, rows_per_bucket)
    got = scan.select("id", "_carry", F.sum("price").over(frame).alias("s"), F.count(F.lit(1)).over(frame).alias("n"))
    got = got.where(~F.col("_carry")).drop("_carry")
    w = Window.partitionBy("symbol").orderBy(*ORDER).rowsBetween(-19, 0)
    want = u.select("id", F.sum("price").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("n"))
    assert_same_rows(spark_rows(got), spark_rows(want), rtol=1e-9)
