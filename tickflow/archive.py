"""An archive of trades divided by UTC trade day.

The archive is a folder with a subfolder per day. Archiving replaces the days that
the new rows belong to and leaves all others as they are, and reading one day opens
that day's files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.common import utc_day
from tickflow.schemas import TRADE_TABLE_SCHEMA

DAY = T.StructField("day", T.DateType())


def archive_trades(trades: DataFrame, folder: str) -> None:
    """Write `trades`, all rows of their days, to the archive in `folder`; rows without a trade time go to a day of their own.

    Busy days are split over several files and quiet ones written as one.
    """
    by_day = trades.select(*TRADE_TABLE_SCHEMA.names, utc_day("timestamp_unix").alias("day")).hint("rebalance", "day")
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived trades with their `day`; a filter on it decides which folders are read."""
    return spark.read.schema(T.StructType([*TRADE_TABLE_SCHEMA.fields, DAY])).parquet(folder)


def archive_summary(archive: DataFrame) -> DataFrame:
    """Rows, distinct symbols and first and last trade time per archived day."""
    return archive.groupBy("day").agg(
        F.count("*").alias("rows"), F.countDistinct("symbol").alias("symbols"),
        F.min("timestamp_unix").alias("first_time"), F.max("timestamp_unix").alias("last_time"),
    )
