"""Landed Parquet tables, read whole as batch or as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def landed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of the landed table `name` in `data_dir`; pruning and pushdown apply."""
    return spark.read.parquet(landed_path(data_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_landed_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the landed table `name` from `data_dir` with a declared schema.

    A table written by Spark is a folder `<name>.parquet/` and is streamed
    as such. Otherwise the table's files lie directly in `data_dir`, named
    `<name>.parquet` or `<name>-<anything>.parquet`; the folder is streamed
    and filtered to them, and files that land later are picked up by later
    micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = landed_path(data_dir, name)
    if _is_dir(spark, folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}").parquet(data_dir)
