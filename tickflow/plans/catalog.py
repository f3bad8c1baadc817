"""Catalog jobs over the trade namespace: scan, describe, drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow import tables
from tickflow.archive import archive_summary, archive_trades, read_archive
from tickflow.session import new_run_dir
from tickflow.sources.files import landed_path, read_landed

NAMESPACE = "market"
MARKET_TABLES = ("trade_store", "person_store")


def register_market_tables(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> None:
    """Register the landed trade and person tables as external tables of `namespace`.

    A new namespace gets its folder under the shared checkpoint root rather
    than the session's default warehouse.
    """
    if not spark.catalog.databaseExists(namespace):
        tables.create_namespace(spark, namespace, f"{new_run_dir(spark, namespace)}/{namespace}.db")
    for name in MARKET_TABLES:
        tables.register_external(spark, f"`{namespace}`.`{name}`", landed_path(data_dir, name))


def trade_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored trade, unfiltered and unchanged: the trade table's read query."""
    register_market_tables(spark, data_dir)
    return tables.scan_table(spark, f"`{NAMESPACE}`.`trade_store`")


def table_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables of the trade namespace and their columns."""
    register_market_tables(spark, data_dir)
    return tables.describe_namespace(spark, NAMESPACE)


def namespace_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the trade namespace with its tables, reporting what was removed.

    Refuses when the namespace holds a table that this package does not register.
    """
    if spark.catalog.databaseExists(NAMESPACE):
        others = {t.name for t in spark.catalog.listTables(NAMESPACE) if not t.isTemporary} - set(MARKET_TABLES)
        if others:
            raise ValueError(f"namespace {NAMESPACE} also holds {', '.join(sorted(others))}; not dropped")
    register_market_tables(spark, data_dir)
    return tables.drop_namespace(spark, NAMESPACE)


def trade_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the trade table by UTC trade day and report what each day holds, read back from the archive."""
    folder = f"{new_run_dir(spark, 'trade-archive')}/trades"
    archive_trades(read_landed(spark, data_dir, "trade_store"), folder)
    return archive_summary(read_archive(spark, folder))


TRADE_TABLE_SCAN_SQL = "SELECT id, symbol, price, volume, timestamp_unix, conditions FROM trade_store"

TRADE_ARCHIVE_BY_DAY_SQL = """
SELECT CAST(make_timestamp(timestamp_unix * 1000) AS DATE) AS day, count(*) AS rows, count(DISTINCT symbol) AS symbols,
       min(timestamp_unix) AS first_time, max(timestamp_unix) AS last_time
FROM trade_store GROUP BY 1
"""
