"""Keyed tables in the Spark catalog: create, describe, scan, truncate, drop.

Tables written by streaming jobs are Parquet tables partitioned by writer
generation (`_gen`) and micro-batch (`_batch`). Each micro-batch overwrites
exactly its own partition, so a batch that runs again after a crash leaves
its rows once, and `TRUNCATE TABLE` leaves a table the stream can keep
appending to. The primary key is recorded as a table property; Spark does
not enforce keys.

A keyed table (`create_keyed_table`) has one row per key for every reader. Its
name is a view over a base, bucketed by key, and the batches written since. Of
the rows of a key the view shows the last one. `compact` merges the batches into a
new base and then points the view to it, which readers see as a single step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.schemas import ddl

GEN_COL = "_gen"
BATCH_COL = "_batch"
INTERNAL = (GEN_COL, BATCH_COL)
CHANGES, BASE = "_changes", "_base_"


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    key: Sequence[str] = (),
    batched: bool = True,
) -> None:
    """Create a Parquet table; `batched` adds the generation and batch partition columns."""
    cols = ddl(schema)
    parts = ""
    if batched:
        cols += f", `{GEN_COL}` STRING, `{BATCH_COL}` BIGINT"
        parts = f" PARTITIONED BY (`{GEN_COL}`, `{BATCH_COL}`)"
    props = f" TBLPROPERTIES ('primary_key' = '{','.join(key)}')" if key else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts}{props}")


def sibling(name: str, suffix: str) -> str:
    """Name of the table beside `name` that is called like it with `suffix`."""
    *namespace, table = name.replace("`", "").split(".")
    return ".".join(f"`{part}`" for part in (*namespace, table + suffix))


def quoted(columns: Sequence[str], of: str = "") -> str:
    return ", ".join(f"{of}`{c}`" for c in columns)


def create_keyed_table(
    spark: SparkSession, name: str, schema: T.StructType, key: Sequence[str], order: Sequence[str] = ()
) -> None:
    """Create a table that shows one row per `key`: the one with the largest `order`, then the one written last."""
    changes = sibling(name, CHANGES)
    create_table(spark, changes, schema, key)
    spark.sql(f"ALTER TABLE {changes} SET TBLPROPERTIES ('row_order' = '{','.join(order)}')")
    if not spark.catalog.tableExists(name):
        _show_latest(spark, name, None)


def is_keyed(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(sibling(name, CHANGES))


def _key_and_order(spark: SparkSession, name: str) -> tuple[list[str], list[str]]:
    found = dict(tuple(r) for r in spark.sql(f"SHOW TBLPROPERTIES {sibling(name, CHANGES)}").collect())
    return found["primary_key"].split(","), [*filter(None, found["row_order"].split(",")), *INTERNAL]


def _show_latest(spark: SparkSession, name: str, base: str | None) -> None:
    """Point the keyed table `name` to `base` and all changes."""
    changes = sibling(name, CHANGES)
    key, order = _key_and_order(spark, name)
    stored = spark.table(changes).columns
    shown = [c for c in stored if c not in INTERNAL]
    rest = [c for c in shown if c not in key]
    rows = " UNION ALL ".join(f"SELECT {quoted(stored)} FROM {t}" for t in (changes, base) if t)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(f'`{c}`' if c in key else f'last.`{c}`' for c in shown)} FROM ("
        f"SELECT {quoted(key)}, max_by(struct({quoted(rest)}), struct({quoted(order)})) AS last FROM ({rows}) GROUP BY {quoted(key)})"
    )


def compact(spark: SparkSession, name: str, buckets: int = 64) -> None:
    """Merge the changes of the keyed table `name` into a new base of `buckets` files by key.

    What readers see does not change, whenever this stops or batches are written
    meanwhile: rows that are still in the changes lose nothing by being in the base
    too. The base before this one is kept for readers that have begun; older ones go.
    """
    changes = sibling(name, CHANGES)
    merged = [dict(x.split("=", 1) for x in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {changes}").collect()]
    if not merged:
        return
    prefix = sibling(name, BASE).replace("`", "").rsplit(".", 1)
    in_namespace = spark.catalog.listTables(f"`{prefix[0]}`") if len(prefix) == 2 else spark.catalog.listTables()
    numbers = sorted(int(n) for t in in_namespace if t.name.startswith(prefix[-1]) and (n := t.name[len(prefix[-1]) :]).isdigit())
    key, order = _key_and_order(spark, name)
    rows = spark.table(changes)
    if numbers:
        rows = rows.unionByName(spark.table(sibling(name, f"{BASE}{numbers[-1]}")))
    last = rows.groupBy(*key).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in key]), F.struct(*order)).alias("last"))
    base = sibling(name, f"{BASE}{numbers[-1] + 1 if numbers else 1}")
    last.select(*key, "last.*").repartition(buckets, *key).write.format("parquet").bucketBy(buckets, *key).sortBy(*key).saveAsTable(base)
    _show_latest(spark, name, base)
    for number in numbers[:-1]:
        spark.sql(f"DROP TABLE {sibling(name, f'{BASE}{number}')}")
    parts = ", ".join(f"PARTITION (`{GEN_COL}` = '{m[GEN_COL]}', `{BATCH_COL}` = {m[BATCH_COL]})" for m in merged)
    spark.sql(f"ALTER TABLE {changes} DROP IF EXISTS {parts}")


def write_batch(df: DataFrame, table: str, generation: str, batch_id: int) -> None:
    """Replace the rows of one micro-batch in `table` (idempotent under replay).

    Columns are selected in the table's order by name, then written with a
    static partition spec, which overwrites that partition only. In a keyed
    table they replace the rows with equal keys.
    """
    spark = df.sparkSession
    table = sibling(table, CHANGES) if is_keyed(spark, table) else table
    cols = [f.name for f in spark.table(table).schema.fields if f.name not in INTERNAL]
    view = f"_tickflow_batch_{abs(hash((table, generation, batch_id)))}"
    df.select(*cols).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (`{GEN_COL}` = '{generation}', `{BATCH_COL}` = {int(batch_id)}) "
            f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every stored row, internal partition columns hidden, in no particular order."""
    spark.catalog.refreshTable(name)
    df = spark.table(name)
    return df.select(*[c for c in df.columns if c not in INTERNAL])


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the largest `order` (an aggregate, not a per-key sort)."""
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in rest])
    return df.groupBy(*key).agg(F.max_by(packed, F.struct(*order)).alias("_r")).select(*key, "_r.*")


def truncate(spark: SparkSession, name: str) -> None:
    """Remove all rows, keeping the schema and partitioning."""
    if is_keyed(spark, name):
        _show_latest(spark, name, None)
        name = sibling(name, CHANGES)
    spark.sql(f"TRUNCATE TABLE {name}")
    spark.catalog.refreshTable(name)


def register_external(spark: SparkSession, name: str, path: str) -> None:
    """Register Parquet data at `path` as an external table (dropping it never deletes data)."""
    if spark.catalog.tableExists(name):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Type").first()
        if kind is None or kind["data_type"].upper() != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per column of each table in `namespace`: table_name, ordinal, col_name, data_type.

    Catalog metadata only (a handful of rows per table); no data is read.
    """
    rows = []
    for t in sorted(spark.catalog.listTables(namespace), key=lambda t: t.name):
        for i, c in enumerate(spark.catalog.listColumns(f"`{namespace}`.`{t.name}`"), start=1):
            rows.append((t.name, i, c.name, c.dataType.lower()))
    schema = "table_name STRING, ordinal INT, col_name STRING, data_type STRING"
    return spark.createDataFrame(rows, schema)


def drop_namespace(spark: SparkSession, namespace: str, if_exists: bool = False) -> DataFrame:
    """Drop `namespace` with all its tables; report each table's row count before and presence after."""
    if not spark.catalog.databaseExists(namespace):
        if if_exists:
            return spark.createDataFrame([], "table_name STRING, rows_before BIGINT, exists_after BOOLEAN")
        raise ValueError(f"namespace {namespace} does not exist")
    names = sorted(t.name for t in spark.catalog.listTables(namespace))
    before = {n: spark.table(f"`{namespace}`.`{n}`").count() for n in names}
    spark.sql(f"DROP DATABASE `{namespace}` CASCADE")
    rows = [(n, before[n], spark.catalog.tableExists(f"`{namespace}`.`{n}`")) for n in names]
    return spark.createDataFrame(rows, "table_name STRING, rows_before BIGINT, exists_after BOOLEAN")
