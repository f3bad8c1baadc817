"""The person topic into the person tables: keyed upsert and relational append."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickflow import tables
from tickflow.functions.persons import MAX_TEXT
from tickflow.operators.persons import ORDER, decoded_persons, quarantined_persons, relational_rows, usable_persons
from tickflow.schemas import PERSON_FIELDS, PERSON_SCHEMA, POSITION
from tickflow.streaming.ingest import batch_commits, create_commit_log, not_yet_loaded
from tickflow.streaming.runner import start_foreach_batch, writer_generation

# Upserts keep the record's source order so the latest per name can be chosen later.
PERSON_LOG_SCHEMA = T.StructType(
    PERSON_SCHEMA.fields
    + [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def create_person_tables(spark: SparkSession, log: str, quarantine: str) -> None:
    tables.create_table(spark, log, PERSON_LOG_SCHEMA, key=("full_name",))
    tables.create_table(spark, quarantine, QUARANTINE_SCHEMA)


def create_person_table(spark: SparkSession, table: str, quarantine: str) -> None:
    """Create the person table, which shows the latest record of each full_name, and the quarantine."""
    tables.create_keyed_table(spark, table, PERSON_LOG_SCHEMA, key=("full_name",), order=ORDER)
    tables.create_table(spark, quarantine, QUARANTINE_SCHEMA)


def store_persons(store: DataFrame, table: str) -> None:
    """Put the rows of an earlier person table into `table`, ranked below any record of the topic."""
    types = {f.name: f.dataType for f in PERSON_LOG_SCHEMA.fields}
    unranked = [F.lit(None).cast(types[c]).alias(c) for c in ORDER]
    tables.write_batch(store.select(*PERSON_FIELDS, *unranked), table, "store", 0)
    tables.compact(store.sparkSession, table)


def start_person_upsert(records: DataFrame, log: str, quarantine: str, checkpoint: str, generation: str = "g0") -> StreamingQuery:
    """Decode person records per micro-batch; usable ones go to the upsert log, the rest to quarantine."""
    gen = writer_generation(generation, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        dec = decoded_persons(batch).persist()
        try:
            tables.write_batch(usable_persons(dec), log, gen, batch_id)
            bad = quarantined_persons(dec).select(
                "topic", "partition", "offset", F.when(~F.col("is_object"), "not_object").otherwise("no_name").alias("reason")
            )
            tables.write_batch(bad, quarantine, gen, batch_id)
        finally:
            dec.unpersist()

    return start_foreach_batch(records, write, checkpoint)


def merged_person_table(store: DataFrame, log: DataFrame) -> DataFrame:
    """The keyed person table: stored rows overridden by each name's latest logged record.

    The latest record wins by broker time, then partition, then offset,
    replacing the whole row (nulls included); stored rows rank below any record.
    """
    def order(source: int, ts, partition, offset) -> F.Column:
        return F.struct(
            F.lit(source).alias("source"), ts.alias("timestamp"), partition.alias("partition"), offset.alias("offset")
        ).alias("_o")

    none = F.lit(None)
    ranked = log.select(*PERSON_FIELDS, order(1, F.col("timestamp"), F.col("partition"), F.col("offset"))).unionByName(
        store.select(*PERSON_FIELDS, order(0, none.cast("timestamp"), none.cast("int"), none.cast("long")))
    )
    return tables.latest_per_key(ranked, ["full_name"], ["_o"]).select(*PERSON_FIELDS)


def relational_table_ddl(name: str) -> str:
    """DDL of the relational person table: generated key, NOT NULL columns, bounded text."""
    cols = ["`id` BIGINT NOT NULL"]
    for f in PERSON_SCHEMA.fields:
        typ = f"VARCHAR({MAX_TEXT})" if isinstance(f.dataType, T.StringType) else f.dataType.simpleString().upper()
        cols.append(f"`{f.name}` {typ} NOT NULL")
    cols += ["`_gen` STRING", "`_batch` BIGINT"]
    return f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet PARTITIONED BY (`_gen`, `_batch`)"


def generated_key(partition: F.Column, offset: F.Column) -> F.Column:
    """A BIGINT key unique per source position: partition in the high bits, offset in the low 40.

    Replays produce the same key, so a rewritten batch cannot duplicate ids.
    A position outside the layout fails the batch rather than reusing a key.
    """
    fits = (offset >= 0) & (offset < F.lit(1 << 40)) & (partition >= 0) & (partition < F.lit(1 << 23))
    return F.when(fits, F.shiftleft(partition.cast("long"), 40) + offset).otherwise(
        F.raise_error(F.lit("source position outside the generated key layout")).cast("long")
    )


def key_position(key: F.Column) -> tuple[F.Column, F.Column]:
    """The partition and offset that `generated_key` made `key` of."""
    return F.shiftright(key, 40).cast("int").alias("partition"), key.bitwiseAND(F.lit((1 << 40) - 1)).alias("offset")


def start_relational_append(records: DataFrame, table: str, quarantine: str, checkpoint: str, generation: str = "g0") -> StreamingQuery:
    """Append the person records of one topic that fit to `table`, once per source position; the rest go to `quarantine`."""
    spark = records.sparkSession
    gen = writer_generation(generation, checkpoint)
    log = tables.sibling(table, "_offsets")
    create_commit_log(spark, log)

    def write(batch: DataFrame, batch_id: int) -> None:
        began = time.monotonic()
        earlier = (F.col(tables.GEN_COL) == gen) & (F.col(tables.BATCH_COL) < batch_id)
        appended = spark.table(table).where(earlier).select(*key_position(F.col("id")))
        stored = appended.unionByName(spark.table(quarantine).where(earlier).select("partition", "offset"))
        dec = decoded_persons(not_yet_loaded(batch, stored, spark.table(log).where(earlier))).persist()
        try:
            good, bad = relational_rows(dec)
            rows = good.select(generated_key(F.col("partition"), F.col("offset")).alias("id"), *PERSON_FIELDS)
            tables.write_batch(rows, table, gen, batch_id)
            tables.write_batch(bad.select("topic", "partition", "offset", F.lit("rejected").alias("reason")), quarantine, gen, batch_id)
            positions = dec.select(*[F.col(c).alias(f"source_{c}") for c in POSITION])
            tables.write_batch(batch_commits(positions, batch_id, round(1000 * (time.monotonic() - began))), log, gen, batch_id)
        finally:
            dec.unpersist()

    return start_foreach_batch(records, write, checkpoint)
