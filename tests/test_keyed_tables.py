"""Tables with one row per key, loads with bounded memory, backfills, versions and the archive by day."""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import models as m
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows
from tests.test_ingest import mask_symbols, model_rows, stable
from tests.test_persons import FIELDS, decoded
from tickflow import tables
from tickflow.archive import archive_trades, read_archive
from tickflow.operators.persons import decoded_persons, person_versions
from tickflow.plans import catalog, persons, streams
from tickflow.sources.files import read_landed


@pytest.fixture
def namespace(spark, tmp_path):
    name = f"keyed_{abs(hash(str(tmp_path))) % 10**9}"
    tables.create_namespace(spark, name, f"{tmp_path}/tables")
    return name


def test_every_reader_sees_one_row_per_key(spark, namespace):
    name = f"{namespace}.items"
    schema = spark.createDataFrame([], "k string, v int, at long").schema
    tables.create_keyed_table(spark, name, schema, key=("k",), order=("at",))

    def write(batch, *rows):
        tables.write_batch(spark.createDataFrame(rows, schema), name, "w", batch)

    def seen():
        found = {tuple(r) for r in spark.sql(f"SELECT * FROM {name}").collect()}
        assert {tuple(r) for r in tables.scan_table(spark, name).collect()} == found
        return found

    write(0, ("a", 1, 1), ("b", 1, 5), (None, 7, 1))
    write(1, ("a", 2, 2), ("b", 2, 4), ("c", None, None))
    want = {("a", 2, 2), ("b", 1, 5), ("c", None, None), (None, 7, 1)}
    assert seen() == want
    for _ in range(3):  # the second time there is nothing to merge
        tables.compact(spark, name, buckets=3)
        assert seen() == want
        assert spark.table(f"{namespace}.items_changes").count() == 0
    write(1, ("a", 2, 2), ("b", 2, 4), ("c", None, None))  # a batch that runs again
    assert seen() == want
    write(2, ("a", 3, 2), ("d", 1, 1))
    tables.compact(spark, name, buckets=3)
    assert seen() == want - {("a", 2, 2)} | {("a", 3, 2), ("d", 1, 1)}
    plan = spark.sql(f"SELECT * FROM {name} WHERE k = 'd'")._jdf.queryExecution().toString()
    assert "SelectedBucketsCount: 1 out of 3" in plan
    tables.truncate(spark, name)
    assert seen() == set()
    write(3, ("z", 1, 1))
    assert seen() == {("z", 1, 1)}


def test_ingest_keeps_no_state_and_drops_copies_of_any_batch(spark, sf0001, namespace):
    """Ten landed files, with late parts of the topic and copies among them, one micro-batch each."""
    arrow = pq.read_table(os.path.join(sf0001, "trade_messages.parquet"))
    land, step = tempfile.mkdtemp(prefix="landed-"), len(arrow) // 8
    parts = [5, 0, 1, 2, 0, 7, 3, 4, 6, 5]
    for i, part in enumerate(parts):
        last = None if part == 7 else step
        pq.write_table(arrow.slice(part * step, last), os.path.join(land, f"trade_messages-{i}.parquet"))
        os.utime(os.path.join(land, f"trade_messages-{i}.parquet"), (1_700_000_000 + i,) * 2)
    states = []
    start = streams.ingest.start_foreach_batch

    def watched(*args, **options):
        query = start(*args, **options)
        query.awaitTermination()
        states.extend(len(p["stateOperators"]) for p in query.recentProgress)
        return query

    streams.ingest.start_foreach_batch = watched
    try:
        metrics = streams.ingest_batch_metrics(spark, land).collect()
    finally:
        streams.ingest.start_foreach_batch = start
    assert len(states) >= len(parts) and not any(states)
    distinct = m.distinct_records(sf0001, "trade_messages")
    assert len({(r.batch_id, r.topic, r.partition) for r in metrics}) == len(metrics)
    assert len({r.batch_id for r in metrics}) == len(set(parts))
    assert all(1 <= r.rows <= r.end_offset - r.start_offset and r.wall_ms >= 0 for r in metrics)
    for (topic, partition), offsets in distinct.groupby(["topic", "partition"]).offset:
        own = [r for r in metrics if (r.topic, r.partition) == (topic, partition)]
        assert sum(r.rows for r in own) == len(offsets)
        assert (min(r.start_offset for r in own), max(r.end_offset for r in own)) == (offsets.min(), offsets.max() + 1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_skipped_offset_backfill(spark, request, which, namespace):
    d = request.getfixturevalue(which)
    read, mark = {}, {}
    for r in m.load(d, "ingest_offsets").itertuples():
        read.setdefault((r.topic, r.partition), set()).update(range(r.start_offset, r.end_offset))
        mark[r.topic, r.partition] = max(mark.get((r.topic, r.partition), 0), r.end_offset)
    skipped = lambda r: r.offset < mark.get((r.topic, r.partition), 0) and r.offset not in read[r.topic, r.partition]
    topics = {(r.partition, r.offset): r.topic for r in m.distinct_records(d, "trade_messages").itertuples()}
    want = [(topics[p, o], p, o, stable(topics[p, o], p, o), *rest) for p, o, *rest in model_rows(d, skipped)]
    assert_same_rows(mask_symbols(spark_rows(streams.skipped_offset_backfill(spark, d)), 4), want)
    table = f"{namespace}.trades"
    streams.ingest.create_trade_table(spark, table, "stable")
    for _ in range(2):
        streams.backfill_skipped(read_landed(spark, d, "trade_messages"), read_landed(spark, d, "ingest_offsets"), table)
        assert spark.table(table).count() == len(want)


def plain_versions(records):
    out, last = [], {}
    for r, ok, f in sorted(records, key=lambda x: (x[0].timestamp, x[0].partition, x[0].offset)):
        if not ok or f["full_name"] is None:
            continue
        name, values = f["full_name"], tuple(f[k] for k in FIELDS[1:])
        before = last.get(name)
        if before is None or before[2] != values:
            if before:
                before[4] = r.timestamp
            last[name] = [name, before[1] + 1 if before else 1, values, r.timestamp, None]
            out.append(last[name])
    return [(name, version, *values, start, end) for name, version, values, start, end in out]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_person_history_table(spark, request, which):
    d = request.getfixturevalue(which)
    want = plain_versions(decoded(d))
    assert_same_rows(spark_rows(persons.person_history_table(spark, d)), want)
    cut = person_versions(decoded_persons(read_landed(spark, d, "person_messages")), rows_per_bucket=3)
    assert_same_rows(spark_rows(cut), want)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_trade_archive_by_day(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    assert_same_rows(spark_rows(catalog.trade_archive_by_day(spark, d)), duck_rows(duck(d), catalog.TRADE_ARCHIVE_BY_DAY_SQL))
    store, folder = read_landed(spark, d, "trade_store"), f"{tmp_path}/archive"
    archive_trades(store, folder)
    day = read_archive(spark, folder).where("day IS NOT NULL").agg(F.min("day")).first()[0]
    others = duckdb.sql(f"SELECT DISTINCT filename FROM read_parquet('{folder}/*/*.parquet', filename = true) WHERE day::VARCHAR != '{day}'").fetchall()
    archive_trades(store.where(F.to_date(F.timestamp_millis("timestamp_unix")) == F.lit(day)), folder)
    assert_same_rows(spark_rows(read_archive(spark, folder).drop("day")), spark_rows(store))
    assert others and all(os.path.exists(f) for f, in others), "days that were not archived again keep their files"
    plan = read_archive(spark, folder).where(F.col("day") == F.lit(day))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_person_file_landed_twice_is_appended_once(spark, sf0001):
    """The same file in two micro-batches gives each id once."""
    land, path = tempfile.mkdtemp(prefix="landed-"), os.path.join(sf0001, "person_messages.parquet")
    arrow = pq.read_table(path)
    for i in range(2):
        pq.write_table(arrow, os.path.join(land, f"person_messages-{i}.parquet"))
    records = streams.read_landed_stream(spark, land, "person_messages", streams.TOPIC_SCHEMA, max_files_per_trigger=1)
    ws = streams.Workspace.new(spark, "person-twice-test")
    table, quarantine = ws.table("persons"), ws.table("rejects")
    spark.sql(streams.persons.relational_table_ddl(table))
    tables.create_table(spark, quarantine, streams.persons.QUARANTINE_SCHEMA)
    streams.await_completion(streams.persons.start_relational_append(records, table, quarantine, ws.checkpoint("append")))
    stored = tables.scan_table(spark, table)
    assert stored.count() == stored.select("id").distinct().count() == streams.person_relational_append(spark, sf0001).count()
    assert stored.count() + spark.table(quarantine).count() == len(m.distinct_records(sf0001, "person_messages"))
