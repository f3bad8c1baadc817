"""The trade ingest and streaming jobs: rows, ids, replay and restart behaviour."""

import hashlib
import os
import re
import tempfile
import threading
import time

import pyarrow.parquet as pq
import pytest

from tests import models as m
from tests.compare import assert_same_rows, spark_rows
from tickflow import tables
from tickflow.plans import streams
from tickflow.schemas import FRAME_SCHEMA, TRADE_FIELDS
from tickflow.sources.files import read_landed_stream

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
OPEN = "<open>"


def model_rows(d, only=None):
    """(partition, offset, five fields) of distinct records; symbols of invalid UTF-8 payloads masked."""
    out = []
    for r in m.distinct_records(d, "trade_messages").itertuples():
        if only is not None and not only(r):
            continue
        f = list(m.decode_trade(r.value))
        if r.value is not None and not m.valid_utf8(r.value):
            f[0] = OPEN
        out.append((r.partition, r.offset, *f))
    return out


def mask_symbols(rows, sym_index):
    return [tuple(OPEN if (i == sym_index and isinstance(v, str) and "�" in v) else v for i, v in enumerate(r)) for r in rows]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_trade_topic_to_table(spark, request, which):
    d = request.getfixturevalue(which)
    got = spark_rows(streams.trade_topic_to_table(spark, d))
    ids = [r[0] for r in got]
    assert len(set(ids)) == len(ids) and all(UUID4.match(i) for i in ids)
    assert_same_rows(mask_symbols([r[1:] for r in got], 0), [r[2:] for r in model_rows(d)])


def stable(topic, partition, offset):
    h = hashlib.md5(f"g0/{topic}/{partition}/{offset}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_trade_topic_to_table_stable(spark, request, which):
    d = request.getfixturevalue(which)
    recs = m.distinct_records(d, "trade_messages")
    by_id = {stable(r.topic, r.partition, r.offset): (r.partition, r.offset) for r in recs.itertuples()}
    model = {(p, o): rest for p, o, *rest in model_rows(d)}
    expected = [(i, *model[pos]) for i, pos in by_id.items()]
    assert_same_rows(mask_symbols(spark_rows(streams.trade_topic_to_table_stable(spark, d)), 1), expected)


def committed(d):
    c = m.load(d, "ingest_offsets").groupby(["topic", "partition"]).end_offset.max().to_dict()
    return lambda r: r.offset >= c.get((r.topic, r.partition), -1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trade_ingest_resume(spark, request, which):
    d = request.getfixturevalue(which)
    got = spark_rows(streams.trade_ingest_resume(spark, d))
    ids = [r[2] for r in got]
    assert len(set(ids)) == len(ids) and all(UUID4.match(i) for i in ids)
    rows = mask_symbols([(p, o, *rest) for p, o, _, *rest in got], 2)
    assert_same_rows(rows, model_rows(d, committed(d)))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trade_table_truncate_reload(spark, request, which):
    d = request.getfixturevalue(which)
    got = spark_rows(streams.trade_table_truncate_reload(spark, d))
    old_ids = set(m.load(d, "trade_store").id)
    assert not old_ids & {r[0] for r in got}
    assert_same_rows(mask_symbols([r[1:] for r in got], 0), [r[2:] for r in model_rows(d, committed(d))])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_dedup_by_position(spark, request, which):
    d = request.getfixturevalue(which)
    recs = m.distinct_records(d, "trade_messages")
    expected = [(r.topic, r.partition, r.offset, None if r.value is None else bytes(r.value), r.timestamp) for r in recs.itertuples()]
    assert_same_rows(spark_rows(streams.stream_dedup_by_position(spark, d)), expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_late_trade_split(spark, request, which):
    d = request.getfixturevalue(which)
    ts = {(r.partition, r.offset): r.timestamp.value // 1_000_000 for r in m.distinct_records(d, "trade_messages").itertuples()}
    expected = [
        (p, o, f[0], f[3], f[3] is not None and ts[(p, o)] - f[3] > 600_000) for p, o, *f in model_rows(d)
    ]
    assert_same_rows(mask_symbols(spark_rows(streams.stream_late_trade_split(spark, d)), 2), expected)


def usable_model(d):
    out = []
    for r in m.distinct_records(d, "trade_messages").itertuples():
        s, p, v, t, _ = m.decode_trade(r.value)
        if r.value is not None and not m.valid_utf8(r.value):
            s = OPEN
        out.append((r, s, p, v, t))
    return out


def finite(x):
    return x is not None and x == x and abs(x) != float("inf")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_symbol_running_totals(spark, request, which):
    d = request.getfixturevalue(which)
    acc = {}
    for _, s, _, v, t in usable_model(d):
        if s is None:
            continue
        a = acc.setdefault(s, [0, 0.0, None])
        a[0] += 1
        a[1] += v if finite(v) else 0.0
        if t is not None:
            a[2] = t if a[2] is None else max(a[2], t)
    got = [r for r in mask_symbols(spark_rows(streams.stream_symbol_running_totals(spark, d)), 0) if r[0] != OPEN]
    assert_same_rows(got, [(k, *v) for k, v in acc.items() if k != OPEN])


def bars_model(d):
    groups = {}
    for r, s, p, v, t in usable_model(d):
        if s is None or s == OPEN or t is None or not finite(p) or not finite(v):
            continue
        groups.setdefault((s, t - t % 60000), []).append(((t, r.timestamp, r.partition, r.offset), p, v))
    out = []
    for (s, mstart), xs in groups.items():
        xs.sort(key=lambda x: x[0])
        ps = [x[1] for x in xs]
        out.append((s, mstart, xs[0][1], max(ps), min(ps), xs[-1][1], sum(x[2] for x in xs), len(xs)))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_ohlcv_bars_final(spark, request, which):
    d = request.getfixturevalue(which)
    got = [r for r in mask_symbols(spark_rows(streams.stream_ohlcv_bars_final(spark, d)), 0) if r[0] != OPEN]
    assert_same_rows(got, bars_model(d))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ohlcv_bars_stream_emits_closed_bars(spark, request, which):
    d = request.getfixturevalue(which)
    model = {(r[0], r[1]): r for r in bars_model(d)}
    got = [r for r in mask_symbols(spark_rows(streams.ohlcv_bars_stream(spark, d)), 0) if r[0] != OPEN]
    assert got, "bars before the watermark are emitted"
    assert_same_rows(got, [model[(r[0], r[1])] for r in got])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_windowed_vwap_and_sliding_counts(spark, request, which):
    d = request.getfixturevalue(which)
    vw, sl = {}, {}
    for _, s, p, v, t in usable_model(d):
        if s is None or s == OPEN or t is None:
            continue
        last = t - t % 60000
        for w in range(last - 540000, last + 1, 60000):
            sl[(s, w)] = sl.get((s, w), 0) + 1
        if finite(p) and finite(v):
            a = vw.setdefault((s, t - t % 300000), [0.0, 0.0, 0])
            a[0] += p * v
            a[1] += v
            a[2] += 1
    got = [r for r in mask_symbols(spark_rows(streams.stream_windowed_vwap(spark, d)), 0) if r[0] != OPEN]
    assert_same_rows(got, [(s, w, a[0] / a[1] if a[1] else None, a[1], a[2]) for (s, w), a in vw.items()])
    got = [r for r in mask_symbols(spark_rows(streams.stream_sliding_trade_counts(spark, d)), 0) if r[0] != OPEN]
    assert_same_rows(got, [(s, w, n) for (s, w), n in sl.items()])


def test_micro_batch_preview(spark, sf0001, capsys):
    got = spark_rows(streams.micro_batch_preview(spark, sf0001))
    batch_ids = [b for b, _ in got]
    assert len(set(batch_ids)) == len(batch_ids)
    assert sum(n for _, n in got) == len(m.distinct_records(sf0001, "trade_messages"))


def test_stable_ids_rerun_replaces_rows(spark, sf0001):
    """Running the stable-id ingest again on a new checkpoint leaves each record once for every reader."""
    work = tempfile.mkdtemp(prefix="stable-")
    ns = "stable_rerun_test"
    tables.create_namespace(spark, ns, os.path.join(work, "tables"))
    table = f"{ns}.trades"
    for run in ("first", "second"):
        streams.run_trade_ingest(
            spark, "market_trades", table, os.path.join(work, run), landed_dir=sf0001, landed_name="trade_messages",
            ids="stable",
        )
    distinct = len(m.distinct_records(sf0001, "trade_messages"))
    assert tables.scan_table(spark, table).count() == spark.table(table).count() == distinct


def test_external_table_and_quarantine_in_small_batches(spark, sf0001, tmp_path):
    """Clean records reach the external table once per id, the others the quarantine, also when all land twice."""
    records = spark.read.parquet(f"{sf0001}/trade_messages.parquet")
    for _ in range(2):
        records.coalesce(1).write.mode("append").parquet(f"{tmp_path}/trade_messages.parquet")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS external_test LOCATION '{tmp_path}/tables'")
    stored, batches = {}, []

    def write(rows, batch_id):  # stands for a keyed table outside Spark
        batches.append(batch_id)
        stored.update((r.id, r) for r in rows.collect())

    source = {"landed_dir": str(tmp_path), "landed_name": "trade_messages", "max_files_per_trigger": 1}
    with pytest.raises(ValueError, match="stable"):
        streams.run_trade_ingest(spark, "market_trades", write, f"{tmp_path}/none", **source)
    streams.run_trade_ingest(
        spark, "market_trades", write, f"{tmp_path}/checkpoint", ids="stable", quarantine="external_test.malformed", **source
    )
    model = [m.malformed_reason(r.value) for r in m.distinct_records(sf0001, "trade_messages").itertuples()]
    assert len(batches) == 2
    assert len(stored) == model.count(None)
    reasons = sorted(r.reason for r in tables.scan_table(spark, "external_test.malformed").collect())
    assert reasons == sorted(filter(None, model)) and reasons
    spark.sql("DROP DATABASE external_test CASCADE")


def test_ingest_runs_until_stopped(spark, sf0001, tmp_path):
    """Without `available_now` the ingest goes on after it has caught up."""
    done = []
    run = threading.Thread(target=lambda: done.append(streams.run_trade_ingest(
        spark, "market_trades", "endless_trades", f"{tmp_path}/checkpoint", landed_dir=sf0001, landed_name="trade_messages",
        available_now=False,
    )))
    before = {q.id for q in spark.streams.active}
    run.start()
    deadline = time.monotonic() + 120
    while not (started := [q for q in spark.streams.active if q.id not in before]) and time.monotonic() < deadline:
        time.sleep(0.2)
    started[0].processAllAvailable()
    assert not done and spark.table("endless_trades").count() == len(m.distinct_records(sf0001, "trade_messages"))
    started[0].stop()
    run.join(60)
    assert done == [None]
    spark.sql("DROP TABLE endless_trades")
    spark.sql("DROP TABLE endless_trades_offsets")


def test_recovery_sequence(spark, sf0001):
    """Crash after a write but before its commit, restart, new data, truncate, restart: each row stored once."""
    import glob

    arrow = pq.read_table(os.path.join(sf0001, "trade_messages.parquet"))
    recs = arrow.to_pandas()
    land, work = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="recovery-")
    ns = "recovery_test"
    tables.create_namespace(spark, ns, os.path.join(work, "tables"))
    table, ckpt = f"{ns}.trades", os.path.join(work, "checkpoint")

    def run():
        streams.run_trade_ingest(spark, "market_trades", table, ckpt, landed_dir=land, landed_name="trade_messages")
        return tables.scan_table(spark, table)

    def positions(df):
        return sorted((r[0], r[1]) for r in df.select("source_partition", "source_offset").collect())

    def expected(lo, hi):
        part = recs.iloc[lo:hi].drop_duplicates(["topic", "partition", "offset"])
        return sorted(zip(part.partition, part.offset))

    third = len(recs) // 3
    pq.write_table(arrow.slice(0, third), os.path.join(land, "trade_messages.parquet"))
    assert positions(run()) == expected(0, third)

    # The crash: batch 0 was written but its commit never landed, so the restart runs it again.
    for f in glob.glob(os.path.join(ckpt, "commits", "0")) + glob.glob(os.path.join(ckpt, "commits", ".0.crc")):
        os.remove(f)
    assert positions(run()) == expected(0, third)

    pq.write_table(arrow.slice(third, third), os.path.join(land, "trade_messages-0002.parquet"))
    assert positions(run()) == expected(0, 2 * third)

    tables.truncate(spark, table)
    pq.write_table(arrow.slice(2 * third), os.path.join(land, "trade_messages-0003.parquet"))
    assert positions(run()) == expected(2 * third, len(recs))


def test_watermarked_bars_close_in_order_and_drop_late_trades(spark):
    """Bars close once the one-minute watermark passes them; a trade behind the watermark is dropped."""
    import datetime as dt
    import json as js

    import pyarrow as pa

    from tickflow.schemas import TOPIC_SCHEMA
    from tickflow.streaming import aggregates as agg

    land, work = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="bars-")
    ns = "bars_watermark_test"
    tables.create_namespace(spark, ns, os.path.join(work, "tables"))
    table, ckpt = f"{ns}.bars", os.path.join(work, "checkpoint")
    offset = [0]

    def land_step(step, trades):
        # Made-up trades for the test: (trade time ms, price, volume) of one symbol.
        rows = []
        for t, p, v in trades:
            payload = js.dumps({"symbol": "S", "price": p, "volume": v, "timestamp_unix": t, "conditions": None})
            broker = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=offset[0])
            rows.append((None, payload.encode(), "market_trades", 0, offset[0], broker, 0))
            offset[0] += 1
        cols = list(zip(*rows))
        arrays = [
            pa.array(cols[0], pa.binary()), pa.array(cols[1], pa.binary()), pa.array(cols[2], pa.string()),
            pa.array(cols[3], pa.int32()), pa.array(cols[4], pa.int64()), pa.array(cols[5], pa.timestamp("us", tz="UTC")),
            pa.array(cols[6], pa.int32()),
        ]
        names = [f.name for f in TOPIC_SCHEMA.fields]
        pq.write_table(pa.Table.from_arrays(arrays, names=names), os.path.join(land, f"trade_messages-{step:04d}.parquet"))

    def run():
        bars = agg.watermarked_bars(spark.readStream.schema(TOPIC_SCHEMA).parquet(land), "1 minute")
        tables.create_table(spark, table, bars.schema)
        q = agg.start_append_table(bars, table, ckpt)
        q.awaitTermination()
        return sorted(tuple(r)[1:] for r in tables.scan_table(spark, table).collect())

    land_step(1, [(60000, 10, 1), (60000, 12, 2), (119999, 9, 1), (120000, 11, 4)])
    assert run() == []
    land_step(2, [(300000, 13, 1)])
    assert run() == [(60000, 10.0, 12.0, 9.0, 9.0, 4.0, 3), (120000, 11.0, 11.0, 11.0, 11.0, 4.0, 1)]
    land_step(3, [(61000, 99, 1), (600000, 14, 1)])
    assert run() == [
        (60000, 10.0, 12.0, 9.0, 9.0, 4.0, 3), (120000, 11.0, 11.0, 11.0, 11.0, 4.0, 1), (300000, 13.0, 13.0, 13.0, 13.0, 1.0, 1)
    ]


def test_published_topic_reaches_the_trade_table(spark, sf0001):
    """Frames landed newest first, one twice and some after a restart, give one trade row per message."""
    arrow = pq.read_table(os.path.join(sf0001, "feed_frames.parquet"))
    land, work = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="live-")
    tables.create_namespace(spark, "live_feed_test", os.path.join(work, "tables"))
    topic, table = "live_feed_test.topic", "live_feed_test.trades"
    half = len(arrow) // 2

    def run():
        frames = read_landed_stream(spark, land, "feed_frames", FRAME_SCHEMA, max_files_per_trigger=1)
        subscriptions = spark.read.parquet(os.path.join(sf0001, "symbol_subscriptions.parquet"))
        streams.finish_live_feed(*streams.start_live_feed(frames, subscriptions, topic, table, work, max_files_per_trigger=1))

    pq.write_table(arrow.slice(half), os.path.join(land, "feed_frames-1.parquet"))
    run()
    pq.write_table(arrow.slice(0, half), os.path.join(land, "feed_frames-2.parquet"))
    pq.write_table(arrow.slice(half), os.path.join(land, "feed_frames-3.parquet"))
    run()
    stored = tables.scan_table(spark, table)
    assert stored.select("id").distinct().count() == stored.count() == tables.scan_table(spark, topic).count()
    direct = streams.feed_frames_to_trade_table(spark, sf0001).select(*TRADE_FIELDS)
    assert_same_rows(spark_rows(stored.select(*TRADE_FIELDS)), spark_rows(direct))


def test_small_batches_write_few_files(spark, sf0001):
    """However many partitions a shuffle of the session has."""
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        stored = streams.trade_topic_to_table(spark, sf0001)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert stored.count() > 40
    assert len(stored.inputFiles()) < 8
