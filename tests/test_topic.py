"""Topic-record jobs against the Python model of the decoding rules."""

import math
import re

import pytest

from tests import models as m
from tests.compare import assert_same_rows, spark_rows
from tickflow.plans import streams, topic

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def decoded_model(d):
    """Distinct trade records with their decoded fields; invalid UTF-8 payloads (fields open) flagged."""
    out = []
    for r in m.distinct_records(d, "trade_messages").itertuples():
        ok = r.value is None or m.valid_utf8(r.value)
        fields = m.decode_trade(r.value)
        out.append((r.topic, r.partition, r.offset, r.timestamp, ok, fields))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_trade_messages(spark, request, which):
    d = request.getfixturevalue(which)
    model = decoded_model(d)
    open_positions = {(p, o) for _, p, o, _, ok, _ in model if not ok}

    def mask(rows):
        return [(p, o, "<open>" if (p, o) in open_positions else s, *rest) for p, o, s, *rest in rows]

    expected = mask([(p, o, *f) for _, p, o, _, ok, f in model])
    got = mask(spark_rows(topic.decode_trade_messages(spark, d)))
    assert_same_rows(got, expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_malformed_messages(spark, request, which):
    d = request.getfixturevalue(which)
    recs = m.distinct_records(d, "trade_messages")
    flagged, hours = [], {}
    for r in recs.itertuples():
        reason = m.malformed_reason(r.value)
        if reason:
            flagged.append((r.partition, r.offset, reason, None if r.value is None else bytes(r.value)))
        h = r.timestamp.floor("h")
        c = hours.setdefault(h, dict(records=0, empty=0, not_utf8=0, not_object=0, bad_field=0))
        c["records"] += 1
        if reason:
            c[reason] += 1
    assert_same_rows(spark_rows(streams.malformed_message_quarantine(spark, d)), flagged)
    rates = [
        (h, c["records"], c["empty"], c["not_utf8"], c["not_object"], c["bad_field"],
         (c["empty"] + c["not_utf8"] + c["not_object"] + c["bad_field"]) / c["records"])
        for h, c in hours.items()
    ]
    assert_same_rows(spark_rows(topic.malformed_rate_per_hour(spark, d)), rates)


def _lags(d):
    out = []
    for _, p, o, ts, ok, f in decoded_model(d):
        if f[3] is not None:
            out.append((p, o, f[0] if ok else "<open>", f[3], ts, ts.value // 1_000_000 - f[3]))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_trade_report(spark, request, which):
    d = request.getfixturevalue(which)
    expected = [x for x in _lags(d) if x[5] > 600_000]
    opened = {(x[0], x[1]) for x in expected if x[2] == "<open>"}
    got = [(p, o, "<open>" if (p, o) in opened else s, *rest) for p, o, s, *rest in spark_rows(topic.late_trade_report(spark, d))]
    assert_same_rows(got, expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_lag_percentiles(spark, request, which):
    d = request.getfixturevalue(which)
    per = {}
    for p, _, _, _, _, lag in _lags(d):
        per.setdefault(p, []).append(lag)
    expected = []
    for p, lags in per.items():
        lags.sort()
        n = len(lags)
        pick = lambda q: lags[max(1, math.ceil(round(q * n, 9))) - 1]
        expected.append((p, n, pick(0.5), pick(0.9), pick(0.99), lags[-1]))
    assert_same_rows(spark_rows(topic.ingest_lag_percentiles(spark, d)), expected)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_ingest_lag_quantiles(spark, request, which):
    d = request.getfixturevalue(which)
    per = {}
    for _, _, _, _, ts, lag in _lags(d):
        per.setdefault(ts.floor("h"), []).append(lag)
    got = spark_rows(topic.approx_ingest_lag_quantiles(spark, d))
    assert len(got) == len(per)
    for hour, n, p50, p99 in got:
        import pandas as pd

        lags = per[pd.Timestamp(hour, tz="UTC") if pd.Timestamp(hour).tzinfo is None else pd.Timestamp(hour)]
        assert n == len(lags)
        assert _rank_ok(lags, p50, 0.5) and _rank_ok(lags, p99, 0.99)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_and_heavy_hitters(spark, request, which):
    d = request.getfixturevalue(which)
    hours, counts = {}, {}
    for _, _, _, _, ok, f in decoded_model(d):
        if f[0] is not None:
            counts[f[0]] = counts.get(f[0], 0) + 1
            if f[3] is not None:
                hours.setdefault(f[3] - f[3] % 3_600_000, set()).add(f[0])
    got = dict(spark_rows(topic.approx_distinct_symbols_per_hour(spark, d)))
    assert set(got) == set(hours)
    for h, syms in hours.items():
        assert abs(got[h] - len(syms)) <= 0.05 * len(syms) + 1
    n = sum(counts.values())
    heavy = dict(spark_rows(topic.approx_heavy_hitter_symbols(spark, d)))
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in heavy
        if c < 0.005 * n:
            assert s not in heavy
    for s, est in heavy.items():
        assert abs(est - counts[s]) <= 0.001 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_topic_store_reconcile(spark, request, which):
    d = request.getfixturevalue(which)

    def day(ms):
        import datetime as dt

        return (dt.date(1970, 1, 1) + dt.timedelta(days=ms // 86_400_000)).isoformat()

    acc = {}
    for _, _, _, _, ok, f in decoded_model(d):
        if ok and f[0] is not None and f[3] is not None:
            k = (f[0], day(f[3]))
            acc[k] = [acc.get(k, [0, 0])[0] + 1, acc.get(k, [0, 0])[1]]
    store = m.load(d, "trade_store")
    for r in store.itertuples():
        if r.symbol is not None and not (isinstance(r.timestamp_unix, float) and math.isnan(r.timestamp_unix)):
            if r.timestamp_unix is None:
                continue
            k = (r.symbol, day(int(r.timestamp_unix)))
            acc.setdefault(k, [0, 0])[1] += 1
    expected = [(s, dd, t, st, st - t) for (s, dd), (t, st) in acc.items()]
    # Symbols decoded from invalid UTF-8 are open; they form their own groups.
    got = [r for r in spark_rows(topic.topic_store_reconcile(spark, d)) if "\ufffd" not in r[0]]
    assert_same_rows(got, expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_topic_replay_batches(spark, request, which):
    d = request.getfixturevalue(which)
    recs = m.distinct_records(d, "trade_messages")
    commits = m.load(d, "ingest_offsets").drop_duplicates()
    expected = []
    for c in commits.itertuples():
        sel = recs[(recs.topic == c.topic) & (recs.partition == c.partition) & (recs.offset >= c.start_offset) & (recs.offset < c.end_offset)]
        for r in sel.itertuples():
            ok = r.value is None or m.valid_utf8(r.value)
            payload = None if r.value is None else (bytes(r.value).decode("utf-8") if ok else "<open>")
            expected.append((c.batch_id, r.partition, r.offset, r.timestamp, payload))
    got = spark_rows(topic.topic_replay_batches(spark, d))
    bad = {(b, p, o) for b, p, o, _, pl in expected if pl == "<open>"}
    got = [(b, p, o, t, "<open>" if (b, p, o) in bad else pl) for b, p, o, t, pl in got]
    assert_same_rows(got, expected)
