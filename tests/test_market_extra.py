"""Trade-table jobs without reference SQL: round trips, ranks, clustering, ids and the catalog."""

import json
import math
import re

import numpy as np
import pytest

from tests import models as m
from tests.compare import assert_same_rows, spark_rows
from tickflow.operators.clustering import features_at_ranks
from tickflow.plans import catalog, market

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def store(d):
    s = m.load(d, "trade_store")
    return s.astype(object).where(s.notna(), None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_encode_round_trip(spark, request, which):
    d = request.getfixturevalue(which)
    rows = {r.id: r for r in store(d).itertuples()}
    got = spark_rows(market.encode_trade_messages(spark, d))
    assert len(got) == len(rows)
    for i, msg in got:
        r = rows[i]
        obj = json.loads(msg)
        assert list(obj) == list(m.FIELDS)
        decoded = m.decode_trade(msg.encode())
        assert decoded[0] == r.symbol and decoded[3] == r.timestamp_unix and decoded[4] == r.conditions
        for j, v in ((1, r.price), (2, r.volume)):
            if v is None:
                assert decoded[j] is None
            elif math.isfinite(v):
                assert decoded[j] == pytest.approx(float(np.float32(v)), rel=1e-6)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_conditions_code_frequency(spark, request, which):
    d = request.getfixturevalue(which)
    acc = {}
    for c in store(d).conditions:
        ok, v = m.parse(c)
        if not ok or not isinstance(v, list) or not all(isinstance(x, str) for x in v):
            continue
        for code in set(v):
            acc.setdefault(code, [0, 0])[0] += 1
        for code in v:
            acc[code][1] += 1
    assert_same_rows(spark_rows(market.conditions_code_frequency(spark, d)), [(k, *v) for k, v in acc.items()])


def usable(d):
    s = store(d)
    ok = s.symbol.notna() & s.timestamp_unix.notna() & s.price.notna() & s.volume.notna()
    s = s[ok]
    fin = s.price.map(lambda x: math.isfinite(x)) & s.volume.map(lambda x: math.isfinite(x))
    return s[fin]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_price_quantiles_daily(spark, request, which):
    d = request.getfixturevalue(which)
    u = usable(d)
    u = u.assign(day=(u.timestamp_unix.astype("int64") // 86_400_000))
    groups = {(s, int(dd)): sorted(g.price.astype(float)) for (s, dd), g in u.groupby(["symbol", "day"])}
    got = spark_rows(market.approx_price_quantiles_daily(spark, d))
    assert len(got) == len(groups)
    import datetime as dt

    for s, day, n, p50, p95 in got:
        prices = groups[(s, (day - dt.date(1970, 1, 1)).days)]
        assert n == len(prices)
        for q, v in ((0.5, p50), (0.95, p95)):
            ranks = [i + 1 for i, x in enumerate(prices) if np.float32(x) == np.float32(v)]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (s, day, q, v)


def kmeans_model(d):
    u = usable(d)
    u = u.assign(notional=u.price.astype(float) * u.volume.astype(float))
    g = u.groupby("symbol").agg(n=("notional", "size"), mean=("notional", "mean"))
    a = np.log10(g.n.astype(float))
    b = np.log10(g["mean"].astype(float))
    a = (a - a.mean()) / a.std(ddof=0)
    b = (b - b.mean()) / b.std(ddof=0)
    sym = list(g.index)
    pts = np.column_stack([a.values, b.values])
    order = sorted(range(len(sym)), key=lambda i: (-pts[i, 0], sym[i]))
    n = len(sym)
    cent = np.array([pts[order[(i * n) // 4]] for i in range(4)])
    prev = None
    for _ in range(100):
        dists = ((pts[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2)
        assign = dists.argmin(axis=1)
        if prev is not None and (assign == prev).all():
            break
        for k in range(4):
            if (assign == k).any():
                cent[k] = pts[assign == k].mean(axis=0)
        prev = assign
    relabel = {old: new for new, old in enumerate(sorted(range(4), key=lambda k: (cent[k, 0], k)))}
    return [(sym[i], relabel[int(assign[i])], pts[i, 0], pts[i, 1]) for i in range(n)]


def test_features_at_ranks_follow_the_whole_order(spark):
    rows = [(f"S{i:03}", float(i * 37 % 20), float(i)) for i in range(200)]
    feats = spark.createDataFrame(rows, "symbol string, a double, b double")
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    wanted = [1, 2, 51, 101, 151, 200]
    assert features_at_ranks(feats, wanted, 7) == {k: ordered[k - 1][1:] for k in wanted}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_symbol_kmeans_clusters(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(spark_rows(market.symbol_kmeans_clusters(spark, d)), kmeans_model(d))


def test_assign_random_ids(spark, sf001):
    first = spark_rows(market.assign_random_ids(spark, sf001))
    second = dict(spark_rows(market.assign_random_ids(spark, sf001)))
    ids = [n for _, n in first]
    assert len(first) == len(store(sf001)) and len(set(ids)) == len(ids)
    assert all(UUID4.match(i) for i in ids)
    assert sum(second[o] == n for o, n in first) == 0


def test_table_describe_and_namespace_drop(spark, sf0001):
    described = spark_rows(catalog.table_describe(spark, sf0001))
    trade = [(t, o, c, ty) for t, o, c, ty in described if t == "trade_store"]
    assert trade == [
        ("trade_store", 1, "id", "string"), ("trade_store", 2, "symbol", "string"), ("trade_store", 3, "price", "float"),
        ("trade_store", 4, "volume", "float"), ("trade_store", 5, "timestamp_unix", "bigint"),
        ("trade_store", 6, "conditions", "string"),
    ]
    assert len([r for r in described if r[0] == "person_store"]) == 9
    dropped = spark_rows(catalog.namespace_drop(spark, sf0001))
    assert sorted(dropped) == [("person_store", len(m.load(sf0001, "person_store")), False),
                               ("trade_store", len(m.load(sf0001, "trade_store")), False)]
    assert not spark.catalog.databaseExists("market")
    with pytest.raises(ValueError):
        from tickflow import tables

        tables.drop_namespace(spark, "market")
    assert m.load(sf0001, "trade_store") is not None
