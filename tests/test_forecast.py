"""Price forecasts against a plain fit, and bounded reads of a landed topic."""

import json

import numpy as np
import pytest

from tests import models as m
from tickflow.operators.forecast import forecast_next_price
from tickflow.plans import market
from tickflow.sources.files import read_landed
from tickflow.sources.topic import read_topic

SPLIT = 1_715_904_000_000


def test_forecasts_equal_a_plain_fit_and_beat_the_previous_price(spark, sf001):
    store = m.load(sf001, "trade_store")
    store = store[np.isfinite(store.price) & (store.price > 0) & store.symbol.notna() & store.timestamp_unix.notna()]
    store = store.sort_values(["symbol", "timestamp_unix", "id"])
    price = store.price.astype(float).groupby(store.symbol)
    store["prev"], last = price.shift(1), np.log(price.shift(1) / price.shift(2))
    move, past = np.log(store.price.astype(float) / store.prev), store.timestamp_unix < SPLIT
    both = past & move.notna() & last.notna()
    slope = np.polyfit(last[both], move[both], 1)[0]
    want = (store.prev * np.exp((slope * last).fillna(0))).where(store.prev.notna())[~past].dropna()
    want = dict(zip(store.id[want.index], want))
    for found in (market.next_trade_price_forecast(spark, sf001), forecast_next_price(read_landed(spark, sf001, "trade_store"), SPLIT, 7)):
        rows = found.collect()
        assert {r.id: r.predicted for r in rows} == pytest.approx(want, rel=1e-6)
    error = lambda column: np.mean([np.log(r[column] / r.price) ** 2 for r in rows])
    assert len(rows) > 100 and error("predicted") < error("prev_price")


def test_landed_topic_is_read_between_offsets(spark, sf0001):
    records = m.load(sf0001, "trade_messages")
    topic = records.topic[0]
    offsets = lambda **x: json.dumps({topic: {k[1:]: v for k, v in x.items()}})
    found = read_topic(
        spark, topic, landed_dir=sf0001, landed_name="trade_messages", streaming=False,
        starting=offsets(p0=20, p1=-2), ending=offsets(p0=50, p1=30),
    )
    inside = (records.partition == 0) & records.offset.between(20, 49) | (records.partition == 1) & (records.offset < 30) | (records.partition > 1)
    assert found.count() == inside.sum()
    with pytest.raises(ValueError):
        read_topic(spark, topic, landed_dir=sf0001, landed_name="trade_messages", starting="latest")
