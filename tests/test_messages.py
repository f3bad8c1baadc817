"""Decoding rules on small made-up payloads, odd ones included."""

import math

from pyspark.sql import functions as F

from tickflow.functions.messages import decode_trade, encode_trade, malformed_reason
from tickflow.functions.persons import decode_person, person_problems
from tickflow.schemas import PERSON_FIELDS

# Made-up trade payloads for the test, with the fields each one must decode to.
TRADE_CASES = [
    (b'{"symbol":"A","price":1.5,"volume":2,"timestamp_unix":1000,"conditions":null}', ("A", 1.5, 2.0, 1000, None), None),
    (b'{"conditions": ["1", "12"]}', (None, None, None, None, '["1","12"]'), None),
    (b'{"conditions":[]}', (None, None, None, None, "[]"), None),
    (b'{"price":131072.01}', (None, 131072.015625, None, None, None), None),
    (b'{"price":1e40}', (None, math.inf, None, None, None), None),
    (b'{"symbol":7,"extra":1}', ("7", None, None, None, None), None),
    (b'{"Symbol":"A","price":1.5}', (None, 1.5, None, None, None), None),
    (b'{"symbol":"A","price":"1.5","volume":2}', ("A", None, 2.0, None, None), "bad_field"),
    (b'{"symbol":"A","timestamp_unix":1000.5}', ("A", None, None, None, None), "bad_field"),
    (b"{}", (None,) * 5, None),
    (b'{"symbol":"A","price":', (None,) * 5, "not_object"),
    (b'[{"symbol":"A"}]', (None,) * 5, "not_object"),
    (b"not json", (None,) * 5, "not_object"),
    (b"", (None,) * 5, "empty"),
    (None, (None,) * 5, "empty"),
    (b'{"symbol":"\xffA"}', None, "not_utf8"),
]


def test_trade_payload_decoding_and_reasons(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in TRADE_CASES], "value binary")
    rows = df.select(decode_trade("value").alias("t"), malformed_reason("value").alias("r")).collect()
    for (payload, want, reason), row in zip(TRADE_CASES, rows):
        assert row["r"] == reason, payload
        if want is not None:
            got = (None,) * 5 if row["t"] is None else tuple(row["t"])
            assert got == want, payload


def test_encode_then_decode_round_trip(spark):
    # Made-up stored trades, nulls and an empty condition list included.
    rows = [("A", 61250.5, 0.002, 1715000000123, '["1","12"]'), (None, None, None, None, None), ("B", 0.0595, 16570.48, 1, "[]")]
    df = spark.createDataFrame(rows, "symbol string, price float, volume float, timestamp_unix bigint, conditions string")
    back = df.select(F.struct("*").alias("orig"), decode_trade(encode_trade()).alias("back")).collect()
    for r in back:
        assert tuple(r["orig"]) == tuple(r["back"])


def test_person_decoding_and_problems(spark):
    # Made-up person records for the test.
    payloads = [
        b'{"full_name": "Ana Ruiz", "gender": "female", "location": "1 Some Row", "city": "X", "country": "Y", '
        b'"postcode": 1234, "latitude": "-41.5", "longitude": 19.25, "email": "ana@example.test"}',
        b'{"full_name": null, "latitude": 120, "longitude": -200, "email": "no-at-sign"}',
        b'{"full_name": "Lo\\u0301pez ", "location": "' + b"x" * 300 + b'", "latitude": "north"}',
        b'[{"full_name": "Ana Ruiz"}]',
        b"",
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    out = df.select(decode_person("value").alias("p")).select("p.*", person_problems(F.col("p")).alias("problems")).collect()
    first = out[0]
    assert [first[f] for f in PERSON_FIELDS] == [
        "Ana Ruiz", "female", "1 Some Row", "X", "Y", "1234", -41.5, 19.25, "ana@example.test"
    ]
    assert first["problems"] == []
    assert out[1]["problems"] == ["bad_email", "bad_latitude", "bad_longitude", "no_name", "null_field"]
    assert out[2]["full_name"] == "López " and out[2]["latitude"] is None
    assert out[2]["problems"] == ["null_field", "too_long"]
    assert out[3]["problems"] == ["not_object"] and out[3]["full_name"] is None
    assert out[4]["problems"] == ["not_object"]
