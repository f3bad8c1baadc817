"""Payloads that are nearly JSON, and jobs that must not destroy or lose data."""

import pytest
from pyspark.sql import functions as F

from tickflow.functions.frames import frame_data, parse_frame
from tickflow.functions.messages import decode_trade, malformed_reason
from tickflow.functions.persons import decode_person, person_problems
from tickflow.operators.market import conditions_code_frequency
from tickflow.plans import catalog
from tickflow.streaming.runner import await_completion

# Made-up payloads: (text, decoded price, reason it is malformed)
PAYLOADS = [
    ('{"symbol":"A","price":1.5}', 1.5, None),
    ("{'symbol':'A','price':1.5}", None, "not_object"),
    ('{"symbol":"A","price":1.5} junk', None, "not_object"),
    ('{"symbol":"A","price":1.5},{"price":2}', None, "not_object"),
    ('{"symbol":"A","price":1.5}]', None, "not_object"),
    ('{"symbol":"A","price":1.5}] junk', None, "not_object"),
    ('{"symbol":"A","price":1.5}} junk', None, "not_object"),
    ('{"symbol":"A","price":NaN}', None, "not_object"),
    ('{"symbol":"A","price":"NaN"}', None, "bad_field"),
    ('{"symbol":"A","price":"Infinity"}', None, "bad_field"),
    ("[1]", None, "not_object"),
    ("", None, "empty"),
    (None, None, "empty"),
]


def test_only_one_complete_object_decodes(spark):
    df = spark.createDataFrame([(p[0],) for p in PAYLOADS], "text string").coalesce(1)
    value = F.encode("text", "UTF-8")
    rows = df.select(decode_trade(value)["price"].alias("price"), malformed_reason(value).alias("reason")).collect()
    assert [(r.price, r.reason) for r in rows] == [p[1:] for p in PAYLOADS]


def test_frame_with_text_after_it_is_not_json(spark):
    df = spark.createDataFrame([('{"data":[1,2]}',), ('{"data":[1,2]} x',), ('{"data":[]}{}',), ('{"data":[1]}]',), ('{"data":[1]}] x',)], "value string").coalesce(1)
    sizes = df.select(F.size(frame_data(parse_frame("value"))).alias("n")).collect()
    assert [r.n for r in sizes] == [2, None, None, None, None]


def test_person_fields(spark):
    # Made-up persons.
    rows = [
        ('{"full_name":"A","email":"a@b.c\\n","latitude":"12.5f"}', True, None),
        ('{"full_name":"A","email":"a@b.c\\u2003","latitude":"NaN"}', True, None),
        ('{"full_name":"A","email":"a@b.c","latitude":"-12.5"}', False, -12.5),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "value string").coalesce(1).select(decode_person("value").alias("p"))
    found = df.select(F.array_contains(person_problems(F.col("p")), "bad_email"), "p.latitude").collect()
    assert [tuple(r) for r in found] == [r[1:] for r in rows]


def test_condition_list_with_a_null_is_ignored(spark):
    store = spark.createDataFrame([('["1",null]',), ('["2","2"]',), ('["1"] x',)], "conditions string")
    assert [tuple(r) for r in conditions_code_frequency(store).collect()] == [("2", 1, 2)]


def test_namespace_with_other_tables_is_not_dropped(spark, sf0001):
    catalog.register_market_tables(spark, sf0001)
    spark.sql("CREATE TABLE market.notes (a INT) USING parquet")
    with pytest.raises(ValueError, match="notes"):
        catalog.namespace_drop(spark, sf0001)
    assert spark.catalog.tableExists("market.notes")
    spark.sql("DROP TABLE market.notes")


@pytest.fixture
def landed_in_parts(spark, sf0001, tmp_path):
    """The trade topic in four files, newest first, one of them landed twice; one file per micro-batch."""
    records = spark.read.parquet(f"{sf0001}/trade_messages.parquet")
    bounds = records.approxQuantile("offset", [0.25, 0.5, 0.75], 0.01)
    part = sum((F.col("offset") > b).cast("int") for b in bounds)
    for i in (3, 2, 1, 0, 2):
        records.where(part == i).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/topic")
    return records, stream
