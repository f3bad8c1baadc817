"""Plan checks: hot paths stay in the JVM, scans read only needed columns, filters reach the scan."""

import pytest

from tickflow.plans import frames, market, topic


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    frames.explode_frame_trades,
    frames.complete_trades_stop,
    frames.frame_quality_report,
    topic.decode_trade_messages,
    topic.malformed_rate_per_hour,
    topic.assign_stable_ids,
    market.encode_trade_messages,
    market.assign_random_ids,
    market.ohlcv_bars_batch,
    market.trade_returns,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    text = plan_text(market.vwap_per_minute(spark, sf0001))
    read = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read, text
    scan = " ".join(read)
    assert "conditions" not in scan and "id:" not in scan
    assert "IsNotNull(symbol)" in scan and "IsNotNull(timestamp_unix)" in scan


def test_payloads_are_parsed_once(spark, sf0001):
    """Parsing is nearly all the work of judging a record."""
    assert plan_text(topic.malformed_rate_per_hour(spark, sf0001)).split("\n\n")[0].lower().count("parsejson") == 1


def test_subscription_filter_is_a_broadcast_semi_join(spark, sf0001):
    text = plan_text(market.filter_subscribed_symbols(spark, sf0001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
