"""Jobs over the trade and person topics and the ingest commit log."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import commits, topic
from tickflow.sources.files import read_landed


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "trade_messages")


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "person_messages")


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "ingest_offsets")


def decode_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records decoded into typed trade rows keyed by source position."""
    return topic.decode_trade_messages(_trades(spark, data_dir))


def assign_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """An id per topic record derived from its source position."""
    return topic.assign_stable_ids(_trades(spark, data_dir), "g0")


def malformed_rate_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of undecodable records by reason, and their share."""
    return topic.malformed_rate_per_hour(_trades(spark, data_dir)).select(
        "hour_start", "records", "empty", "not_utf8", "not_object", "bad_field", "bad_share"
    )


def late_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that reached the topic over ten minutes after they happened."""
    return topic.late_trade_report(_trades(spark, data_dir), 600_000)


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact arrival-delay percentiles per partition."""
    return topic.ingest_lag_percentiles(_trades(spark, data_dir))


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles per hour."""
    return topic.approx_ingest_lag_quantiles(_trades(spark, data_dir))


def approx_distinct_symbols_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct symbols per hour of trade time."""
    return topic.approx_distinct_symbols_per_hour(_trades(spark, data_dir))


def approx_heavy_hitter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols carrying at least one percent of topic trades."""
    return topic.approx_heavy_hitter_symbols(_trades(spark, data_dir), 0.01)


def topic_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trade counts per symbol, topic against table."""
    return topic.topic_store_reconcile(_trades(spark, data_dir), read_landed(spark, data_dir, "trade_store"))


def landed_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of either topic landed more than once."""
    return topic.landed_duplicate_records(_trades(spark, data_dir), _persons(spark, data_dir))


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, record count and broker-time range per topic partition."""
    return topic.partition_offset_summary(_trades(spark, data_dir), _persons(spark, data_dir))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing inside each topic partition."""
    return topic.offset_gap_report(_trades(spark, data_dir), _persons(spark, data_dir))


def resent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent more than once at different offsets."""
    return topic.resent_payloads(_trades(spark, data_dir))


def ingest_backlog_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed and latest offsets per partition, and records still waiting."""
    return commits.ingest_backlog_per_partition(_trades(spark, data_dir), _commits(spark, data_dir))


def repeated_commit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches whose commit was written more than once."""
    return commits.repeated_commit_batches(_commits(spark, data_dir))


def commit_chain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed offset ranges that leave gaps or overlap."""
    return commits.commit_chain_violations(_commits(spark, data_dir))


def topic_replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records each committed batch read."""
    return commits.topic_replay_batches(_trades(spark, data_dir), _commits(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above that need no JSON decoding.
REPEATED_COMMIT_BATCHES_SQL = """
SELECT batch_id, topic, partition, count(*) AS copies,
       (min(start_offset) <> max(start_offset) OR min(end_offset) <> max(end_offset)) AS conflicting
FROM ingest_offsets GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

COMMIT_CHAIN_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ingest_offsets),
c AS (SELECT *, lag(end_offset) OVER (PARTITION BY topic, partition ORDER BY batch_id, start_offset, end_offset) AS prev FROM d)
SELECT batch_id, topic, partition,
       CASE WHEN start_offset > end_offset THEN 'reversed'
            WHEN prev IS NULL AND start_offset <> 0 THEN 'not_from_zero'
            WHEN prev IS NOT NULL AND start_offset > prev THEN 'gap'
            WHEN prev IS NOT NULL AND start_offset < prev THEN 'overlap' END AS kind,
       coalesce(prev, 0) AS expected_start, start_offset
FROM c WHERE kind IS NOT NULL
"""

INGEST_BACKLOG_PER_PARTITION_SQL = """
WITH pos AS (SELECT DISTINCT topic, partition, "offset" FROM trade_messages),
cm AS (SELECT topic, partition, max(end_offset) AS committed_offset, max(committed_at) AS last_commit
       FROM ingest_offsets GROUP BY 1, 2),
keys AS (SELECT topic, partition FROM pos UNION SELECT topic, partition FROM cm)
SELECT k.topic, k.partition, coalesce(cm.committed_offset, 0) AS committed_offset,
       coalesce((SELECT max("offset") + 1 FROM pos p WHERE p.topic = k.topic AND p.partition = k.partition), 0) AS latest_offset,
       (SELECT count(*) FROM pos p WHERE p.topic = k.topic AND p.partition = k.partition
          AND p."offset" >= coalesce(cm.committed_offset, 0)) AS pending,
       cm.last_commit
FROM keys k LEFT JOIN cm USING (topic, partition)
"""

PARTITION_OFFSET_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM
           (SELECT * FROM trade_messages UNION ALL SELECT * FROM person_messages))
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM r GROUP BY 1, 2
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM
           (SELECT topic, partition, "offset" FROM trade_messages UNION ALL SELECT topic, partition, "offset" FROM person_messages)),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM o)
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

LANDED_DUPLICATE_RECORDS_SQL = """
WITH r AS (SELECT * FROM trade_messages UNION ALL SELECT * FROM person_messages)
SELECT topic, partition, "offset", count(*) AS rows,
       count(DISTINCT (key, value, timestamp, timestampType)) = 1 AS identical
FROM r GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

RESENT_PAYLOADS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM trade_messages)
SELECT value AS payload, count(*) AS copies,
       arg_min(partition, (timestamp, partition, "offset")) AS first_partition,
       arg_min("offset", (timestamp, partition, "offset")) AS first_offset
FROM r WHERE value IS NOT NULL AND octet_length(value) > 0 GROUP BY value HAVING count(*) >= 2
"""

ASSIGN_STABLE_IDS_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset" FROM trade_messages),
h AS (SELECT partition, "offset", md5('g0/' || topic || '/' || partition || '/' || "offset") AS x FROM p)
SELECT partition, "offset", x[1:8] || '-' || x[9:12] || '-' || x[13:16] || '-' || x[17:20] || '-' || x[21:32] AS id FROM h
"""


def topic_replay_by_time(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 5, 13, tzinfo=timezone.utc),
    end: datetime = datetime(2024, 5, 14, tzinfo=timezone.utc),
) -> DataFrame:
    """One day of the trade topic, unchanged, between offsets found from broker time."""
    records = _trades(spark, data_dir)
    return commits.replay_offsets(records, commits.offsets_between(records, start, end))


TOPIC_REPLAY_BY_TIME_SQL = """
WITH bounds AS (
    SELECT topic, "partition",
           min("offset") FILTER (epoch_ms("timestamp") >= 1715558400000) AS first,
           coalesce(min("offset") FILTER (epoch_ms("timestamp") >= 1715644800000), max("offset") + 1) AS past
    FROM trade_messages GROUP BY ALL
)
SELECT DISTINCT topic, "partition", "offset", "timestamp", value
FROM trade_messages JOIN bounds USING (topic, "partition")
WHERE "offset" >= first AND "offset" < past
"""
