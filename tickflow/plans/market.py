"""Analytics jobs over the stored trade table (and the subscription list)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.functions.ids import random_uuid
from tickflow.functions.messages import encode_trade
from tickflow.operators import clustering, market
from tickflow.operators.forecast import forecast_next_price
from tickflow.sources.files import read_landed


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "trade_store")


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "symbol_subscriptions")


def ohlcv_bars_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candlestick bars per symbol over the stored trades."""
    return market.minute_bars(_store(spark, data_dir)).select(
        "symbol", "minute_start", "open", "high", "low", "close", "volume", "trades"
    )


def symbol_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: trades, volume, notional, VWAP and price range."""
    return market.symbol_daily_summary(_store(spark, data_dir))


def vwap_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price per symbol and minute."""
    return market.vwap_per_minute(_store(spark, data_dir))


def top_symbols_by_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten symbols with the largest traded notional."""
    return market.top_symbols_by_notional(_store(spark, data_dir), 10)


def last_price_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest traded price per symbol, for quoting."""
    return market.last_price_per_symbol(_store(spark, data_dir))


def trade_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return of every trade against the previous trade of its symbol."""
    return market.trade_returns(_store(spark, data_dir))


def moving_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-trade moving average price per symbol."""
    return market.moving_average_price(_store(spark, data_dir), 20)


def hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of log returns per symbol and hour."""
    return market.hourly_volatility(_store(spark, data_dir))


def minute_price_fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense per-minute price series per symbol, last price carried forward."""
    return market.minute_price_fill_forward(_store(spark, data_dir))


def price_spike_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes whose close moved over 5% from the previous traded minute."""
    return market.price_spike_minutes(_store(spark, data_dir), 0.05)


def trading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per symbol, split by gaps of over five minutes."""
    return market.trading_sessions(_store(spark, data_dir), 300_000).select(
        "symbol", "session_start", "session_end", "trades", "volume"
    )


def quiet_minutes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes without trades per symbol and day, to spot feed outages."""
    return market.quiet_minutes_per_day(_store(spark, data_dir))


def subscribed_symbol_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether and when each subscribed symbol traded."""
    return market.subscribed_symbol_activity(_subs(spark, data_dir), _store(spark, data_dir))


def filter_subscribed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades of actively subscribed symbols."""
    return market.filter_subscribed_symbols(_store(spark, data_dir), _subs(spark, data_dir))


def unsubscribed_symbol_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades of symbols without an active subscription, per symbol."""
    return market.unsubscribed_symbol_trades(_store(spark, data_dir), _subs(spark, data_dir))


def conditions_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each trade condition code occurs."""
    return market.conditions_code_frequency(_store(spark, data_dir))


def duplicate_stored_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades stored more than once under different ids."""
    return market.duplicate_stored_trades(_store(spark, data_dir))


def trade_store_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and non-finite values per column of the trade table."""
    return market.trade_store_null_profile(_store(spark, data_dir))


def large_trade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades with notional at least fifty times their symbol's median."""
    return market.large_trade_alerts(_store(spark, data_dir), 50.0)


def approx_price_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile price per symbol."""
    return market.approx_price_quantiles_daily(_store(spark, data_dir))


def symbol_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of one-minute returns between the ten busiest symbols."""
    return market.symbol_return_correlation(_store(spark, data_dir), 10)


def symbol_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means clusters of symbols by activity and trade size."""
    return clustering.kmeans_symbols(_store(spark, data_dir), 4, 100)


def next_trade_price_forecast(spark: SparkSession, data_dir: str, split_ms: int = 1_715_904_000_000) -> DataFrame:
    """Forecasts for every trade since 2024-05-17 UTC, learned from the trades before, beside the prices that followed."""
    return forecast_next_price(read_landed(spark, data_dir, "trade_store"), split_ms)


def encode_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trades serialised back into topic messages."""
    return _store(spark, data_dir).select("id", encode_trade().alias("message"))


def assign_random_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fresh random UUID for every stored trade."""
    return _store(spark, data_dir).select("id", random_uuid().alias("new_id"))


def symbol_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading gaps over ten times a symbol's median gap (and at least a minute): feed-outage alerts."""
    return market.symbol_gap_alerts(_store(spark, data_dir), 10.0, 60_000)


# Reference SQL (DuckDB, over views named after the tables) for the jobs above.
# A shared fragment: the usable trades.
_USABLE = """(SELECT * FROM trade_store WHERE symbol IS NOT NULL AND timestamp_unix IS NOT NULL
   AND price IS NOT NULL AND volume IS NOT NULL AND isfinite(price) AND isfinite(volume))"""

OHLCV_BARS_BATCH_SQL = f"""
SELECT symbol, timestamp_unix - timestamp_unix % 60000 AS minute_start,
       arg_min(price, (timestamp_unix, id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (timestamp_unix, id)) AS close, sum(CAST(volume AS DOUBLE)) AS volume, count(*) AS trades
FROM {_USABLE} GROUP BY 1, 2
"""

SYMBOL_DAILY_SUMMARY_SQL = f"""
SELECT symbol, DATE '1970-01-01' + CAST(floor(timestamp_unix / 86400000) AS INTEGER) AS day, count(*) AS trades,
       sum(CAST(volume AS DOUBLE)) AS volume, sum(CAST(price AS DOUBLE) * CAST(volume AS DOUBLE)) AS notional,
       sum(CAST(price AS DOUBLE) * CAST(volume AS DOUBLE)) / sum(CAST(volume AS DOUBLE)) AS vwap,
       min(price) AS low_price, max(price) AS high_price
FROM {_USABLE} GROUP BY 1, 2
"""

VWAP_PER_MINUTE_SQL = f"""
SELECT symbol, timestamp_unix - timestamp_unix % 60000 AS minute_start,
       sum(CAST(price AS DOUBLE) * CAST(volume AS DOUBLE)) / sum(CAST(volume AS DOUBLE)) AS vwap,
       sum(CAST(volume AS DOUBLE)) AS volume, count(*) AS trades
FROM {_USABLE} GROUP BY 1, 2
"""

TOP_SYMBOLS_BY_NOTIONAL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY notional DESC, symbol) AS INTEGER) AS rank, symbol, notional, trades
FROM (SELECT symbol, sum(CAST(price AS DOUBLE) * CAST(volume AS DOUBLE)) AS notional, count(*) AS trades
      FROM {_USABLE} GROUP BY 1)
ORDER BY notional DESC, symbol LIMIT 10
"""

LAST_PRICE_PER_SYMBOL_SQL = """
SELECT symbol, max(timestamp_unix) AS last_time, arg_max(price, (timestamp_unix, id)) AS last_price, count(*) AS trades
FROM trade_store WHERE symbol IS NOT NULL AND timestamp_unix IS NOT NULL AND price IS NOT NULL AND isfinite(price)
GROUP BY 1
"""

TRADE_RETURNS_SQL = f"""
SELECT id, symbol, timestamp_unix, prev_price, CAST(price AS DOUBLE) / CAST(prev_price AS DOUBLE) - 1 AS ret
FROM (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY timestamp_unix, id) AS prev_price FROM {_USABLE})
"""

MOVING_AVERAGE_PRICE_SQL = f"""
SELECT id, symbol, timestamp_unix,
       avg(CAST(price AS DOUBLE)) OVER w AS ma20, CAST(count(*) OVER w AS INTEGER) AS window
FROM {_USABLE}
WINDOW w AS (PARTITION BY symbol ORDER BY timestamp_unix, id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

HOURLY_VOLATILITY_SQL = f"""
SELECT symbol, timestamp_unix - timestamp_unix % 3600000 AS hour_start, count(r) AS returns, stddev_samp(r) AS volatility
FROM (SELECT symbol, timestamp_unix,
             ln(CAST(price AS DOUBLE) / CAST(lag(price) OVER (PARTITION BY symbol ORDER BY timestamp_unix, id) AS DOUBLE)) AS r
      FROM {_USABLE})
GROUP BY 1, 2
"""

MINUTE_PRICE_FILL_FORWARD_SQL = f"""
WITH closes AS (
  SELECT symbol, timestamp_unix - timestamp_unix % 60000 AS m, arg_max(price, (timestamp_unix, id)) AS price
  FROM {_USABLE} GROUP BY 1, 2),
spans AS (SELECT symbol, min(m) AS lo, max(m) AS hi FROM closes GROUP BY 1),
grid AS (SELECT symbol, unnest(generate_series(lo, hi, 60000)) AS minute_start FROM spans)
SELECT g.symbol, g.minute_start,
       (SELECT c.price FROM closes c WHERE c.symbol = g.symbol AND c.m <= g.minute_start ORDER BY c.m DESC LIMIT 1) AS price,
       EXISTS (SELECT 1 FROM closes c WHERE c.symbol = g.symbol AND c.m = g.minute_start) AS traded
FROM grid g
"""

PRICE_SPIKE_MINUTES_SQL = f"""
SELECT symbol, minute_start, prev_close, close, CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 AS change
FROM (SELECT symbol, minute_start, close, lag(close) OVER (PARTITION BY symbol ORDER BY minute_start) AS prev_close
      FROM (SELECT symbol, timestamp_unix - timestamp_unix % 60000 AS minute_start,
                   arg_max(price, (timestamp_unix, id)) AS close FROM {_USABLE} GROUP BY 1, 2))
WHERE prev_close IS NOT NULL AND abs(CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1) > 0.05
"""

TRADING_SESSIONS_SQL = f"""
SELECT symbol, min(timestamp_unix) AS session_start, max(timestamp_unix) AS session_end, count(*) AS trades,
       sum(CAST(volume AS DOUBLE)) AS volume
FROM (SELECT *, sum(brk) OVER (PARTITION BY symbol ORDER BY timestamp_unix, id ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT *, CASE WHEN lag(timestamp_unix) OVER (PARTITION BY symbol ORDER BY timestamp_unix, id) IS NULL
                            OR timestamp_unix - lag(timestamp_unix) OVER (PARTITION BY symbol ORDER BY timestamp_unix, id) > 300000
                           THEN 1 ELSE 0 END AS brk FROM {_USABLE}))
GROUP BY symbol, sid
"""

QUIET_MINUTES_PER_DAY_SQL = f"""
SELECT symbol, DATE '1970-01-01' + CAST(floor(timestamp_unix / 86400000) AS INTEGER) AS day,
       CAST(count(DISTINCT timestamp_unix - timestamp_unix % 60000) AS INTEGER) AS active_minutes,
       CAST(1440 - count(DISTINCT timestamp_unix - timestamp_unix % 60000) AS INTEGER) AS quiet_minutes
FROM {_USABLE} GROUP BY 1, 2
"""

SUBSCRIBED_SYMBOL_ACTIVITY_SQL = """
SELECT s.symbol, s.active, count(t.symbol) AS trades, min(t.timestamp_unix) AS first_time, max(t.timestamp_unix) AS last_time
FROM symbol_subscriptions s LEFT JOIN trade_store t ON t.symbol = s.symbol
GROUP BY s.symbol, s.active
"""

FILTER_SUBSCRIBED_SYMBOLS_SQL = """
SELECT * FROM trade_store WHERE symbol IN (SELECT symbol FROM symbol_subscriptions WHERE active)
"""

UNSUBSCRIBED_SYMBOL_TRADES_SQL = """
SELECT symbol, symbol IN (SELECT symbol FROM symbol_subscriptions) AS listed, count(*) AS trades,
       min(timestamp_unix) AS first_time, max(timestamp_unix) AS last_time
FROM trade_store
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM symbol_subscriptions WHERE active)
GROUP BY symbol
"""

DUPLICATE_STORED_TRADES_SQL = """
SELECT symbol, price, volume, timestamp_unix, conditions, count(*) AS copies, list_sort(list(id)) AS ids
FROM trade_store
WHERE NOT (symbol IS NULL AND price IS NULL AND volume IS NULL AND timestamp_unix IS NULL AND conditions IS NULL)
GROUP BY ALL HAVING count(*) >= 2
"""

TRADE_STORE_NULL_PROFILE_SQL = """
WITH t AS (SELECT * FROM trade_store), n AS (SELECT count(*) AS rows FROM t)
SELECT 'id' AS column, rows, (SELECT count(*) FROM t WHERE id IS NULL) AS nulls, 0 AS non_finite FROM n
UNION ALL SELECT 'symbol', rows, (SELECT count(*) FROM t WHERE symbol IS NULL), 0 FROM n
UNION ALL SELECT 'price', rows, (SELECT count(*) FROM t WHERE price IS NULL),
                 (SELECT count(*) FROM t WHERE price IS NOT NULL AND NOT isfinite(price)) FROM n
UNION ALL SELECT 'volume', rows, (SELECT count(*) FROM t WHERE volume IS NULL),
                 (SELECT count(*) FROM t WHERE volume IS NOT NULL AND NOT isfinite(volume)) FROM n
UNION ALL SELECT 'timestamp_unix', rows, (SELECT count(*) FROM t WHERE timestamp_unix IS NULL), 0 FROM n
UNION ALL SELECT 'conditions', rows, (SELECT count(*) FROM t WHERE conditions IS NULL), 0 FROM n
UNION ALL SELECT '*', rows, (SELECT count(*) FROM t WHERE symbol IS NULL AND price IS NULL AND volume IS NULL
                                 AND timestamp_unix IS NULL AND conditions IS NULL), 0 FROM n
"""

LARGE_TRADE_ALERTS_SQL = f"""
WITH u AS (SELECT *, CAST(price AS DOUBLE) * CAST(volume AS DOUBLE) AS notional FROM {_USABLE}),
m AS (SELECT symbol, quantile_disc(notional, 0.5) AS median_notional FROM u GROUP BY 1)
SELECT id, u.symbol, timestamp_unix, notional, median_notional
FROM u JOIN m USING (symbol) WHERE notional >= 50 * median_notional
"""

SYMBOL_GAP_ALERTS_SQL = f"""
WITH g AS (SELECT symbol, lag(timestamp_unix) OVER (PARTITION BY symbol ORDER BY timestamp_unix, id) AS gap_start,
                  timestamp_unix AS gap_end
           FROM {_USABLE}),
gaps AS (SELECT symbol, gap_start, gap_end, gap_end - gap_start AS gap_ms FROM g WHERE gap_start IS NOT NULL),
m AS (SELECT symbol, quantile_disc(gap_ms, 0.5) AS median_gap_ms FROM gaps GROUP BY 1)
SELECT symbol, gap_start, gap_end, gap_ms, median_gap_ms
FROM gaps JOIN m USING (symbol) WHERE gap_ms > 10 * median_gap_ms AND gap_ms >= 60000
"""

SYMBOL_RETURN_CORRELATION_SQL = f"""
WITH top AS (SELECT symbol FROM {_USABLE} GROUP BY 1 ORDER BY count(*) DESC, symbol LIMIT 10),
closes AS (SELECT symbol, timestamp_unix - timestamp_unix % 60000 AS m, arg_max(price, (timestamp_unix, id)) AS close
           FROM {_USABLE} WHERE symbol IN (SELECT symbol FROM top) GROUP BY 1, 2),
rets AS (SELECT c.symbol, c.m, CAST(c.close AS DOUBLE) / CAST(p.close AS DOUBLE) - 1 AS r
         FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.m = c.m - 60000),
pairs AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b FROM top a JOIN top b ON a.symbol < b.symbol),
stats AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS minutes, corr(a.r, b.r) AS c,
                 var_pop(a.r) AS va, var_pop(b.r) AS vb
          FROM rets a JOIN rets b ON a.m = b.m AND a.symbol < b.symbol GROUP BY 1, 2)
SELECT p.symbol_a, p.symbol_b, coalesce(s.minutes, 0) AS minutes,
       CASE WHEN s.minutes >= 3 AND s.va > 0 AND s.vb > 0 THEN s.c END AS corr
FROM pairs p LEFT JOIN stats s USING (symbol_a, symbol_b)
"""
