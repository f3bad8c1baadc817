"""Analytics over the stored trade table: bars, prices, returns, sessions and summaries.

Aggregations go through Spark's partial (map-side) aggregation, so a symbol
holding a large share of all trades adds no shuffle skew. Scans that need
the previous trades of a symbol use `ordered`, which windows per (symbol,
time bucket) with buckets sized by row count, rather than per symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.common import HOUR_MS, MINUTE_MS, floor_ms, is_finite, parse_json_value, utc_day
from tickflow.operators.bars import ohlcv_bars
from tickflow.operators.dimensions import active_symbols
from tickflow.operators.ordered import previous_values, rolling_frame
from tickflow.operators.ranks import nearest_rank
from tickflow.session import materialize

ORDER = ("timestamp_unix", "id")


def usable_trades(store: DataFrame) -> DataFrame:
    """Rows with symbol, price, volume and time present and finite price and volume."""
    return store.where(
        F.col("symbol").isNotNull()
        & F.col("timestamp_unix").isNotNull()
        & is_finite("price")
        & is_finite("volume")
    )


def notional() -> F.Column:
    return F.col("price").cast("double") * F.col("volume").cast("double")


def _minute(df: DataFrame) -> DataFrame:
    return df.withColumn("_minute", floor_ms("timestamp_unix", MINUTE_MS))


def minute_bars(store: DataFrame) -> DataFrame:
    return ohlcv_bars(usable_trades(store), tiebreak=("id",))


def symbol_daily_summary(store: DataFrame) -> DataFrame:
    return (
        usable_trades(store)
        .groupBy("symbol", utc_day("timestamp_unix").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum(F.col("volume").cast("double")).alias("volume"),
            F.sum(notional()).alias("notional"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        .withColumn("vwap", F.try_divide("notional", "volume"))
        .select("symbol", "day", "trades", "volume", "notional", "vwap", "low_price", "high_price")
    )


def vwap_per_minute(store: DataFrame) -> DataFrame:
    return (
        usable_trades(store)
        .groupBy("symbol", floor_ms("timestamp_unix", MINUTE_MS).alias("minute_start"))
        .agg(F.sum(notional()).alias("_pv"), F.sum(F.col("volume").cast("double")).alias("volume"), F.count(F.lit(1)).alias("trades"))
        .select("symbol", "minute_start", F.try_divide("_pv", "volume").alias("vwap"), "volume", "trades")
    )


def top_symbols_by_notional(store: DataFrame, k: int = 10) -> DataFrame:
    """The k symbols with the largest notional; a top-k report, so the limit is the feature."""
    per_symbol = usable_trades(store).groupBy("symbol").agg(
        F.sum(notional()).alias("notional"), F.count(F.lit(1)).alias("trades")
    )
    top = per_symbol.orderBy(F.col("notional").desc(), F.col("symbol").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("notional").desc(), F.col("symbol").asc()))
    return top.select(rank.cast("int").alias("rank"), "symbol", "notional", "trades")


def last_price_per_symbol(store: DataFrame) -> DataFrame:
    rows = store.where(F.col("symbol").isNotNull() & F.col("timestamp_unix").isNotNull() & is_finite("price"))
    return rows.groupBy("symbol").agg(
        F.max("timestamp_unix").alias("last_time"),
        F.max_by("price", F.struct("timestamp_unix", "id")).alias("last_price"),
        F.count(F.lit(1)).alias("trades"),
    )


def trade_returns(store: DataFrame) -> DataFrame:
    with_prev = previous_values(usable_trades(store), ["symbol"], ORDER, "timestamp_unix", {"prev_price": "price"})
    return with_prev.select(
        "id",
        "symbol",
        "timestamp_unix",
        "prev_price",
        (F.try_divide(F.col("price").cast("double"), F.col("prev_price").cast("double")) - 1).alias("ret"),
    )


def moving_average_price(store: DataFrame, n: int = 20) -> DataFrame:
    scan, frame = rolling_frame(usable_trades(store), ["symbol"], ORDER, "timestamp_unix", n - 1)
    return (
        scan.select(
            "id",
            "symbol",
            "timestamp_unix",
            "_carry",
            F.avg(F.col("price").cast("double")).over(frame).alias("ma20"),
            F.count(F.lit(1)).over(frame).cast("int").alias("window"),
        )
        .where(~F.col("_carry"))
        .drop("_carry")
    )


def hourly_volatility(store: DataFrame) -> DataFrame:
    with_prev = previous_values(usable_trades(store), ["symbol"], ORDER, "timestamp_unix", {"_prev": "price"})
    log_ret = F.log(F.try_divide(F.col("price").cast("double"), F.col("_prev").cast("double")))
    return (
        with_prev.withColumn("_ret", log_ret)
        .groupBy("symbol", floor_ms("timestamp_unix", HOUR_MS).alias("hour_start"))
        .agg(F.count("_ret").alias("returns"), F.stddev_samp("_ret").alias("volatility"))
    )


def minute_price_fill_forward(store: DataFrame) -> DataFrame:
    """Dense minute prices per symbol, from each bar's close carried to the next traded minute.

    Only the per-minute bars are windowed per symbol (one row per traded
    minute), never the trades themselves.
    """
    closes = (
        _minute(usable_trades(store))
        .groupBy("symbol", "_minute")
        .agg(F.max_by("price", F.struct(*ORDER)).alias("price"))
    )
    nxt = F.lead("_minute").over(Window.partitionBy("symbol").orderBy("_minute"))
    spans = closes.withColumn("_next", F.coalesce(nxt - F.lit(MINUTE_MS), F.col("_minute")))
    return spans.select(
        "symbol",
        F.explode(F.sequence("_minute", "_next", F.lit(MINUTE_MS).cast("long"))).alias("minute_start"),
        "price",
        "_minute",
    ).select("symbol", "minute_start", "price", (F.col("minute_start") == F.col("_minute")).alias("traded"))


def price_spike_minutes(store: DataFrame, threshold: float = 0.05) -> DataFrame:
    bars = minute_bars(store).select("symbol", "minute_start", "close")
    prev = F.lag("close").over(Window.partitionBy("symbol").orderBy("minute_start"))
    change = F.try_divide(F.col("close").cast("double"), F.col("prev_close").cast("double")) - 1
    return (
        bars.withColumn("prev_close", prev)
        .where(F.col("prev_close").isNotNull())
        .withColumn("change", change)
        .where(F.abs("change") > threshold)
        .select("symbol", "minute_start", "prev_close", "close", "change")
    )


def trading_sessions(store: DataFrame, gap_ms: int = 300_000) -> DataFrame:
    """Sessions split where trades are more than `gap_ms` apart.

    Trades in one minute are less than a minute apart, so a session can only
    break between minutes: the trades are first reduced to per-minute
    summaries and only those are ordered per symbol.
    """
    minutes = (
        _minute(usable_trades(store))
        .groupBy("symbol", "_minute")
        .agg(
            F.min("timestamp_unix").alias("_first"),
            F.max("timestamp_unix").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.col("volume").cast("double")).alias("_vol"),
        )
    )
    w = Window.partitionBy("symbol").orderBy("_minute")
    prev_last = F.lag("_last").over(w)
    starts = minutes.withColumn("_new", F.when(prev_last.isNull() | ((F.col("_first") - prev_last) > gap_ms), 1).otherwise(0))
    sessions = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy("symbol", "_sid").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_n").alias("trades"),
        F.sum("_vol").alias("volume"),
    ).drop("_sid")


def quiet_minutes_per_day(store: DataFrame) -> DataFrame:
    return (
        _minute(usable_trades(store))
        .select("symbol", utc_day("timestamp_unix").alias("day"), "_minute")
        .distinct()
        .groupBy("symbol", "day")
        .agg(F.count(F.lit(1)).cast("int").alias("active_minutes"))
        .withColumn("quiet_minutes", (F.lit(1440) - F.col("active_minutes")).cast("int"))
    )


def subscribed_symbol_activity(subscriptions: DataFrame, store: DataFrame) -> DataFrame:
    per_symbol = store.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.min("timestamp_unix").alias("first_time"),
        F.max("timestamp_unix").alias("last_time"),
    )
    return subscriptions.select("symbol", "active").join(per_symbol, "symbol", "left").select(
        "symbol", "active", F.coalesce("trades", F.lit(0)).alias("trades"), "first_time", "last_time"
    )


def filter_subscribed_symbols(store: DataFrame, subscriptions: DataFrame) -> DataFrame:
    return store.join(active_symbols(subscriptions), "symbol", "left_semi").select(store.columns)


def unsubscribed_symbol_trades(store: DataFrame, subscriptions: DataFrame) -> DataFrame:
    per_symbol = (
        store.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.min("timestamp_unix").alias("first_time"),
            F.max("timestamp_unix").alias("last_time"),
        )
    )
    unsubscribed = per_symbol.join(active_symbols(subscriptions), "symbol", "left_anti")
    listed = subscriptions.select("symbol", F.lit(True).alias("_listed")).distinct()
    return unsubscribed.join(listed, "symbol", "left").select(
        "symbol", F.coalesce("_listed", F.lit(False)).alias("listed"), "trades", "first_time", "last_time"
    )


def conditions_code_frequency(store: DataFrame) -> DataFrame:
    """Code counts over condition lists; text that is not a JSON list of strings is ignored."""
    parsed = parse_json_value("conditions")
    codes = F.when(F.schema_of_variant(parsed) == "ARRAY<STRING>", F.variant_get(parsed, "$", "array<string>"))
    codes = F.when(~F.exists(codes, lambda c: c.isNull()), codes)
    return (
        store.select(codes.alias("_codes"))
        .select("_codes", F.posexplode("_codes").alias("_pos", "code"))
        .where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.sum(F.when(F.array_position("_codes", F.col("code")) == F.col("_pos") + 1, 1).otherwise(0)).cast("long").alias("trades"),
            F.count(F.lit(1)).alias("occurrences"),
        )
    )


def duplicate_stored_trades(store: DataFrame) -> DataFrame:
    fields = ["symbol", "price", "volume", "timestamp_unix", "conditions"]
    not_all_null = F.lit(False)
    for f in fields:
        not_all_null = not_all_null | F.col(f).isNotNull()
    return (
        store.where(not_all_null)
        .groupBy(*fields)
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("copies") >= 2)
    )


def trade_store_null_profile(store: DataFrame) -> DataFrame:
    """Null and non-finite counts per column in one pass over the table."""
    cols = ["id", "symbol", "price", "volume", "timestamp_unix", "conditions"]
    floats = {"price", "volume"}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"n_{c}"))
        bad = (F.isnan(c) | (F.abs(c) == F.lit(float("inf")))) if c in floats else F.lit(False)
        aggs.append(F.sum(F.when(F.col(c).isNotNull() & bad, 1).otherwise(0)).cast("long").alias(f"f_{c}"))
    all_null = None
    for c in cols[1:]:
        all_null = F.col(c).isNull() if all_null is None else all_null & F.col(c).isNull()
    aggs.append(F.sum(F.when(all_null, 1).otherwise(0)).cast("long").alias("n_*"))
    totals = store.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").alias("nulls"), F.col(f"f_{c}").alias("non_finite")) for c in cols]
    rows.append(F.struct(F.lit("*").alias("column"), F.col("`n_*`").alias("nulls"), F.lit(0).cast("long").alias("non_finite")))
    return totals.select("rows", F.explode(F.array(*rows)).alias("_r")).select(
        "_r.column", "rows", "_r.nulls", "_r.non_finite"
    )


def large_trade_alerts(store: DataFrame, factor: float = 50.0) -> DataFrame:
    trades = usable_trades(store).withColumn("notional", notional())
    medians = nearest_rank(trades, ["symbol"], "notional", {"median_notional": 0.5}).drop("n")
    return (
        trades.join(medians, "symbol")
        .where(F.col("notional") >= F.lit(factor) * F.col("median_notional"))
        .select("id", "symbol", "timestamp_unix", "notional", "median_notional")
    )


def approx_price_quantiles_daily(store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (
        usable_trades(store)
        .groupBy("symbol", utc_day("timestamp_unix").alias("day"))
        .agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
        .select("symbol", "day", "trades", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def symbol_return_correlation(store: DataFrame, k: int = 10) -> DataFrame:
    """Pearson correlation of one-minute returns for every pair of the k busiest symbols.

    Only the k symbols' minute returns are paired, so each minute yields at
    most k*(k-1)/2 pairs whatever the data size.
    """
    trades = usable_trades(store)
    top = (
        trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("symbol").asc())
        .limit(k)
        .select("symbol")
    )
    top = F.broadcast(top)  # at most k rows
    closes = minute_bars(trades.join(top, "symbol", "left_semi")).select("symbol", "minute_start", "close")
    prev = closes.select("symbol", (F.col("minute_start") + MINUTE_MS).alias("minute_start"), F.col("close").alias("_prev"))
    rets = closes.join(prev, ["symbol", "minute_start"]).select(
        "symbol", "minute_start", (F.try_divide(F.col("close").cast("double"), F.col("_prev").cast("double")) - 1).alias("r")
    )
    a = rets.select(F.col("symbol").alias("symbol_a"), "minute_start", F.col("r").alias("ra"))
    b = rets.select(F.col("symbol").alias("symbol_b"), "minute_start", F.col("r").alias("rb"))
    paired = a.join(b, "minute_start").where(F.col("symbol_a") < F.col("symbol_b"))
    stats = paired.groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.corr("ra", "rb").alias("_corr"),
        F.var_pop("ra").alias("_va"),
        F.var_pop("rb").alias("_vb"),
    )
    # Every pair of the k symbols, built from their sorted list (k is small and fixed).
    listed = top.agg(F.sort_array(F.collect_list("symbol")).alias("_s"))
    pairs = listed.select(
        F.explode(
            F.flatten(
                F.transform(
                    "_s",
                    lambda x, i: F.transform(F.slice("_s", i + 2, F.lit(k)), lambda y: F.struct(x.alias("symbol_a"), y.alias("symbol_b"))),
                )
            )
        ).alias("_p")
    ).select("_p.symbol_a", "_p.symbol_b")
    ok = (F.col("minutes") >= 3) & (F.col("_va") > 0) & (F.col("_vb") > 0)
    return pairs.join(stats, ["symbol_a", "symbol_b"], "left").select(
        "symbol_a",
        "symbol_b",
        F.coalesce("minutes", F.lit(0)).alias("minutes"),
        F.when(ok, F.col("_corr")).alias("corr"),
    )


def symbol_gap_alerts(store: DataFrame, factor: float = 10.0, min_gap_ms: int = 60_000) -> DataFrame:
    """Gaps between consecutive trades far longer than the symbol's usual gap: likely feed outages.

    A gap is flagged when it exceeds `factor` times the symbol's lower median
    gap and is at least `min_gap_ms`. The previous trade comes from the
    bucketed ordered scan and the median from the exact rank selection, so
    neither step holds a whole symbol in one task.
    """
    with_prev = previous_values(usable_trades(store), ["symbol"], ORDER, "timestamp_unix", {"gap_start": "timestamp_unix"})
    gaps = with_prev.where(F.col("gap_start").isNotNull()).select(
        "symbol", "gap_start", F.col("timestamp_unix").alias("gap_end"), (F.col("timestamp_unix") - F.col("gap_start")).alias("gap_ms")
    )
    # Read by every selection pass and the final join: written once rather than rescanned in order each time.
    gaps = materialize(gaps, "trade-gaps")
    medians = nearest_rank(gaps, ["symbol"], "gap_ms", {"median_gap_ms": 0.5}).drop("n")
    return (
        gaps.join(medians, "symbol")
        .where((F.col("gap_ms") > F.lit(factor) * F.col("median_gap_ms")) & (F.col("gap_ms") >= min_gap_ms))
        .select("symbol", "gap_start", "gap_end", "gap_ms", "median_gap_ms")
    )
