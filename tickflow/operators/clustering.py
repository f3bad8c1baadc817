"""K-means grouping of symbols by trading activity and trade size.

The per-symbol features come from one aggregation over the trades. Lloyd
iterations then run as Spark jobs over the feature table: the k centroids
(a handful of numbers) are the only values passed through the driver, as
literals in the assignment expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.market import notional, usable_trades
from tickflow.session import materialize


def symbol_features(store: DataFrame) -> DataFrame:
    """a = log10(trade count), b = log10(mean notional), each standardised over symbols."""
    raw = usable_trades(store).groupBy("symbol").agg(
        F.log10(F.count(F.lit(1)).cast("double")).alias("a"),
        F.log10(F.avg(notional())).alias("b"),
    )
    # Four scalars: the means and population deviations of both features.
    m = raw.agg(
        F.avg("a").alias("ma"), F.stddev_pop("a").alias("sa"), F.avg("b").alias("mb"), F.stddev_pop("b").alias("sb")
    ).first()

    def scaled(c: str, mean, sd) -> Column:
        if mean is None or not sd:
            return F.lit(None).cast("double")
        return (F.col(c) - F.lit(mean)) / F.lit(sd)

    return raw.select("symbol", scaled("a", m["ma"], m["sa"]).alias("a"), scaled("b", m["mb"], m["sb"]).alias("b"))


def _nearest(centroids: list[tuple[float, float]]) -> Column:
    """Index of the nearest centroid (squared Euclidean distance; ties to the lower index)."""
    best_i = F.lit(0)
    best_d = (F.col("a") - F.lit(centroids[0][0])) ** 2 + (F.col("b") - F.lit(centroids[0][1])) ** 2
    for i, (ca, cb) in enumerate(centroids[1:], start=1):
        d = (F.col("a") - F.lit(ca)) ** 2 + (F.col("b") - F.lit(cb)) ** 2
        best_i = F.when(d < best_d, F.lit(i)).otherwise(best_i)
        best_d = F.least(d, best_d)
    return best_i


def features_at_ranks(feats: DataFrame, wanted: list[int], parts: int) -> dict[int, tuple[float, float]]:
    """(a, b) of the symbols at the `wanted` ranks, from 1 on, by descending a, ties by symbol.

    Symbols are dealt into `parts` ranges in that order. The row counts of the
    ranges tell where a rank lies, so no task sorts more than one range.
    """
    order = [F.col("a").desc(), F.col("symbol").asc()]
    ranges = materialize(
        feats.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()), "symbol-ranges"
    )
    before, places = 0, {}
    for r in ranges.groupBy("_range").agg(F.count("*").alias("n")).orderBy("_range").collect():
        places |= {(r["_range"], rank - before): rank for rank in wanted if before < rank <= before + r["n"]}
        before += r["n"]
    ranked = ranges.where(F.col("_range").isin([part for part, _ in places])).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    found = ranked.where(F.col("_rank").isin([rank for _, rank in places])).collect()
    return {places[at]: (r["a"], r["b"]) for r in found if (at := (r["_range"], r["_rank"])) in places}


def kmeans_symbols(store: DataFrame, k: int = 4, max_rounds: int = 100) -> DataFrame:
    # One row per symbol: a few partitions keep each Lloyd round to a few tasks.
    parts = max(1, store.sparkSession.sparkContext.defaultParallelism)
    feats = symbol_features(store).coalesce(parts).cache()
    n = feats.count()
    if n == 0:
        return feats.select("symbol", F.lit(0).alias("cluster"), "a", "b")
    # Initial centroids: the symbols ranked 1, 1 + floor(n/4), ... by a descending, ties by symbol.
    wanted = sorted({1 + (i * n) // k for i in range(k)})
    seeds = features_at_ranks(feats, wanted, parts)
    centroids = [seeds[1 + (i * n) // k] for i in range(k)]

    previous: list[tuple[float, float]] | None = None
    for _ in range(max_rounds):
        assign = _nearest(centroids)
        changed = (_nearest(previous) != assign) if previous is not None else F.lit(True)
        step = feats.withColumn("_c", assign).withColumn("_changed", changed)
        means = step.groupBy("_c").agg(F.avg("a").alias("a"), F.avg("b").alias("b"), F.max(F.col("_changed").cast("int")).alias("ch"))
        rows = means.collect()
        if previous is not None and not any(r["ch"] for r in rows):
            break
        updated = list(centroids)
        for r in rows:
            updated[r["_c"]] = (r["a"], r["b"])
        previous, centroids = centroids, updated

    final = _nearest(previous if previous is not None else centroids)
    order = sorted(range(k), key=lambda i: (centroids[i][0], i))
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return feats.select("symbol", relabel[final].cast("int").alias("cluster"), "a", "b")
