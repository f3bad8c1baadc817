"""Forecasts of the price of each symbol's next trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.common import is_finite
from tickflow.operators.ordered import BUCKET, ROWS_PER_BUCKET, with_preceding, with_time_buckets
from tickflow.session import materialize

LARGEST_MOVE = 1.0  # of a forecast against the previous price, as a logarithm


def forecast_next_price(trades: DataFrame, split_ms: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """(id, symbol, timestamp_unix, price, prev_price, predicted) for trades from `split_ms` on that follow another.

    The model says which part of a symbol's last price move carries on in the
    next one. It is fitted by least squares to the logarithms of all moves before
    `split_ms`. Each forecast uses the two prices before the trade only; after a
    symbol's first trade, it is that trade's price. Rows without a symbol, a time or
    a finite price above 0 are left out.
    """
    usable = trades.where(is_finite("price") & (F.col("price") > 0)).where("symbol IS NOT NULL AND timestamp_unix IS NOT NULL")
    cut = with_time_buckets(usable.select("id", "symbol", "timestamp_unix", "price"), ["symbol"], "timestamp_unix", rows_per_bucket)
    scan = with_preceding(cut, ["symbol"], ["timestamp_unix", "id"], BUCKET, 2)
    in_order = Window.partitionBy("symbol", BUCKET).orderBy("_seq")
    steps = scan.withColumn("prev_price", F.lag("price").over(in_order)).withColumn(
        "last_move", F.ln(F.col("prev_price") / F.lag("price", 2).over(in_order))
    )
    steps = materialize(steps.where("NOT _carry AND prev_price IS NOT NULL").drop("_carry", "_seq", BUCKET), "price-moves")
    move = F.ln(F.col("price") / F.col("prev_price"))
    carried = steps.where(F.col("timestamp_unix") < split_ms).agg(F.regr_slope(move, F.col("last_move"))).first()[0] or 0.0
    expected = F.least(F.greatest(carried * F.coalesce("last_move", F.lit(0.0)), F.lit(-LARGEST_MOVE)), F.lit(LARGEST_MOVE))
    return steps.where(F.col("timestamp_unix") >= split_ms).select(
        "id", "symbol", "timestamp_unix", "price", "prev_price", (F.col("prev_price") * F.exp(expected)).alias("predicted")
    )
