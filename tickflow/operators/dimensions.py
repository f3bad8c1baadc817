"""Small dimension tables (symbol subscriptions) joined onto trade-sized data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def active_symbols(subscriptions: DataFrame) -> DataFrame:
    """Distinct symbols with an active subscription (exact text)."""
    return subscriptions.where(F.col("active")).select("symbol").distinct()
