"""Small column helpers shared by the jobs: finiteness, epoch-millisecond buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bound(value: Column, use) -> Column:
    """`use(value)`, with `value` computed once however often `use` mentions it in a lambda."""
    return F.transform(F.array(value), use)[0]


def parse_json_value(text: str | Column) -> Column:
    """Text as a VARIANT; null unless it is exactly one JSON value.

    The parser itself accepts any text after a complete value. So the value is
    parsed as the first element of a list that ends with the length of the text:
    text that closes the list early cuts that number off.
    """
    text = col_(text)
    length = F.char_length(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), length.cast("string"), F.lit("]")))

    def only_value(found: Column) -> Column:
        whole = (F.try_variant_get(found, "$[1]", "int") == length) & F.variant_get(found, "$[2]", "variant").isNull()
        return F.when(whole, F.variant_get(found, "$[0]", "variant"))

    return bound(listed, only_value)


def is_finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def floor_ms(ms: str | Column, width_ms: int) -> Column:
    """Start (epoch ms) of the `width_ms` bucket holding `ms`; works for negative times too."""
    ms = col_(ms)
    return ms - F.pmod(ms, F.lit(width_ms))


def utc_day(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond time, whatever the session time zone."""
    ms = col_(ms)
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, finer precision truncated."""
    return F.unix_millis(col_(ts))


def ts_floor(ts: str | Column, width_ms: int) -> Column:
    """A timestamp truncated to a `width_ms` bucket in UTC (time-zone independent)."""
    return F.timestamp_millis(floor_ms(epoch_ms(ts), width_ms))
