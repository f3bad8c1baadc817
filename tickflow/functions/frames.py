"""Feed frames: parse the `data` list and decide which trades a frame forwards.

A frame is parsed once into Spark's binary VARIANT form, which keeps the
difference between an absent key and a key holding null, and the kind of
every value. All checks below are expressions over that value; nothing
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.functions.common import parse_json_value
from tickflow.functions.messages import INTEGER_KINDS, NUMBER_KINDS
from tickflow.schemas import FEED_KEY_TO_FIELD, FEED_KEYS


def parse_frame(value: str | Column) -> Column:
    """The frame as a VARIANT; null when it is empty or not valid JSON."""
    return parse_json_value(value)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def frame_data(v: Column) -> Column:
    """The frame's `data` member as an array of VARIANT; null unless the frame is an object holding a list there."""
    return F.when(is_object(v), F.try_variant_get(v, "$.data", "array<variant>"))


def has_key(x: Column, key: str) -> Column:
    """True when object `x` holds `key`, whatever its value (null included)."""
    return F.variant_get(x, f"$.{key}", "variant").isNotNull()


def is_complete(x: Column, keys=FEED_KEYS) -> Column:
    """True for an object element holding every feed key; nulls count as present."""
    cond = None
    for k in keys:
        c = has_key(x, k)
        cond = c if cond is None else cond & c
    return F.coalesce(is_object(x) & cond, F.lit(False))


def kept_count(data: Column) -> Column:
    """Number of leading complete elements: the trades forwarded before the first incomplete one.

    0 for a null list.
    """
    # A trailing `false` marks the end, so the first `false` is found in one pass.
    flags = F.array_append(F.transform(data, lambda x: is_complete(x)), F.lit(False))
    return F.coalesce(F.array_position(flags, False) - 1, F.lit(0)).cast("int")


def kept_elements(data: Column, on_incomplete: str = "stop") -> Column:
    """Elements of `data` to forward, as structs of (pos, x).

    on_incomplete="stop": the first incomplete element ends the frame.
    on_incomplete="skip": only incomplete elements themselves are dropped.
    """
    indexed = F.transform(data, lambda x, i: F.struct(i.alias("pos"), x.alias("x")))
    if on_incomplete == "stop":
        # slice evaluates the count once per frame, not once per element
        return F.slice(indexed, F.lit(1), kept_count(data))
    if on_incomplete == "skip":
        return F.filter(indexed, lambda e: is_complete(e["x"]))
    raise ValueError(f"on_incomplete must be 'stop' or 'skip', not {on_incomplete!r}")


def _typed(x: Column, key: str, kinds: str, target: str) -> Column:
    field = F.variant_get(x, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(field).rlike(kinds), F.variant_get(field, "$", target))


def element_fields(x: Column) -> list[Column]:
    """Typed trade fields of one element: a value of the wrong JSON kind gives null.

    symbol only from a JSON string; price and volume from JSON numbers (as
    double); timestamp_unix from an integral JSON number; conditions as the
    compact JSON text of any non-null value.
    """
    c = F.variant_get(x, "$.c", "variant")
    return [
        _typed(x, "s", r"^STRING$", "string").alias("symbol"),
        _typed(x, "p", NUMBER_KINDS, "double").alias("price"),
        _typed(x, "v", NUMBER_KINDS, "double").alias("volume"),
        _typed(x, "t", INTEGER_KINDS, "bigint").alias("timestamp_unix"),
        F.when(c.isNotNull() & ~F.is_variant_null(c), F.to_json(c)).alias("conditions"),
    ]


def element_message(x: Column) -> Column:
    """The trade message of one element: keys renamed, values forwarded unchanged, nulls written out."""
    return F.to_json(
        F.struct(*[F.variant_get(x, f"$.{k}", "variant").alias(f) for k, f in FEED_KEY_TO_FIELD.items()]),
        {"ignoreNullFields": "false"},
    )


def symbol_text(x: Column) -> Column:
    """`s` when it is a JSON string, else null (for symbol filtering)."""
    return _typed(x, "s", r"^STRING$", "string")
