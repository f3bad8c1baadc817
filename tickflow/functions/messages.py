"""Trade messages: decode topic payloads, encode trades, classify bad payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.functions.common import bound, col_, parse_json_value
from tickflow.schemas import TRADE_FIELDS, TRADE_SCHEMA, ddl

TRADE_DDL = ddl(TRADE_SCHEMA)

# Variant value kinds that count as JSON numbers and as integral JSON numbers.
NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"
INTEGER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def payload_text(value: str | Column) -> Column:
    """Message bytes read as text; invalid UTF-8 does not fail the row."""
    return col_(value).cast("string")


def decode_trade(value: str | Column, schema_ddl: str = TRADE_DDL) -> Column:
    """Parse a payload against the trade schema; only one complete JSON object decodes.

    Key names are case-sensitive and other keys are ignored; a value of the
    wrong kind nulls only its own field; numbers narrow to 32-bit floats; a
    list in a string field becomes its compact JSON text; null, empty,
    non-JSON or non-object payloads give all-null fields.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    text = payload_text(value)
    length = F.char_length(text)
    # As in `parse_json_value`: text after the object cuts off the length at the end of the list.
    listed = F.concat(F.lit("["), text, F.lit(',{"_length":'), length.cast("string"), F.lit("}]"))
    found = F.from_json(listed, f"array<struct<{schema_ddl}, _length int>>", strict)
    whole = (F.size(found) == 2) & (F.get(found, F.lit(1))["_length"] == length)
    return F.when(whole, F.get(found, F.lit(0)).dropFields("_length"))


def with_decoded_trade(df, value: str = "value"):
    """`df` plus the five decoded trade fields as top-level columns."""
    return df.withColumn("_trade", decode_trade(value)).select(
        *[c for c in df.columns], *[F.col(f"_trade.{f}").alias(f) for f in TRADE_FIELDS]
    )


def encode_trade(
    symbol: str | Column = "symbol",
    price: str | Column = "price",
    volume: str | Column = "volume",
    timestamp_unix: str | Column = "timestamp_unix",
    conditions: str | Column = "conditions",
) -> Column:
    """One JSON object per trade with keys in fixed order; nulls are written out."""
    return F.to_json(
        F.struct(
            col_(symbol).alias("symbol"),
            col_(price).alias("price"),
            col_(volume).alias("volume"),
            col_(timestamp_unix).alias("timestamp_unix"),
            col_(conditions).alias("conditions"),
        ),
        {"ignoreNullFields": "false"},
    )


def malformed_reason(value: str | Column) -> Column:
    """First problem of a trade payload, or null when it decodes cleanly.

    empty: null or zero bytes; not_utf8: invalid UTF-8; not_object: not one
    complete JSON object; bad_field: price or volume present, non-null and not
    a JSON number, or timestamp_unix present, non-null and not an integral
    number within 64 bits. Absent and extra keys are not problems.
    """
    value = col_(value)
    text = payload_text(value)

    def wrong(v: Column, path: str, kinds: str) -> Column:
        field = F.variant_get(v, path, "variant")
        kind = F.schema_of_variant(field)
        return field.isNotNull() & ~F.is_variant_null(field) & ~kind.rlike(kinds)

    def judge(v: Column) -> Column:
        fields = (("$.price", NUMBER_KINDS), ("$.volume", NUMBER_KINDS), ("$.timestamp_unix", INTEGER_KINDS))
        bad = [wrong(v, *field) for field in fields]
        not_object = v.isNull() | ~F.schema_of_variant(v).startswith("OBJECT")
        return F.when(not_object, F.lit("not_object")).when(bad[0] | bad[1] | bad[2], F.lit("bad_field"))

    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .otherwise(bound(parse_json_value(text), judge))
    )
