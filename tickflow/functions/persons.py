"""Person records: decode topic payloads and check field rules."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.common import col_, parse_json_value
from tickflow.schemas import PERSON_TEXT_FIELDS

MAX_TEXT = 255
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]*\.[^@\s]*\z"  # white space as Unicode defines it
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def decode_person(value: str | Column) -> Column:
    """A struct of the nine person fields, plus `is_object`.

    Text fields take a JSON string as is and any other scalar as its JSON
    text (so a postcode sent as a number becomes its digits); latitude and
    longitude take JSON numbers or strings holding a number, narrowed to
    32-bit floats. Absent keys give null.
    """
    v = parse_json_value(col_(value).cast("string"))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def text(name: str) -> Column:
        field = F.variant_get(v, f"$.{name}", "variant")
        kind = F.schema_of_variant(field)
        return F.when(kind == "STRING", F.variant_get(field, "$", "string")).when(
            F.is_variant_null(field), F.lit(None).cast("string")
        ).otherwise(F.to_json(field))

    def coord(name: str) -> Column:
        field = F.variant_get(v, f"$.{name}", "variant")
        kind = F.schema_of_variant(field)
        as_text = F.when(kind == "STRING", F.variant_get(field, "$", "string")).when(
            kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"), F.to_json(field)
        )
        return F.when(as_text.rlike(DECIMAL_PATTERN), as_text.try_cast("float"))

    fields = [F.when(is_obj, text(n)).alias(n) for n in ("full_name", "gender", "location", "city", "country", "postcode")]
    fields += [F.when(is_obj, coord("latitude")).alias("latitude"), F.when(is_obj, coord("longitude")).alias("longitude")]
    fields += [F.when(is_obj, text("email")).alias("email"), is_obj.alias("is_object")]
    return F.struct(*fields)


def person_problems(p: Column) -> Column:
    """Sorted list of rule codes a decoded person record breaks; empty when valid."""
    others = [f for f in ("gender", "location", "city", "country", "postcode", "latitude", "longitude", "email")]
    any_null = F.lit(False)
    for f in others:
        any_null = any_null | p[f].isNull()
    too_long = F.lit(False)
    for f in PERSON_TEXT_FIELDS:
        too_long = too_long | F.coalesce(F.length(p[f]) > MAX_TEXT, F.lit(False))
    bad_email = p["email"].isNotNull() & ~p["email"].rlike(EMAIL_PATTERN)
    bad_lat = p["latitude"].isNotNull() & ((p["latitude"] < -90) | (p["latitude"] > 90) | F.isnan(p["latitude"]))
    bad_lon = p["longitude"].isNotNull() & ((p["longitude"] < -180) | (p["longitude"] > 180) | F.isnan(p["longitude"]))
    checks = [
        ("bad_email", bad_email),
        ("bad_latitude", bad_lat),
        ("bad_longitude", bad_lon),
        ("no_name", p["full_name"].isNull()),
        ("null_field", any_null),
        ("too_long", too_long),
    ]
    codes = F.array(*[F.when(c, F.lit(code)) for code, c in checks])
    found = F.array_compact(codes)
    return F.when(~p["is_object"], F.array(F.lit("not_object"))).otherwise(found)


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """NFC-normalise, trim white space and lower-case names (Arrow-batched; Spark has no NFC function)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())
