"""Plain-Python models of the frame, message and person rules, for brute-force checks.

They read the landed tables with pandas and apply the rules record by
record with the `json` module, independently of the Spark code.
"""

from __future__ import annotations

import json
import math
import os
import unicodedata

import numpy as np
import pandas as pd

KEYS = ("s", "p", "v", "t", "c")
FIELDS = ("symbol", "price", "volume", "timestamp_unix", "conditions")


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _strict_loads(text):
    def bad_constant(c):
        raise ValueError(c)

    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    return json.loads(text, parse_constant=bad_constant, object_pairs_hook=no_dupes)


def parse(text):
    """(ok, value): ok is False when the text is empty or not valid JSON."""
    if text is None or text == "":
        return False, None
    try:
        return True, _strict_loads(text)
    except (ValueError, RecursionError):
        return False, None


def frame_data(text):
    ok, obj = parse(text)
    if not ok or not isinstance(obj, dict):
        return None
    data = obj.get("data")
    return data if isinstance(data, list) else None


def complete(x) -> bool:
    return isinstance(x, dict) and all(k in x for k in KEYS)


def kept_stop(data) -> int:
    n = 0
    for x in data or []:
        if not complete(x):
            break
        n += 1
    return n


def is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def distinct_frames(data_dir: str) -> pd.DataFrame:
    return load(data_dir, "feed_frames").drop_duplicates("frame_id")


def compact(v) -> str:
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def f32(x):
    return None if x is None else float(np.float32(x))


def decode_trade(payload):
    """Five fields of a trade payload by the decoding rule.

    Invalid UTF-8 bytes are replaced, so only the text around them is open.
    """
    none = (None,) * 5
    if payload is None or len(payload) == 0:
        return none
    text = bytes(payload).decode("utf-8", errors="replace")
    ok, obj = parse(text)
    if not ok or not isinstance(obj, dict):
        return none

    def text_field(v):
        if v is None:
            return None
        return v if isinstance(v, str) else compact(v)

    def float_field(v):
        if not is_number(v):
            return None
        with np.errstate(over="ignore"):
            return float(np.float32(float(v))) if abs(float(v)) < 1e300 else math.copysign(math.inf, float(v))

    def long_field(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None

    return (
        text_field(obj.get("symbol")),
        float_field(obj.get("price")),
        float_field(obj.get("volume")),
        long_field(obj.get("timestamp_unix")),
        text_field(obj.get("conditions")),
    )


def valid_utf8(payload) -> bool:
    try:
        bytes(payload).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def malformed_reason(payload):
    if payload is None or len(payload) == 0:
        return "empty"
    if not valid_utf8(payload):
        return "not_utf8"
    ok, obj = parse(bytes(payload).decode("utf-8"))
    if not ok or not isinstance(obj, dict):
        return "not_object"
    for k in ("price", "volume"):
        if obj.get(k) is not None and not is_number(obj[k]):
            return "bad_field"
    t = obj.get("timestamp_unix")
    if t is not None and not (isinstance(t, int) and not isinstance(t, bool) and -(2**63) <= t < 2**63):
        return "bad_field"
    return None


def distinct_records(data_dir: str, name: str) -> pd.DataFrame:
    return load(data_dir, name).drop_duplicates(["topic", "partition", "offset"])


PERSON_TEXT = ("full_name", "gender", "location", "city", "country", "postcode", "email")


def decode_person(payload):
    """(is_object, dict of the nine fields)."""
    fields = dict.fromkeys(("full_name", "gender", "location", "city", "country", "postcode", "latitude", "longitude", "email"))
    if payload is None or len(payload) == 0 or not valid_utf8(payload):
        return False, fields
    ok, obj = parse(bytes(payload).decode("utf-8"))
    if not ok or not isinstance(obj, dict):
        return False, fields
    for k in PERSON_TEXT:
        v = obj.get(k)
        fields[k] = None if v is None else (v if isinstance(v, str) else compact(v))
    for k in ("latitude", "longitude"):
        v = obj.get(k)
        if is_number(v):
            fields[k] = f32(float(v))
        elif isinstance(v, str):
            try:
                fields[k] = f32(float(v.strip()))
            except ValueError:
                fields[k] = None
    return True, fields


def fold(name: str) -> str:
    return unicodedata.normalize("NFC", name).strip().lower()
