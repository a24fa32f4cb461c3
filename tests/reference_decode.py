"""A plain-Python decoder of feed messages, written from the decoding rules,
used as an independent reference for the Spark ingest."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampType


def _text(value):
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _double(value):
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    return float(value)


def _int(value):
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if -(2**31) <= value < 2**31 else None


def _time(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return datetime.fromtimestamp(value, tz=timezone.utc)
    if not isinstance(value, str):
        return None
    try:
        moment = datetime.fromisoformat(value)
    except ValueError:
        return None
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def decode(value: bytes | None, schema) -> tuple:
    """One record as a tuple in schema order; all None when undecodable."""
    empty = tuple(None for _ in schema.fields)
    if value is None:
        return empty
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return empty
    if not isinstance(obj, dict):
        return empty
    out = []
    for f in schema.fields:
        v = obj.get(f.name)
        if v is None:
            out.append(None)
        elif isinstance(f.dataType, StringType):
            out.append(_text(v))
        elif isinstance(f.dataType, DoubleType):
            out.append(_double(v))
        elif isinstance(f.dataType, IntegerType):
            out.append(_int(v))
        elif isinstance(f.dataType, TimestampType):
            out.append(_time(v))
        else:
            raise TypeError(f.dataType)
    return tuple(out)


def is_nan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)
