"""Chat formatting of tool calls: each call linked to its result, ordered, checked and serialised.

Calls and results are hash-joined by conversation and identifier.  A call may use the
result of another one: its arguments then hold ``{"$result": "<id>"}`` in its place.
These references order the calls.  In every round the calls that wait for no other
remaining call get the next level and drop out, so a conversation of any length is
ordered without being gathered in one place.  Sorting by (``level``, ``turn``,
``call_id``) gives a valid order.

Arguments are checked against the tool's JSON schema (``CHECKED`` lists the supported
keywords) and written as canonical JSON: sorted keys, no spaces, no escaped letters,
whole numbers without a fraction.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.workspace import checkpoint_root

CHECKED = "type enum const required properties additionalProperties items minItems maxItems minimum maximum minLength maxLength pattern".split()
_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}
#: Tools whose schemas are sent to every task; with more of them they are joined by a shuffle.
MOST_BROADCAST = 10_000


def canonical(value: object) -> str:
    """Canonical JSON of a parsed value."""

    def plain(v: object) -> object:
        if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
            return int(v)
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        return [plain(x) for x in v] if isinstance(v, list) else v

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _is(value: object, kind: str) -> bool:
    if kind in ("number", "integer"):
        number = isinstance(value, (int, float)) and not isinstance(value, bool)
        return number and (kind == "number" or float(value).is_integer())
    return isinstance(value, _TYPES.get(kind, object))


def violations(value: object, schema: object, at: str = "$") -> list[str]:
    """What in ``value`` breaks the schema.  A reference to a result fits any schema."""
    if schema is False:
        return [f"{at}: not allowed"]
    if not isinstance(schema, dict) or (isinstance(value, dict) and set(value) == {"$result"}):
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    out = []
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        out.append(f"{at}: not an allowed value")
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        out.append(f"{at}: not the fixed value")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            out += violations(value[k], known.get(k, schema.get("additionalProperties", True)), f"{at}.{k}")
    size = len(value) if isinstance(value, (str, list)) else None
    least, most = ("minLength", "maxLength") if isinstance(value, str) else ("minItems", "maxItems")
    if size is not None and not schema.get(least, 0) <= size <= schema.get(most, size):
        out.append(f"{at}: length {size} is out of range")
    if isinstance(value, str) and "pattern" in schema and not re.search(schema["pattern"], value):
        out.append(f"{at}: does not match the pattern")
    if _is(value, "number") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        out.append(f"{at}: out of range")
    if isinstance(value, list):
        for i, item in enumerate(value):
            out += violations(item, schema.get("items", True), f"{at}[{i}]")
    return out


def references(value: object) -> list[str]:
    """Identifiers of the calls whose results ``value`` uses."""
    if isinstance(value, dict):
        if set(value) == {"$result"}:
            return [str(value["$result"])]
        value = list(value.values())
    return sorted({r for item in value for r in references(item)}) if isinstance(value, list) else []


@lru_cache(maxsize=1024)
def _schema(text: str) -> object:
    return json.loads(text)


def _format(call_id: str, name: str | None, arguments: str | None, schema: str | None, result: str | None, turn: int | None) -> tuple:
    errors, value = [], None
    if turn is None:
        errors.append("no call")
    else:
        try:
            value = json.loads(arguments or "")
        except (ValueError, RecursionError):
            errors.append("arguments are not JSON")
        else:
            errors += ["unknown tool"] if schema is None else violations(value, _schema(schema))
    messages = []
    if turn is not None:
        function = {"name": name, "arguments": arguments if value is None else value}
        messages.append({"role": "assistant", "tool_calls": [{"id": call_id, "type": "function", "function": function}]})
    if result is not None:
        messages.append({"role": "tool", "tool_call_id": call_id, "content": result})
    return errors, references(value), canonical(messages)


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = ("call_id", "name", "arguments", "schema", "result", "turn")
        rows = [_format(*row) for row in zip(*(batch.column(f).to_pylist() for f in fields))]
        errors, needs, text = zip(*rows) if rows else ((), (), ())
        strings = pa.list_(pa.string())
        kept = [batch.column(c) for c in ("conv_id", "call_id", "turn", "name", "answered")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(errors, strings), pa.array(needs, strings), pa.array(text, pa.string())],
            names=["conv_id", "call_id", "turn", "name", "answered", "errors", "needs", "messages"],
        )


def _levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level`` of all calls that are not part of or behind a cycle."""
    keys = ["conv_id", "call_id"]
    left = calls.select(*keys).checkpoint()
    edges = calls.select(*keys, F.explode("needs").alias("need")).checkpoint()
    out, level, remaining = None, 0, left.count()
    while remaining:
        open_calls = left.select("conv_id", F.col("call_id").alias("need"))
        edges = edges.join(open_calls, ["conv_id", "need"], "left_semi").checkpoint()
        waiting = edges.select(*keys).distinct().checkpoint()
        done = left.join(waiting, keys, "left_anti").withColumn("level", F.lit(level))
        out = done if out is None else out.unionAll(done)
        blocked = waiting.count()
        if blocked == remaining:
            break
        left, remaining, level = waiting, blocked, level + 1
    return calls.select(*keys, F.lit(0).alias("level")).limit(0) if out is None else out


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each call, and for each result without one.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``name`` and ``arguments`` (JSON),
    ``results`` has ``conv_id``, ``call_id`` and ``result``, ``tools`` has ``name`` and
    ``schema`` (a JSON schema).  Other columns are ignored, as are rows without a
    conversation or identifier.  Of several calls or results with one identifier the
    smallest by turn, name and arguments (or by text) counts.

    Returns ``conv_id``, ``call_id``, ``turn``, ``name``, ``level`` (null if calls wait
    for each other), ``answered``, ``errors`` and ``messages``: the call and its result
    as chat messages in canonical JSON.
    """
    checkpoint_root(calls.sparkSession)
    keys = ["conv_id", "call_id"]
    made = (
        calls.where("conv_id is not null and call_id is not null")
        .groupBy(*keys)
        .agg(F.min(F.struct(F.coalesce("turn", F.lit(0)).alias("turn"), "name", "arguments")).alias("call"))
    )
    given = results.where("conv_id is not null and call_id is not null").groupBy(*keys).agg(F.min(F.coalesce("result", F.lit(""))).alias("result"))
    known = tools.where("name is not null").groupBy("name").agg(F.min("schema").alias("schema"))
    if known.count() <= MOST_BROADCAST:
        known = F.broadcast(known)
    linked = made.join(given, keys, "full").select(*keys, "call.*", "result", F.col("result").isNotNull().alias("answered"))
    schema = "turn {}, name string, answered boolean, errors array<string>, needs array<string>, messages string"
    kinds = ", ".join(f"{k} {linked.schema[k].dataType.simpleString()}" for k in keys)
    formatted = linked.join(known, "name", "left").mapInArrow(
        _formatted, f"{kinds}, {schema.format(linked.schema['turn'].dataType.simpleString())}"
    ).checkpoint()
    return formatted.join(_levels(formatted), keys, "left").select(*keys, "turn", "name", "level", "answered", "errors", "messages")
