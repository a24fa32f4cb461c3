"""JSON message codec for feed records.

A message must be exactly one JSON object.  Fields are matched by exact name,
unknown fields are ignored, a field of the wrong JSON type is NULL and any other
value gives an all-NULL record.  An event time is a full ISO date-time, read as UTC
where it has no zone, or a JSON number of epoch seconds.

Encoding writes every column, NULLs included, with event times as zone-less
UTC text with microseconds, so that decoding a message gives its row back.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# Options for from_json: JSON strings stand in double quotes.
DECODE_OPTIONS = {"allowSingleQuotes": "false"}

# Follows a message in the array it is parsed in; text after the object displaces it.
# No message can have a field of this name, as every process picks its own.
_END = f"end-{uuid4().hex}"

_ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
# A position that is sent as text instead of as an array.
_POSITION_TEXT = r'"location"\s*:\s*"'
_NUMBER_TYPE = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"

# Options for to_json: keep NULL fields, write zone-less UTC microsecond times.
ENCODE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def json_number_text(text: Column) -> Column:
    """Rewrite the exponent forms that Spark's JSON writer uses for small numbers
    into the shortest round-trip form (``8.41E-4`` becomes ``0.000841`` and
    ``2.5E-5`` becomes ``2.5e-05``), so that stored text does not depend on the
    JVM's number formatting.  Text without an exponent is returned unchanged.
    """
    fixed = text
    # 1e-4 <= |x| < 1e-3 is written without an exponent.
    fixed = F.regexp_replace(fixed, r"(\d)\.0E-4(?!\d)", "0.000$1")
    fixed = F.regexp_replace(fixed, r"(\d)\.(\d+)E-4(?!\d)", "0.000$1$2")
    # Smaller magnitudes keep an exponent of at least two digits.
    fixed = F.regexp_replace(fixed, r"(\d)\.0E-(\d)(?!\d)", "$1e-0$2")
    fixed = F.regexp_replace(fixed, r"(\d)\.0E-(\d\d+)", "$1e-$2")
    fixed = F.regexp_replace(fixed, r"E-(\d)(?!\d)", "e-0$1")
    fixed = F.regexp_replace(fixed, r"E-(\d\d+)", "e-$1")
    return F.when(text.contains("E"), fixed).otherwise(text)


def parse_value(value: Column, schema: StructType) -> Column:
    """The raw decoded struct of a binary or text JSON message, NULL unless the
    message is exactly one object.  Use its fields through :func:`record_field`.

    The message is parsed once, as the first element of an array whose second
    is a marker: a second object or trailing text would displace the marker.
    """
    fields = [StructField(f.name, VariantType() if isinstance(f.dataType, TimestampType) else f.dataType) for f in schema.fields]
    element = StructType([*fields, StructField(_END, BooleanType())])
    text = F.concat(F.lit("["), value.cast("string"), F.lit(f',{{"{_END}":true}}]'))
    parsed = F.from_json(text, ArrayType(element), DECODE_OPTIONS)
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & F.get(p, F.lit(1))[_END] & F.get(p, F.lit(0))[_END].isNull())
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _iso_time(text: Column) -> Column:
    """Timestamp of a full ISO date-time; one without a zone is UTC."""
    # nearly all times have this form already
    usual = F.length(text).between(19, 26) & (F.substring(text, 17, 1) == ":") & ~F.substring(text, 20, 7).rlike(r"[^.\d]")
    # seconds may be missing, and offsets may come without a colon or without minutes
    full = F.regexp_replace(text, r"^(.{16})(?!:)", "$1:00")
    shifted = F.regexp_replace(F.regexp_replace(full, r"(?<=:.{2,12})([+-]\d{2})\z", "$1:00"), r"([+-]\d{2})(\d{2})\z", "$1:$2")
    zoned = F.when(usual | ~text.rlike(r"(Z|:.*[+-].*)\z"), F.concat(F.when(usual, text).otherwise(full), F.lit("Z"))).otherwise(shifted)
    return F.when(text.rlike(_ISO_TIME), zoned.try_cast("timestamp"))


def _event_time(value: Column) -> Column:
    """Timestamp of a JSON time: epoch seconds or a full ISO date-time."""
    kind = F.schema_of_variant(value)
    seconds = F.try_variant_get(value, "$", "decimal(24,6)")
    return F.when(kind == "STRING", _once(F.try_variant_get(value, "$", "string"), _iso_time)).when(
        kind.rlike(_NUMBER_TYPE), F.timestamp_micros((seconds * 1_000_000).try_cast("bigint"))
    )


def record_field(record: Column, name: str, value: Column) -> Column:
    """One field of the record parsed from the message ``value``; a position array keeps
    its compact JSON text with numbers in shortest form, other text stays as it is."""
    field = record[name]
    if name == "timestamp":
        return _event_time(field)
    if name == "location":
        spelled = field.startswith("[") & field.contains("E") & ~value.cast("string").rlike(_POSITION_TEXT)
        return F.when(spelled, json_number_text(field)).otherwise(field)
    return field


def decode_value(value: Column, schema: StructType) -> Column:
    """Decode a message into a struct of ``schema`` in one expression.

    Prefer :func:`decode_records` on DataFrames: it parses each message once
    however many fields are used.
    """
    record = parse_value(value, schema)
    return F.struct(*[record_field(record, f.name, value).alias(f.name) for f in schema.fields])


def decode_fields(value: Column, schema: StructType, names: list[str] | None = None) -> list[Column]:
    """Decode ``value`` and return one top-level column per schema field."""
    if names is not None:
        schema = StructType([f for f in schema.fields if f.name in set(names)])
    record = parse_value(value, schema)
    return [record_field(record, f.name, value).alias(f.name) for f in schema.fields]


def decode_records(
    df: DataFrame, value: str, schema: StructType, keep: list | None = None, names: list[str] | None = None
) -> DataFrame:
    """``df`` with ``keep`` columns and the decoded record's fields, each
    message parsed once.

    The fields leave a generator.  A later filter on one of them cannot move below it,
    where it would decode the message again.  Passing ``names`` decodes only those fields.
    """
    keep = list(keep or [])
    if names is not None:
        schema = StructType([f for f in schema.fields if f.name in set(names)])
    message = F.col(value)

    def decoded(record: Column) -> Column:
        return F.struct(*(record_field(record, f.name, message).alias(f.name) for f in schema.fields))

    return df.select(*keep, F.inline(F.transform(F.array(parse_value(message, schema)), decoded)))


def encode_value(columns: list[str], schema: StructType | None = None) -> Column:
    """Encode columns into a UTF-8 JSON object, one field per column.

    A text ``location`` is embedded as a JSON array if it is one whose compact
    form is the stored text, character by character; any other text is written as a
    JSON string, so decoding gives back what was stored.
    """
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    parts = []
    for name in columns:
        col = F.col(name)
        if name == "location" and isinstance(types.get(name, StringType()), StringType):
            array = F.try_parse_json(col)
            exact = col.startswith("[") & ~col.contains("E") & (array.cast("string") == col)
            col = F.when(exact, array).when(col.isNotNull(), col.cast("variant"))
        parts.append(col.alias(name))
    return F.to_json(F.struct(*parts), ENCODE_OPTIONS).cast("binary")
