"""Column expressions shared by the jobs: decoding, positions, text and time."""

from roadlake.functions.codec import decode_fields, decode_records, decode_value, encode_value, json_number_text
from roadlake.functions.positions import cell, haversine_km, latitude, longitude, position
from roadlake.functions.text import clean_condition, is_incident, normalized, strip_blank
from roadlake.functions.times import epoch_seconds, utc_day, utc_hour, utc_minute

__all__ = [
    "cell",
    "clean_condition",
    "decode_fields",
    "decode_records",
    "decode_value",
    "encode_value",
    "epoch_seconds",
    "haversine_km",
    "is_incident",
    "json_number_text",
    "latitude",
    "longitude",
    "normalized",
    "position",
    "strip_blank",
    "utc_day",
    "utc_hour",
    "utc_minute",
]
