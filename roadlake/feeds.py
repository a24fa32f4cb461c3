"""The five telemetry feeds: names, topics and declared record schemas.

A feed is stored as one Parquet folder named after it and is published on a
topic of the same name unless configured otherwise.  The schemas are applied on
read; JSON decoding makes every field nullable whatever the declaration says.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


VEHICLE_SCHEMA = _schema(
    ("id", StringType()),
    ("deviceId", StringType()),
    ("timestamp", TimestampType()),
    ("location", StringType()),
    ("speed", DoubleType()),
    ("direction", StringType()),
    ("make", StringType()),
    ("model", StringType()),
    ("year", IntegerType()),
    ("fuelType", StringType()),
)

GPS_SCHEMA = _schema(
    ("id", StringType()),
    ("deviceId", StringType()),
    ("timestamp", TimestampType()),
    ("speed", DoubleType()),
    ("direction", StringType()),
    ("vehicleType", StringType()),
)

TRAFFIC_SCHEMA = _schema(
    ("id", StringType()),
    ("deviceId", StringType()),
    ("cameraId", StringType()),
    ("location", StringType()),
    ("timestamp", TimestampType()),
    ("snapshot", StringType()),
)

WEATHER_SCHEMA = _schema(
    ("id", StringType()),
    ("deviceId", StringType()),
    ("location", StringType()),
    ("timestamp", TimestampType()),
    ("temperature", DoubleType()),
    ("weatherCondition", StringType()),
    ("precipitation", DoubleType()),
    ("windSpeed", DoubleType()),
    ("humidity", DoubleType()),
    ("airQualityIndex", DoubleType()),
)

EMERGENCY_SCHEMA = _schema(
    ("id", StringType()),
    ("deviceId", StringType()),
    ("location", StringType()),
    ("timestamp", TimestampType()),
    ("type", StringType()),
    ("status", StringType()),
    ("description", StringType()),
)

# Broker records, as a Kafka source delivers them.
MESSAGE_SCHEMA = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# Wide observations before they are split into the five feeds.
OBSERVATION_SCHEMA = _schema(
    ("observationId", LongType()),
    ("deviceId", StringType()),
    ("timestamp", TimestampType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("speed", DoubleType()),
    ("gpsSpeed", DoubleType()),
    ("direction", StringType()),
    ("make", StringType()),
    ("model", StringType()),
    ("year", IntegerType()),
    ("fuelType", StringType()),
    ("vehicleType", StringType()),
    ("cameraId", StringType()),
    ("snapshot", StringType()),
    ("temperature", DoubleType()),
    ("weatherCondition", StringType()),
    ("precipitation", DoubleType()),
    ("windSpeed", DoubleType()),
    ("humidity", DoubleType()),
    ("airQualityIndex", DoubleType()),
    ("type", StringType()),
    ("status", StringType()),
    ("description", StringType()),
)


@dataclass(frozen=True)
class Feed:
    """One telemetry feed: its table name, its topic and its record schema."""

    name: str
    schema: StructType
    topic: str = ""
    event_time: str = "timestamp"
    watermark: str = "2 minutes"
    has_location: bool = field(default=True)

    @property
    def topic_name(self) -> str:
        return self.topic or self.name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def with_topic(self, topic: str) -> "Feed":
        return Feed(self.name, self.schema, topic, self.event_time, self.watermark, self.has_location)


VEHICLE = Feed("vehicle_data", VEHICLE_SCHEMA)
GPS = Feed("gps_data", GPS_SCHEMA, has_location=False)
TRAFFIC = Feed("traffic_data", TRAFFIC_SCHEMA)
WEATHER = Feed("weather_data", WEATHER_SCHEMA)
EMERGENCY = Feed("emergency_data", EMERGENCY_SCHEMA)

# In the order observations are split into them.
FEEDS: dict[str, Feed] = {f.name: f for f in (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)}

TABLE_SCHEMAS: dict[str, StructType] = {
    **{name: f.schema for name, f in FEEDS.items()},
    "feed_messages": MESSAGE_SCHEMA,
    "observations": OBSERVATION_SCHEMA,
}


def _union_schema() -> StructType:
    fields: dict[str, StructField] = {}
    for f in FEEDS.values():
        for field in f.schema.fields:
            known = fields.setdefault(field.name, field)
            if known.dataType != field.dataType:
                raise TypeError(f"field {field.name} has two types across feeds")
    return StructType(list(fields.values()))


# Every field of the five feeds once; a field has the same type in every feed.
UNION_SCHEMA = _union_schema()


def feed(name: str) -> Feed:
    """Look a feed up by table name (``vehicle_data``) or short name (``vehicle``)."""
    if name in FEEDS:
        return FEEDS[name]
    full = f"{name}_data"
    if full in FEEDS:
        return FEEDS[full]
    raise KeyError(f"unknown feed {name!r}; known: {sorted(FEEDS)}")
