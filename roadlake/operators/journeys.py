"""Observations: arrival tests, journeys cut at arrival, and the split into feeds.

An observation is one device at one instant; it yields one record in each of
the five feeds.  Record ids are derived from the observation id, so a rerun
publishes the same ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.feeds import FEEDS, Feed
from roadlake.functions.codec import ENCODE_OPTIONS, encode_value

# Default journey destination (latitude, longitude): the arrival quadrant's corner.
DESTINATION = (52.4862, -1.8904)

SPLIT_COLUMNS = [
    "topic",
    "id",
    "deviceId",
    "timestamp",
    "location",
    "speed",
    "direction",
    "make",
    "model",
    "year",
    "fuelType",
    "vehicleType",
    "cameraId",
    "snapshot",
    "temperature",
    "weatherCondition",
    "precipitation",
    "windSpeed",
    "humidity",
    "airQualityIndex",
    "type",
    "status",
    "description",
]


def arrived(lat: Column, lon: Column, destination: tuple[float, float] = DESTINATION) -> Column:
    """Inclusive quadrant test; an unknown position has not arrived."""
    return F.coalesce((lat >= destination[0]) & (lon >= destination[1]), F.lit(False))


def arrival_flags(observations: DataFrame, destination: tuple[float, float] = DESTINATION) -> DataFrame:
    return observations.select(
        "observationId", "deviceId", "timestamp", arrived(F.col("latitude"), F.col("longitude"), destination).alias("arrived")
    )


def until_arrival(observations: DataFrame, destination: tuple[float, float] = DESTINATION) -> DataFrame:
    """Observations strictly before each device's first arrival (all of them if
    the device never arrives).

    The first arrival per device is a small aggregate joined back; adaptive
    execution broadcasts it when small and splits a hot device's partition.
    """
    hit = arrived(F.col("latitude"), F.col("longitude"), destination)
    first = observations.groupBy("deviceId").agg(F.min(F.when(hit, F.col("timestamp"))).alias("_first"))
    kept = observations.join(first, "deviceId", "left").where(
        F.col("_first").isNull() | (F.col("timestamp") < F.col("_first"))
    )
    return kept.select(*observations.columns)


def record_id(topic: str, observation_id: Column) -> Column:
    """Stable record id: hex MD5 of ``'<topic>:<observationId>'``."""
    return F.md5(F.concat(F.lit(topic + ":"), observation_id.cast("string")))


def split_observations(observations: DataFrame, feeds: dict[str, Feed] = FEEDS) -> DataFrame:
    """Five feed records per observation, one row per topic, in one scan.

    Columns outside a topic's schema are NULL.  The position is
    ``[latitude, longitude]`` (NULL if either is missing) for every feed but
    gps; gps takes the gps-measured speed and ``private`` for an unknown type.
    """
    o = F.col
    location = F.when(o("latitude").isNotNull() & o("longitude").isNotNull(), F.array(o("latitude"), o("longitude")))
    per_topic = {
        "vehicle_data": {
            "location": location,
            "speed": o("speed"),
            "direction": o("direction"),
            "make": o("make"),
            "model": o("model"),
            "year": o("year"),
            "fuelType": o("fuelType"),
        },
        "gps_data": {
            "speed": o("gpsSpeed"),
            "direction": o("direction"),
            "vehicleType": F.coalesce(o("vehicleType"), F.lit("private")),
        },
        "traffic_data": {"location": location, "cameraId": o("cameraId"), "snapshot": o("snapshot")},
        "weather_data": {
            "location": location,
            "temperature": o("temperature"),
            "weatherCondition": o("weatherCondition"),
            "precipitation": o("precipitation"),
            "windSpeed": o("windSpeed"),
            "humidity": o("humidity"),
            "airQualityIndex": o("airQualityIndex"),
        },
        "emergency_data": {"location": location, "type": o("type"), "status": o("status"), "description": o("description")},
    }
    types = {
        "location": "array<double>",
        "speed": "double",
        "year": "int",
        "temperature": "double",
        "precipitation": "double",
        "windSpeed": "double",
        "humidity": "double",
        "airQualityIndex": "double",
    }
    structs = []
    for feed_name, fields in per_topic.items():
        values = {
            "topic": F.lit(feeds[feed_name].topic_name),
            # ids do not depend on how topics are called
            "id": record_id(FEEDS[feed_name].topic_name, o("observationId")),
            "deviceId": o("deviceId"),
            "timestamp": o("timestamp"),
            **fields,
        }
        structs.append(
            F.struct(
                *[
                    (values[c] if c in values else F.lit(None)).cast(types.get(c, "string") if c != "timestamp" else "timestamp").alias(c)
                    for c in SPLIT_COLUMNS
                ]
            )
        )
    return observations.select(F.inline(F.array(*structs)))


def encode_split_records(records: DataFrame, feeds: dict[str, Feed] = FEEDS) -> DataFrame:
    """Keyed JSON messages ``(topic, key, value)`` from split records: each value
    holds exactly its topic's fields, NULLs as JSON null."""
    value = None
    for f in feeds.values():
        encoded = F.to_json(F.struct(*[F.col(c) for c in f.columns]), ENCODE_OPTIONS).cast("binary")
        cond = F.col("topic") == f.topic_name
        value = F.when(cond, encoded) if value is None else value.when(cond, encoded)
    return records.select("topic", F.col("id").cast("binary").alias("key"), value.alias("value"))


def publish_observations(
    observations: DataFrame, destination: tuple[float, float] = DESTINATION, feeds: dict[str, Feed] = FEEDS
) -> DataFrame:
    """Messages for every observation before its device's first arrival, on the
    topics that ``feeds`` names."""
    return encode_split_records(split_observations(until_arrival(observations, destination), feeds), feeds)


def route_feeds_to_topics(feeds: dict[str, DataFrame], topics: dict[str, Feed] = FEEDS) -> DataFrame:
    """Every stored feed row as a keyed JSON message on its feed's topic.

    Decoding a message with the feed's ingest rules gives back its row.
    """
    parts = []
    for name, df in feeds.items():
        f = topics[name]
        parts.append(
            df.select(
                F.lit(f.topic_name).alias("topic"),
                F.col("id").cast("binary").alias("key"),
                encode_value(f.columns, f.schema).alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) for the jobs above, used by the tests.
_ARRIVED = "coalesce(latitude >= 52.4862 AND longitude >= -1.8904, false)"

ARRIVAL_FLAGS_SQL = f"""
SELECT "observationId", "deviceId", "timestamp", {_ARRIVED} AS arrived FROM observations
"""

JOURNEY_UNTIL_ARRIVAL_SQL = f"""
WITH f AS (SELECT "deviceId", min("timestamp") FILTER (WHERE {_ARRIVED}) AS first FROM observations GROUP BY ALL)
SELECT o."observationId", o."deviceId", o."timestamp", o.latitude, o.longitude
FROM observations o LEFT JOIN f ON o."deviceId" IS NOT DISTINCT FROM f."deviceId"
WHERE f.first IS NULL OR o."timestamp" < f.first
"""

_LOCATION_LIST = "CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN [latitude, longitude] END"


def _split_select(topic: str, values: dict[str, str]) -> str:
    base = {
        "topic": f"'{topic}'",
        "id": f"md5('{topic}:' || CAST(\"observationId\" AS VARCHAR))",
        "deviceId": '"deviceId"',
        "timestamp": '"timestamp"',
        **values,
    }
    types = {"location": "DOUBLE[]", "speed": "DOUBLE", "year": "INTEGER", "temperature": "DOUBLE",
             "precipitation": "DOUBLE", "windSpeed": "DOUBLE", "humidity": "DOUBLE", "airQualityIndex": "DOUBLE",
             "timestamp": "TIMESTAMPTZ"}
    cols = [f'CAST({base.get(c, "NULL")} AS {types.get(c, "VARCHAR")}) AS "{c}"' for c in SPLIT_COLUMNS]
    return "SELECT " + ", ".join(cols) + " FROM observations"


SPLIT_OBSERVATIONS_SQL = " UNION ALL ".join(
    [
        _split_select("vehicle_data", {"location": _LOCATION_LIST, "speed": "speed", "direction": "direction",
                                       "make": "make", "model": "model", "year": '"year"', "fuelType": '"fuelType"'}),
        _split_select("gps_data", {"speed": '"gpsSpeed"', "direction": "direction",
                                   "vehicleType": "coalesce(\"vehicleType\", 'private')"}),
        _split_select("traffic_data", {"location": _LOCATION_LIST, "cameraId": '"cameraId"', "snapshot": "snapshot"}),
        _split_select("weather_data", {"location": _LOCATION_LIST, "temperature": "temperature",
                                       "weatherCondition": '"weatherCondition"', "precipitation": "precipitation",
                                       "windSpeed": '"windSpeed"', "humidity": "humidity",
                                       "airQualityIndex": '"airQualityIndex"'}),
        _split_select("emergency_data", {"location": _LOCATION_LIST, "type": '"type"', "status": "status",
                                         "description": "description"}),
    ]
)
