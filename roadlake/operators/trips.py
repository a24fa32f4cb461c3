"""Trips with what all five feeds say about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.positions import haversine_km, latitude, longitude
from roadlake.functions.text import is_incident
from roadlake.functions.times import time_bucket
from roadlake.operators.common import (
    distinct_rows,
    finite,
    not_null,
    nulls_last_key,
    sql_coordinate,
    sql_finite,
    sql_haversine,
    sql_incident,
)
from roadlake.operators.fleet import DEVICE_TRIPS_SQL, with_trip_start


def _travelled(vehicle: DataFrame, gap_seconds: int) -> DataFrame:
    """Each trip's stretch in every bucket of ``gap_seconds``, with the distance up to its end.

    A bucket never holds readings of two trips.  Distances are summed within each bucket,
    and the way from the last position of the bucket before is added, so only one row for
    each bucket of a device is put in order.
    """
    rows = not_null(vehicle, "deviceId", "timestamp").select(
        "deviceId", "timestamp", "id", latitude(F.col("location")).alias("lat"), longitude(F.col("location")).alias("lon")
    )
    rows = rows.withColumn("bucket", time_bucket(F.col("timestamp"), gap_seconds))
    no_id, record_id = nulls_last_key("id")
    at = F.struct("timestamp", no_id.alias("no_id"), record_id.alias("id"), "lat", "lon")
    rows = rows.withColumn("at", F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), at))
    before = Window.partitionBy("deviceId", "bucket").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    legs = rows.withColumn("from", F.last("at", ignorenulls=True).over(before))
    leg = haversine_km(F.col("from.lat"), F.col("from.lon"), F.col("lat"), F.col("lon"))
    stretches = legs.groupBy("deviceId", "bucket").agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.sum(F.when(F.col("at").isNotNull(), leg)).alias("km"),
        F.min("at").alias("enter"),
        F.max("at").alias("leave"),
    )
    trip = Window.partitionBy("deviceId", "trip_start").orderBy("bucket")
    left = F.last("leave", ignorenulls=True).over(trip.rowsBetween(Window.unboundedPreceding, -1))
    joined = with_trip_start(stretches, gap_seconds).withColumn("left", left)
    way = haversine_km(F.col("left.lat"), F.col("left.lon"), F.col("enter.lat"), F.col("enter.lon"))
    nothing = F.lit(0.0)
    return joined.select(
        "deviceId",
        "bucket",
        "trip_start",
        F.max("last").over(Window.partitionBy("deviceId", "trip_start")).alias("trip_end"),
        (F.coalesce("km", nothing) + F.coalesce(way, nothing)).alias("km"),
    )


def trip_report(feeds: dict[str, DataFrame], gap_seconds: int = 600) -> DataFrame:
    """One row per trip: its times and distance, mean gps speed, least temperature, and the
    numbers of cameras passed and incidents reported.

    Trips are those of :func:`roadlake.operators.fleet.device_trips`.  Readings of a trip are
    never further apart than a bucket of ``gap_seconds`` is long, so the trip has a stretch in
    every bucket it covers.  Rows of the other feeds thus find their trip by device and bucket,
    an equality join in which a busy device is spread over its buckets.
    """
    stretches = _travelled(feeds["vehicle_data"], gap_seconds)
    values = {"gps_speed": "double", "temperature": "double", "cameraId": "string", "incident": "string"}
    gps = distinct_rows(not_null(feeds["gps_data"], "deviceId", "timestamp"), ["deviceId", "timestamp", "speed"])
    emergency = feeds["emergency_data"].where(is_incident(F.col("type")))
    told = [
        (gps, "gps_speed", finite("speed")),
        (feeds["weather_data"], "temperature", finite("temperature")),
        (feeds["traffic_data"], "cameraId", F.col("cameraId")),
        (emergency, "incident", F.col("id")),
    ]
    rows = reduce(
        DataFrame.unionAll,
        (
            not_null(frame, "deviceId", "timestamp").select(
                "deviceId", "timestamp", *((value if name == n else F.lit(None).cast(kind)).alias(n) for n, kind in values.items())
            )
            for frame, name, value in told
        ),
    )
    spans = stretches.select("deviceId", "bucket", "trip_start", "trip_end")
    seen = (
        rows.withColumn("bucket", time_bucket(F.col("timestamp"), gap_seconds))
        .join(spans, ["deviceId", "bucket"])
        .where(F.col("timestamp").between(F.col("trip_start"), F.col("trip_end")))
        .groupBy("deviceId", "trip_start")
        .agg(
            F.avg("gps_speed").alias("mean_gps_speed"),
            F.min("temperature").alias("min_temperature"),
            F.count_distinct("cameraId").alias("cameras"),
            F.count_distinct("incident").alias("incidents"),
        )
    )
    trips = stretches.groupBy("deviceId", "trip_start").agg(F.max("trip_end").alias("trip_end"), F.sum("km").alias("distance_km"))
    return trips.join(seen, ["deviceId", "trip_start"], "left").fillna(0, ["cameras", "incidents"]).select(
        "deviceId", "trip_start", "trip_end", "distance_km", "mean_gps_speed", "min_temperature", "cameras", "incidents"
    )


# Reference SQL (DuckDB): rows assigned to trips by a range join.
_LAT, _LON = sql_coordinate("location", 0), sql_coordinate("location", 1)


def _sql_per_trip(name: str, table: str, value: str) -> str:
    return f"""{name} AS (SELECT t."deviceId", t.trip_start, {value} FROM trips t JOIN (SELECT DISTINCT * FROM {table}) r
      ON r."deviceId" = t."deviceId" AND r."timestamp" BETWEEN t.trip_start AND t.trip_end GROUP BY ALL)"""


TRIP_REPORT_SQL = f"""
WITH trips AS ({DEVICE_TRIPS_SQL}),
placed AS (SELECT "deviceId", "timestamp", id, {_LAT} AS lat, {_LON} AS lon FROM vehicle_data),
ordered AS (
  SELECT t."deviceId", t.trip_start, p.lat, p.lon, lag(p.lat) OVER w AS lat0, lag(p.lon) OVER w AS lon0
  FROM trips t JOIN placed p ON p."deviceId" = t."deviceId" AND p."timestamp" BETWEEN t.trip_start AND t.trip_end
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
  WINDOW w AS (PARTITION BY t."deviceId", t.trip_start ORDER BY p."timestamp", p.id NULLS LAST, p.lat, p.lon)),
km AS (SELECT "deviceId", trip_start, sum({sql_haversine('lat0', 'lon0', 'lat', 'lon')}) AS km FROM ordered GROUP BY ALL),
{_sql_per_trip("gps", "gps_data", f"avg({sql_finite('r.speed')}) AS mean_gps_speed")},
{_sql_per_trip("weather", "weather_data", f"min({sql_finite('r.temperature')}) AS min_temperature")},
{_sql_per_trip("cameras", "traffic_data", 'count(DISTINCT r."cameraId") AS cameras')},
{_sql_per_trip("incidents", "emergency_data", f"count(DISTINCT r.id) FILTER (WHERE {sql_incident('r.type')}) AS incidents")}
SELECT "deviceId", trip_start, trip_end, coalesce(km, 0) AS distance_km, mean_gps_speed, min_temperature,
       coalesce(cameras, 0) AS cameras, coalesce(incidents, 0) AS incidents
FROM trips LEFT JOIN km USING ("deviceId", trip_start) LEFT JOIN gps USING ("deviceId", trip_start)
LEFT JOIN weather USING ("deviceId", trip_start) LEFT JOIN cameras USING ("deviceId", trip_start)
LEFT JOIN incidents USING ("deviceId", trip_start)
"""
