"""Emergency-feed jobs: incident counts, roll-ups, context and resolution times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.functions.positions import haversine_km, latitude, longitude, unit_vector_cell
from roadlake.functions.text import clean_condition, is_incident, normalized
from roadlake.functions.times import seconds_between, time_bucket
from roadlake.operators.common import (
    distinct_rows,
    not_null,
    nulls_last_key,
    sql_condition,
    sql_coordinate,
    sql_haversine,
    sql_incident,
    sql_strip,
)
from roadlake.operators.sequences import with_previous


def incidents(emergency: DataFrame) -> DataFrame:
    """Rows that report an incident (type neither NULL nor ``none``)."""
    return emergency.where(is_incident(F.col("type")))


def incidents_by_type_status(emergency: DataFrame) -> DataFrame:
    """Incidents and affected devices per incident type and status."""
    return (
        incidents(emergency)
        .groupBy("type", "status")
        .agg(F.count(F.lit(1)).alias("incidents"), F.countDistinct("deviceId").alias("devices"))
    )


def _conditions_at(weather: DataFrame) -> DataFrame:
    return not_null(weather, "deviceId", "timestamp").select(
        "deviceId", "timestamp", clean_condition(F.col("weatherCondition")).alias("condition")
    )


def incident_rollup(emergency: DataFrame, weather: DataFrame) -> DataFrame:
    """Incidents by weather condition, type and status, with subtotals at each
    prefix level and a grand total.  ``level`` counts the grouped columns."""
    paired = incidents(emergency).join(_conditions_at(weather), ["deviceId", "timestamp"], "left")
    rolled = paired.rollup("condition", "type", "status").agg(
        F.count(F.lit(1)).alias("incidents"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    )
    return rolled.select(level.cast("int").alias("level"), "condition", "type", "status", "incidents")


def weather_at_incidents(emergency: DataFrame, weather: DataFrame) -> DataFrame:
    """Each incident id with the weather reading of the same device and time."""
    inc = (
        incidents(emergency)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min_by(
                F.struct("deviceId", "timestamp", "type", "status"),
                F.struct(*nulls_last_key("timestamp")),
            ).alias("r")
        )
        .select("id", "r.*")
    )
    readings = (
        not_null(weather, "deviceId", "timestamp")
        .groupBy("deviceId", "timestamp")
        .agg(
            F.min_by(
                F.struct(
                    "temperature",
                    clean_condition(F.col("weatherCondition")).alias("condition"),
                    "precipitation",
                    "windSpeed",
                    "humidity",
                    "airQualityIndex",
                ),
                F.struct(*nulls_last_key("id")),
            ).alias("w")
        )
        .select("deviceId", "timestamp", "w.*")
    )
    return inc.join(readings, ["deviceId", "timestamp"], "left").select(
        "id",
        "deviceId",
        "timestamp",
        "type",
        "status",
        "temperature",
        "condition",
        "precipitation",
        "windSpeed",
        "humidity",
        "airQualityIndex",
    )


def incident_rate_by_weather(weather: DataFrame, emergency: DataFrame) -> DataFrame:
    """Share of observations (device and time) with a reported incident, per condition."""
    observed = _conditions_at(weather).distinct()
    with_incident = (
        not_null(incidents(emergency), "deviceId", "timestamp")
        .select("deviceId", "timestamp")
        .distinct()
        .withColumn("hit", F.lit(1))
    )
    return (
        observed.join(with_incident, ["deviceId", "timestamp"], "left")
        .groupBy("condition")
        .agg(F.count(F.lit(1)).alias("observations"), F.count("hit").alias("incident_observations"))
        .withColumn("rate", F.col("incident_observations") / F.col("observations"))
    )


def _resolutions(emergency: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Resolved reports right after an active one, per device and incident
    type in (time, id) order, with the active report's time and position."""
    rows = distinct_rows(
        not_null(incidents(emergency), "deviceId", "timestamp"),
        ["deviceId", "type", "timestamp", "id", "status", "location"],
    )
    rows = rows.withColumn("state", normalized(F.col("status")))
    ordered = with_previous(
        rows,
        keys=["deviceId", "type"],
        order=[F.col("timestamp"), *nulls_last_key("id")],
        values=["state", "timestamp", "location"],
        bucket=time_bucket(F.col("timestamp"), bucket_seconds),
    )
    return ordered.where((F.col("state") == "resolved") & (F.col("prev_state") == "active")).withColumn(
        "minutes", seconds_between(F.col("timestamp"), F.col("prev_timestamp")) / 60.0
    )


def incident_resolution_times(emergency: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Minutes from an active report to the resolved report right after it, per
    device and incident type, in (time, id) order."""
    return _resolutions(emergency, bucket_seconds).select(
        "deviceId",
        "type",
        F.col("prev_timestamp").alias("active_time"),
        F.col("timestamp").alias("resolved_time"),
        "minutes",
    )


def incident_response_by_area(emergency: DataFrame, per_degree: int = 10, accuracy: int = 10_000) -> DataFrame:
    """Resolution times per 0.1-degree cell of the active report and incident
    type: resolutions, mean and approximate median minutes (rank error at most
    resolutions / accuracy).  Resolutions whose active report has no position
    are not counted."""
    rows = _resolutions(emergency)
    lat, lon = latitude(F.col("prev_location")), longitude(F.col("prev_location"))
    placed = rows.where(lat.isNotNull() & lon.isNotNull())
    return placed.groupBy(
        F.floor(lat * F.lit(float(per_degree))).cast("bigint").alias("cell_lat"),
        F.floor(lon * F.lit(float(per_degree))).cast("bigint").alias("cell_lon"),
        "type",
    ).agg(
        F.count(F.lit(1)).alias("resolutions"),
        F.avg("minutes").alias("avg_minutes"),
        F.percentile_approx("minutes", 0.5, accuracy).alias("median_minutes"),
    )


def one_per_id(df: DataFrame) -> DataFrame:
    """One row per record id: the earliest copy, then the least position and
    device (NULL last), so repeated ids resolve the same way on every run."""
    cols = df.columns
    order = F.struct(
        F.col("timestamp"), *nulls_last_key("location"), *nulls_last_key("deviceId")
    )
    return (
        df.groupBy("id")
        .agg(F.min_by(F.struct(*[F.col(c).alias(c) for c in cols if c != "id"]), order).alias("r"))
        .select("id", "r.*")
    )


def _cells_around(value: str, half_width: float, size: float) -> F.Column:
    # The distinct cells of width ``size`` touched by [value - half, value + half].
    lo = F.floor((F.col(value) - half_width) / size).cast("bigint")
    hi = F.floor((F.col(value) + half_width) / size).cast("bigint")
    return F.array_distinct(F.array(lo, hi))


def incident_camera_evidence(
    emergency: DataFrame, traffic: DataFrame, radius_km: float = 1.0, window_seconds: int = 300
) -> DataFrame:
    """Camera records taken within ``radius_km`` and ``window_seconds`` of each incident.

    A space-time grid join: records fall in cube cells of twice the radius on
    the sphere and time buckets of twice the window; each incident is copied to
    the at most 2 x 2 x 2 x 2 cells its neighbourhood touches, the join is an
    equi-join on the cell, and the exact distance and time tests run on the
    candidates.  No pairs are formed outside neighbouring cells.
    """
    size_km = 2.0 * radius_km
    span = 2 * window_seconds

    def located(df: DataFrame) -> DataFrame:
        out = df.withColumn("lat", latitude(F.col("location"))).withColumn("lon", longitude(F.col("location")))
        out = out.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        phi, lmb = F.radians("lat"), F.radians("lon")
        return (
            out.withColumn("x", F.cos(phi) * F.cos(lmb) * 6371.0)
            .withColumn("y", F.cos(phi) * F.sin(lmb) * 6371.0)
            .withColumn("z", F.sin(phi) * 6371.0)
            .withColumn("t", F.unix_micros("timestamp") / F.lit(1_000_000.0))
        )

    inc = located(one_per_id(not_null(incidents(emergency), "id", "timestamp"))).select(
        F.col("id").alias("incident_id"),
        F.col("deviceId").alias("inc_device"),
        F.col("timestamp").alias("inc_time"),
        F.col("lat").alias("inc_lat"),
        F.col("lon").alias("inc_lon"),
        F.explode(_cells_around("x", radius_km, size_km)).alias("cx"),
        "y",
        "z",
        "t",
    )
    inc = (
        inc.select("*", F.explode(_cells_around("y", radius_km, size_km)).alias("cy"))
        .select("*", F.explode(_cells_around("z", radius_km, size_km)).alias("cz"))
        .select("*", F.explode(_cells_around("t", float(window_seconds), float(span))).alias("ct"))
        .drop("y", "z", "t")
    )
    seen = traffic.select("id", "cameraId", "deviceId", "timestamp", "location")
    cams = located(one_per_id(not_null(seen, "id", "cameraId", "timestamp")))
    cx, cy, cz = unit_vector_cell(F.col("lat"), F.col("lon"), size_km)
    cams = cams.select(
        F.col("id").alias("traffic_id"),
        "cameraId",
        F.col("deviceId").alias("cam_device"),
        F.col("timestamp").alias("cam_time"),
        F.col("lat").alias("cam_lat"),
        F.col("lon").alias("cam_lon"),
        cx.alias("cx"),
        cy.alias("cy"),
        cz.alias("cz"),
        time_bucket(F.col("timestamp"), span).alias("ct"),
    )
    pairs = inc.join(cams, ["cx", "cy", "cz", "ct"])
    seconds = seconds_between(F.col("cam_time"), F.col("inc_time"))
    distance = haversine_km(F.col("inc_lat"), F.col("inc_lon"), F.col("cam_lat"), F.col("cam_lon"))
    return (
        pairs.select(
            "incident_id",
            "traffic_id",
            "cameraId",
            F.coalesce(F.col("inc_device") == F.col("cam_device"), F.lit(False)).alias("same_device"),
            seconds.alias("seconds"),
            distance.alias("distance_km"),
        )
        .where((F.abs(F.col("seconds")) <= window_seconds) & (F.col("distance_km") <= radius_km))
    )


# Reference SQL (DuckDB) for the jobs above, used by the tests.
_INCIDENT = sql_incident("type")
_WCOND = sql_condition('"weatherCondition"')

INCIDENTS_BY_TYPE_STATUS_SQL = f"""
SELECT "type", status, count(*) AS incidents, count(DISTINCT "deviceId") AS devices
FROM emergency_data WHERE {_INCIDENT} GROUP BY ALL
"""

INCIDENT_ROLLUP_SQL = f"""
WITH w AS (SELECT "deviceId", "timestamp", {_WCOND} AS condition FROM weather_data
           WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT w.condition, e."type", e.status FROM emergency_data e
      LEFT JOIN w ON e."deviceId" = w."deviceId" AND e."timestamp" = w."timestamp" WHERE {sql_incident('e."type"')})
SELECT CAST(CASE grouping(condition, "type", status) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       condition, "type", status, count(*) AS incidents
FROM p GROUP BY ROLLUP (condition, "type", status)
"""

WEATHER_AT_INCIDENTS_SQL = f"""
WITH i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" NULLS LAST) AS rn
                          FROM emergency_data WHERE {_INCIDENT} AND id IS NOT NULL) WHERE rn = 1),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "deviceId", "timestamp" ORDER BY id NULLS LAST) AS rn
                     FROM weather_data WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL) WHERE rn = 1)
SELECT i.id, i."deviceId", i."timestamp", i."type", i.status, w.temperature, {sql_condition('w."weatherCondition"')} AS condition,
       w.precipitation, w."windSpeed", w.humidity, w."airQualityIndex"
FROM i LEFT JOIN w ON i."deviceId" = w."deviceId" AND i."timestamp" = w."timestamp"
"""

INCIDENT_RATE_BY_WEATHER_SQL = f"""
WITH o AS (SELECT DISTINCT "deviceId", "timestamp", {_WCOND} AS condition FROM weather_data
           WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL),
i AS (SELECT DISTINCT "deviceId", "timestamp" FROM emergency_data
      WHERE {_INCIDENT} AND "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT condition, count(*) AS observations, count(i."deviceId") AS incident_observations,
       count(i."deviceId") / count(*) AS rate
FROM o LEFT JOIN i ON o."deviceId" = i."deviceId" AND o."timestamp" = i."timestamp" GROUP BY condition
"""

INCIDENT_RESOLUTION_TIMES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM emergency_data
           WHERE {_INCIDENT} AND "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT "deviceId", "type", "timestamp", lower({sql_strip('status')}) AS state,
             lag(lower({sql_strip('status')})) OVER w AS prev_state, lag("timestamp") OVER w AS prev_time
      FROM d WINDOW w AS (PARTITION BY "deviceId", "type" ORDER BY "timestamp", id NULLS LAST))
SELECT "deviceId", "type", prev_time AS active_time, "timestamp" AS resolved_time,
       (epoch_us("timestamp") - epoch_us(prev_time)) / 60000000.0 AS minutes
FROM s WHERE state = 'resolved' AND prev_state = 'active'
"""

INCIDENT_CAMERA_EVIDENCE_SQL = f"""
WITH i AS (SELECT * FROM (SELECT id, "deviceId", "timestamp", {sql_coordinate('location', 0)} AS lat,
                                 {sql_coordinate('location', 1)} AS lon,
                                 row_number() OVER (PARTITION BY id ORDER BY "timestamp", location NULLS LAST,
                                                    "deviceId" NULLS LAST) AS rn
                          FROM emergency_data WHERE {_INCIDENT} AND id IS NOT NULL AND "timestamp" IS NOT NULL)
           WHERE rn = 1 AND lat IS NOT NULL AND lon IS NOT NULL),
t AS (SELECT * FROM (SELECT id, "cameraId", "deviceId", "timestamp", {sql_coordinate('location', 0)} AS lat,
                            {sql_coordinate('location', 1)} AS lon,
                            row_number() OVER (PARTITION BY id ORDER BY "timestamp", location NULLS LAST,
                                               "deviceId" NULLS LAST) AS rn
                     FROM traffic_data WHERE id IS NOT NULL AND "cameraId" IS NOT NULL AND "timestamp" IS NOT NULL)
      WHERE rn = 1 AND lat IS NOT NULL AND lon IS NOT NULL),
p AS (SELECT i.id AS incident_id, t.id AS traffic_id, t."cameraId",
             coalesce(i."deviceId" = t."deviceId", false) AS same_device,
             (epoch_us(t."timestamp") - epoch_us(i."timestamp")) / 1000000.0 AS seconds,
             {sql_haversine('i.lat', 'i.lon', 't.lat', 't.lon')} AS distance_km
      FROM i JOIN t ON abs(epoch_us(t."timestamp") - epoch_us(i."timestamp")) <= 300000000)
SELECT * FROM p WHERE distance_km <= 1.0
"""
