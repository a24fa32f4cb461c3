"""Vehicle-feed jobs: per-device summaries, fleet make-up, trips and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.positions import cell, haversine_km, latitude, longitude
from roadlake.functions.times import time_bucket, utc_day
from roadlake.operators.common import (
    distinct_rows,
    finite,
    not_null,
    nulls_last_key,
    sql_coordinate,
    sql_finite,
    sql_haversine,
    sql_utc,
)
from roadlake.operators.sequences import runs_where, with_previous

ATTRIBUTES = ["make", "model", "year", "fuelType"]


def device_speed_summary(vehicle: DataFrame) -> DataFrame:
    """Per device: readings, speed range and mean (NaN ignored), first and last time."""
    speed = finite("speed")
    return (
        not_null(vehicle, "deviceId")
        .groupBy("deviceId")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min(speed).alias("min_speed"),
            F.max(speed).alias("max_speed"),
            F.avg(speed).alias("avg_speed"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def fleet_profile(vehicle: DataFrame) -> DataFrame:
    """Distinct vehicles and readings per make, model, model year and fuel type."""
    return (
        not_null(vehicle, "deviceId")
        .groupBy(*ATTRIBUTES)
        .agg(F.countDistinct("deviceId").alias("vehicles"), F.count(F.lit(1)).alias("readings"))
    )


def vehicle_attribute_conflicts(vehicle: DataFrame) -> DataFrame:
    """Devices whose records disagree about make, model, year or fuel type.

    Reports the number of attribute variants and the most common variant (ties:
    fewest NULLs, then the least values).
    """
    variants = (
        not_null(vehicle, "deviceId")
        .groupBy("deviceId", *ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    nulls = sum(F.col(a).isNull().cast("int") for a in ATTRIBUTES)
    rank_key = F.struct(
        (-F.col("n")).alias("neg_n"),
        nulls.alias("nulls"),
        *[F.col(a).alias(f"k_{a}") for a in ATTRIBUTES],
    )
    top = F.min_by(F.struct(*[F.col(a).alias(a) for a in ATTRIBUTES]), rank_key)
    per_device = variants.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("readings"),
        top.alias("top"),
    )
    return per_device.where(F.col("variants") >= 2).select(
        "deviceId",
        "variants",
        "readings",
        F.col("top.make").alias("top_make"),
        F.col("top.model").alias("top_model"),
        F.col("top.year").alias("top_year"),
        F.col("top.fuelType").alias("top_fuel"),
    )


def unpack_location(vehicle: DataFrame) -> DataFrame:
    """Numeric latitude and longitude from the stored position text."""
    return vehicle.select(
        "id",
        "deviceId",
        "timestamp",
        latitude(F.col("location")).alias("latitude"),
        longitude(F.col("location")).alias("longitude"),
    )


def _positioned(df: DataFrame) -> DataFrame:
    return df.withColumn("latitude", latitude(F.col("location"))).withColumn(
        "longitude", longitude(F.col("location"))
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def device_latest_position(vehicle: DataFrame) -> DataFrame:
    """Last known position per device: the latest positioned reading (ties: least id)."""
    rows = _positioned(not_null(vehicle, "deviceId", "timestamp"))
    latest_first = F.struct(
        (-F.unix_micros("timestamp")).alias("t"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id")
    )
    picked = rows.groupBy("deviceId").agg(
        F.min_by(F.struct("timestamp", "latitude", "longitude", "speed", "id"), latest_first).alias("r")
    )
    return picked.select("deviceId", "r.timestamp", "r.latitude", "r.longitude", "r.speed", "r.id")


def speed_zscore_outliers(vehicle: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from the
    device's mean speed.

    Device statistics are a small aggregate joined back to the readings; with
    adaptive execution the join is broadcast when the statistics are small and
    a hot device's partition is split when it is skewed.
    """
    rows = not_null(vehicle, "deviceId", "speed").where(~F.isnan("speed"))
    stats = rows.groupBy("deviceId").agg(
        F.avg("speed").alias("mean"), F.stddev_pop("speed").alias("sd")
    ).where(F.col("sd") > 0)
    z = (F.col("speed") - F.col("mean")) / F.col("sd")
    return (
        rows.join(stats, "deviceId")
        .where(F.abs(F.col("speed") - F.col("mean")) > F.lit(threshold) * F.col("sd"))
        .select("id", "deviceId", "timestamp", "speed", z.alias("zscore"))
    )


def grid_cell_density(vehicle: DataFrame, per_degree: int = 100) -> DataFrame:
    """Readings, distinct devices and mean speed per grid cell (0.01 degree)."""
    rows = _positioned(vehicle)
    return (
        rows.groupBy(
            cell(F.col("latitude"), per_degree).alias("cell_lat"),
            cell(F.col("longitude"), per_degree).alias("cell_lon"),
        )
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct("deviceId").alias("devices"),
            F.avg(finite("speed")).alias("avg_speed"),
        )
    )


def device_daily_activity(vehicle: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Per device and UTC day: readings, first and last time, and the distance
    travelled along consecutive positioned readings, ordered by (time, id)."""
    rows = distinct_rows(not_null(vehicle, "deviceId", "timestamp"), ["deviceId", "timestamp", "id", "location"])
    rows = rows.withColumn("day", utc_day(F.col("timestamp")))
    counts = rows.groupBy("deviceId", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    legs = with_previous(
        _positioned(rows).select("deviceId", "day", "timestamp", "id", "latitude", "longitude"),
        keys=["deviceId", "day"],
        order=[F.col("timestamp"), *nulls_last_key("id")],
        values=["latitude", "longitude"],
        bucket=time_bucket(F.col("timestamp"), bucket_seconds),
    )
    leg_km = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))
    distance = legs.groupBy("deviceId", "day").agg(F.sum(leg_km).alias("distance_km"))
    return counts.join(distance, ["deviceId", "day"], "left").select(
        "deviceId",
        "day",
        "readings",
        "first_time",
        "last_time",
        F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km"),
    )


def with_trip_start(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``trip_start`` to parts of trips, each the readings of one device in one
    bucket of ``gap_seconds`` between its times ``first`` and ``last``.

    Readings of one bucket are never more than the gap apart, so a bucket lies in
    one trip, and a new trip starts where a part begins more than the gap after the
    previous one ended.  A device has at most one part for each ``gap_seconds`` of
    elapsed time, however many readings it sends, so its parts are ordered in one go.
    """
    w = Window.partitionBy("deviceId").orderBy("first")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(w))
    starts = F.when(F.coalesce(idle > F.lit(gap_seconds * 1_000_000), F.lit(True)), F.col("first"))
    return parts.withColumn("starts", starts).withColumn("trip_start", F.max("starts").over(w)).drop("starts")


def device_trips(vehicle: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Trips per device: a new trip starts after more than ``gap_seconds``
    without a reading.  Exact repeated rows count once."""
    rows = distinct_rows(not_null(vehicle, "deviceId", "timestamp"), ["deviceId", "timestamp", "speed"])
    parts = rows.groupBy("deviceId", time_bucket(F.col("timestamp"), gap_seconds).alias("bucket")).agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("readings"),
        F.max(finite("speed")).alias("max_speed"),
    )
    return (
        with_trip_start(parts, gap_seconds)
        .groupBy("deviceId", "trip_start")
        .agg(
            F.max("last").alias("trip_end"),
            F.sum("readings").alias("readings"),
            F.max("max_speed").alias("max_speed"),
        )
    )


def trip_origin_destination(vehicle: DataFrame, per_degree: int = 10, gap_seconds: int = 600) -> DataFrame:
    """Trips counted by origin and destination cell (0.1 degree): a trip's
    origin is its first positioned reading, its destination its last (ties on
    time: least id, then least position text).  Trips without a positioned
    reading are not counted."""
    lat, lon = latitude(F.col("location")), longitude(F.col("location"))
    rows = not_null(vehicle, "deviceId", "timestamp").select(
        "deviceId", "timestamp", "id", "location", lat.alias("lat"), lon.alias("lon")
    )
    tie = [F.col("id").isNull().alias("no_id"), F.col("id").alias("id"), F.col("location").alias("location")]
    place = F.struct(cell(F.col("lat"), per_degree).alias("lat"), cell(F.col("lon"), per_degree).alias("lon")).alias("cell")
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    micros = F.unix_micros("timestamp")
    parts = rows.groupBy("deviceId", time_bucket(F.col("timestamp"), gap_seconds).alias("bucket")).agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.min(F.when(placed, F.struct(micros.alias("t"), *tie, place))).alias("origin"),
        F.min(F.when(placed, F.struct((-micros).alias("t"), *tie, place))).alias("destination"),
    )
    ends = (
        with_trip_start(parts, gap_seconds)
        .groupBy("deviceId", "trip_start")
        .agg(F.min("origin").alias("o"), F.min("destination").alias("d"))
        .where(F.col("o").isNotNull())
        .select("deviceId", F.col("o.cell").alias("origin"), F.col("d.cell").alias("destination"))
    )
    return ends.groupBy(
        F.col("origin.lat").alias("origin_lat"),
        F.col("origin.lon").alias("origin_lon"),
        F.col("destination.lat").alias("dest_lat"),
        F.col("destination.lon").alias("dest_lon"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.countDistinct("deviceId").alias("devices"))


def speeding_episodes(vehicle: DataFrame, limit: float = 90.0) -> DataFrame:
    """Maximal runs of consecutive readings faster than ``limit`` per device,
    in (time, id) order.  A NULL or NaN speed ends a run."""
    rows = distinct_rows(not_null(vehicle, "deviceId", "timestamp"), ["deviceId", "timestamp", "id", "speed"])
    at = F.struct(F.col("timestamp").alias("t"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"))
    fast = ~F.isnan("speed") & (F.col("speed") > limit)
    return runs_where(rows, ["deviceId"], at, fast, largest=["speed"]).select(
        "deviceId",
        F.col("start.t").alias("start_time"),
        F.col("end").alias("end_time"),
        F.col("rows").alias("readings"),
        F.col("speed").alias("max_speed"),
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per record id: the earliest copy by event time (NULL times last)."""
    cols = records.columns
    earliest = F.struct(F.col("timestamp").isNull().alias("no_t"), F.col("timestamp").alias("t"))
    return (
        records.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(F.struct(*[F.col(c).alias(c) for c in cols]), earliest).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def speed_histogram_by_vehicle_type(gps: DataFrame, width: int = 10) -> DataFrame:
    """Histogram of gps speeds in ``width``-unit buckets per vehicle type, with
    each bucket's share of the type's readings.  Speeds beyond the range of the
    bucket's type count in its last bucket."""
    rows = not_null(gps, "speed").where(~F.isnan("speed") & (F.col("speed") >= 0))
    counts = rows.groupBy(
        "vehicleType", (F.floor(F.least(F.col("speed") / width, F.lit(float((2**31 - 1) // width)))) * width).cast("int").alias("bucket")
    ).agg(F.count(F.lit(1)).alias("readings"))
    # The counts are one row per (type, bucket): a small table, so a window over it is cheap.
    total = F.sum("readings").over(Window.partitionBy("vehicleType"))
    return counts.select("vehicleType", "bucket", "readings", (F.col("readings") / total).alias("share"))


# Reference SQL (DuckDB) for the jobs above, used by the tests.
_LAT, _LON = sql_coordinate("location", 0), sql_coordinate("location", 1)

DEVICE_SPEED_SUMMARY_SQL = f"""
SELECT "deviceId", count(*) AS readings,
       min({sql_finite('speed')}) AS min_speed, max({sql_finite('speed')}) AS max_speed,
       avg({sql_finite('speed')}) AS avg_speed,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM vehicle_data WHERE "deviceId" IS NOT NULL GROUP BY "deviceId"
"""

FLEET_PROFILE_SQL = """
SELECT make, model, "year", "fuelType", count(DISTINCT "deviceId") AS vehicles, count(*) AS readings
FROM vehicle_data WHERE "deviceId" IS NOT NULL GROUP BY ALL
"""

VEHICLE_ATTRIBUTE_CONFLICTS_SQL = """
WITH v AS (
  SELECT "deviceId", make, model, "year", "fuelType", count(*) AS n
  FROM vehicle_data WHERE "deviceId" IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, count(*) OVER (PARTITION BY "deviceId") AS variants,
         sum(n) OVER (PARTITION BY "deviceId") AS readings,
         row_number() OVER (PARTITION BY "deviceId" ORDER BY n DESC,
            CAST(make IS NULL AS INT) + CAST(model IS NULL AS INT) + CAST("year" IS NULL AS INT) + CAST("fuelType" IS NULL AS INT),
            make NULLS FIRST, model NULLS FIRST, "year" NULLS FIRST, "fuelType" NULLS FIRST) AS rk
  FROM v)
SELECT "deviceId", variants, CAST(readings AS BIGINT) AS readings, make AS top_make, model AS top_model,
       "year" AS top_year, "fuelType" AS top_fuel
FROM r WHERE rk = 1 AND variants >= 2
"""

UNPACK_LOCATION_SQL = f"""
SELECT id, "deviceId", "timestamp", {_LAT} AS latitude, {_LON} AS longitude FROM vehicle_data
"""

DEVICE_LATEST_POSITION_SQL = f"""
WITH p AS (
  SELECT *, {_LAT} AS latitude, {_LON} AS longitude FROM vehicle_data
  WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY "deviceId" ORDER BY "timestamp" DESC, id ASC NULLS LAST) AS rn
  FROM p WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT "deviceId", "timestamp", latitude, longitude, speed, id FROM r WHERE rn = 1
"""

SPEED_ZSCORE_OUTLIERS_SQL = """
WITH r AS (SELECT * FROM vehicle_data WHERE "deviceId" IS NOT NULL AND speed IS NOT NULL AND NOT isnan(speed)),
s AS (SELECT "deviceId", avg(speed) AS m, stddev_pop(speed) AS sd FROM r GROUP BY "deviceId")
SELECT id, r."deviceId", "timestamp", speed, (speed - m) / sd AS zscore
FROM r JOIN s ON r."deviceId" = s."deviceId" WHERE sd > 0 AND abs(speed - m) > 3 * sd
"""

GRID_CELL_DENSITY_SQL = f"""
WITH p AS (SELECT *, {_LAT} AS lat, {_LON} AS lon FROM vehicle_data)
SELECT CAST(floor(lat * 100) AS BIGINT) AS cell_lat, CAST(floor(lon * 100) AS BIGINT) AS cell_lon,
       count(*) AS readings, count(DISTINCT "deviceId") AS devices, avg({sql_finite('speed')}) AS avg_speed
FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL
"""

DEVICE_DAILY_ACTIVITY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM vehicle_data WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL),
e AS (SELECT *, CAST({sql_utc('"timestamp"')} AS DATE) AS day, {_LAT} AS lat, {_LON} AS lon FROM d),
c AS (SELECT "deviceId", day, count(*) AS readings, min("timestamp") AS first_time, max("timestamp") AS last_time
      FROM e GROUP BY ALL),
p AS (SELECT "deviceId", day, lat, lon, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
      FROM e WHERE lat IS NOT NULL AND lon IS NOT NULL
      WINDOW w AS (PARTITION BY "deviceId", day ORDER BY "timestamp", id NULLS LAST)),
k AS (SELECT "deviceId", day, sum({sql_haversine('plat', 'plon', 'lat', 'lon')}) AS km FROM p GROUP BY ALL)
SELECT c."deviceId", c.day, c.readings, c.first_time, c.last_time, coalesce(k.km, 0.0) AS distance_km
FROM c LEFT JOIN k ON c."deviceId" = k."deviceId" AND c.day = k.day
"""

DEVICE_TRIPS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM vehicle_data WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL),
t AS (SELECT DISTINCT "deviceId", "timestamp" FROM d),
g AS (SELECT "deviceId", "timestamp",
             CASE WHEN lag("timestamp") OVER w IS NULL
                    OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 600000000 THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY "deviceId" ORDER BY "timestamp")),
k AS (SELECT "deviceId", "timestamp", sum(s) OVER (PARTITION BY "deviceId" ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS trip
      FROM g)
SELECT d."deviceId", min(d."timestamp") AS trip_start, max(d."timestamp") AS trip_end, count(*) AS readings,
       max({sql_finite('speed')}) AS max_speed
FROM d JOIN k ON d."deviceId" = k."deviceId" AND d."timestamp" = k."timestamp"
GROUP BY d."deviceId", k.trip
"""

SPEEDING_EPISODES_SQL = """
WITH d AS (SELECT DISTINCT * FROM vehicle_data WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT *, coalesce(speed > 90 AND NOT isnan(speed), false) AS fast FROM d),
g AS (SELECT *, row_number() OVER (PARTITION BY "deviceId" ORDER BY "timestamp", id NULLS LAST)
              - row_number() OVER (PARTITION BY "deviceId", fast ORDER BY "timestamp", id NULLS LAST) AS grp
      FROM f)
SELECT "deviceId", min("timestamp") AS start_time, max("timestamp") AS end_time, count(*) AS readings,
       max(speed) AS max_speed
FROM g WHERE fast GROUP BY "deviceId", grp
"""

SPEED_HISTOGRAM_BY_VEHICLE_TYPE_SQL = """
WITH r AS (SELECT "vehicleType", CAST(floor(speed / 10) * 10 AS INTEGER) AS bucket FROM gps_data
           WHERE speed IS NOT NULL AND NOT isnan(speed) AND speed >= 0),
c AS (SELECT "vehicleType", bucket, count(*) AS readings FROM r GROUP BY ALL)
SELECT "vehicleType", bucket, readings, readings / sum(readings) OVER (PARTITION BY "vehicleType") AS share FROM c
"""

DEDUPE_FEED_RECORDS_SQL = """
SELECT id, "deviceId", "timestamp", location, speed, direction, make, model, "year", "fuelType"
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" NULLS LAST) AS rn
      FROM vehicle_data WHERE id IS NOT NULL)
WHERE rn = 1
"""


def device_silence_report(vehicle: DataFrame, silent_after_seconds: int = 3600) -> DataFrame:
    """Devices whose latest vehicle reading is more than ``silent_after_seconds``
    behind the newest reading of the whole fleet, with how long they have been
    silent.  The fleet's newest time is a scalar subquery."""
    rows = not_null(vehicle, "deviceId", "timestamp")
    newest = rows.agg(F.max("timestamp")).scalar()
    last = rows.groupBy("deviceId").agg(F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("readings"))
    silence = (F.unix_micros(newest) - F.unix_micros("last_seen")) / F.lit(1_000_000.0)
    return last.select("deviceId", "last_seen", "readings", silence.alias("silent_seconds")).where(
        F.col("silent_seconds") > silent_after_seconds
    )


DEVICE_SILENCE_REPORT_SQL = """
WITH r AS (SELECT * FROM vehicle_data WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL),
l AS (SELECT "deviceId", max("timestamp") AS last_seen, count(*) AS readings FROM r GROUP BY ALL)
SELECT "deviceId", last_seen, readings,
       (epoch_us((SELECT max("timestamp") FROM r)) - epoch_us(last_seen)) / 1000000.0 AS silent_seconds
FROM l WHERE (epoch_us((SELECT max("timestamp") FROM r)) - epoch_us(last_seen)) / 1000000.0 > 3600
"""


def corridor_speed_profile(vehicle: DataFrame, per_degree: int = 100) -> DataFrame:
    """Typical speed per 0.01-degree cell and UTC hour of week (0 = Monday
    00:00): readings, mean and approximate median and 85th percentile, a
    baseline for congestion and speeding reports."""
    rows = _positioned(vehicle).where(F.col("speed").isNotNull() & ~F.isnan("speed") & F.col("timestamp").isNotNull())
    # 1970-01-01 was a Thursday: shift by three days so the week starts on Monday.
    hour_of_week = F.pmod(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)) + F.lit(72), F.lit(168))
    q = F.percentile_approx("speed", [0.5, 0.85], 10_000)
    return (
        rows.groupBy(
            cell(F.col("latitude"), per_degree).alias("cell_lat"),
            cell(F.col("longitude"), per_degree).alias("cell_lon"),
            hour_of_week.cast("int").alias("hour_of_week"),
        )
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"), q.alias("q"))
        .select("cell_lat", "cell_lon", "hour_of_week", "readings", "avg_speed",
                F.col("q")[0].alias("p50_speed"), F.col("q")[1].alias("p85_speed"))
    )


TRIP_ORIGIN_DESTINATION_SQL = f"""
WITH k AS (SELECT * FROM vehicle_data WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL),
t AS (SELECT DISTINCT "deviceId", "timestamp" FROM k),
g AS (SELECT "deviceId", "timestamp",
             CASE WHEN lag("timestamp") OVER w IS NULL
                    OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 600000000 THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY "deviceId" ORDER BY "timestamp")),
trip AS (SELECT "deviceId", "timestamp", sum(s) OVER (PARTITION BY "deviceId" ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS n
         FROM g),
p AS (SELECT k."deviceId", k."timestamp", k.id, k.location, trip.n,
             CAST(floor({_LAT} * 10) AS BIGINT) AS clat, CAST(floor({_LON} * 10) AS BIGINT) AS clon
      FROM k JOIN trip ON k."deviceId" = trip."deviceId" AND k."timestamp" = trip."timestamp"
      WHERE {_LAT} IS NOT NULL AND {_LON} IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY "deviceId", n ORDER BY "timestamp", id NULLS LAST, location) AS first_rank,
             row_number() OVER (PARTITION BY "deviceId", n ORDER BY "timestamp" DESC, id NULLS LAST, location) AS last_rank
      FROM p),
e AS (SELECT "deviceId", n, max(CASE WHEN first_rank = 1 THEN clat END) AS origin_lat,
             max(CASE WHEN first_rank = 1 THEN clon END) AS origin_lon,
             max(CASE WHEN last_rank = 1 THEN clat END) AS dest_lat, max(CASE WHEN last_rank = 1 THEN clon END) AS dest_lon
      FROM r GROUP BY "deviceId", n)
SELECT origin_lat, origin_lon, dest_lat, dest_lon, count(*) AS trips, count(DISTINCT "deviceId") AS devices
FROM e GROUP BY ALL
"""
