"""Jobs that combine feeds through their shared (deviceId, timestamp) key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.positions import haversine_km, latitude, longitude
from roadlake.functions.text import clean_condition
from roadlake.functions.times import time_bucket
from roadlake.operators.sequences import runs_where
from roadlake.operators.common import (
    finite,
    row_fingerprint,
    not_null,
    nulls_last_key,
    sql_condition,
    sql_coordinate,
    sql_finite,
    sql_haversine,
)

FEED_ORDER = ["vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data"]


def speed_by_weather_condition(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Vehicle speed per weather condition over readings of the same device and time."""
    v = not_null(vehicle, "deviceId", "timestamp").select("deviceId", "timestamp", "speed")
    w = not_null(weather, "deviceId", "timestamp").select(
        "deviceId", "timestamp", clean_condition(F.col("weatherCondition")).alias("condition")
    )
    speed = finite("speed")
    return (
        v.join(w, ["deviceId", "timestamp"])
        .groupBy("condition")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct("deviceId").alias("devices"),
            F.min(speed).alias("min_speed"),
            F.max(speed).alias("max_speed"),
            F.avg(speed).alias("avg_speed"),
        )
    )


def gps_vehicle_speed_gap(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    """Per device, the gap between reported and gps-measured speed at the same instants."""
    v = not_null(vehicle, "deviceId", "timestamp").select("deviceId", "timestamp", F.col("speed").alias("vs"))
    g = not_null(gps, "deviceId", "timestamp").select("deviceId", "timestamp", F.col("speed").alias("gs"))
    usable = F.col("vs").isNotNull() & F.col("gs").isNotNull() & ~F.isnan("vs") & ~F.isnan("gs")
    gap = F.when(usable, F.col("vs") - F.col("gs"))
    return (
        v.join(g, ["deviceId", "timestamp"])
        .groupBy("deviceId")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count(gap).alias("usable"),
            F.avg(F.abs(gap)).alias("mean_abs_gap"),
            F.max(F.abs(gap)).alias("max_abs_gap"),
            F.avg(gap).alias("mean_gap"),
        )
    )


def _with_position(df: DataFrame) -> DataFrame:
    out = df.withColumn("lat", latitude(F.col("location"))).withColumn("lon", longitude(F.col("location")))
    return out.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def cross_feed_location_mismatch(
    vehicle: DataFrame, others: dict[str, DataFrame], threshold_m: float = 10.0
) -> DataFrame:
    """Records whose position is more than ``threshold_m`` metres from the vehicle
    record of the same device and time."""
    v = _with_position(not_null(vehicle, "deviceId", "timestamp")).select(
        "deviceId", "timestamp", F.col("id").alias("vehicle_id"), F.col("lat").alias("vlat"), F.col("lon").alias("vlon")
    )
    parts = [
        _with_position(not_null(df, "deviceId", "timestamp")).select(
            F.lit(name).alias("feed"), "deviceId", "timestamp", F.col("id").alias("other_id"), "lat", "lon"
        )
        for name, df in others.items()
    ]
    other = reduce(DataFrame.unionByName, parts)
    distance_m = haversine_km(F.col("lat"), F.col("lon"), F.col("vlat"), F.col("vlon")) * 1000.0
    return (
        other.join(v, ["deviceId", "timestamp"])
        .select("feed", "deviceId", "timestamp", "other_id", "vehicle_id", distance_m.alias("distance_m"))
        .where(F.col("distance_m") > threshold_m)
    )


def asof_weather_for_vehicle(
    vehicle: DataFrame, weather: DataFrame, window_seconds: int = 1800, bucket_seconds: int = 600
) -> DataFrame:
    """Each vehicle reading with the device's latest weather reading at or before
    it, no more than ``window_seconds`` earlier (ties on time: least id).

    An as-of join without pairs: both feeds are merged in time order per device
    and time bucket, and each vehicle row takes the last weather row before it.
    A vehicle row with no weather earlier in its bucket takes the last weather
    row of the nearest earlier bucket that has one, carried along a small
    per-(device, bucket) summary; the window test then applies.  Work per task
    is one bucket of one device, whatever the device's share of the rows.
    """
    w_struct = F.struct(
        F.col("timestamp").alias("t"),
        clean_condition(F.col("weatherCondition")).alias("condition"),
        F.col("temperature").alias("temperature"),
        F.col("airQualityIndex").alias("airQualityIndex"),
    )
    readings = not_null(weather, "deviceId", "timestamp").select(
        "deviceId",
        "timestamp",
        time_bucket(F.col("timestamp"), bucket_seconds).alias("bucket"),
        F.lit(0).alias("kind"),
        F.col("id").alias("wid"),
        w_struct.alias("w"),
    )
    cars = not_null(vehicle, "deviceId", "timestamp").select(
        "deviceId",
        "timestamp",
        time_bucket(F.col("timestamp"), bucket_seconds).alias("bucket"),
        F.lit(1).alias("kind"),
        F.struct("id", "speed").alias("v"),
    )
    merged = readings.unionByName(cars, allowMissingColumns=True)
    # Weather before vehicle at equal times; among equal weather times the
    # preferred row (least id, NULL last) comes last.
    order = [F.col("timestamp"), F.col("kind"), F.col("wid").isNull().desc(), F.col("wid").desc()]
    w = Window.partitionBy("deviceId", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = merged.withColumn("match", F.last("w", ignorenulls=True).over(w)).where(F.col("kind") == 1)
    # The last weather row of each (device, bucket), NULL for buckets with
    # vehicle rows only; then, per device in bucket order, the last one before.
    preference = F.when(
        F.col("kind") == 0, F.struct((-F.unix_micros("timestamp")).alias("t"), *nulls_last_key("wid"))
    )
    per_bucket = merged.groupBy("deviceId", "bucket").agg(F.min_by("w", preference).alias("last_w"))
    earlier = Window.partitionBy("deviceId").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("deviceId", "bucket", F.last("last_w", ignorenulls=True).over(earlier).alias("carry"))
    joined = local.join(carried, ["deviceId", "bucket"], "left")
    match = F.coalesce(F.col("match"), F.col("carry"))
    in_window = match["t"] >= F.col("timestamp") - F.expr(f"INTERVAL {window_seconds} SECONDS")
    m = F.when(in_window, match)
    return joined.select(
        F.col("v.id").alias("id"),
        "deviceId",
        "timestamp",
        F.col("v.speed").alias("speed"),
        m["t"].alias("weather_time"),
        m["condition"].alias("condition"),
        m["temperature"].alias("temperature"),
        m["airQualityIndex"].alias("airQualityIndex"),
    )


def _keyed_union(feeds: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    parts = []
    for name in FEED_ORDER:
        df = not_null(feeds[name], "deviceId", "timestamp")
        parts.append(
            df.select(
                F.lit(name).alias("feed"),
                *[(F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in columns],
            )
        )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def observation_completeness(feeds: dict[str, DataFrame]) -> DataFrame:
    """Observations (device and time) missing from at least one of the five feeds."""
    keyed = _keyed_union(feeds, ["deviceId", "timestamp"])
    flags = {
        "in_vehicle": "vehicle_data",
        "in_gps": "gps_data",
        "in_traffic": "traffic_data",
        "in_weather": "weather_data",
        "in_emergency": "emergency_data",
    }
    agg = keyed.groupBy("deviceId", "timestamp").agg(
        *[F.max(F.col("feed") == name).alias(flag) for flag, name in flags.items()]
    )
    count = sum(F.col(flag).cast("int") for flag in flags)
    return agg.withColumn("feeds", count.cast("int")).where(F.col("feeds") < 5)


def feed_delivery_gaps(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per device and feed, maximal runs of consecutive observations (the
    device's distinct reading times over all feeds) missing from that feed
    while another feed has them: a sensor that stops while the rest report.
    """
    keyed = _keyed_union(feeds, ["deviceId", "timestamp"])
    present = keyed.groupBy("deviceId", "timestamp").agg(
        F.array(*[F.struct(F.lit(name).alias("feed"), F.max(F.col("feed") == name).alias("has")) for name in FEED_ORDER]).alias("flags")
    )
    per_feed = present.select("deviceId", "timestamp", F.inline("flags"))
    at = F.struct(F.col("timestamp").alias("t"))
    return runs_where(per_feed, ["deviceId", "feed"], at, ~F.col("has")).select(
        "deviceId",
        "feed",
        F.col("start.t").alias("gap_start"),
        F.col("end").alias("gap_end"),
        F.col("rows").alias("missing_observations"),
    )


def reassemble_observations(feeds: dict[str, DataFrame]) -> DataFrame:
    """Wide observations rebuilt from the five feeds on (deviceId, timestamp).

    One shuffle: the feeds are unioned and grouped once; each feed contributes
    its row with the least id.
    """
    wanted = {
        "vehicle_data": ["location", "speed", "direction", "make", "model", "year", "fuelType"],
        "gps_data": ["speed", "vehicleType"],
        "traffic_data": ["location", "cameraId"],
        "weather_data": [
            "location",
            "temperature",
            "weatherCondition",
            "precipitation",
            "windSpeed",
            "humidity",
            "airQualityIndex",
        ],
        "emergency_data": ["location", "type", "status", "description"],
    }
    columns = sorted({c for cols in wanted.values() for c in cols} | {"deviceId", "timestamp", "id"})
    keyed = _keyed_union(feeds, columns)
    picks = []
    for name, cols in wanted.items():
        best = F.when(F.col("feed") == name, F.struct(*nulls_last_key("id")))
        picks.append(F.min_by(F.struct(*[F.col(c).alias(c) for c in cols]), best).alias(name))
    counted = [F.max((F.col("feed") == name).cast("int")).alias(f"has_{name}") for name in wanted]
    g = keyed.groupBy("deviceId", "timestamp").agg(*picks, *counted)
    loc = F.coalesce(
        F.col("vehicle_data.location"),
        F.col("traffic_data.location"),
        F.col("weather_data.location"),
        F.col("emergency_data.location"),
    )
    return g.select(
        "deviceId",
        "timestamp",
        latitude(loc).alias("latitude"),
        longitude(loc).alias("longitude"),
        F.col("vehicle_data.speed").alias("speed"),
        F.col("vehicle_data.direction").alias("direction"),
        F.col("vehicle_data.make").alias("make"),
        F.col("vehicle_data.model").alias("model"),
        F.col("vehicle_data.year").alias("year"),
        F.col("vehicle_data.fuelType").alias("fuelType"),
        F.col("gps_data.speed").alias("gpsSpeed"),
        F.col("gps_data.vehicleType").alias("vehicleType"),
        F.col("traffic_data.cameraId").alias("cameraId"),
        F.col("weather_data.temperature").alias("temperature"),
        F.col("weather_data.weatherCondition").alias("weatherCondition"),
        F.col("weather_data.precipitation").alias("precipitation"),
        F.col("weather_data.windSpeed").alias("windSpeed"),
        F.col("weather_data.humidity").alias("humidity"),
        F.col("weather_data.airQualityIndex").alias("airQualityIndex"),
        F.col("emergency_data.type").alias("type"),
        F.col("emergency_data.status").alias("status"),
        F.col("emergency_data.description").alias("description"),
        sum(F.col(f"has_{name}") for name in wanted).cast("int").alias("feeds"),
    )


def device_inventory(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every device seen in any feed: feeds it is in, records, first and last time.

    Each feed is reduced to one row per device before the union, so the final
    shuffle moves at most five rows per device.
    """
    parts = [
        not_null(feeds[name], "deviceId")
        .groupBy("deviceId")
        .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .withColumn("feed", F.lit(name))
        for name in FEED_ORDER
    ]
    per_feed = reduce(DataFrame.unionByName, parts)
    return per_feed.groupBy("deviceId").agg(
        F.count(F.lit(1)).cast("int").alias("feeds"),
        F.sum("records").alias("records"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.max(F.col("feed") == "vehicle_data").alias("in_vehicle"),
    )


def feed_quality_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows, undecodable (all-NULL) rows, missing keys and times,
    distinct ids, redelivered copies and ids carried by differing rows.

    Computed from distinct rows (identified by a fingerprint of the whole row)
    with their multiplicities, grouped once more by id; no row-level self-join
    and no shuffle of whole rows.
    """
    profiles = []
    for name in FEED_ORDER:
        df = feeds[name]
        all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in df.columns])
        # One row per distinct row (by fingerprint) with its multiplicity; only
        # the id, the fingerprint and three flags are shuffled.
        distinct_rows = df.groupBy("id", row_fingerprint(df).alias("_row")).agg(
            F.count(F.lit(1)).alias("n"),
            F.max(all_null).alias("all_null"),
            F.max(F.col("deviceId").isNull()).alias("no_device"),
            F.max(F.col("timestamp").isNull()).alias("no_time"),
        )
        per_id = distinct_rows.groupBy("id").agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("all_null"), F.col("n")).otherwise(0)).alias("all_null_rows"),
            F.sum(F.when(F.col("no_device"), F.col("n")).otherwise(0)).alias("null_device"),
            F.sum(F.when(F.col("no_time"), F.col("n")).otherwise(0)).alias("null_time"),
        )
        profiles.append(
            per_id.agg(
                F.lit(name).alias("feed"),
                F.sum("rows").alias("rows"),
                F.sum("all_null_rows").alias("all_null_rows"),
                F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("rows"))), F.lit(0)).alias("null_id"),
                F.sum("null_device").alias("null_device"),
                F.sum("null_time").alias("null_time"),
                F.count("id").alias("distinct_ids"),
                (F.sum("rows") - F.sum("variants")).alias("repeated_rows"),
                F.count(F.when(F.col("id").isNotNull() & (F.col("variants") >= 2), True)).alias("conflicting_ids"),
            )
        )
    out = reduce(DataFrame.unionByName, profiles)
    return out.select(
        "feed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in out.columns if c != "feed"],
    )


# Reference SQL (DuckDB) for the jobs above, used by the tests.
_KEYED = '"deviceId" IS NOT NULL AND "timestamp" IS NOT NULL'

SPEED_BY_WEATHER_CONDITION_SQL = f"""
SELECT {sql_condition('w."weatherCondition"')} AS condition, count(*) AS readings, count(DISTINCT v."deviceId") AS devices,
       min({sql_finite('v.speed')}) AS min_speed, max({sql_finite('v.speed')}) AS max_speed,
       avg({sql_finite('v.speed')}) AS avg_speed
FROM vehicle_data v JOIN weather_data w ON v."deviceId" = w."deviceId" AND v."timestamp" = w."timestamp"
GROUP BY ALL
"""

GPS_VEHICLE_SPEED_GAP_SQL = """
WITH p AS (SELECT v."deviceId", v.speed AS vs, g.speed AS gs,
                  CASE WHEN v.speed IS NOT NULL AND g.speed IS NOT NULL AND NOT isnan(v.speed) AND NOT isnan(g.speed)
                       THEN v.speed - g.speed END AS gap
           FROM vehicle_data v JOIN gps_data g ON v."deviceId" = g."deviceId" AND v."timestamp" = g."timestamp")
SELECT "deviceId", count(*) AS pairs, count(gap) AS usable, avg(abs(gap)) AS mean_abs_gap, max(abs(gap)) AS max_abs_gap,
       avg(gap) AS mean_gap
FROM p GROUP BY "deviceId"
"""


def _positioned_sql(table: str, extra: str = "") -> str:
    return (
        f"(SELECT * FROM (SELECT *, {sql_coordinate('location', 0)} AS lat, {sql_coordinate('location', 1)} AS lon "
        f"FROM {table} WHERE {_KEYED} {extra}) WHERE lat IS NOT NULL AND lon IS NOT NULL)"
    )


CROSS_FEED_LOCATION_MISMATCH_SQL = f"""
WITH o AS (
  SELECT 'traffic_data' AS feed, "deviceId", "timestamp", id, lat, lon FROM {_positioned_sql('traffic_data')}
  UNION ALL SELECT 'weather_data', "deviceId", "timestamp", id, lat, lon FROM {_positioned_sql('weather_data')}
  UNION ALL SELECT 'emergency_data', "deviceId", "timestamp", id, lat, lon FROM {_positioned_sql('emergency_data')}),
p AS (SELECT o.feed, o."deviceId", o."timestamp", o.id AS other_id, v.id AS vehicle_id,
             {sql_haversine('o.lat', 'o.lon', 'v.lat', 'v.lon')} * 1000.0 AS distance_m
      FROM o JOIN {_positioned_sql('vehicle_data')} v ON o."deviceId" = v."deviceId" AND o."timestamp" = v."timestamp")
SELECT * FROM p WHERE distance_m > 10.0
"""

ASOF_WEATHER_FOR_VEHICLE_SQL = f"""
WITH v AS (SELECT row_number() OVER () AS rid, * FROM vehicle_data WHERE {_KEYED}),
w AS (SELECT * FROM weather_data WHERE {_KEYED}),
c AS (SELECT v.rid, w."timestamp" AS t, w."weatherCondition", w.temperature, w."airQualityIndex",
             row_number() OVER (PARTITION BY v.rid ORDER BY w."timestamp" DESC, w.id NULLS LAST) AS rn
      FROM v JOIN w ON v."deviceId" = w."deviceId" AND w."timestamp" <= v."timestamp"
                   AND w."timestamp" >= v."timestamp" - INTERVAL 30 MINUTE)
SELECT v.id, v."deviceId", v."timestamp", v.speed, c.t AS weather_time, {sql_condition('c."weatherCondition"')} AS condition,
       c.temperature, c."airQualityIndex"
FROM v LEFT JOIN c ON c.rid = v.rid AND c.rn = 1
"""

_KEYS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{name}' AS feed, \"deviceId\", \"timestamp\" FROM {name} WHERE {_KEYED}" for name in FEED_ORDER
)

OBSERVATION_COMPLETENESS_SQL = f"""
WITH k AS ({_KEYS_SQL}),
f AS (SELECT "deviceId", "timestamp",
             bool_or(feed = 'vehicle_data') AS in_vehicle, bool_or(feed = 'gps_data') AS in_gps,
             bool_or(feed = 'traffic_data') AS in_traffic, bool_or(feed = 'weather_data') AS in_weather,
             bool_or(feed = 'emergency_data') AS in_emergency, CAST(count(*) AS INTEGER) AS feeds
      FROM k GROUP BY ALL)
SELECT * FROM f WHERE feeds < 5
"""

DEVICE_INVENTORY_SQL = " ".join(
    [
        "WITH u AS (",
        " UNION ALL ".join(f"SELECT '{n}' AS feed, \"deviceId\", \"timestamp\" FROM {n} WHERE \"deviceId\" IS NOT NULL" for n in FEED_ORDER),
        ")",
        'SELECT "deviceId", CAST(count(DISTINCT feed) AS INTEGER) AS feeds, count(*) AS records,',
        'min("timestamp") AS first_seen, max("timestamp") AS last_seen, bool_or(feed = \'vehicle_data\') AS in_vehicle',
        'FROM u GROUP BY "deviceId"',
    ]
)

FEED_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS feed, count(*) AS rows,
       (SELECT count(*) FROM {n} WHERE COLUMNS(*) IS NULL) AS all_null_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_id, count(*) FILTER (WHERE "deviceId" IS NULL) AS null_device,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_time, count(DISTINCT id) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS repeated_rows,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM {n}) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
         AS conflicting_ids
FROM {n}"""
    for n in FEED_ORDER
)


FEED_DELIVERY_GAPS_SQL = f"""
WITH k AS ({_KEYS_SQL}),
o AS (SELECT "deviceId", "timestamp", list(DISTINCT feed) AS feeds FROM k GROUP BY ALL),
f AS (SELECT o."deviceId", o."timestamp", n.feed, NOT list_contains(o.feeds, n.feed) AS missing
      FROM o CROSS JOIN (VALUES ('vehicle_data'), ('gps_data'), ('traffic_data'), ('weather_data'), ('emergency_data')) n(feed)),
g AS (SELECT *, row_number() OVER (PARTITION BY "deviceId", feed ORDER BY "timestamp")
              - row_number() OVER (PARTITION BY "deviceId", feed, missing ORDER BY "timestamp") AS grp
      FROM f)
SELECT "deviceId", feed, min("timestamp") AS gap_start, max("timestamp") AS gap_end, count(*) AS missing_observations
FROM g WHERE missing GROUP BY "deviceId", feed, grp
"""
