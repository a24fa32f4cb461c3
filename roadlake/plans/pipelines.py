"""Ingest and streaming jobs run to completion over the tables in a folder.

Each job streams its input with ``availableNow`` (everything present, then
stop), stores its output under a fresh folder in the session's checkpoint
root, and returns the stored result.  In production the same functions in
:mod:`roadlake.streaming` run against Kafka with a processing-time trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake import ingest_job
from roadlake.feeds import FEEDS, Feed
from roadlake.operators.common import sql_incident, sql_utc
from roadlake.operators.messages import DECODE_MESSAGE_ARCHIVE_SQL
from roadlake.operators.journeys import JOURNEY_UNTIL_ARRIVAL_SQL, publish_observations
from roadlake.sources.lake import Lake, refresh_tables, register_tables
from roadlake.sources.messages import file_source, publish_to_folder
from roadlake.sources.tables import read_table, stream_table, table_path
from roadlake.streaming import jobs
from roadlake.streaming.ingest import ingest_feeds
from roadlake.workspace import new_folder

DRAIN = {"availableNow": True}


def _messages_source(spark: SparkSession, tables_dir: str):
    path = table_path(spark, tables_dir, "feed_messages")
    return lambda feed: file_source(spark, path)


def _ingest(spark: SparkSession, tables_dir: str, names: list[str]) -> Lake:
    lake = Lake(new_folder(spark, "lake"))
    ingest_feeds(spark, _messages_source(spark, tables_dir), lake, [FEEDS[n] for n in names], trigger=DRAIN).wait()
    return lake


def _ingest_one(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    lake = _ingest(spark, tables_dir, [name])
    return lake.read(spark, FEEDS[name])


def ingest_vehicle_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the vehicle topic into its feed table; returns the stored rows."""
    return _ingest_one(spark, tables_dir, "vehicle_data")


def ingest_gps_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the gps topic into its feed table; returns the stored rows."""
    return _ingest_one(spark, tables_dir, "gps_data")


def ingest_traffic_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the traffic topic into its feed table; returns the stored rows."""
    return _ingest_one(spark, tables_dir, "traffic_data")


def ingest_weather_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the weather topic into its feed table; returns the stored rows."""
    return _ingest_one(spark, tables_dir, "weather_data")


def ingest_emergency_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the emergency topic into its feed table; returns the stored rows."""
    return _ingest_one(spark, tables_dir, "emergency_data")


def feed_summary(spark: SparkSession, lake: Lake, feeds: list[Feed]) -> DataFrame:
    """Per stored feed: rows, rows without event time and the event-time range."""
    parts = [
        lake.read(spark, f).agg(
            F.lit(f.topic_name).alias("topic"),
            F.count(F.lit(1)).alias("stored_rows"),
            F.count(F.when(F.col("timestamp").isNull(), 1)).alias("null_time_rows"),
            F.min("timestamp").alias("min_time"),
            F.max("timestamp").alias("max_time"),
        )
        for f in feeds
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the five topics concurrently and summarise each stored feed."""
    lake = _ingest(spark, tables_dir, list(FEEDS))
    return feed_summary(spark, lake, list(FEEDS.values()))


def register_feed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register each feed folder as a catalog table and count it through SQL."""
    names = register_tables(spark, tables_dir)
    refresh_tables(spark, names)
    parts = [
        spark.sql(f"SELECT '{n.rsplit('.', 1)[-1]}' AS table_name, count(*) AS row_count FROM {n}") for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest_to_sql_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the submitted ingest job once; returns what its SQL tables hold per day."""
    messages = table_path(spark, tables_dir, "feed_messages")
    options = ["--files", messages, "--root", new_folder(spark, "lake"), "--database", "stored_feeds", "--once"]
    return ingest_job.run(spark, ingest_job.settings(options))


# Journeys as the stored feeds tell them, one row per device; the tables are put in by name.
JOURNEYS = r"""
WITH records AS (
  SELECT deviceId, `timestamp`, speed, NULL AS gps_speed, NULL AS air, NULL AS cameraId, 1 AS vehicle, 0 AS incident FROM {vehicle_data}
  UNION ALL SELECT deviceId, NULL, NULL, speed, NULL, NULL, 0, 0 FROM {gps_data}
  UNION ALL SELECT deviceId, NULL, NULL, NULL, airQualityIndex, NULL, 0, 0 FROM {weather_data}
  UNION ALL SELECT deviceId, NULL, NULL, NULL, NULL, cameraId, 0, 0 FROM {traffic_data}
  UNION ALL SELECT deviceId, NULL, NULL, NULL, NULL, NULL, 0,
                   CASE WHEN lower(regexp_replace(type, '^[ \t\r\n]+|[ \t\r\n]+$', '')) <> 'none' THEN 1 ELSE 0 END FROM {emergency_data}
)
SELECT deviceId, sum(vehicle) AS observations, min(`timestamp`) AS first_time, max(`timestamp`) AS last_time,
       avg(CASE WHEN abs(speed) < double('inf') THEN speed END) AS mean_speed,
       avg(CASE WHEN abs(gps_speed) < double('inf') THEN gps_speed END) AS mean_gps_speed,
       max(CASE WHEN abs(air) < double('inf') THEN air END) AS max_air_quality_index,
       count(DISTINCT cameraId) AS cameras, sum(incident) AS incidents
FROM records GROUP BY deviceId
"""


def report_journeys(spark: SparkSession, observations: DataFrame, root: str, topics: dict[str, str], database: str = "journeys") -> DataFrame:
    """Publish journeys up to their arrival, ingest them from the topics and report them by SQL.

    ``topics`` names the topics of feeds that are not called like their feed; publishing and
    ingest share it.  Messages pass through a folder under ``root``, in the place of a broker.
    """
    feeds = {n: f.with_topic(topics.get(n, f.topic_name)) for n, f in FEEDS.items()}
    publish_to_folder(publish_observations(observations, feeds=feeds), f"{root}/broker")
    options = ["--files", f"{root}/broker", "--root", f"{root}/lake", "--database", database, "--once"]
    options += [x for n, topic in topics.items() for x in ("--topic", f"{n}={topic}")]
    ingest_job.run(spark, ingest_job.settings(options))
    return spark.sql(JOURNEYS.format(**{n: f"spark_catalog.{database}.{n}" for n in feeds}))


def journey_report_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's journey, published as messages, stored from there and reported by SQL."""
    return report_journeys(spark, read_table(spark, tables_dir, "observations"), new_folder(spark, "journeys"), {})


# Example of ad hoc SQL over the registered feeds: readings, devices and the
# vehicle speed range per weather condition at the same device and time.
FEED_SQL_EXAMPLE = r"""
WITH w AS (
  SELECT deviceId, `timestamp`, regexp_replace(weatherCondition, '^[ \t\r\n]+|[ \t\r\n]+$', '') AS c
  FROM spark_catalog.default.weather_data
)
SELECT concat(upper(substr(w.c, 1, 1)), lower(substr(w.c, 2))) AS condition,
       count(*) AS readings,
       count(DISTINCT v.deviceId) AS devices,
       min(CASE WHEN NOT isnan(v.speed) THEN v.speed END) AS min_speed,
       max(CASE WHEN NOT isnan(v.speed) THEN v.speed END) AS max_speed
FROM spark_catalog.default.vehicle_data v
JOIN w ON v.deviceId = w.deviceId AND v.`timestamp` = w.`timestamp`
GROUP BY 1
"""


def lake_sql(spark: SparkSession, tables_dir: str, sql: str) -> DataFrame:
    """Register the feed tables under ``tables_dir`` and run ``sql`` over them."""
    refresh_tables(spark, register_tables(spark, tables_dir))
    return spark.sql(sql)


def lake_sql_over_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad hoc SQL over the registered feed tables (a per-condition speed report)."""
    return lake_sql(spark, tables_dir, FEED_SQL_EXAMPLE)


def stream_windowed_device_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, readings and mean and peak speed in five-minute windows."""
    table = new_folder(spark, "windowed_device_speed")
    jobs.start_windowed_device_speed(
        stream_table(spark, tables_dir, "vehicle_data"), table, f"{table}/_checkpoint", trigger=DRAIN
    ).awaitTermination()
    return jobs.windowed_device_speed(spark, table)


def stream_sliding_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather per condition over ten-minute windows sliding every five minutes."""
    table = new_folder(spark, "sliding_weather")
    jobs.start_sliding_weather(
        stream_table(spark, tables_dir, "weather_data"), table, f"{table}/_checkpoint", trigger=DRAIN
    ).awaitTermination()
    return jobs.sliding_weather(spark, table)


def stream_device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each device's readings closing after ten idle minutes."""
    table = new_folder(spark, "device_sessions")
    jobs.start_device_sessions(
        stream_table(spark, tables_dir, "vehicle_data"), table, f"{table}/_checkpoint", trigger=DRAIN
    ).awaitTermination()
    return jobs.device_sessions(spark, table)


def stream_feed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running message, byte and key counts per topic and arrival hour."""
    table = new_folder(spark, "feed_counts")
    path = table_path(spark, tables_dir, "feed_messages")
    jobs.start_feed_counts(file_source(spark, path), table, f"{table}/_checkpoint", trigger=DRAIN).awaitTermination()
    return jobs.feed_counts(spark, table)


def stream_dedupe_within_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ingest that drops redelivered copies but keeps late records."""
    table = new_folder(spark, "vehicle_deduped")
    path = table_path(spark, tables_dir, "feed_messages")
    jobs.start_dedupe_ingest(file_source(spark, path), table, f"{table}/_checkpoint", trigger=DRAIN).awaitTermination()
    return jobs.deduped_vehicles(spark, table)


def stream_arrival_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each device reached the destination, kept current from the vehicle topic."""
    table = new_folder(spark, "arrival_times")
    path = table_path(spark, tables_dir, "feed_messages")
    jobs.start_arrival_times(file_source(spark, path), table, f"{table}/_checkpoint", trigger=DRAIN).awaitTermination()
    return jobs.arrival_times(spark, table)


def stream_incident_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per active incident report, published keyed by incident id."""
    out = new_folder(spark, "incident_alerts")
    path = table_path(spark, tables_dir, "feed_messages")
    jobs.start_incident_alerts(file_source(spark, path), out, f"{out}_checkpoint", trigger=DRAIN).awaitTermination()
    return jobs.read_alerts(spark, out)


def stream_vehicle_weather_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle and weather records of the same device and time, each pair once."""
    table = new_folder(spark, "vehicle_weather_join")
    jobs.start_vehicle_weather_join(
        stream_table(spark, tables_dir, "vehicle_data"),
        stream_table(spark, tables_dir, "weather_data"),
        table,
        f"{table}/_checkpoint",
        trigger=DRAIN,
    ).awaitTermination()
    return jobs.vehicle_weather_pairs(spark, table)


# Reference SQL (DuckDB): the row count of every feed table.
REGISTER_FEED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in FEEDS
)

# Rows and devices of every topic per day.
INGEST_TO_SQL_TABLES_SQL = f"""
SELECT topic AS table_name, CAST({sql_utc('"timestamp"')} AS DATE) AS day, count(*) AS stored_rows, count(DISTINCT "deviceId") AS devices
FROM ({DECODE_MESSAGE_ARCHIVE_SQL}) GROUP BY ALL
"""

# Journeys straight from the observations before the arrival.
JOURNEY_REPORT_END_TO_END_SQL = f"""
SELECT "deviceId", count(*) AS observations, min("timestamp") AS first_time, max("timestamp") AS last_time,
       avg(speed) FILTER (WHERE isfinite(speed)) AS mean_speed, avg("gpsSpeed") FILTER (WHERE isfinite("gpsSpeed")) AS mean_gps_speed,
       max("airQualityIndex") FILTER (WHERE isfinite("airQualityIndex")) AS max_air_quality_index,
       count(DISTINCT "cameraId") AS cameras, count(*) FILTER (WHERE {sql_incident('"type"')}) AS incidents
FROM observations WHERE "observationId" IN (SELECT "observationId" FROM ({JOURNEY_UNTIL_ARRIVAL_SQL})) GROUP BY ALL
"""
