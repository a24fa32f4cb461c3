"""Weather-feed jobs: hourly summaries, daily extremes, air-quality maps, sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.positions import cell, latitude, longitude
from roadlake.functions.text import clean_condition
from roadlake.functions.times import utc_day, utc_hour
from roadlake.operators.common import (
    finite,
    not_null,
    nulls_last_key,
    sql_condition,
    sql_coordinate,
    sql_finite,
    sql_utc,
)


def weather_hourly_averages(weather: DataFrame) -> DataFrame:
    """Per UTC hour and condition: readings, mean temperature, wind, humidity and
    air quality, and peak precipitation."""
    return (
        not_null(weather, "timestamp")
        .groupBy(utc_hour(F.col("timestamp")).alias("hour"), clean_condition(F.col("weatherCondition")).alias("condition"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(finite("temperature")).alias("avg_temperature"),
            F.avg(finite("windSpeed")).alias("avg_wind_speed"),
            F.avg(finite("humidity")).alias("avg_humidity"),
            F.avg(finite("airQualityIndex")).alias("avg_air_quality"),
            F.max(finite("precipitation")).alias("max_precipitation"),
        )
    )


def temperature_extremes_by_day(weather: DataFrame) -> DataFrame:
    """Lowest and highest temperature per UTC day, with the device and time of
    each (ties: earliest time, then least device, then least id)."""
    rows = not_null(weather, "timestamp", "temperature").where(~F.isnan("temperature"))
    tie_break = [F.col("timestamp"), *nulls_last_key("deviceId"), *nulls_last_key("id")]
    lowest = F.struct(F.col("temperature"), *tie_break)
    highest = F.struct(-F.col("temperature"), *tie_break)
    who = F.struct("temperature", "deviceId", "timestamp")
    return (
        rows.groupBy(utc_day(F.col("timestamp")).alias("day"))
        .agg(F.min_by(who, lowest).alias("lo"), F.min_by(who, highest).alias("hi"))
        .select(
            "day",
            F.col("lo.temperature").alias("min_temperature"),
            F.col("lo.deviceId").alias("min_device"),
            F.col("lo.timestamp").alias("min_time"),
            F.col("hi.temperature").alias("max_temperature"),
            F.col("hi.deviceId").alias("max_device"),
            F.col("hi.timestamp").alias("max_time"),
        )
    )


def _air_quality_rows(weather: DataFrame) -> DataFrame:
    rows = not_null(weather, "timestamp", "airQualityIndex").where(~F.isnan("airQualityIndex"))
    rows = rows.withColumn("latitude", latitude(F.col("location"))).withColumn("longitude", longitude(F.col("location")))
    return rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumn(
        "cell_lat", cell(F.col("latitude"), 10)
    ).withColumn("cell_lon", cell(F.col("longitude"), 10))


def air_quality_alerts(weather: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Hourly 0.1-degree cells whose mean air-quality index exceeds ``threshold``."""
    return (
        _air_quality_rows(weather)
        .groupBy(utc_hour(F.col("timestamp")).alias("hour"), "cell_lat", "cell_lon")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("airQualityIndex").alias("avg_aqi"),
            F.max("airQualityIndex").alias("max_aqi"),
            F.countDistinct("deviceId").alias("devices"),
        )
        .where(F.col("avg_aqi") > threshold)
    )


def rolling_daily_air_quality(weather: DataFrame, days: int = 7) -> DataFrame:
    """Daily mean air-quality index per 0.1-degree cell and the trailing mean of
    daily means over the last ``days`` days that have readings."""
    daily = (
        _air_quality_rows(weather)
        .groupBy("cell_lat", "cell_lon", utc_day(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("airQualityIndex").alias("daily_mean"))
    )
    trailing = (
        Window.partitionBy("cell_lat", "cell_lon")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        "cell_lat",
        "cell_lon",
        "day",
        "readings",
        "daily_mean",
        F.avg("daily_mean").over(trailing).alias("rolling_7d_mean"),
        F.count(F.lit(1)).over(trailing).cast("int").alias("days_in_window"),
    )


def sample_readings_by_condition(weather: DataFrame, k: int = 100, seed: int = 17) -> DataFrame:
    """A seeded uniform sample of ``k`` readings per condition, without replacement.

    Each row gets a pseudo-random priority from a seeded hash of its content;
    the sample is the ``k`` smallest priorities of each condition.  Spark keeps only
    the ``k`` smallest of every partition before the shuffle, so a condition that
    most rows have is never sorted in one place.
    """
    cols = weather.columns
    rows = not_null(weather, "timestamp").withColumn("condition", clean_condition(F.col("weatherCondition")))
    rows = rows.withColumn("_priority", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    order = [F.col("_priority"), *nulls_last_key("id"), F.col("timestamp")]
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("condition").orderBy(*order)))
    return ranked.where(F.col("_rank") <= k).select("condition", *cols)


# Reference SQL (DuckDB) for the jobs above, used by the tests.
_COND = sql_condition('"weatherCondition"')
_AQ_ROWS = f"""
  SELECT *, CAST(floor(lat * 10) AS BIGINT) AS cell_lat, CAST(floor(lon * 10) AS BIGINT) AS cell_lon
  FROM (SELECT *, {sql_coordinate('location', 0)} AS lat, {sql_coordinate('location', 1)} AS lon FROM weather_data
        WHERE "timestamp" IS NOT NULL AND "airQualityIndex" IS NOT NULL AND NOT isnan("airQualityIndex"))
  WHERE lat IS NOT NULL AND lon IS NOT NULL"""

WEATHER_HOURLY_AVERAGES_SQL = f"""
SELECT date_trunc('hour', {sql_utc('"timestamp"')}) AS hour, {_COND} AS condition, count(*) AS readings,
       avg({sql_finite('temperature')}) AS avg_temperature, avg({sql_finite('"windSpeed"')}) AS avg_wind_speed,
       avg({sql_finite('humidity')}) AS avg_humidity, avg({sql_finite('"airQualityIndex"')}) AS avg_air_quality,
       max({sql_finite('precipitation')}) AS max_precipitation
FROM weather_data WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

TEMPERATURE_EXTREMES_BY_DAY_SQL = f"""
WITH r AS (SELECT *, CAST({sql_utc('"timestamp"')} AS DATE) AS day FROM weather_data
           WHERE "timestamp" IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
lo AS (SELECT day, temperature, "deviceId", "timestamp",
              row_number() OVER (PARTITION BY day ORDER BY temperature, "timestamp", "deviceId" NULLS LAST, id NULLS LAST) AS rn
       FROM r),
hi AS (SELECT day, temperature, "deviceId", "timestamp",
              row_number() OVER (PARTITION BY day ORDER BY temperature DESC, "timestamp", "deviceId" NULLS LAST, id NULLS LAST) AS rn
       FROM r)
SELECT lo.day, lo.temperature AS min_temperature, lo."deviceId" AS min_device, lo."timestamp" AS min_time,
       hi.temperature AS max_temperature, hi."deviceId" AS max_device, hi."timestamp" AS max_time
FROM lo JOIN hi ON lo.day = hi.day WHERE lo.rn = 1 AND hi.rn = 1
"""

AIR_QUALITY_ALERTS_SQL = f"""
SELECT date_trunc('hour', {sql_utc('"timestamp"')}) AS hour, cell_lat, cell_lon, count(*) AS readings,
       avg("airQualityIndex") AS avg_aqi, max("airQualityIndex") AS max_aqi, count(DISTINCT "deviceId") AS devices
FROM ({_AQ_ROWS}) GROUP BY ALL HAVING avg("airQualityIndex") > 100
"""

ROLLING_DAILY_AIR_QUALITY_SQL = f"""
WITH d AS (SELECT cell_lat, cell_lon, CAST({sql_utc('"timestamp"')} AS DATE) AS day, count(*) AS readings,
                  avg("airQualityIndex") AS daily_mean
           FROM ({_AQ_ROWS}) GROUP BY ALL)
SELECT cell_lat, cell_lon, day, readings, daily_mean,
       avg(daily_mean) OVER w AS rolling_7d_mean, CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM d WINDOW w AS (PARTITION BY cell_lat, cell_lon ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""
