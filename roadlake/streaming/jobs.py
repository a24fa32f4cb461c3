"""Streaming jobs over the feeds: windows, sessions, monitors, dedupe, joins, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from roadlake.feeds import EMERGENCY, VEHICLE
from roadlake.functions.codec import ENCODE_OPTIONS, decode_records
from roadlake.functions.positions import latitude, longitude
from roadlake.functions.text import clean_condition, is_incident, normalized
from roadlake.functions.times import seconds_between, time_bucket, utc_day, utc_hour
from roadlake.operators.common import finite, not_null, sql_coordinate
from roadlake.operators.journeys import DESTINATION
from roadlake.operators.journeys import arrived as has_arrived
from roadlake.operators.messages import SQL_EVENT_TIME, sql_field_text
from roadlake.operators.sequences import with_running_max
from roadlake.streaming.incremental import (
    read_batch,
    read_partials,
    read_partitioned_partials,
    roll_up,
    start_partials,
    write_batch_once,
)

# Windowed device speed


def _speed_partials(batch: DataFrame, window: str) -> dict[str, DataFrame]:
    rows = not_null(batch, "deviceId", "timestamp")
    speed = finite("speed")
    return {
        "windows": rows.groupBy("deviceId", F.window("timestamp", window).alias("w")).agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum(speed).alias("speed_sum"),
            F.count(speed).alias("speed_n"),
            F.max(speed).alias("max_speed"),
        ).select("deviceId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "speed_sum", "speed_n", "max_speed")
    }


_SPEED_PARTIALS = StructType(
    [
        StructField("deviceId", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("readings", LongType()),
        StructField("speed_sum", DoubleType()),
        StructField("speed_n", LongType()),
        StructField("max_speed", DoubleType()),
    ]
)


def start_windowed_device_speed(
    vehicle_stream: DataFrame, table: str, checkpoint: str, window: str = "5 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Per device and tumbling event-time window: readings, mean and peak speed."""
    stream = vehicle_stream.withWatermark("timestamp", "2 minutes")
    return start_partials(stream, lambda b: _speed_partials(b, window), table, checkpoint, trigger, "windowed_device_speed")


def _merge_speed_partials(p: DataFrame) -> DataFrame:
    return p.groupBy("deviceId", "window_start", "window_end").agg(
        F.sum("readings").alias("readings"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
        F.max("max_speed").alias("max_speed"),
    )


def windowed_device_speed(spark: SparkSession, table: str) -> DataFrame:
    merged = _merge_speed_partials(read_partials(spark, table, "windows", _SPEED_PARTIALS))
    return merged.select(
        "deviceId", "window_start", "window_end", "readings",
        (F.col("speed_sum") / F.col("speed_n")).alias("avg_speed"), "max_speed",
    )


def roll_up_windowed_device_speed(spark: SparkSession, table: str) -> int:
    """Merge the committed windows into one roll-up (run periodically)."""
    return roll_up(spark, table, "windows", _SPEED_PARTIALS, _merge_speed_partials)


# Sliding weather windows


def _weather_partials(batch: DataFrame, length: str, slide: str) -> dict[str, DataFrame]:
    rows = not_null(batch, "timestamp").withColumn("condition", clean_condition(F.col("weatherCondition")))
    t, a = finite("temperature"), finite("airQualityIndex")
    return {
        "windows": rows.groupBy(F.window("timestamp", length, slide).alias("w"), "condition")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum(t).alias("t_sum"),
            F.count(t).alias("t_n"),
            F.sum(a).alias("a_sum"),
            F.count(a).alias("a_n"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "condition", "readings", "t_sum", "t_n", "a_sum", "a_n")
    }


_WEATHER_PARTIALS = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("condition", StringType()),
        StructField("readings", LongType()),
        StructField("t_sum", DoubleType()),
        StructField("t_n", LongType()),
        StructField("a_sum", DoubleType()),
        StructField("a_n", LongType()),
    ]
)


def start_sliding_weather(
    weather_stream: DataFrame,
    table: str,
    checkpoint: str,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per condition over sliding event-time windows: readings, mean temperature
    and air quality."""
    stream = weather_stream.withWatermark("timestamp", "2 minutes")
    return start_partials(stream, lambda b: _weather_partials(b, length, slide), table, checkpoint, trigger, "sliding_weather")


def _merge_weather_partials(p: DataFrame) -> DataFrame:
    return p.groupBy("window_start", "window_end", "condition").agg(
        *[F.sum(c).alias(c) for c in ("readings", "t_sum", "t_n", "a_sum", "a_n")]
    )


def sliding_weather(spark: SparkSession, table: str) -> DataFrame:
    merged = _merge_weather_partials(read_partials(spark, table, "windows", _WEATHER_PARTIALS))
    return merged.select(
        "window_start", "window_end", "condition", "readings",
        (F.col("t_sum") / F.col("t_n")).alias("avg_temperature"),
        (F.col("a_sum") / F.col("a_n")).alias("avg_air_quality"),
    )


def roll_up_sliding_weather(spark: SparkSession, table: str) -> int:
    return roll_up(spark, table, "windows", _WEATHER_PARTIALS, _merge_weather_partials)


# Device sessions


def _session_partials(batch: DataFrame, gap: str) -> dict[str, DataFrame]:
    """A batch's own sessions, found by the rule that merges them later."""
    rows = not_null(batch, "deviceId", "timestamp").groupBy("deviceId", F.col("timestamp").alias("start"))
    single = rows.agg(F.count(F.lit(1)).alias("readings")).select(
        "deviceId", "start", (F.col("start") + F.expr(f"INTERVAL {gap}")).alias("end"), "readings"
    )
    merged = merge_sessions(single).select(
        "deviceId", F.col("session_start").alias("start"), F.col("session_end").alias("end"), "readings"
    )
    return {"sessions": merged}


_SESSION_PARTIALS = StructType(
    [
        StructField("deviceId", StringType()),
        StructField("start", TimestampType()),
        StructField("end", TimestampType()),
        StructField("readings", LongType()),
    ]
)


def start_device_sessions(
    vehicle_stream: DataFrame, table: str, checkpoint: str, gap: str = "10 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Sessions of each device's readings that close after ``gap`` without one."""
    stream = vehicle_stream.withWatermark("timestamp", "2 minutes")
    return start_partials(stream, lambda b: _session_partials(b, gap), table, checkpoint, trigger, "device_sessions")


def merge_sessions(partial_sessions: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Merge partial sessions ``[start, last + gap)`` of the same device that
    overlap into whole sessions.  Each partial session lies inside one whole
    session, because adding readings only shortens the gaps between them."""
    order = [F.col("start"), F.col("end")]
    reach = with_running_max(
        partial_sessions,
        ["deviceId"],
        order,
        F.col("end"),
        time_bucket(F.col("start"), bucket_seconds),
        "reach",
        inclusive=False,
    )
    starts = reach.withColumn("new", F.col("reach").isNull() | (F.col("start") >= F.col("reach")))
    grouped = with_running_max(
        starts,
        ["deviceId"],
        order,
        F.when(F.col("new"), F.col("start")),
        time_bucket(F.col("start"), bucket_seconds),
        "session",
    )
    return grouped.groupBy("deviceId", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("readings").alias("readings")
    ).drop("session")


def device_sessions(spark: SparkSession, table: str) -> DataFrame:
    return merge_sessions(read_partials(spark, table, "sessions", _SESSION_PARTIALS))


def roll_up_device_sessions(spark: SparkSession, table: str) -> int:
    """Merge committed partial sessions into whole sessions so far; they keep
    the partial shape, so later batches still merge into them."""

    def combine(p: DataFrame) -> DataFrame:
        return merge_sessions(p).select(
            "deviceId", F.col("session_start").alias("start"), F.col("session_end").alias("end"), "readings"
        )

    return roll_up(spark, table, "sessions", _SESSION_PARTIALS, combine)


# Broker monitor


def _count_partials(batch: DataFrame) -> dict[str, DataFrame]:
    rows = batch.withColumn("hour", utc_hour(F.col("timestamp")))
    return {
        "counts": rows.groupBy("topic", "hour").agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.col("value").isNull().cast("long")).alias("tombstones"),
            F.coalesce(F.sum(F.length("value").cast("long")), F.lit(0)).alias("value_bytes"),
        ),
        "keys": rows.where(F.col("key").isNotNull()).select("topic", "hour", "key").distinct(),
    }


_COUNT_PARTIALS = StructType(
    [
        StructField("topic", StringType()),
        StructField("hour", TimestampType()),
        StructField("messages", LongType()),
        StructField("tombstones", LongType()),
        StructField("value_bytes", LongType()),
    ]
)


def start_feed_counts(messages_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running message, tombstone, byte and distinct-key counts per topic and
    hour of arrival."""
    return start_partials(messages_stream, _count_partials, table, checkpoint, trigger, "feed_counts")


_KEY_PARTIALS = StructType(
    [StructField("topic", StringType()), StructField("hour", TimestampType()), StructField("key", BinaryType())]
)


def _merge_counts(p: DataFrame) -> DataFrame:
    return p.groupBy("topic", "hour").agg(
        F.sum("messages").alias("messages"), F.sum("tombstones").alias("tombstones"), F.sum("value_bytes").alias("value_bytes")
    )


def feed_counts(spark: SparkSession, table: str) -> DataFrame:
    counts = _merge_counts(read_partials(spark, table, "counts", _COUNT_PARTIALS))
    keys = read_partials(spark, table, "keys", _KEY_PARTIALS).groupBy("topic", "hour").agg(F.countDistinct("key").alias("keys"))
    return counts.join(keys, ["topic", "hour"], "left").select(
        "topic", "hour", "messages", "tombstones", "value_bytes", F.coalesce(F.col("keys"), F.lit(0)).alias("keys")
    )


def roll_up_feed_counts(spark: SparkSession, table: str) -> int:
    """Merge committed counts (sums) and keys (distinct) into roll-ups."""
    roll_up(spark, table, "keys", _KEY_PARTIALS, lambda p: p.distinct())
    return roll_up(spark, table, "counts", _COUNT_PARTIALS, _merge_counts)


# Deduplicating ingest


_VEHICLE_COPIES = StructType(
    [
        *VEHICLE.schema.fields,
        StructField("_append", TimestampType()),
        StructField("_partition", IntegerType()),
        StructField("_offset", LongType()),
    ]
)


def _first_copies(copies: DataFrame) -> DataFrame:
    """Of each record id, the copy first in broker order."""
    first = F.min_by(F.struct(*copies.columns), F.struct("_append", "_partition", "_offset"))
    return copies.groupBy("id").agg(first.alias("first")).select("first.*")


def _vehicle_copies(messages: DataFrame) -> dict[str, DataFrame]:
    position = [
        F.col("timestamp").alias("_append"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
    ]
    records = decode_records(messages.where(F.col("topic") == VEHICLE.topic_name), "value", VEHICLE.schema, position)
    return {"copies": _first_copies(not_null(records, "id"))}


def start_dedupe_ingest(messages_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Vehicle records without redelivered copies, late records kept.

    Each batch stores the first copy of its ids, and reading keeps the first of
    those, so a copy may arrive at any delay and the stream holds no state per id.
    """
    return start_partials(messages_stream, _vehicle_copies, table, checkpoint, trigger, "dedupe_vehicle_ingest")


def deduped_vehicles(spark: SparkSession, table: str) -> DataFrame:
    """One vehicle record per id: the copy first in broker order."""
    return _first_copies(read_partials(spark, table, "copies", _VEHICLE_COPIES)).select(*VEHICLE.columns)


def roll_up_deduped_vehicles(spark: SparkSession, table: str) -> int:
    """Drop the later copies stored so far (run periodically)."""
    return roll_up(spark, table, "copies", _VEHICLE_COPIES, _first_copies)


# Arrivals


_ARRIVALS = StructType(
    [StructField("deviceId", StringType()), StructField("journey_start", TimestampType()), StructField("arrival_time", TimestampType())]
)


def _merge_arrivals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("deviceId").agg(F.min("journey_start").alias("journey_start"), F.min("arrival_time").alias("arrival_time"))


def start_arrival_times(
    messages_stream: DataFrame,
    table: str,
    checkpoint: str,
    destination: tuple[float, float] = DESTINATION,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per device, its first record and its first one at the destination.

    Both are least times, so a record that comes late, twice or out of order corrects them
    or changes nothing.
    """

    def partials(messages: DataFrame) -> dict[str, DataFrame]:
        vehicle = messages.where(F.col("topic") == VEHICLE.topic_name)
        records = not_null(decode_records(vehicle, "value", VEHICLE.schema, names=["deviceId", "timestamp", "location"]), "deviceId", "timestamp")
        there = has_arrived(latitude(F.col("location")), longitude(F.col("location")), destination)
        times = records.select("deviceId", F.col("timestamp").alias("journey_start"), F.when(there, F.col("timestamp")).alias("arrival_time"))
        return {"arrivals": _merge_arrivals(times)}

    return start_partials(messages_stream, partials, table, checkpoint, trigger, "arrival_times")


def arrival_times(spark: SparkSession, table: str) -> DataFrame:
    """Devices that have arrived, with the start, end and minutes of their journey."""
    merged = _merge_arrivals(read_partials(spark, table, "arrivals", _ARRIVALS)).where("arrival_time is not null")
    return merged.withColumn("minutes", seconds_between(F.col("arrival_time"), F.col("journey_start")) / 60)


def roll_up_arrival_times(spark: SparkSession, table: str) -> int:
    """Merge the committed times into one row per device (run periodically)."""
    return roll_up(spark, table, "arrivals", _ARRIVALS, _merge_arrivals)


# Incident alerts


ALERT_COLUMNS = ["id", "deviceId", "timestamp", "type", "location", "description"]
ALERT_SCHEMA = StructType([f for f in EMERGENCY.schema.fields if f.name in ("id", "deviceId", "timestamp", "type", "location", "description")])
_ALERT_MESSAGES = StructType(
    [StructField("topic", StringType()), StructField("key", BinaryType()), StructField("value", BinaryType())]
)


def incident_alerts(messages: DataFrame) -> DataFrame:
    """One record per active incident report id: its first copy in broker order
    (append time, partition, offset)."""
    position = [
        F.col("timestamp").alias("_append"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
    ]
    records = decode_records(messages.where(F.col("topic") == EMERGENCY.topic_name), "value", EMERGENCY.schema, position)
    active = records.where(
        F.col("id").isNotNull() & is_incident(F.col("type")) & (normalized(F.col("status")) == "active")
    )
    return _first_copies(active).select(*ALERT_COLUMNS)


def start_incident_alerts(
    messages_stream: DataFrame, table: str, checkpoint: str, topic: str = "incident_alerts", trigger: dict | None = None,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Publish each alert once, keyed by incident id, to ``topic``.

    The published messages are stored under ``table``, and a batch publishes only
    the ids not stored by earlier ones, however late a further copy comes.  With
    ``kafka_servers`` a committed batch is then sent to Kafka; after a failure
    in between it is sent again with the same messages.
    """
    spark = messages_stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def parts() -> dict[str, object]:
            published = read_partials(spark, table, "messages", _ALERT_MESSAGES, before=batch_id).select("key")
            alerts = incident_alerts(batch).select(
                F.lit(topic).alias("topic"),
                F.col("id").cast("binary").alias("key"),
                F.to_json(F.struct(*ALERT_COLUMNS), ENCODE_OPTIONS).cast("binary").alias("value"),
            )
            return {"messages": alerts.join(published, "key", "left_anti").select("topic", "key", "value")}

        write_batch_once(spark, table, batch_id, parts)
        if kafka_servers:
            stored = read_batch(spark, table, "messages", _ALERT_MESSAGES, batch_id)
            stored.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()

    writer = messages_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.queryName("incident_alerts").start()


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Alerts decoded back from the published messages."""
    published = read_partials(spark, table, "messages", _ALERT_MESSAGES)
    return decode_records(published, "value", ALERT_SCHEMA).select(*ALERT_COLUMNS)


def roll_up_incident_alerts(spark: SparkSession, table: str) -> int:
    """Gather the published messages in one folder (run periodically)."""
    return roll_up(spark, table, "messages", _ALERT_MESSAGES, lambda p: p)


# Stream-stream join on (deviceId, timestamp)

_SIDE = StructType(
    [
        StructField("side", StringType()),
        StructField("deviceId", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("id", StringType()),
        StructField("speed", DoubleType()),
        StructField("weatherCondition", StringType()),
        StructField("temperature", DoubleType()),
    ]
)


def join_sides(vehicle_stream: DataFrame, weather_stream: DataFrame) -> DataFrame:
    """Both feeds in one stream, tagged by side, keys non-NULL."""
    v = not_null(vehicle_stream, "deviceId", "timestamp").select(
        F.lit("vehicle").alias("side"), "deviceId", "timestamp", "id", "speed",
        F.lit(None).cast("string").alias("weatherCondition"), F.lit(None).cast("double").alias("temperature"),
    )
    w = not_null(weather_stream, "deviceId", "timestamp").select(
        F.lit("weather").alias("side"), "deviceId", "timestamp", "id", F.lit(None).cast("double").alias("speed"),
        "weatherCondition", "temperature",
    )
    return v.unionByName(w)


def _pairs(v: DataFrame, w: DataFrame) -> DataFrame:
    return v.select("deviceId", "timestamp", "day", F.col("id").alias("vehicle_id"), "speed").join(
        w.select("deviceId", "timestamp", "day", F.col("id").alias("weather_id"), "weatherCondition", "temperature"),
        ["deviceId", "timestamp", "day"],
    ).select("deviceId", "timestamp", "vehicle_id", "weather_id", "speed", "weatherCondition", "temperature")


def start_vehicle_weather_join(
    vehicle_stream: DataFrame, weather_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Inner join of the two feeds on device and event time, each pair emitted once.

    Each batch joins its new rows against the rows committed by earlier
    batches and against each other.  The join state lives in Parquet,
    partitioned by event day, and a batch reads only the days its rows carry:
    new pairs = dV x (W_old + dW) + V_old x dW.  A row is never dropped for
    being late, and a replayed batch that was already committed is skipped.
    """
    spark = vehicle_stream.sparkSession
    sides_schema = StructType([*_SIDE.fields, StructField("day", DateType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        delta = batch.withColumn("day", utc_day(F.col("timestamp"))).persist()
        try:

            def parts() -> dict[str, object]:
                # The event days of this batch: a short list, even with late rows.
                days = [r["day"] for r in delta.select("day").distinct().collect()]
                old = read_partitioned_partials(spark, table, "sides", sides_schema, before=batch_id).where(
                    F.col("day").isin(days)
                )
                dv = delta.where(F.col("side") == "vehicle")
                dw = delta.where(F.col("side") == "weather")
                v_old = old.where(F.col("side") == "vehicle")
                w_old = old.where(F.col("side") == "weather")
                new_pairs = _pairs(dv, w_old.unionByName(dw)).unionByName(_pairs(v_old, dw))
                return {"pairs": new_pairs, "sides": (delta, ["day"])}

            write_batch_once(spark, table, batch_id, parts)
        finally:
            delta.unpersist()

    writer = join_sides(vehicle_stream, weather_stream).writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint
    ).queryName("vehicle_weather_join")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


_PAIRS = StructType(
    [
        StructField("deviceId", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("vehicle_id", StringType()),
        StructField("weather_id", StringType()),
        StructField("speed", DoubleType()),
        StructField("weatherCondition", StringType()),
        StructField("temperature", DoubleType()),
    ]
)


def vehicle_weather_pairs(spark: SparkSession, table: str) -> DataFrame:
    return read_partials(spark, table, "pairs", _PAIRS)


# Reference SQL (DuckDB): what each continuously maintained result equals once
# every row has arrived, whatever the order and delay.
WINDOWED_DEVICE_SPEED_SQL = """
WITH r AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) AS ws FROM vehicle_data
           WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT "deviceId", ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, count(*) AS readings,
       avg(CASE WHEN NOT isnan(speed) THEN speed END) AS avg_speed, max(CASE WHEN NOT isnan(speed) THEN speed END) AS max_speed
FROM r GROUP BY ALL
"""

SLIDING_WEATHER_SQL = """
WITH r AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) AS b,
                  upper(substr(regexp_replace("weatherCondition", '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), 1, 1))
                  || lower(substr(regexp_replace("weatherCondition", '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), 2)) AS condition
           FROM weather_data WHERE "timestamp" IS NOT NULL),
w AS (SELECT *, b AS ws FROM r UNION ALL SELECT *, b - INTERVAL 5 MINUTE AS ws FROM r)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, condition, count(*) AS readings,
       avg(CASE WHEN NOT isnan(temperature) THEN temperature END) AS avg_temperature,
       avg(CASE WHEN NOT isnan("airQualityIndex") THEN "airQualityIndex" END) AS avg_air_quality
FROM w GROUP BY ALL
"""

DEVICE_SESSIONS_SQL = """
WITH r AS (SELECT "deviceId", "timestamp" FROM vehicle_data WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL),
g AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                       OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) >= 600000000 THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY "deviceId" ORDER BY "timestamp")),
k AS (SELECT *, sum(s) OVER (PARTITION BY "deviceId" ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT "deviceId", min("timestamp") AS session_start, max("timestamp") + INTERVAL 10 MINUTE AS session_end,
       count(*) AS readings
FROM k GROUP BY "deviceId", session
"""

FEED_COUNTS_SQL = """
SELECT topic, date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS tombstones, coalesce(sum(octet_length(value)), 0) AS value_bytes,
       count(DISTINCT key) AS keys
FROM feed_messages GROUP BY ALL
"""

VEHICLE_WEATHER_JOIN_SQL = """
SELECT v."deviceId", v."timestamp", v.id AS vehicle_id, w.id AS weather_id, v.speed, w."weatherCondition", w.temperature
FROM vehicle_data v JOIN weather_data w ON v."deviceId" = w."deviceId" AND v."timestamp" = w."timestamp"
"""

ARRIVAL_TIMES_SQL = f"""
WITH r AS (SELECT {sql_field_text('deviceId')} AS "deviceId", {SQL_EVENT_TIME} AS t, {sql_field_text('location')} AS place
           FROM feed_messages WHERE topic = 'vehicle_data'),
a AS (SELECT "deviceId", min(t) AS journey_start,
             min(t) FILTER (WHERE {sql_coordinate('place', 0)} >= 52.4862 AND {sql_coordinate('place', 1)} >= -1.8904) AS arrival_time
      FROM r WHERE "deviceId" IS NOT NULL AND t IS NOT NULL GROUP BY ALL)
SELECT *, (epoch_us(arrival_time) - epoch_us(journey_start)) / 6e7 AS minutes FROM a WHERE arrival_time IS NOT NULL
"""
