"""Streaming results equal the whole-table answer however late rows arrive:
the input is fed newest-first, one file per micro-batch."""

import pytest
from pyspark.sql import functions as F

from roadlake.feeds import VEHICLE, WEATHER
from roadlake.plans.oracles import ORACLE_SQL
from roadlake.sources.tables import read_table
from roadlake.streaming import jobs
from tests.support import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

SLICES = 6


def _late_stream(spark, tmp_path, name, schema):
    """Stream ``name`` in slices of event time, newest slice first, one file per
    micro-batch, so most rows arrive far behind the watermark."""
    table = read_table(spark, data_dir("sf0.01"), name)
    t = F.unix_micros("timestamp")
    lo, hi = table.agg(F.min(t), F.max(t)).first()
    inbox = str(tmp_path / f"{name}-inbox")
    width = (hi - lo) // SLICES + 1
    piece = F.coalesce(F.floor((t - F.lit(lo)) / F.lit(width)), F.lit(0))
    for i, k in enumerate(reversed(range(SLICES))):
        table.where(piece == k).coalesce(1).write.mode("append").parquet(f"{inbox}/part-{i}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(inbox)


def _expected(name):
    return rows_of_duck(duck(data_dir("sf0.01")).sql(ORACLE_SQL[name]))


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


def test_windowed_speed_counts_late_rows(spark, tmp_path):
    table = str(tmp_path / "speed")
    q = _drain(jobs.start_windowed_device_speed(_late_stream(spark, tmp_path, "vehicle_data", VEHICLE.schema),
                                                table, f"{table}-cp", trigger={"availableNow": True}))
    assert len(q.recentProgress) >= SLICES
    assert_same_rows(rows_of_spark(jobs.windowed_device_speed(spark, table)), _expected("stream_windowed_device_speed"))


def test_sliding_weather_counts_late_rows(spark, tmp_path):
    table = str(tmp_path / "sliding")
    _drain(jobs.start_sliding_weather(_late_stream(spark, tmp_path, "weather_data", WEATHER.schema),
                                      table, f"{table}-cp", trigger={"availableNow": True}))
    assert_same_rows(rows_of_spark(jobs.sliding_weather(spark, table)), _expected("stream_sliding_weather"))


def test_sessions_merge_across_batches(spark, tmp_path):
    table = str(tmp_path / "sessions")
    _drain(jobs.start_device_sessions(_late_stream(spark, tmp_path, "vehicle_data", VEHICLE.schema),
                                      table, f"{table}-cp", trigger={"availableNow": True}))
    assert_same_rows(rows_of_spark(jobs.device_sessions(spark, table)), _expected("stream_device_sessions"))


def test_join_emits_every_pair_once(spark, tmp_path):
    table = str(tmp_path / "join")
    v = _late_stream(spark, tmp_path, "vehicle_data", VEHICLE.schema)
    w = _late_stream(spark, tmp_path, "weather_data", WEATHER.schema)
    _drain(jobs.start_vehicle_weather_join(v, w, table, f"{table}-cp", trigger={"availableNow": True}))
    assert_same_rows(rows_of_spark(jobs.vehicle_weather_pairs(spark, table)), _expected("stream_vehicle_weather_join"))


def test_restart_does_not_double_count(spark, tmp_path):
    table = str(tmp_path / "speed2")
    stream = _late_stream(spark, tmp_path, "vehicle_data", VEHICLE.schema)
    _drain(jobs.start_windowed_device_speed(stream, table, f"{table}-cp", trigger={"availableNow": True}))
    _drain(jobs.start_windowed_device_speed(stream, table, f"{table}-cp", trigger={"availableNow": True}))
    assert_same_rows(rows_of_spark(jobs.windowed_device_speed(spark, table)), _expected("stream_windowed_device_speed"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_dedupe_and_alerts_keep_one_row_per_id(spark, dataset):
    from roadlake.plans import pipelines

    deduped = pipelines.stream_dedupe_within_watermark(spark, data_dir(dataset))
    assert deduped.count() == deduped.select("id").distinct().count()
    messages = read_table(spark, data_dir(dataset), "feed_messages")
    from roadlake.functions.codec import decode_fields

    decoded = messages.where(F.col("topic") == "vehicle_data").select(*decode_fields(F.col("value"), VEHICLE.schema))
    assert deduped.count() == decoded.where(F.col("id").isNotNull()).select("id").distinct().count()
    assert deduped.exceptAll(decoded).count() == 0
    alerts = pipelines.stream_incident_alerts(spark, data_dir(dataset))
    assert alerts.count() == alerts.select("id").distinct().count()
    import pyarrow.parquet as pq

    from roadlake.feeds import EMERGENCY
    from tests.reference_decode import decode

    expected = {}
    rows = pq.read_table(f"{data_dir(dataset)}/feed_messages.parquet").to_pylist()
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        if r["topic"] != "emergency_data":
            continue
        rec = dict(zip(EMERGENCY.columns, decode(r["value"], EMERGENCY.schema)))
        t, st = rec["type"], rec["status"]
        if rec["id"] is None or t is None or st is None:
            continue
        if t.strip(" \t\r\n").lower() == "none" or st.strip(" \t\r\n").lower() != "active":
            continue
        expected.setdefault(rec["id"], (rec["deviceId"], rec["type"], rec["location"], rec["description"]))
    got = {r["id"]: (r["deviceId"], r["type"], r["location"], r["description"]) for r in alerts.collect()}
    assert got == expected


def test_roll_ups_keep_results_exact_as_batches_continue(spark, tmp_path):
    vehicle = read_table(spark, data_dir("sf0.01"), "vehicle_data")
    inbox = str(tmp_path / "inbox")
    parts = vehicle.randomSplit([0.3, 0.3, 0.4], seed=8)
    speed, sessions = str(tmp_path / "speed"), str(tmp_path / "sessions")
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(f"{inbox}/p{i}")
        stream = spark.readStream.schema(VEHICLE.schema).option("recursiveFileLookup", "true").parquet(inbox)
        _drain(jobs.start_windowed_device_speed(stream, speed, f"{speed}-cp", trigger={"availableNow": True}))
        _drain(jobs.start_device_sessions(stream, sessions, f"{sessions}-cp", trigger={"availableNow": True}))
        if i < 2:
            jobs.roll_up_windowed_device_speed(spark, speed)
            jobs.roll_up_device_sessions(spark, sessions)
    assert_same_rows(rows_of_spark(jobs.windowed_device_speed(spark, speed)), _expected("stream_windowed_device_speed"))
    assert_same_rows(rows_of_spark(jobs.device_sessions(spark, sessions)), _expected("stream_device_sessions"))


def test_feed_counts_roll_up(spark, tmp_path):
    from roadlake.sources.messages import file_source

    messages = read_table(spark, data_dir("sf0.01"), "feed_messages")
    inbox = str(tmp_path / "inbox")
    table = str(tmp_path / "counts")
    for i, part in enumerate(messages.randomSplit([0.5, 0.5], seed=6)):
        part.write.mode("append").parquet(inbox)
        _drain(jobs.start_feed_counts(file_source(spark, inbox), table, f"{table}-cp", trigger={"availableNow": True}))
        if i == 0:
            jobs.roll_up_feed_counts(spark, table)
    assert_same_rows(rows_of_spark(jobs.feed_counts(spark, table)), _expected("stream_feed_counts"))


def test_alert_keeps_the_first_copy_in_broker_order(spark, tmp_path):
    """Made-up emergency messages: two differing copies of one incident id,
    the later one (by append time) stored first in the file."""
    import json
    from datetime import datetime

    from roadlake.sources.messages import file_source

    def msg(desc, append, offset):
        body = {"id": "inc-1", "deviceId": "dev-1", "timestamp": "2026-03-02T08:00:00", "type": "Fire",
                "status": " active", "location": "[52.1,-1.2]", "description": desc}
        return (json.dumps(body).encode(), "emergency_data", b"inc-1", 0, offset, append, 0)

    rows = [msg("second", datetime(2026, 3, 2, 8, 0, 5), 7), msg("first", datetime(2026, 3, 2, 8, 0, 1), 3)]
    schema = "value binary, topic string, key binary, partition int, offset bigint, timestamp timestamp, timestampType int"
    inbox = str(tmp_path / "inbox")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(inbox)
    out = str(tmp_path / "alerts")
    _drain(jobs.start_incident_alerts(file_source(spark, inbox), out, f"{out}-cp", trigger={"availableNow": True}))
    jobs.roll_up_incident_alerts(spark, out)
    later = [msg("third", datetime(2026, 3, 2, 9, 0), 9)]
    spark.createDataFrame(later, schema).write.mode("append").parquet(inbox)
    _drain(jobs.start_incident_alerts(file_source(spark, inbox), out, f"{out}-cp", trigger={"availableNow": True}))
    assert [r["description"] for r in jobs.read_alerts(spark, out).collect()] == ["first"]


@pytest.mark.parametrize("batches", [1, 2])
def test_dedupe_keeps_the_first_copy_in_broker_order(spark, tmp_path, batches):
    """Made-up vehicle messages: three differing copies of one id, the first by
    append time stored last, in one micro-batch or in two."""
    import json
    from datetime import datetime

    from roadlake.sources.messages import file_source

    def msg(speed, second, offset):
        body = {"id": "v-1", "deviceId": "dev-1", "timestamp": "2026-03-02T08:00:00", "speed": speed}
        return (json.dumps(body).encode(), "vehicle_data", b"v-1", 0, offset, datetime(2026, 3, 2, 8, 0, second), 0)

    rows = [msg(30.0, 9, 7), msg(20.0, 1, 4), msg(10.0, 1, 3)]
    schema = "value binary, topic string, key binary, partition int, offset bigint, timestamp timestamp, timestampType int"
    inbox, table = str(tmp_path / "inbox"), str(tmp_path / "deduped")
    for part in [rows] if batches == 1 else [rows[:2], rows[2:]]:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(inbox)
        _drain(jobs.start_dedupe_ingest(file_source(spark, inbox), table, f"{table}-cp", trigger={"availableNow": True}))
        if batches == 2:
            jobs.roll_up_deduped_vehicles(spark, table)
    assert [(r["id"], r["speed"]) for r in jobs.deduped_vehicles(spark, table).collect()] == [("v-1", 10.0)]
