"""The submitted ingest job over files, SQL over what it stored, and odd input of single jobs."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roadlake import ingest_job
from roadlake.feeds import FEEDS, WEATHER
from roadlake.operators.fleet import speed_histogram_by_vehicle_type
from roadlake.operators.weather import sample_readings_by_condition
from roadlake.plans import pipelines
from roadlake.sources import fs, versioned
from roadlake.sources.lake import register_tables
from roadlake.sources.tables import read_table
from roadlake.streaming.jobs import _session_partials
from roadlake.workspace import new_folder
from tests.support import assert_same_rows, data_dir, rows_of_spark


def test_stored_rows_are_counted_through_sql(spark):
    root = new_folder(spark, "job-lake")
    messages = f"{data_dir('sf0.001')}/feed_messages.parquet"
    ingest_job.run(spark, ingest_job.settings(["--files", messages, "--root", root, "--once"]))
    spark.sql("CREATE DATABASE IF NOT EXISTS job_lake")
    sent = {r["topic"]: r["count"] for r in spark.read.parquet(messages).groupBy("topic").count().collect()}
    names = register_tables(spark, f"{root}/data", "job_lake")
    counted = {n.rsplit(".", 1)[-1]: spark.table(n).count() for n in names}
    assert counted == {f.name: sent[f.topic_name] for f in FEEDS.values()}
    spark.sql("DROP DATABASE job_lake CASCADE")


def test_an_empty_topic_gives_an_empty_table(spark):
    inbox = new_folder(spark, "inbox")
    messages = read_table(spark, data_dir("sf0.001"), "feed_messages")
    messages.where("topic = 'gps_data'").write.parquet(inbox)
    report = ingest_job.run(spark, ingest_job.settings(["--files", inbox, "--root", new_folder(spark, "gps"), "--database", "gps_only", "--once"]))
    assert {r["table_name"] for r in report.select("table_name").distinct().collect()} == {"gps_data"}
    assert spark.table("spark_catalog.gps_only.weather_data").count() == 0


def test_journeys_do_not_depend_on_topic_names(spark):
    observations = read_table(spark, data_dir("sf0.001"), "observations")
    usual = pipelines.report_journeys(spark, observations, new_folder(spark, "usual"), {}, "usual_topics")
    topics = {"vehicle_data": "cars", "gps_data": "vehicle_data"}
    other = pipelines.report_journeys(spark, observations, new_folder(spark, "other"), topics, "other_topics")
    assert_same_rows(rows_of_spark(other), rows_of_spark(usual), "other topics")
    for name in FEEDS:
        held = spark.table(f"spark_catalog.other_topics.{name}").groupBy("deviceId").agg(F.count("*").alias("observations"))
        assert_same_rows(rows_of_spark(held), rows_of_spark(usual.select("deviceId", "observations")), name)


def test_readers_take_the_newest_complete_pointer(spark, monkeypatch):
    root = new_folder(spark, "pointer")
    for n in (1, 2):
        versioned.write_version(spark.range(n), root)
        assert versioned.read_current(spark, root).count() == n
    # a pointer whose writer died half-way
    fs.create_text(spark, f"{root}/{versioned.POINTERS}/{3:012d}", "/nowhe")
    assert versioned.read_current(spark, root).count() == 2
    with pytest.raises(versioned.ConcurrentChangeError):
        versioned.publish(spark, root, "too soon")
    monkeypatch.setattr(versioned, "ABANDONED_SECONDS", -10)
    versioned.write_version(spark.range(5), root)
    assert versioned.read_current(spark, root).count() == 5


def test_readings_exactly_a_gap_apart_are_two_sessions(spark):
    start = datetime(2026, 3, 2)
    rows = [("d", start), ("d", start + timedelta(minutes=10)), ("d", start + timedelta(minutes=19))]
    batch = spark.createDataFrame(rows, "deviceId string, timestamp timestamp")
    got = _session_partials(batch, "10 minutes")["sessions"].orderBy("start").collect()
    assert [r["readings"] for r in got] == [1, 2]


def test_one_absurd_speed_does_not_stop_the_histogram(spark):
    gps = spark.createDataFrame([("bus", 12.0), ("bus", 1e12), ("bus", float("inf"))], "vehicleType string, speed double")
    got = {r["bucket"]: r["readings"] for r in speed_histogram_by_vehicle_type(gps).collect()}
    assert got == {10: 1, 2147483640: 2}


def test_sample_of_one_row_repeated(spark):
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in WEATHER.schema.fields])
    copies = row.withColumn("timestamp", F.lit(datetime(2026, 3, 2))).crossJoin(spark.range(5000).select()).select(*WEATHER.columns)
    assert sample_readings_by_condition(copies, 100).count() == 100
