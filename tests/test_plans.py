"""Physical plans and session-independence of results."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from roadlake.feeds import FEEDS
from roadlake.plans import analytics
from roadlake.sources.tables import read_table
from roadlake.streaming.ingest import decode_stream
from tests.support import assert_same_rows, data_dir, rows_of_spark


def _plan(df) -> str:
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        df.explain()
    return printed.getvalue()


@pytest.mark.parametrize("name", list(FEEDS))
def test_ingest_is_one_stage_with_one_parse(spark, name):
    plan = _plan(decode_stream(read_table(spark, data_dir("sf0.01"), "feed_messages"), FEEDS[name]))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("from_json(") == 1


def test_rows_find_their_trip_without_a_range_join(spark):
    plan = _plan(analytics.trip_report(spark, data_dir("sf0.01")))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(analytics.device_speed_summary(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<deviceId:string,timestamp:timestamp,speed:double>" in plan


def _epoch_rows(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.unix_date(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return rows_of_spark(df.select(*cols))


@pytest.mark.parametrize(
    "name",
    ["weather_hourly_averages", "device_daily_activity", "decode_message_archive", "camera_hourly_counts", "air_quality_alerts"],
)
def test_results_do_not_depend_on_the_session_time_zone(spark, name):
    job = getattr(analytics, name)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _epoch_rows(job(spark, data_dir("sf0.01")))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = _epoch_rows(job(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(other, utc, name)
