"""Broker-record jobs: validation reasons, lag percentiles, connector options."""

import json
import math

import pyarrow.parquet as pq
import pytest

from roadlake.feeds import FEEDS
from roadlake.plans import analytics
from roadlake.sources.messages import kafka_options, kafka_sink_options
from tests.reference_decode import decode
from tests.support import data_dir

from pyspark.sql.types import StringType


def classify(row):
    value = row["value"]
    if value is None:
        return "tombstone"
    if len(value) == 0:
        return "empty"
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_object"
    if not isinstance(obj, dict):
        return "not_object"
    feed = FEEDS[row["topic"]]
    record = dict(zip(feed.columns, decode(value, feed.schema)))
    if record["id"] in (None, ""):
        return "no_id"
    if record["timestamp"] is None:
        return "bad_time"
    for f in feed.schema.fields:
        if not isinstance(f.dataType, StringType) and obj.get(f.name) is not None and record[f.name] is None:
            return "bad_type"
    return None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quarantine_reasons(spark, dataset):
    rows = pq.read_table(f"{data_dir(dataset)}/feed_messages.parquet").to_pylist()
    expected = {
        (r["topic"], r["partition"], r["offset"]): (None if r["key"] is None else bytes(r["key"]).decode(), reason)
        for r in rows
        if (reason := classify(r)) is not None
    }
    got = {
        (r["topic"], r["partition"], r["offset"]): (r["key"], r["reason"])
        for r in analytics.quarantine_bad_messages(spark, data_dir(dataset)).collect()
    }
    assert got == expected


def test_lag_percentiles_are_within_rank_tolerance(spark):
    from datetime import timezone

    rows = pq.read_table(f"{data_dir('sf0.01')}/feed_messages.parquet").to_pylist()
    lags = {}
    for r in rows:
        feed = FEEDS[r["topic"]]
        event = dict(zip(feed.columns, decode(r["value"], feed.schema)))["timestamp"]
        if event is None:
            continue
        append = r["timestamp"].replace(tzinfo=timezone.utc) if r["timestamp"].tzinfo is None else r["timestamp"]
        lags.setdefault(r["topic"], []).append((append - event).total_seconds())
    for row in analytics.ingest_lag_by_topic(spark, data_dir("sf0.01")).collect():
        values = sorted(lags[row["topic"]])
        n = len(values)
        assert row["messages"] == n
        assert row["max_lag"] == pytest.approx(values[-1])
        assert row["over_watermark"] == sum(v > 120 for v in values)
        for q, got in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


def test_kafka_options():
    opts = kafka_options("broker:29092", ["vehicle_data", "gps_data"], max_offsets_per_trigger=1000)
    assert opts["kafka.bootstrap.servers"] == "broker:29092"
    assert opts["subscribe"] == "vehicle_data,gps_data"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["failOnDataLoss"] == "true"
    sink = kafka_sink_options("broker:29092", "/cp/alerts", topic="incident_alerts")
    assert sink == {"kafka.bootstrap.servers": "broker:29092", "checkpointLocation": "/cp/alerts", "topic": "incident_alerts"}
