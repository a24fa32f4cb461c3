"""The streaming ingest stores exactly the rows a plain-Python decoder derives
from the broker records, one per message, for every feed."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadlake.feeds import FEEDS, VEHICLE
from roadlake.plans import pipelines
from roadlake.sources.lake import CheckpointMissingError, Lake
from roadlake.sources.messages import file_source
from roadlake.sources.tables import read_table
from roadlake.streaming.ingest import ingest_feeds
from roadlake.workspace import new_folder
from tests.reference_decode import decode
from tests.support import assert_same_rows, data_dir, rows_of_spark, _norm


@pytest.fixture(scope="module")
def messages_path():
    return f"{data_dir('sf0.01')}/feed_messages.parquet"


@pytest.fixture(scope="module")
def lake(spark, messages_path):
    lake = Lake(new_folder(spark, "test-lake"))
    ingest_feeds(spark, lambda feed: file_source(spark, messages_path), lake, trigger={"availableNow": True}).wait()
    return lake


def _expected(messages_path, feed):
    rows = pq.read_table(messages_path, columns=["topic", "value"]).to_pylist()
    return [
        tuple(_norm(x, 12) for x in decode(r["value"], feed.schema)) for r in rows if r["topic"] == feed.topic_name
    ]


@pytest.mark.parametrize("name", list(FEEDS))
def test_stored_feed_equals_reference_decoding(spark, lake, messages_path, name):
    feed = FEEDS[name]
    stored = rows_of_spark(lake.read(spark, feed), 12)
    assert_same_rows(stored, _expected(messages_path, feed), name)


def test_all_feeds_summary(spark, messages_path):
    summary = {r["topic"]: r for r in pipelines.ingest_all_feeds(spark, data_dir("sf0.01")).collect()}
    assert set(summary) == set(FEEDS)
    for name, feed in FEEDS.items():
        rows = _expected(messages_path, feed)
        times = [r[feed.columns.index("timestamp")] for r in rows]
        assert summary[name]["stored_rows"] == len(rows)
        assert summary[name]["null_time_rows"] == sum(t is None for t in times)


def test_restart_resumes_without_loss_or_repeat(spark, messages_path, tmp_path):
    vehicle = spark.read.parquet(messages_path).where(F.col("topic") == "vehicle_data")
    inbox = str(tmp_path / "inbox")
    lake = Lake(str(tmp_path / "lake"))
    portions = vehicle.randomSplit([0.3, 0.3, 0.4], seed=5)
    for i, portion in enumerate(portions):
        portion.write.mode("append").parquet(inbox)
        ingest_feeds(spark, lambda f: file_source(spark, inbox), lake, [VEHICLE], {"availableNow": True}).wait()
    # A restart with no new input stores nothing.
    ingest_feeds(spark, lambda f: file_source(spark, inbox), lake, [VEHICLE], {"availableNow": True}).wait()
    stored = rows_of_spark(lake.read(spark, VEHICLE), 12)
    assert_same_rows(stored, _expected(messages_path, VEHICLE), "restarted vehicle ingest")


def test_new_checkpoint_on_committed_output_is_refused(spark, messages_path, tmp_path):
    lake = Lake(str(tmp_path / "lake"))

    def source(f):
        return file_source(spark, messages_path)

    ingest_feeds(spark, source, lake, [VEHICLE], {"availableNow": True}).wait()

    class LostCheckpoint(Lake):
        def checkpoint_path(self, feed):
            return str(tmp_path / "elsewhere")

    moved = LostCheckpoint(str(tmp_path / "lake"))
    with pytest.raises(CheckpointMissingError):
        ingest_feeds(spark, source, moved, [VEHICLE], {"availableNow": True})


def test_one_failing_feed_stops_the_others(spark, messages_path, tmp_path):
    lake = Lake(str(tmp_path / "lake"))

    def source(feed):
        stream = file_source(spark, messages_path)
        if feed.name == "gps_data":
            # Made-up failure for the test: raise inside the query.
            stream = stream.withColumn("value", F.raise_error(F.lit("broken feed")).cast("binary"))
        return stream

    handle = ingest_feeds(spark, source, lake, trigger={"availableNow": True})
    with pytest.raises(RuntimeError, match="gps_data"):
        handle.wait()
    assert not any(q.isActive for q in handle.queries.values())


def _message(topic, record):
    import json

    return (None if record is None else json.dumps(record).encode(), topic)


def test_late_rows_duplicates_and_null_times_are_all_stored(spark, tmp_path):
    """Made-up vehicle messages sent in four runs on one checkpoint: a late row,
    a duplicate and a NULL event time are all stored, and a restart with no new
    input stores nothing."""
    inbox = str(tmp_path / "inbox")
    lake = Lake(str(tmp_path / "lake"))
    schema = "value binary, topic string, key binary, partition int, offset bigint, timestamp timestamp, timestampType int"
    runs = [
        [{"id": "a", "timestamp": "2024-01-01T08:00:00"}, {"id": "b", "timestamp": "2024-01-01T08:10:00"}],
        [{"id": "c", "timestamp": "2024-01-01T08:09:00"}, {"id": "d", "timestamp": "2024-01-01T08:01:00"},
         {"id": "b", "timestamp": "2024-01-01T08:10:00"}],
        [{"id": "e", "timestamp": None}],
        [],
    ]
    expected = []
    for run in runs:
        if run:
            rows = [(_message("vehicle_data", r)[0], "vehicle_data", None, 0, i, None, 0) for i, r in enumerate(run)]
            spark.createDataFrame(rows, schema).write.mode("append").parquet(inbox)
        ingest_feeds(spark, lambda f: file_source(spark, inbox), lake, [VEHICLE], {"availableNow": True}).wait()
        expected += [r["id"] for r in run]
        stored = sorted(r["id"] for r in lake.read(spark, VEHICLE).collect())
        assert stored == sorted(expected)


def test_published_observations_come_back_through_the_ingest(spark, tmp_path):
    """Observations -> keyed messages -> streaming ingest -> stored feeds equals
    a direct projection of the observations cut at first arrival."""
    import json

    from roadlake.operators.journeys import publish_observations, split_observations, until_arrival
    from roadlake.sources.messages import publish_to_folder

    observations = read_table(spark, data_dir("sf0.01"), "observations")
    broker = str(tmp_path / "broker")
    publish_to_folder(publish_observations(observations), broker)
    inbox = str(tmp_path / "inbox")
    spark.read.parquet(broker).write.parquet(inbox)
    lake = Lake(str(tmp_path / "lake"))
    ingest_feeds(spark, lambda f: file_source(spark, inbox), lake, trigger={"availableNow": True}).wait()
    split = split_observations(until_arrival(observations)).collect()
    for name, feed in FEEDS.items():
        expected = []
        for r in split:
            if r["topic"] != feed.topic_name:
                continue
            row = r.asDict()
            if "location" in feed.columns:
                loc = row["location"]
                row["location"] = None if loc is None else json.dumps(list(loc), separators=(",", ":"))
            expected.append(tuple(_norm(row[c], 12) for c in feed.columns))
        stored = rows_of_spark(lake.read(spark, feed), 12)
        assert_same_rows(stored, expected, name)
