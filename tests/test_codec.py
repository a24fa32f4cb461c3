"""Decoding literal messages, number formatting, and encode/decode round trips."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadlake.feeds import FEEDS, VEHICLE
from roadlake.functions.codec import decode_fields, decode_records, encode_value, json_number_text
from roadlake.functions.positions import latitude, longitude
from roadlake.plans import analytics
from roadlake.sources.tables import read_table
from tests.support import assert_same_rows, data_dir, rows_of_spark

# Hand-written messages against the vehicle schema: (value, expected fields).
LITERALS = [
    ('{"timestamp":"2024-01-01T08:00:00.123456"}', {"timestamp": datetime(2024, 1, 1, 8, 0, 0, 123456)}),
    ('{"timestamp":"2024-01-01T08:00:00"}', {"timestamp": datetime(2024, 1, 1, 8, 0)}),
    ('{"timestamp":"2024-01-01T08:00:00+01:00"}', {"timestamp": datetime(2024, 1, 1, 7, 0)}),
    ('{"timestamp":1704096000}', {"timestamp": datetime(2024, 1, 1, 8, 0)}),
    ('{"timestamp":"nope","speed":1}', {"speed": 1.0}),
    ('{"location":[51.50, -0.12]}', {"location": "[51.5,-0.12]"}),
    ('{"location":[52.548373, 0.000841]}', {"location": "[52.548373,0.000841]"}),
    ('{"location":[52.5, -0.00001]}', {"location": "[52.5,-1e-05]"}),
    ('{"id":"a","unknown":1}', {"id": "a"}),
    ('{"ID":"a"}', {}),
    ('{"id":7}', {"id": "7"}),
    ('{"id":"a","speed":"1.5","year":3}', {"id": "a", "year": 3}),
    ('{"id":"a","year":3.5}', {"id": "a"}),
    ('{"id":"a","year":3000000000}', {"id": "a"}),
    ('{"timestamp":1773000000.5}', {"timestamp": datetime(2026, 3, 8, 20, 0, 0, 500000)}),
    ('{"timestamp":"10:20:30","speed":1}', {"speed": 1.0}),
    ('{"location":"1.0E-4 road"}', {"location": "1.0E-4 road"}),
    ('{"id":"a"} {"id":"b"}', {}),
    ('{"id":"a"},{"id":"b"}', {}),
    ('{"id":"a"} xyz', {}),
    ('{"id":"a"}] x', {}),
    ("{'id':'a'}", {}),
    ("not json", {}),
    ('{"id":"a","speed":', {}),
    ('[{"id":"a"}]', {}),
    ("{}", {}),
    ("null", {}),
    ("", {}),
    (None, {}),
]


def test_literal_messages(spark):
    df = spark.createDataFrame([(v,) for v, _ in LITERALS], "value string")
    rows = df.select(*decode_fields(F.col("value"), VEHICLE.schema)).collect()
    assert len(rows) == len(LITERALS)
    for row, (value, expected) in zip(rows, LITERALS):
        got = {k: v for k, v in row.asDict().items() if v is not None}
        assert got == expected, value


def test_nan_speed_is_kept(spark):
    df = spark.createDataFrame([('{"speed":NaN}',)], "value string")
    (row,) = df.select(*decode_fields(F.col("value"), VEHICLE.schema)).collect()
    assert row["speed"] != row["speed"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("[52.1,-0.12]", "[52.1,-0.12]"),
        ("[52.1,8.41E-4]", "[52.1,0.000841]"),
        ("[-1.0E-4,5.0E-4]", "[-0.0001,0.0005]"),
        ("[2.5E-5,1.0E-5]", "[2.5e-05,1e-05]"),
        ("[1.5E-10,-1.0E-12]", "[1.5e-10,-1e-12]"),
    ],
)
def test_json_number_text(spark, text, expected):
    (row,) = spark.createDataFrame([(text,)], "t string").select(json_number_text(F.col("t"))).collect()
    assert row[0] == expected


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_route_feeds_round_trip(spark, dataset):
    tables = data_dir(dataset)
    messages = analytics.route_feeds_to_topics(spark, tables).cache()
    for name, feed in FEEDS.items():
        mine = messages.where(F.col("topic") == feed.topic_name)
        decoded = mine.select(*decode_fields(F.col("value"), feed.schema))
        original = read_table(spark, tables, name)
        assert_same_rows(rows_of_spark(decoded, 17), rows_of_spark(original, 17), f"{name} round trip")
        keys = mine.where(F.col("key").isNotNull()).select(F.col("key").cast("string").alias("k"))
        assert keys.count() == original.where(F.col("id").isNotNull()).count()


def test_published_messages_hold_exactly_the_topic_fields(spark):
    tables = data_dir("sf0.01")
    published = analytics.publish_observations(spark, tables).collect()
    kept = analytics.journey_until_arrival(spark, tables).count()
    assert len(published) == 5 * kept
    for row in published[:500]:
        record = json.loads(bytes(row["value"]).decode("utf-8"))
        assert list(record) == FEEDS[row["topic"]].columns
        assert bytes(row["key"]).decode("utf-8") == record["id"]
        if record["timestamp"] is not None:
            datetime.strptime(record["timestamp"], "%Y-%m-%dT%H:%M:%S.%f")
        if row["topic"] == "gps_data":
            assert record["vehicleType"] is not None


def test_journeys_are_cut_at_first_arrival(spark):
    """Hand-derived arrival cases (made-up devices) against the inclusive
    quadrant lat >= 52.4862 and lon >= -1.8904."""
    from datetime import timedelta

    from roadlake.operators.journeys import arrival_flags, until_arrival

    t = datetime(2026, 3, 2, 8, 0)
    rows = [
        (1, "A", t, 52.0, -1.0), (2, "A", t + timedelta(minutes=1), 52.5, -1.8), (3, "A", t + timedelta(minutes=2), 52.0, -1.0),
        (4, "B", t, 52.4862, -1.8904),
        (5, "C", t, 52.5, -1.9), (6, "C", t + timedelta(minutes=1), 51.0, 0.5),
        (7, "D", t, None, None), (8, "D", t + timedelta(minutes=1), 52.6, -1.0),
        (9, "E", t + timedelta(minutes=5), 52.6, -1.0), (10, "E", t + timedelta(minutes=5), 51.0, -1.0),
    ]
    obs = spark.createDataFrame(rows, "observationId long, deviceId string, timestamp timestamp, latitude double, longitude double")
    kept = sorted(r["observationId"] for r in until_arrival(obs).collect())
    assert kept == [1, 5, 6, 7]
    flags = {r["observationId"]: r["arrived"] for r in arrival_flags(obs).collect()}
    assert [k for k, v in sorted(flags.items()) if v] == [2, 4, 8, 9]


@pytest.mark.parametrize(
    "text",
    ["[51.5, -0.12]", "[51.50,-0.12]", "null", "[51.5,-0.12]", '{"b":1,"a":2}', '"x"', "1.0E-4 road", "[1e-5,2]"],
)
def test_position_text_survives_a_round_trip(spark, text):
    row = spark.createDataFrame([("i", text)], "id string, location string")
    schema = row.schema
    (got,) = row.select(encode_value(["id", "location"], schema).alias("value")).select(*decode_fields(F.col("value"), schema)).collect()
    assert got["location"] == text


@pytest.mark.parametrize(
    "text, expected",
    [
        ("[51.5,-0.1]", (51.5, -0.1)),
        ('["51.5","-0.1"]', (None, None)),
        ("[true,1]", (None, 1.0)),
        ('["NaN",1]', (None, 1.0)),
        ("[1,2] x", (None, None)),
        ("[1,2],[3,4]", (None, None)),
        ("[1]", (1.0, None)),
        ("road", (None, None)),
        (None, (None, None)),
    ],
)
def test_only_numbers_are_coordinates(spark, text, expected):
    row = spark.createDataFrame([(text,)], "location string")
    assert tuple(row.select(latitude(F.col("location")), longitude(F.col("location"))).first()) == expected


@pytest.mark.parametrize(
    "message, expected",
    [
        ('{"id":"a","~":true,"end":true}', {"id": "a"}),
        ('{"location":"[1.0E-4,2]"}', {"location": "[1.0E-4,2]"}),
        ('{"location":[1.0E-4,2]}', {"location": "[0.0001,2]"}),
        ('{"timestamp":"2026-03-01T10:00:00+0100"}', {"timestamp": datetime(2026, 3, 1, 9)}),
        ('{"timestamp":"2026-03-01T10:00:00.5-02"}', {"timestamp": datetime(2026, 3, 1, 12, 0, 0, 500_000)}),
        ('{"timestamp":"2026-03-01T10:00+05:30"}', {"timestamp": datetime(2026, 3, 1, 4, 30)}),
        ('{"timestamp":"2026-03-01T10:00"}', {"timestamp": datetime(2026, 3, 1, 10)}),
        ('{"timestamp":"2026-03-01T10:00:00+1"}', {}),
    ],
)
def test_unusual_messages(spark, message, expected):
    """Made-up messages; every field that is not expected is NULL."""
    row = spark.createDataFrame([(message,)], "value string")
    for decoded in (row.select(*decode_fields(F.col("value"), VEHICLE.schema)), decode_records(row, "value", VEHICLE.schema)):
        assert {k: v for k, v in decoded.first().asDict().items() if v is not None} == expected
