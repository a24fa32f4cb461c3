"""The bucketed sequence helpers agree with a plain per-key window, with buckets
small enough that sequences cross many bucket edges."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadlake.operators.fleet import device_trips, speeding_episodes
from roadlake.operators.sequences import with_previous, with_running_max


def _rows(n=400, seed=3):
    rng = random.Random(seed)
    # Made-up sequences: three keys, one of them holding most rows, with gaps.
    return [
        (rng.choice(["hot", "hot", "hot", "a", "b"]), rng.randint(0, 5000), rng.choice([None, rng.random()]))
        for _ in range(n)
    ]


def test_previous_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, v double").dropDuplicates(["k", "t"])
    got = with_previous(df, ["k"], [F.col("t")], ["v", "t"], F.floor(F.col("t") / 37))
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t"))
    a = sorted(got.select("k", "t", "prev_v", "prev_t").collect())
    b = sorted(want.collect())
    assert a == b


def test_running_max_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(seed=9), "k string, t long, v double").dropDuplicates(["k", "t"])
    for inclusive in (True, False):
        got = with_running_max(df, ["k"], [F.col("t")], F.col("v"), F.floor(F.col("t") / 53), "m", inclusive)
        upper = Window.currentRow if inclusive else -1
        w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, upper)
        want = df.select("k", "t", F.max("v").over(w).alias("m"))
        assert sorted(got.select("k", "t", "m").collect()) == sorted(want.collect())


def _readings(seed, steps):
    """Made-up readings of one device, with speeds around the limit of 90."""
    from datetime import datetime, timedelta

    rng = random.Random(seed)
    t, rows = datetime(2026, 3, 2), []
    for i in range(300):
        rows.append((f"r{i:04d}", "dev-1", t, rng.choice([None, float("nan"), 80.0, 95.0, 100.0, 120.0])))
        t += timedelta(microseconds=rng.choice(steps))
    return rows


def test_trips_split_only_after_more_than_the_gap(spark):
    rows = _readings(5, [1, 5_000_000, 599_999_999, 600_000_000, 600_000_001, 90_000_000_000])
    want = []
    for _, _, t, _ in rows:
        if want and (t - want[-1][1]).total_seconds() <= 600:
            want[-1] = (want[-1][0], t, want[-1][2] + 1)
        else:
            want.append((t, t, 1))
    df = spark.createDataFrame(rows, "id string, deviceId string, timestamp timestamp, speed double")
    got = device_trips(df).select("trip_start", "trip_end", "readings").collect()
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("steps", [[5_000_000], [700_000_000, 1_500_000_000], [5_000_000, 4_000_000_000, 90_000_000_000]])
def test_speeding_runs_cross_buckets(spark, steps):
    rows = _readings(6, steps)
    want, fast_before = [], False
    for _, _, t, speed in rows:
        fast = speed is not None and speed > 90
        if fast and fast_before:
            want[-1] = (want[-1][0], t, want[-1][2] + 1, max(want[-1][3], speed))
        elif fast:
            want.append((t, t, 1, speed))
        fast_before = fast
    df = spark.createDataFrame(rows, "id string, deviceId string, timestamp timestamp, speed double")
    got = speeding_episodes(df).select("start_time", "end_time", "readings", "max_speed").collect()
    assert sorted(map(tuple, got)) == want


def test_distance_of_a_day_starts_at_its_first_position(spark):
    """Made-up readings: one degree of latitude northwards, then a day with a single position."""
    from roadlake.operators.fleet import device_daily_activity

    rows = [("a", "d", "2026-03-02 08:00:00", "[51.0,0.0]"), ("b", "d", "2026-03-02 08:30:00", "[52.0,0.0]"), ("c", "d", "2026-03-03 08:00:00", "[52.0,0.0]")]
    vehicle = spark.createDataFrame(rows, "id string, deviceId string, timestamp string, location string")
    days = device_daily_activity(vehicle.withColumn("timestamp", F.to_timestamp("timestamp"))).orderBy("day").collect()
    assert [round(r["distance_km"], 2) for r in days] == [111.19, 0.0]
