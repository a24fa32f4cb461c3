"""Rewrites, exports and merges keep rows whole and stay safe to rerun."""

import base64
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from roadlake.operators import cameras
from roadlake.plans import pipelines
from roadlake.sources import fs
from roadlake.sources.lake import register_tables
from roadlake.sources.tables import read_table
from tests.support import assert_same_rows, data_dir, rows_of_spark


def test_snapshots_are_written_once_per_id(spark, tmp_path):
    traffic = read_table(spark, data_dir("odd"), "traffic_data")
    root = str(tmp_path / "images")
    manifest = cameras.extract_camera_snapshots(traffic, root).collect()
    again = cameras.extract_camera_snapshots(traffic, root).collect()
    assert sorted(manifest) == sorted(again)
    assert len({r["id"] for r in manifest}) == len(manifest)
    written = [os.path.join(d, f) for d, _, files in os.walk(root) for f in files]
    assert len(written) == len(manifest)
    for r in manifest[:50]:
        path = os.path.join(root, r["cameraId"], r["day"].isoformat(), r["id"])
        assert os.path.getsize(path) == r["bytes"]
    rows = pq.read_table(f"{data_dir('odd')}/traffic_data.parquet").to_pylist()
    valid = set()
    for row in rows:
        s = row["snapshot"]
        if row["id"] and row["cameraId"] and row["timestamp"] and s:
            try:
                base64.b64decode(s, validate=True)
            except ValueError:
                continue
            valid.add(row["id"])
    assert {r["id"] for r in manifest} == valid


def stored_rows(spark, lake, feed):
    """Every row in any file of the feed, replaced files included."""
    return spark.read.schema(feed.schema).option("recursiveFileLookup", "true").parquet(f"{lake.home(feed)}/rows")


def test_registered_tables_see_appends_after_refresh(spark, tmp_path):
    folder = str(tmp_path / "data")
    read_table(spark, data_dir("sf0.001"), "vehicle_data").write.parquet(f"{folder}/vehicle_data")
    names = register_tables(spark, folder)
    assert names == ["spark_catalog.default.vehicle_data"]
    before = spark.sql(f"SELECT count(*) FROM {names[0]}").first()[0]
    read_table(spark, data_dir("sf0.001"), "vehicle_data").write.mode("append").parquet(f"{folder}/vehicle_data")
    pipelines.refresh_tables(spark, names)
    assert spark.sql(f"SELECT count(*) FROM {names[0]}").first()[0] == 2 * before


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reassembled_observations(spark, dataset):
    import json

    from roadlake.plans import analytics

    feeds = {
        n: pq.read_table(f"{data_dir(dataset)}/{n}.parquet").to_pylist()
        for n in ("vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data")
    }
    best = defaultdict(dict)
    for name, rows in feeds.items():
        for r in rows:
            if r["deviceId"] is None or r["timestamp"] is None:
                continue
            key = (r["deviceId"], r["timestamp"].replace(tzinfo=None))
            cur = best[key].get(name)
            rank = (r["id"] is None, r["id"] or "")
            if cur is None or rank < (cur["id"] is None, cur["id"] or ""):
                best[key][name] = r
    got = {(r["deviceId"], r["timestamp"]): r for r in analytics.reassemble_observations(spark, data_dir(dataset)).collect()}
    assert set(got) == set(best)
    for key, parts in best.items():
        row = got[key]
        assert row["feeds"] == len(parts)
        loc = next((parts[n]["location"] for n in ("vehicle_data", "traffic_data", "weather_data", "emergency_data")
                    if n in parts and parts[n]["location"] is not None), None)
        lat = None
        if loc is not None:
            try:
                arr = json.loads(loc)
                lat = float(arr[0]) if isinstance(arr, list) and arr and isinstance(arr[0], (int, float)) else None
            except ValueError:
                lat = None
        assert row["latitude"] == lat
        if "gps_data" in parts:
            assert row["vehicleType"] == parts["gps_data"]["vehicleType"]
        if "emergency_data" in parts:
            assert row["type"] == parts["emergency_data"]["type"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_sql_over_registered_feeds_matches_the_job(spark, dataset):
    from roadlake.plans import analytics

    via_sql = pipelines.lake_sql_over_feeds(spark, data_dir(dataset))
    job = analytics.speed_by_weather_condition(spark, data_dir(dataset)).drop("avg_speed")
    assert_same_rows(rows_of_spark(via_sql), rows_of_spark(job), "sql over feeds")
