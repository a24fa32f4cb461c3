"""Co-located device groups equal the connected components found by a
plain union-find over all device pairs sharing a camera minute."""

from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from roadlake.operators.cameras import co_located_device_groups
from roadlake.plans import analytics
from tests.support import data_dir


def brute_force(rows):
    cells = defaultdict(set)
    for device, camera, ts in rows:
        if device is None or camera is None or ts is None:
            continue
        cells[(camera, ts.replace(second=0, microsecond=0))].add(device)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linked = set()
    for devices in cells.values():
        devices = sorted(devices)
        if len(devices) > 1:
            linked.update(devices)
            for d in devices[1:]:
                a, b = find(devices[0]), find(d)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for d in linked:
        members[find(d)].append(d)
    return {d: (min(m), len(m)) for m in members.values() for d in m}


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_groups_match_union_find(spark, dataset):
    table = pq.read_table(f"{data_dir(dataset)}/traffic_data.parquet", columns=["deviceId", "cameraId", "timestamp"])
    rows = [(r["deviceId"], r["cameraId"], r["timestamp"]) for r in table.to_pylist()]
    expected = brute_force(rows)
    got = {r["deviceId"]: (r["group_id"], r["group_size"]) for r in analytics.co_located_device_groups(spark, data_dir(dataset)).collect()}
    assert got == expected


def test_groups_are_transitive(spark):
    # Made-up sightings: a-b at cam-1, b-c at cam-2 a minute later, d alone, e-f elsewhere.
    t = datetime(2026, 3, 2, 8, 0, 5)
    rows = [
        ("a", "cam-1", t), ("b", "cam-1", t + timedelta(seconds=30)),
        ("b", "cam-2", t + timedelta(minutes=1)), ("c", "cam-2", t + timedelta(minutes=1, seconds=2)),
        ("d", "cam-1", t + timedelta(minutes=5)),
        ("e", "cam-9", t), ("f", "cam-9", t), ("f", "cam-9", t),
        (None, "cam-1", t), ("g", None, t),
    ]
    df = spark.createDataFrame(rows, "deviceId string, cameraId string, timestamp timestamp")
    got = {r["deviceId"]: (r["group_id"], r["group_size"]) for r in co_located_device_groups(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "e": ("e", 2), "f": ("e", 2)}
