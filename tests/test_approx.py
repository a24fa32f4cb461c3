"""Approximate and sampled results stay within their stated bounds."""

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadlake.plans import analytics
from tests.support import _norm, data_dir


def _vehicle(dataset):
    return pq.read_table(f"{data_dir(dataset)}/vehicle_data.parquet").to_pylist()


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_distinct_devices_per_hour(spark, dataset):
    exact = defaultdict(set)
    readings = Counter()
    for r in _vehicle(dataset):
        if r["deviceId"] is None or r["timestamp"] is None:
            continue
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        exact[hour].add(r["deviceId"])
        readings[hour] += 1
    got = {r["hour"].replace(tzinfo=None): r for r in analytics.approx_distinct_devices_hourly(spark, data_dir(dataset)).collect()}
    assert set(got) == {h.replace(tzinfo=None) for h in exact}
    close = 0
    for hour, devices in exact.items():
        row = got[hour.replace(tzinfo=None)]
        n = len(devices)
        assert row["readings"] == readings[hour]
        if n <= 20:
            assert row["devices_estimate"] == n
        assert abs(row["devices_estimate"] - n) <= 0.3 * n
        close += abs(row["devices_estimate"] - n) <= 0.1 * n
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_speed_quantiles_by_make(spark, dataset):
    speeds = defaultdict(list)
    for r in _vehicle(dataset):
        if r["speed"] is not None and not math.isnan(r["speed"]):
            speeds[r["make"]].append(r["speed"])
    rows = analytics.approx_speed_quantiles_by_make(spark, data_dir(dataset)).collect()
    assert {r["make"] for r in rows} == set(speeds)
    for r in rows:
        values = sorted(speeds[r["make"]])
        n = len(values)
        assert r["readings"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_sample_sizes_membership_and_repeatability(spark, dataset):
    rows = pq.read_table(f"{data_dir(dataset)}/weather_data.parquet").to_pylist()
    population = defaultdict(Counter)
    for r in rows:
        if r["timestamp"] is None:
            continue
        c = r["weatherCondition"]
        if c is not None:
            s = c.strip(" \t\r\n")
            c = s[:1].upper() + s[1:].lower()
        population[c][tuple(sorted((k, _norm(v, 12)) for k, v in r.items()))] += 1
    first = analytics.sample_readings_by_condition(spark, data_dir(dataset)).collect()
    again = analytics.sample_readings_by_condition(spark, data_dir(dataset)).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    drawn = defaultdict(Counter)
    for r in first:
        d = r.asDict()
        cond = d.pop("condition")
        drawn[cond][tuple(sorted((k, _norm(v, 12)) for k, v in d.items()))] += 1
    assert set(drawn) == set(population)
    for cond, counts in drawn.items():
        assert sum(counts.values()) == min(100, sum(population[cond].values()))
        for row, k in counts.items():
            assert k <= population[cond][row]


def test_corridor_speed_profile(spark):
    import json

    rows = _vehicle("sf0.1")
    groups = defaultdict(list)
    for r in rows:
        s, ts = r["speed"], r["timestamp"]
        if s is None or math.isnan(s) or ts is None or r["location"] is None:
            continue
        try:
            loc = json.loads(r["location"])
        except ValueError:
            continue
        if not (isinstance(loc, list) and len(loc) >= 2 and all(isinstance(x, (int, float)) for x in loc[:2])):
            continue
        how = ts.weekday() * 24 + ts.hour
        groups[(math.floor(loc[0] * 100), math.floor(loc[1] * 100), how)].append(s)
    got = analytics.corridor_speed_profile(spark, data_dir("sf0.1")).collect()
    assert {(r["cell_lat"], r["cell_lon"], r["hour_of_week"]) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r["cell_lat"], r["cell_lon"], r["hour_of_week"])])
        n = len(values)
        assert r["readings"] == n
        assert r["avg_speed"] == pytest.approx(sum(values) / n)
        for q, name in ((0.5, "p50_speed"), (0.85, "p85_speed")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_sample_is_exact_whatever_the_partitioning(spark, dataset):
    from roadlake.functions.text import clean_condition
    from roadlake.operators.weather import sample_readings_by_condition
    from roadlake.sources.tables import read_table
    from tests.support import assert_same_rows, rows_of_spark

    weather = read_table(spark, data_dir(dataset), "weather_data")
    sample = sample_readings_by_condition(weather, k=50)
    spread = sample_readings_by_condition(weather.repartition(23), k=50)
    assert_same_rows(rows_of_spark(sample), rows_of_spark(spread), "sample")
    # Without replacement: no row is drawn more often than it is stored.
    assert sample.drop("condition").exceptAll(weather).count() == 0
    sizes = weather.where("timestamp IS NOT NULL").groupBy(clean_condition(F.col("weatherCondition")).alias("c")).count()
    want = {r["c"]: min(50, r["count"]) for r in sizes.collect()}
    assert {r["condition"]: r["count"] for r in sample.groupBy("condition").count().collect()} == want


def test_sample_of_many_copies_of_one_row(spark):
    from roadlake.operators.weather import sample_readings_by_condition
    from roadlake.sources.tables import read_table

    one = read_table(spark, data_dir("sf0.001"), "weather_data").where("timestamp IS NOT NULL AND id IS NOT NULL").limit(1)
    copies = one.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("n")
    assert sample_readings_by_condition(copies).count() == 100


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_incident_response_by_area(spark, dataset):
    import json

    from roadlake.plans import analytics as jobs

    resolutions = jobs.incident_resolution_times(spark, data_dir(dataset)).collect()
    rows = pq.read_table(f"{data_dir(dataset)}/emergency_data.parquet").to_pylist()
    where = {}
    for r in rows:
        if r["deviceId"] is not None and r["timestamp"] is not None:
            where.setdefault((r["deviceId"], r["type"], r["timestamp"].replace(tzinfo=None)), set()).add(r["location"])
    groups = defaultdict(list)
    for res in resolutions:
        locations = where[(res["deviceId"], res["type"], res["active_time"].replace(tzinfo=None))]
        assert len(locations) == 1
        (loc,) = locations
        try:
            arr = json.loads(loc) if loc is not None else None
        except ValueError:
            arr = None
        if isinstance(arr, list) and len(arr) >= 2 and all(isinstance(x, (int, float)) for x in arr[:2]):
            groups[(math.floor(arr[0] * 10), math.floor(arr[1] * 10), res["type"])].append(res["minutes"])
    got = jobs.incident_response_by_area(spark, data_dir(dataset)).collect()
    assert {(r["cell_lat"], r["cell_lon"], r["type"]) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r["cell_lat"], r["cell_lon"], r["type"])])
        n = len(values)
        assert r["resolutions"] == n
        assert r["avg_minutes"] == pytest.approx(sum(values) / n)
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - r["median_minutes"]) < 1e-9]
        assert ranks and min(abs(k - math.ceil(0.5 * n)) for k in ranks) <= max(1, 0.01 * n)
