"""Anonymous tracks: what pseudonyms tell and what they do not, and exact medians."""

import contextlib
import io
import os
import random
from statistics import median

from pyspark.sql import functions as F

from roadlake.functions.positions import latitude, longitude
from roadlake.functions.times import utc_day
from roadlake.operators.anonymous import export_anonymous_tracks
from roadlake.operators.ranks import exact_medians
from roadlake.sources.tables import read_table
from tests.support import data_dir


def test_pseudonyms_hold_for_one_device_and_day(spark, tmp_path):
    vehicle = read_table(spark, data_dir("odd"), "vehicle_data")
    secret = "made up for this test"
    tracks = export_anonymous_tracks(vehicle, str(tmp_path / "a"), secret)
    placed = latitude(F.col("location")).isNotNull() & longitude(F.col("location")).isNotNull()
    rows = vehicle.where("deviceId is not null and timestamp is not null").where(placed).distinct()
    assert tracks.count() == rows.count()
    days = rows.groupBy("deviceId", utc_day(F.col("timestamp"))).count()
    sizes = [sorted(r["count"] for r in frame.collect()) for frame in (days, tracks.groupBy("pseudonym").count())]
    assert sizes[0] == sizes[1]
    again, other = (export_anonymous_tracks(vehicle, str(tmp_path / name), key) for name, key in (("b", secret), ("c", "another")))
    assert again.exceptAll(tracks).count() == 0
    assert other.select("pseudonym").intersect(tracks.select("pseudonym")).count() == 0


def test_the_secret_is_in_no_file_and_no_plan(spark, tmp_path):
    secret = "made-up-and-easy-to-find"
    tracks = export_anonymous_tracks(read_table(spark, data_dir("sf0.001"), "vehicle_data"), str(tmp_path / "t"), secret)
    printed = io.StringIO()
    with contextlib.redirect_stdout(printed):
        tracks.explain("extended")
    assert secret not in printed.getvalue()
    for folder, _, files in os.walk(tmp_path):
        for name in files:
            with open(os.path.join(folder, name), "rb") as file:
                assert secret.encode() not in file.read()


def test_medians_of_any_group_are_exact(spark):
    pick = random.Random(3)
    groups = {"one": [7], "two": [0, 600_000_000], "same": [5] * 101, "many": [pick.randrange(600_000_001) for _ in range(4000)]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v long")
    got = {r["k"]: r["median"] for r in exact_medians(rows, ["k"], "v", 600_000_000).collect()}
    assert got == {k: median(vs) for k, vs in groups.items()}
