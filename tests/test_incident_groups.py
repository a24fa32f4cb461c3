"""Merging incident reports against comparing every pair, on made-up reports."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from roadlake.operators.incident_groups import merge_incident_reports

SCHEMA = "id string, deviceId string, location string, timestamp timestamp, type string, status string"
START = datetime(2026, 3, 2, 8)
KM = 180 / math.pi / 6371.0


def plain_groups(places):
    """The sets of reports (latitude, longitude, seconds, kind) that links within 1 km and 5 minutes connect."""
    lat, lon = np.radians([p[0] for p in places]), np.radians([p[1] for p in places])
    at, kind = np.array([p[2] for p in places]), np.array([p[3] for p in places])
    left, found = set(range(len(places))), []
    while left:
        group, edge = set(), {left.pop()}
        while edge:
            i = edge.pop()
            group.add(i)
            h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
            near = (2 * 6371.0 * np.arcsin(np.sqrt(h)) <= 1.0) & (abs(at - at[i]) <= 300) & (kind == kind[i])
            new = set(np.flatnonzero(near).tolist()) & left
            left -= new
            edge |= new
        found.append(group)
    return found


def scattered(pick):
    return [(51 + pick.random() * 0.2, pick.random() * 0.3, pick.randrange(6000), pick.choice(["Fire", "Police"])) for _ in range(1500)]


def two_crowds(pick):
    """Crowds around two places whose nearest reports are just within or just beyond a kilometre."""
    return [(51.5 + (i % 2 * 1.02 + pick.random() * 0.02) * KM, pick.random() * 0.0005, pick.randrange(60), "Fire") for i in range(3000)]


def crowds_apart(pick):
    return [(51.5 + (i % 2 * 1.0205 + pick.random() * 0.02) * KM, 0.0, 7, "Fire") for i in range(3000)]


def long_chain(pick):
    """Each report is in reach of the next one only, in space and in time."""
    return [(-60 + i * 0.99 * KM, 179.9999, i * 299, "Medical") for i in range(400)]


def poles_and_date_line(pick):
    return [(89.999, lon, 0, "Fire") for lon in range(-180, 180, 30)] + [(10.0, lon, 0, "Fire") for lon in (179.999, -179.999, 179.98)]


@pytest.mark.parametrize("make", [scattered, two_crowds, crowds_apart, long_chain, poles_and_date_line])
def test_groups_match_comparing_all_pairs(spark, make):
    places = make(random.Random(6))
    rows = [(f"{i:05d}", f"d{i % 7}", f"[{lat!r},{lon!r}]", START + timedelta(seconds=at), kind, "Active") for i, (lat, lon, at, kind) in enumerate(places)]
    reports = spark.createDataFrame([*rows, *rows[:5]], SCHEMA).repartition(4)
    got = {r["incident_id"]: r["reports"] for r in merge_incident_reports(reports).collect()}
    assert got == {f"{min(g):05d}": len(g) for g in plain_groups(places)}


def test_no_reports(spark):
    assert merge_incident_reports(spark.createDataFrame([], SCHEMA)).count() == 0
