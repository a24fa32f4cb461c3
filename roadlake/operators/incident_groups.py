"""Reports of one incident merged: clusters of reports that are near in space and time.

Reports of a kind are linked when they are close enough, and an incident is everything
that links connect.  Comparing all reports of a crowded place with each other would grow
with the square of their number.  Instead, space and time are cut into cells so small that
all reports of a cell are linked.  Cells are the nodes to connect, and two cells need only
one close pair of reports.  Whether there is one is mostly clear from the bounds of the
cells' reports.  Only where the bounds leave it open are the cells cut smaller.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.positions import EARTH_RADIUS_KM, haversine_km, latitude, longitude
from roadlake.functions.text import normalized
from roadlake.operators.common import not_null, sql_coordinate, sql_haversine, sql_incident, sql_strip
from roadlake.operators.components import connected_components
from roadlake.operators.incidents import incidents
from roadlake.workspace import checkpoint_root

#: Into how many parts a cell is cut along each axis where its bounds leave a link open.
_CUT = 4
#: One more than the cuts after which every cell is single.
_MOST_CUTS = 18
_AXES = ["x", "y", "z", "t"]


def _placed(emergency: DataFrame) -> DataFrame:
    """Reported incidents with their kind, position and point on the sphere (km); ``t`` is in microseconds."""
    position = [latitude(F.col("location")).alias("lat"), longitude(F.col("location")).alias("lon")]
    rows = not_null(incidents(emergency), "id", "timestamp")
    rows = rows.select("id", "deviceId", "timestamp", "status", normalized(F.col("type")).alias("kind"), *position)
    phi, lmb = F.radians("lat"), F.radians("lon")
    return rows.where("lat is not null and lon is not null").select(
        "*",
        (F.cos(phi) * F.cos(lmb) * EARTH_RADIUS_KM).alias("x"),
        (F.cos(phi) * F.sin(lmb) * EARTH_RADIUS_KM).alias("y"),
        (F.sin(phi) * EARTH_RADIUS_KM).alias("z"),
        F.unix_micros("timestamp").alias("t"),
    )


def _boxes(points: DataFrame, sizes: dict[str, float], cuts: int) -> DataFrame:
    """The cells cut ``cuts`` times: ``node``, place within it, and the bounds of their points.

    ``up`` is the place one cut before, and ``point`` the position of one of the points.
    It stands for all if the box is ``single``, that is not even a thousandth of a millimetre wide.
    """
    parts, of = _CUT**cuts, {}
    for axis, size in sizes.items():
        of[axis] = F.floor(F.col(axis) / (size / parts)).cast("long")
    place = F.concat_ws(":", *(of[a].cast("string") for a in _AXES))
    up = F.concat_ws(":", *(F.floor(of[a] / _CUT).cast("string") for a in _AXES))
    bounds = [f(a).alias(f"{a}_{end}") for a in _AXES for f, end in ((F.min, "low"), (F.max, "high"))]
    single = F.greatest(*(F.max(a) - F.min(a) for a in _AXES)) < 1e-9
    grouped = points.groupBy("node", "kind", place.alias("place"), up.alias("up"))
    return grouped.agg(*bounds, F.min(F.struct("lat", "lon")).alias("point"), single.alias("single"))


def _side(boxes: DataFrame, side: str) -> DataFrame:
    return boxes.select(*(F.col(c).alias(f"{side}_{c}") for c in boxes.columns))


def _judged(pairs: DataFrame, radius_km: float, window_micros: int) -> DataFrame:
    """Add ``linked``: whether two boxes hold a close pair; null if their bounds leave it open."""

    def c(side: str, name: str) -> Column:
        return F.col(f"{side}_{name}")

    def apart(axis: str) -> Column:
        return F.greatest(F.lit(0).cast("double"), c("a", f"{axis}_low") - c("b", f"{axis}_high"), c("b", f"{axis}_low") - c("a", f"{axis}_high"))

    def across(axis: str) -> Column:
        return F.greatest(c("a", f"{axis}_high") - c("b", f"{axis}_low"), c("b", f"{axis}_high") - c("a", f"{axis}_low"))

    # a distance along the surface as the square of the straight one; the margins cover rounding
    limit = (2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))) ** 2
    nearest, furthest = (sum((f(a) * f(a) for a in ("x", "y", "z")), F.lit(0.0)) for f in (apart, across))
    ends = (c(side, "point")[part] for side in ("a", "b") for part in ("lat", "lon"))
    exact = (haversine_km(*ends) <= radius_km) & (across("t") <= window_micros)
    sure = (furthest <= limit * (1 - 1e-6)) & (across("t") <= window_micros)
    never = (nearest > limit * (1 + 1e-6)) | (apart("t") > window_micros)
    verdict = F.when(never, False).when(c("a", "single") & c("b", "single"), exact).when(sure, True)
    return pairs.withColumn("linked", verdict)


def _neighbours(boxes: DataFrame, sizes: dict[str, float], reach: dict[str, float]) -> DataFrame:
    """Pairs of cells of one kind that may hold a close pair, from an equi-join on coarser cells.

    One side is in the coarse cell of its lower corner, and the other in those within reach,
    at most two along each axis.
    """
    wide = {a: 2 * (reach[a] + sizes[a]) for a in _AXES}
    here = _side(boxes, "b").select("*", *(F.floor(F.col(f"b_{a}_low") / wide[a]).alias(a) for a in _AXES))
    around = _side(boxes, "a")
    for a in _AXES:
        low = F.floor((F.col(f"a_{a}_low") - reach[a] - sizes[a]) / wide[a])
        high = F.floor((F.col(f"a_{a}_high") + reach[a]) / wide[a])
        around = around.select("*", F.explode(F.array_distinct(F.array(low, high))).alias(a))
    around, here = around.withColumn("kind", F.col("a_kind")), here.withColumn("kind", F.col("b_kind"))
    return around.join(here, ["kind", *_AXES]).where("a_node < b_node").drop("kind", *_AXES)


def _links(points: DataFrame, sizes: dict[str, float], radius_km: float, window_micros: int) -> DataFrame:
    """Pairs ``a``, ``b`` of cells that hold a close pair of points."""
    reach = {"x": radius_km, "y": radius_km, "z": radius_km, "t": float(window_micros)}
    pairs = _judged(_neighbours(_boxes(points, sizes, 0), sizes, reach), radius_km, window_micros).where("linked is not false").checkpoint()
    nodes = [F.col("a_node").alias("a"), F.col("b_node").alias("b")]
    found = pairs.where("linked").select(nodes).distinct()
    for cuts in range(1, _MOST_CUTS):
        # one close pair settles two cells, whatever else they hold
        settled = found.select(F.col("a").alias("a_node"), F.col("b").alias("b_node"))
        still = pairs.where("linked is null").select("a_node", "a_place", "b_node", "b_place").join(settled, ["a_node", "b_node"], "left_anti")
        still = still.withColumnsRenamed({"a_place": "a_up", "b_place": "b_up"}).checkpoint()
        if still.isEmpty():
            break
        concerned = still.select(F.explode(F.array("a_node", "b_node")).alias("node")).distinct()
        boxes = _boxes(points.join(concerned, "node", "left_semi"), sizes, cuts)
        smaller = still.join(_side(boxes, "a"), ["a_node", "a_up"]).join(_side(boxes, "b"), ["b_node", "b_up"])
        pairs = _judged(smaller, radius_km, window_micros).where("linked is not false").checkpoint()
        found = found.unionAll(pairs.where("linked").select(nodes)).distinct().checkpoint()
    return found


def merge_incident_reports(emergency: DataFrame, radius_km: float = 1.0, window_seconds: int = 300) -> DataFrame:
    """One row per incident: all reports of a kind that a chain of links connects.

    Two reports are linked when they are at most ``radius_km`` apart along the surface and
    at most ``window_seconds`` apart in time.  Reports without id, time or position are left
    out, and repeated ones count once.  An incident has the least id of its reports, their
    extent in time, how many reports and devices there are, and whether the last one calls
    it active.
    """
    checkpoint_root(emergency.sparkSession)
    window = window_seconds * 1_000_000
    # the diagonal of a cell is just below the radius
    side = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM)) / math.sqrt(3) * (1 - 1e-6)
    sizes = {"x": side, "y": side, "z": side, "t": float(window)}
    cell = F.concat_ws(":", *(F.floor(F.col(a) / sizes[a]).cast("string") for a in _AXES))
    reports = _placed(emergency).withColumn("node", F.concat_ws("|", cell, "kind")).checkpoint()
    points = reports.select("node", "kind", "lat", "lon", *_AXES)
    groups = connected_components(_links(points, sizes, radius_km, window))
    whole = reports.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    active = F.coalesce(normalized(F.col("status")) == "active", F.lit(False)).alias("active")
    return (
        whole.groupBy("component")
        .agg(
            F.min("id").alias("incident_id"),
            F.min("kind").alias("kind"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.count_distinct("id").alias("reports"),
            F.count_distinct("deviceId").alias("devices"),
            F.max(F.struct("timestamp", active)).alias("last"),
        )
        .select("incident_id", "kind", "first_time", "last_time", "reports", "devices", "last.active")
    )


# Reference SQL (DuckDB): every pair of reports compared, and links followed until nothing is new.
_LAT, _LON = sql_coordinate("location", 0), sql_coordinate("location", 1)
MERGE_INCIDENT_REPORTS_SQL = f"""
WITH RECURSIVE r AS MATERIALIZED (
  SELECT row_number() OVER () AS n, id, "deviceId", "timestamp" AS t, lower({sql_strip('"type"')}) AS kind,
         {_LAT} AS lat, {_LON} AS lon, lower({sql_strip('status')}) = 'active' AS active
  FROM emergency_data
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND {sql_incident('"type"')} AND {_LAT} IS NOT NULL AND {_LON} IS NOT NULL),
links AS MATERIALIZED (
  SELECT a.n AS a, b.n AS b FROM r a JOIN r b ON a.kind = b.kind AND abs(epoch_us(a.t) - epoch_us(b.t)) <= 300000000
  AND {sql_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 1.0),
reached(a, b) AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
g AS (SELECT a AS n, min(b) AS component FROM reached GROUP BY a)
SELECT min(id) AS incident_id, min(kind) AS kind, min(t) AS first_time, max(t) AS last_time, count(DISTINCT id) AS reports,
       count(DISTINCT "deviceId") AS devices, coalesce(bool_or(active) FILTER (WHERE t = latest), false) AS active
FROM (SELECT *, max(t) OVER (PARTITION BY component) AS latest FROM r JOIN g USING (n)) GROUP BY component
"""
