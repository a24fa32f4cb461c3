"""Positions: reading the stored ``[lat, lon]`` text, distances and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


_NUMBER = r"\s*-?\d+(\.\d+)?([eE][+-]?\d+)?\s*"
_NUMBERS = rf"^\s*\[{_NUMBER}(,{_NUMBER})*\]\s*\z"


def _element(location: Column, index: int) -> Column:
    # Nearly all positions are arrays of numbers.  Others are read element by
    # element, so a bad second element does not hide the first; the marker tells
    # that nothing follows the array.
    fast = F.get(F.from_json(location, "array<double>"), index)
    parsed = F.try_parse_json(F.concat(F.lit("["), location, F.lit(',{"~":true}]')))
    item = F.try_variant_get(parsed, f"$[0][{index}]", "variant")
    number = F.schema_of_variant(item).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    whole = F.try_variant_get(parsed, "$[1]['~']", "boolean")
    slow = F.when(number & whole, F.try_variant_get(item, "$", "double"))
    return F.when(location.rlike(_NUMBERS), fast).otherwise(slow)


def latitude(location: Column) -> Column:
    """First element of the position array, or NULL when it is not a number."""
    return _element(location, 0)


def longitude(location: Column) -> Column:
    """Second element of the position array, or NULL when it is not a number."""
    return _element(location, 1)


def position(location: Column) -> Column:
    """``struct(lat, lon)``; NULL unless both coordinates are numbers."""
    lat, lon = latitude(location), longitude(location)
    return F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon")))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres on a sphere of radius 6371 km; NULL without both positions."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # rounding can take h above 1; least() would turn a NULL into 1 as well
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def cell(coordinate: Column, per_degree: int) -> Column:
    """Grid cell index ``floor(coordinate * per_degree)`` as a bigint."""
    return F.floor(coordinate * F.lit(float(per_degree))).cast("bigint")


def unit_vector_cell(lat: Column, lon: Column, size_km: float) -> list[Column]:
    """Cube cell of a point on the sphere, in cells of ``size_km``.

    Two points within ``size_km`` along the surface are within ``size_km`` in a
    straight line, so they fall in the same or a neighbouring cube cell.  This
    holds everywhere on the globe, poles and the date line included.
    """
    phi, lmb = F.radians(lat), F.radians(lon)
    x = F.cos(phi) * F.cos(lmb) * EARTH_RADIUS_KM
    y = F.cos(phi) * F.sin(lmb) * EARTH_RADIUS_KM
    z = F.sin(phi) * EARTH_RADIUS_KM
    return [F.floor(c / F.lit(size_km)).cast("bigint") for c in (x, y, z)]
