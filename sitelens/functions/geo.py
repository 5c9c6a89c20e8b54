"""Geodesy as Spark column expressions.

Everything here is a plain Catalyst expression (or a higher-order function
over in-row arrays), so it runs inside the JVM with no Python round trip.

Formulas:
- cylindrical equal-area projection with standard parallel 30° on the WGS84
  ellipsoid (Snyder, Map Projections: A Working Manual, 1987), forward and the
  three-term series inverse;
- transverse Mercator on WGS84 by the Krüger n-series to fourth order
  (Karney, Transverse Mercator with an accuracy of a few nanometers, 2011);
- haversine great-circle distance on a sphere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)
WGS84_E = math.sqrt(WGS84_E2)

# Equal-area plane: standard parallel 30 degrees.
EQUAL_AREA_STANDARD_PARALLEL = 30.0
_SIN_SP = math.sin(math.radians(EQUAL_AREA_STANDARD_PARALLEL))
EQUAL_AREA_K = math.cos(math.radians(EQUAL_AREA_STANDARD_PARALLEL)) / math.sqrt(
    1.0 - WGS84_E2 * _SIN_SP * _SIN_SP)


def _q_scalar(sin_phi: float) -> float:
    e = WGS84_E
    return (1.0 - WGS84_E2) * (sin_phi / (1.0 - WGS84_E2 * sin_phi * sin_phi)
                               + math.atanh(e * sin_phi) / e)


EQUAL_AREA_QP = _q_scalar(1.0)

# Mean earth radius in miles used for site-to-zone distances.
EARTH_RADIUS_MILES = 3958.8

# Transverse Mercator constants of UTM.
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0
_N = WGS84_F / (2.0 - WGS84_F)
UTM_RECTIFYING_RADIUS = WGS84_A / (1.0 + _N) * (1.0 + _N ** 2 / 4.0 + _N ** 4 / 64.0)
UTM_ALPHA = (
    _N / 2.0 - 2.0 * _N ** 2 / 3.0 + 5.0 * _N ** 3 / 16.0 + 41.0 * _N ** 4 / 180.0,
    13.0 * _N ** 2 / 48.0 - 3.0 * _N ** 3 / 5.0 + 557.0 * _N ** 4 / 1440.0,
    61.0 * _N ** 3 / 240.0 - 103.0 * _N ** 4 / 140.0,
    49561.0 * _N ** 4 / 161280.0,
)


# --------------------------------------------------------------------------
# Equal-area projection
# --------------------------------------------------------------------------

def equal_area_x(lon_deg: Column) -> Column:
    return F.lit(WGS84_A * EQUAL_AREA_K) * F.radians(lon_deg)


def equal_area_y(lat_deg: Column) -> Column:
    s = F.sin(F.radians(lat_deg))
    q = F.lit(1.0 - WGS84_E2) * (
        s / (F.lit(1.0) - F.lit(WGS84_E2) * s * s)
        + F.atanh(F.lit(WGS84_E) * s) / F.lit(WGS84_E))
    return F.lit(WGS84_A / (2.0 * EQUAL_AREA_K)) * q


def equal_area_lon(x: Column) -> Column:
    return F.degrees(x / F.lit(WGS84_A * EQUAL_AREA_K))


def equal_area_lat(y: Column) -> Column:
    e2, e4, e6 = WGS84_E2, WGS84_E2 ** 2, WGS84_E2 ** 3
    ratio = F.lit(2.0 * EQUAL_AREA_K / (WGS84_A * EQUAL_AREA_QP)) * y
    beta = F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    phi = (beta
           + F.lit(e2 / 3.0 + 31.0 * e4 / 180.0 + 517.0 * e6 / 5040.0) * F.sin(2.0 * beta)
           + F.lit(23.0 * e4 / 360.0 + 251.0 * e6 / 3780.0) * F.sin(4.0 * beta)
           + F.lit(761.0 * e6 / 45360.0) * F.sin(6.0 * beta))
    return F.degrees(phi)


# --------------------------------------------------------------------------
# Distances
# --------------------------------------------------------------------------

def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius: float = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance; the square-root argument is capped at 1."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2.0), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2.0), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def outline_sides(outline: Column) -> Column:
    """Sides of a convex outline, all in one direction: start (x, y) and run (dx, dy).

    ``outline`` is an array of (x, y), closed or not, in either direction.
    """
    size = F.size(outline)
    sides = F.transform(outline, lambda a, i: F.struct(a.alias("a"), F.get(outline, (i + 1) % size).alias("b")))
    turn = F.aggregate(sides, F.lit(0.0), lambda sum_, s: sum_ + (s.a.x - outline[0].x) * (s.b.y - outline[0].y)
                       - (s.b.x - outline[0].x) * (s.a.y - outline[0].y))
    # An array of one value, so that the direction is found once and not for every side.
    return F.flatten(F.transform(F.array(F.signum(turn)), lambda way: F.transform(sides, lambda s: F.struct(
        s.a.x.alias("x"), s.a.y.alias("y"), ((s.b.x - s.a.x) * way).alias("dx"), ((s.b.y - s.a.y) * way).alias("dy")))))


def box_reaches_sides(sides: Column, min_lon: Column, min_lat: Column, max_lon: Column, max_lat: Column) -> Column:
    """``no_side_between`` for an outline whose ``outline_sides`` are kept as a column."""
    return F.forall(sides, lambda s: (F.greatest(s.dx * (min_lat - s.y), s.dx * (max_lat - s.y))
                                      + F.greatest(-s.dy * (min_lon - s.x), -s.dy * (max_lon - s.x))) >= 0)


def no_side_between(outline: Column, min_lon: Column, min_lat: Column, max_lon: Column, max_lat: Column) -> Column:
    """Whether no side of a convex outline has the whole box beyond it.

    If their bounds overlap as well, box and outline have a point in common; borders
    count. ``outline`` is an array of (x, y), closed or not, in either direction.
    """
    return box_reaches_sides(outline_sides(outline), min_lon, min_lat, max_lon, max_lat)


# --------------------------------------------------------------------------
# Imaging geometry
# --------------------------------------------------------------------------

# Area of interest: half-width 0.9 * sqrt(acres in m^2), clamped to 800..8000 m.
SQUARE_METRES_PER_ACRE = 4046.86
AOI_SCALE = 0.9
AOI_MIN_M = 800.0
AOI_MAX_M = 8000.0
METRES_PER_DEGREE = 111000.0


def aoi_buffer_m(acres: Column) -> Column:
    raw = F.lit(AOI_SCALE) * F.sqrt(F.lit(SQUARE_METRES_PER_ACRE) * acres)
    clamped = F.least(F.lit(AOI_MAX_M), F.greatest(F.lit(AOI_MIN_M), raw))
    return F.when(acres.isNull() | (acres <= 0), F.lit(AOI_MIN_M)).otherwise(clamped)


def utm_zone(lon: Column) -> Column:
    """floor((lon + 180) / 6) + 1, capped at 60 (longitude 180 is zone 60)."""
    return F.least(F.lit(60), (F.floor((lon + 180.0) / 6.0) + 1).cast("int")).cast("int")


def utm_epsg_code(lon: Column, lat: Column) -> Column:
    """'EPSG:326zz' in the north (lat >= 0), else 'EPSG:327zz'."""
    prefix = F.when(lat >= 0, F.lit("EPSG:326")).otherwise(F.lit("EPSG:327"))
    return F.concat(prefix, F.lpad(utm_zone(lon).cast("string"), 2, "0"))


def utm_project(lon: Column, lat: Column, zone: Column, south: Column) -> tuple[Column, Column]:
    """(easting, northing) of (lon, lat) in the given UTM zone."""
    phi = F.radians(lat)
    lam = F.radians(lon - (zone.cast("double") * 6.0 - 183.0))
    e = F.lit(WGS84_E)
    s = F.sin(phi)
    t = F.sinh(F.atanh(s) - e * F.atanh(e * s))
    xi = F.atan2(t, F.cos(lam))
    eta = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    x_sum = eta
    y_sum = xi
    for j, alpha in enumerate(UTM_ALPHA, start=1):
        x_sum = x_sum + F.lit(alpha) * F.cos(2.0 * j * xi) * F.sinh(2.0 * j * eta)
        y_sum = y_sum + F.lit(alpha) * F.sin(2.0 * j * xi) * F.cosh(2.0 * j * eta)
    k = UTM_SCALE * UTM_RECTIFYING_RADIUS
    easting = F.lit(UTM_FALSE_EASTING) + F.lit(k) * x_sum
    northing = F.lit(k) * y_sum + F.when(south, F.lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(0.0)
    return easting, northing


def epsg_zone(epsg: Column) -> tuple[Column, Column]:
    """Zone number and south flag of an EPSG 326zz / 327zz code."""
    return (epsg % 100).cast("int"), (F.floor(epsg / 100) == 327)
