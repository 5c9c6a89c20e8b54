"""Per-polygon arithmetic used inside Arrow batch functions.

The equal-area centroid needs a handful of sums over each ring's vertices.
Expressed as nested Spark higher-order functions, the optimizer inlines the
ring sums into every later reference of the centroid, so the same numbers
are computed in NumPy here, next to the WKB decode, one zone at a time.
Formulas are those of ``sitelens.functions.geo``.
"""

from __future__ import annotations

import numpy as np

from sitelens.functions.geo import (
    EQUAL_AREA_K,
    EQUAL_AREA_QP,
    WGS84_A,
    WGS84_E,
    WGS84_E2,
)


def equal_area_xy(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    s = np.sin(np.radians(lat))
    q = (1.0 - WGS84_E2) * (s / (1.0 - WGS84_E2 * s * s) + np.arctanh(WGS84_E * s) / WGS84_E)
    return WGS84_A * EQUAL_AREA_K * np.radians(lon), WGS84_A * q / (2.0 * EQUAL_AREA_K)


def equal_area_lonlat(x: float, y: float) -> tuple[float, float]:
    e2, e4, e6 = WGS84_E2, WGS84_E2 ** 2, WGS84_E2 ** 3
    ratio = min(1.0, max(-1.0, 2.0 * EQUAL_AREA_K * y / (WGS84_A * EQUAL_AREA_QP)))
    beta = np.arcsin(ratio)
    phi = (beta
           + (e2 / 3.0 + 31.0 * e4 / 180.0 + 517.0 * e6 / 5040.0) * np.sin(2.0 * beta)
           + (23.0 * e4 / 360.0 + 251.0 * e6 / 3780.0) * np.sin(4.0 * beta)
           + (761.0 * e6 / 45360.0) * np.sin(6.0 * beta))
    return float(np.degrees(x / (WGS84_A * EQUAL_AREA_K))), float(np.degrees(phi))


def shoelace(xs: np.ndarray, ys: np.ndarray) -> tuple[float, float, float]:
    """(2 × signed area, Σ(x_i + x_j)·cross, Σ(y_i + y_j)·cross) over the cyclic ring."""
    xj = np.roll(xs, -1)
    yj = np.roll(ys, -1)
    cross = xs * yj - xj * ys
    return float(cross.sum()), float(((xs + xj) * cross).sum()), float(((ys + yj) * cross).sum())


def unwrap_longitudes(rings: list) -> list:
    """Shift western longitudes by +360° when a shape spans the antimeridian
    (its longitudes range over more than 180°), so its parts sit side by side."""
    lons = np.concatenate([lon for _, _, lon, _ in rings])
    if lons.max() - lons.min() <= 180.0:
        return rings
    return [(part, ring, np.where(lon < 0.0, lon + 360.0, lon), lat)
            for part, ring, lon, lat in rings]


def equal_area_centroid(rings: list, unwrap: bool = False) -> tuple[float, float, float]:
    """(centroid_lon, centroid_lat, projected_area) of decoded rings.

    Outer rings (ring_index 0) add and holes subtract their absolute areas,
    whatever their winding; parts add. Sums are relative to the first vertex
    so small polygons keep their precision. Zero total area falls back to the
    mean of the outer-ring vertices. Longitudes are used as stored unless
    ``unwrap`` is set, in which case a shape split at ±180° is joined first
    and the centroid longitude is brought back into [-180, 180).
    """
    if not rings:
        return float("nan"), float("nan"), 0.0
    if unwrap:
        rings = unwrap_longitudes(rings)
    projected = [(ring, *equal_area_xy(lon, lat)) for _, ring, lon, lat in rings]
    ox, oy = projected[0][1][0], projected[0][2][0]
    w_total = mx = my = 0.0
    for ring, x, y in projected:
        a2, sx, sy = shoelace(x - ox, y - oy)
        sign = 1.0 if ring == 0 else -1.0
        orient = np.sign(a2)
        w_total += sign * abs(a2) / 2.0
        mx += sign * orient * sx / 6.0
        my += sign * orient * sy / 6.0
    if w_total != 0.0:
        cx, cy = ox + mx / w_total, oy + my / w_total
    else:
        outer_x = np.concatenate([x for ring, x, _ in projected if ring == 0])
        outer_y = np.concatenate([y for ring, _, y in projected if ring == 0])
        cx, cy = float(outer_x.mean()), float(outer_y.mean())
    lon, lat = equal_area_lonlat(cx, cy)
    if unwrap and lon >= 180.0:
        lon -= 360.0
    return lon, lat, w_total
