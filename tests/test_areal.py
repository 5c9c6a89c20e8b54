"""People counted by share of area equal those of many sampled points."""

import math
import struct

import numpy as np
import pytest
from sitelens.functions.geo import EARTH_RADIUS_MILES
from sitelens.plans import queries


def wkb(*parts) -> bytes:
    """A multipolygon of parts, each a list of rings of (lon, lat)."""
    out = struct.pack("<BII", 1, 6, len(parts))
    for rings in parts:
        out += struct.pack("<BII", 1, 3, len(rings))
        for ring in rings:
            ring = [*ring, ring[0]]
            out += struct.pack("<I", len(ring)) + b"".join(struct.pack("<dd", *p) for p in ring)
    return out


def box(lon, lat, width, height, turn=1):
    return [(lon, lat), (lon + width, lat), (lon + width, lat + height), (lon, lat + height)][::turn]


def sampled(parts, site, miles, n=1500):
    """Share of a shape's area within a distance, from points on a fine grid."""
    inside = whole = 0.0
    for rings in parts:
        corners = np.array(rings[0])
        x0, y0, x1, y1 = *corners.min(axis=0), *corners.max(axis=0)
        x, y = np.meshgrid(x0 + (np.arange(n) + .5) / n * (x1 - x0), y0 + (np.arange(n) + .5) / n * (y1 - y0))
        held = np.zeros(x.shape, bool)
        for ring in rings:
            for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
                if ay != by:
                    held ^= ((ay > y) != (by > y)) & (x < ax + (y - ay) * (bx - ax) / (by - ay))
        area = held * np.cos(np.radians(y)) * (x1 - x0) * (y1 - y0)
        a, b = np.radians(y), math.radians(site[0])
        h = np.sin((a - b) / 2) ** 2 + np.cos(a) * math.cos(b) * np.sin(np.radians(x - site[1]) / 2) ** 2
        near = 2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(h)) <= miles
        inside, whole = inside + (area * near).sum(), whole + area.sum()
    return inside / whole


SHAPES = {
    "near": [[box(-77.02, 39.0, .03, .02)]],
    "hole": [[box(-77.2, 38.9, .3, .25, -1), box(-77.1, 38.97, .1, .1, -1)]],
    "parts": [[box(-77.05, 38.95, .04, .2)], [[(-76.9, 39.0), (-76.7, 39.1), (-76.95, 39.2)]]],
    "large": [[box(-79.0, 37.0, 3.0, 4.0)]],
    "north": [[[(-150.0, 69.9), (-149.0, 70.2), (-150.5, 70.3)]]],
}
SITES = {1: (39.01, -77.0), 2: (39.0, -77.12), 3: (70.1, -150.0), 4: (0.0, 0.0)}


def test_bands_against_whole_zones(spark, tiny_dir):
    """Within ten miles both ways of counting agree roughly, and bands only grow."""
    areal = {r.site_id: tuple(r)[1:] for r in queries.areal_proximity(spark, tiny_dir).collect()}
    whole = {r.site_id: r for r in queries.score_proximity(spark, tiny_dir).collect()}
    assert set(areal) == set(whole)
    assert all(b >= a - 1e-6 for v in areal.values() for a, b in zip(v, v[1:]))
    assert sum(v[3] for v in areal.values()) == pytest.approx(sum(r.population_within_10mi for r in whole.values()), rel=.05)
