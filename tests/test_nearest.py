"""The nearest site of a zone equals a search over all sites."""

import math
import random

import pytest

from sitelens.functions.text import EMERGING_STATUSES
from sitelens.operators import nearest
from sitelens.operators.nearest import nearest_sites
from sitelens.plans import queries

ZONES = "GEOID string, population long, centroid_lat double, centroid_lon double"
SITES = "site_id long, status string, lat double, long double"


def miles(lat1, lon1, lat2, lon2):
    a, b = math.radians(lat1), math.radians(lat2)
    h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 3958.8 * math.asin(min(1, math.sqrt(h)))


def check(spark, zones, sites):
    got = {r.GEOID: r for r in nearest_sites(spark.createDataFrame(zones, ZONES), spark.createDataFrame(sites, SITES)).collect()}
    known = {s[0]: s for s in sites}
    at = {}
    for i, _, lat, lon in sites:
        if lat is not None and lon is not None:
            at[lat, lon] = min(i, at.get((lat, lon), i))
    assert set(got) == {z[0] for z in zones if z[1]}
    for name, population, lat, lon in zones:
        if not population:
            continue
        row = got[name]
        if not at or lat is None:
            assert (row.site_id, row.status, row.distance_miles) == (None, None, None)
            continue
        least = min(miles(*place, lat, lon) for place in at)
        site = known[row.site_id]
        assert row.distance_miles == pytest.approx(least, rel=1e-6, abs=1e-5)
        assert miles(site[2], site[3], lat, lon) == pytest.approx(row.distance_miles, rel=1e-6, abs=1e-5)
        assert at[site[2], site[3]] == site[0] and row.status == site[1]


@pytest.mark.parametrize("limit", [100_000, 0])
def test_equals_a_search_of_all_sites(spark, monkeypatch, limit):
    monkeypatch.setattr(nearest, "BROADCAST_CELLS", limit)
    rng = random.Random(4)
    anywhere = lambda: (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
    near = lambda lat, lon, d: (lat + rng.uniform(-d, d), lon + rng.uniform(-d, d))
    places = [near(39, -77.5, 0.3) for _ in range(150)] + [near(-17, 179.9, 0.09) for _ in range(20)]
    places += [anywhere() for _ in range(12)] + [(89.9, 10.0), (52.0, -180.0), (-90.0, 0.0)]
    places += places[:10]
    sites = [(i, f"s{i % 3}", lat, lon) for i, (lat, lon) in enumerate(places)]
    rng.shuffle(sites)
    spots = [near(39, -77.5, 0.5) for _ in range(150)] + [anywhere() for _ in range(200)]
    spots += [(-17.0, -179.99), (-17.0, 180.0), (90.0, 0.0), (-90.0, 55.0), (52.0, 180.0), (52.1, 179.0), places[0]]
    zones = [(f"z{i:03}", i % 9, lat, lon) for i, (lat, lon) in enumerate(spots, 1)] + [("none", 5, None, None)]
    check(spark, zones, sites)


def test_one_site_no_site_and_sites_without_place(spark):
    zones = [("a", 1, 10.0, 170.0), ("b", 2, -80.0, -10.0), ("c", 0, 0.0, 0.0)]
    check(spark, zones, [(7, None, 10.0, -170.0)])
    check(spark, zones, [(7, "Operating", None, 3.0)])
    check(spark, zones, [])


def test_agrees_with_the_radius_join(spark, small_dir):
    rows = {r.GEOID: r for r in queries.nearest_sites(spark, small_dir).collect()}
    clean = {r.site_id: r.status for r in queries.clean_sites(spark, small_dir).collect()}
    built = {s for s, status in clean.items() if status in ("Operating", *EMERGING_STATUSES)}
    within = {}
    for r in queries.site_zone_pairs(spark, small_dir).where("population > 0").collect():
        if r.site_id in built:
            within[r.GEOID] = min(r.distance_miles, within.get(r.GEOID, math.inf))
    assert within and {g for g, r in rows.items() if r.distance_miles <= 10} == set(within)
    assert all(abs(rows[g].distance_miles - d) < 1e-5 for g, d in within.items())
