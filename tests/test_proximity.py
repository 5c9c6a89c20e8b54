"""Radius join against brute force, band laws and medians."""

from __future__ import annotations

import math
import random

import pytest

from sitelens.operators import proximity

R = 3958.8


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def make_points(seed=7):
    rnd = random.Random(seed)
    sites, zones = [], []
    centres = [(38.9, -77.4), (0.0, 179.95), (0.0, -179.97), (89.95, 10.0), (-89.9, 0.0),
               (45.0, 0.0)]
    sid = 0
    for lat, lon in centres:
        for _ in range(12):
            sid += 1
            sites.append((sid, lat + rnd.uniform(-0.05, 0.05),
                          ((lon + rnd.uniform(-0.1, 0.1) + 180) % 360) - 180))
        for k in range(40):
            zlat = max(-90.0, min(90.0, lat + rnd.uniform(-0.3, 0.3)))
            zlon = ((lon + rnd.uniform(-0.6, 0.6) + 180) % 360) - 180
            zones.append((f"{lat}-{lon}-{k}", zlon, zlat, rnd.choice([0, 5, 10, 120])))
    return sites, zones


def frames(spark, sites, zones):
    s = spark.createDataFrame(sites, "site_id long, lat double, long double")
    z = spark.createDataFrame(zones, "GEOID string, centroid_lon double, centroid_lat double, "
                                     "population long")
    return s, z


@pytest.mark.parametrize("radius,cells", [(1.0, 2), (3.0, 1), (10.0, 2), (10.0, 4), (25.0, 3)])
def test_grid_join_equals_brute_force(spark, radius, cells):
    sites, zones = make_points()
    s, z = frames(spark, sites, zones)
    got = {(r.site_id, r.GEOID) for r in proximity.site_zone_pairs(s, z, radius, cells).collect()}
    expect = {(sid, gid) for sid, lat, lon in sites for gid, zlon, zlat, pop in zones
              if pop > 0 and haversine(lat, lon, zlat, zlon) <= radius}
    assert got == expect


def test_hot_cells_are_split_without_changing_pairs(spark):
    sites, zones = make_points(5)
    s, z = frames(spark, sites, zones)
    plain = sorted(map(tuple, proximity.site_zone_pairs(s, z, 10.0, key_zones=1000).collect()))
    split = sorted(map(tuple, proximity.site_zone_pairs(s, z, 10.0, key_zones=2).collect()))
    assert split == plain and len(plain) > 0


def test_pairs_are_unique_and_bands_cumulative(spark):
    sites, zones = make_points(11)
    s, z = frames(spark, sites, zones)
    pairs = proximity.site_zone_pairs(s, z, 10.0)
    assert pairs.count() == pairs.select("site_id", "GEOID").distinct().count()
    scored = proximity.score_proximity(s, z).collect()
    for r in scored:
        assert (r.population_within_1mi <= r.population_within_3mi <= r.population_within_5mi
                <= r.population_within_10mi)
    totals = {r.site_id: r[1] for r in pairs.groupBy("site_id").sum("population").collect()}
    for r in scored:
        assert r.population_within_10mi == totals.get(r.site_id, 0)


def test_site_without_neighbours_gets_zeros(spark):
    s, z = frames(spark, [(1, 10.0, 10.0), (2, 38.0, -77.0)],
                  [("z1", -77.0, 38.0, 0), ("z2", -77.001, 38.0, 7)])
    got = {r.site_id: r for r in proximity.score_proximity(s, z).collect()}
    assert got[1].population_within_10mi == 0 and got[1].block_groups_within_10mi == 0
    assert got[2].population_within_1mi == 7 and got[2].block_groups_within_10mi == 1


def test_result_ignores_partitioning(spark):
    sites, zones = make_points(3)
    s, z = frames(spark, sites, zones)
    a = sorted(map(tuple, proximity.score_proximity(s, z).collect()))
    b = sorted(map(tuple, proximity.score_proximity(s.repartition(7), z.repartition(3)).collect()))
    assert a == b


def test_medians_even_count(spark):
    df = spark.createDataFrame([(1, 1, 1, 1), (2, 3, 3, 3)],
                               "population_within_1mi long, population_within_3mi long, "
                               "population_within_5mi long, population_within_10mi long")
    r = proximity.proximity_medians(df).first()
    assert r.sites == 2 and r.median_1mi == 1.5 and r.median_10mi == 2.0


def test_population_near_any_site_counts_each_zone_once(spark):
    sites, zones = make_points(9)
    s = spark.createDataFrame(sites, "site_id long, lat double, long double")
    z = spark.createDataFrame([(g, lon, lat, pop, g.split("-")[0][:2]) for g, lon, lat, pop in zones],
                              "GEOID string, centroid_lon double, centroid_lat double, "
                              "population long, STATEFP string")
    got = {r.STATEFP: (r.zones_near_sites, r.population_near_sites)
           for r in proximity.population_near_any_site(s, z).collect()}
    expect = {}
    for gid, zlon, zlat, pop in zones:
        if pop > 0 and any(haversine(lat, lon, zlat, zlon) <= 10.0 for _, lat, lon in sites):
            n, p = expect.get(gid.split("-")[0][:2], (0, 0))
            expect[gid.split("-")[0][:2]] = (n + 1, p + pop)
    assert got == expect
