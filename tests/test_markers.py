"""Map clusters against a plain loop that keeps every level's clusters in lists."""

import math
import random

from sitelens.operators.markers import marker_clusters


def pixels(lat, lon, zoom):
    phi = math.radians(max(-85.0511287798, min(85.0511287798, lat)))
    world = 256 * 2 ** zoom
    return (lon + 180) / 360 * world, (1 - math.log(math.tan(phi) + 1 / math.cos(phi)) / math.pi) / 2 * world


def plain_clusters(sites):
    """Sites are (id, lat, lon) of one group; each level is a list of lists of sites."""
    levels = {z: [] for z in range(19, 2, -1)}
    for site in sorted(sites):
        joined = None
        for zoom, clusters in levels.items():
            if joined is None:
                x, y = pixels(*site[1:], zoom)
                near = []
                for members in clusters:
                    cx, cy = pixels(*members[0][1:], zoom)
                    apart = (x - cx) ** 2 + (y - cy) ** 2
                    if apart <= 6400:
                        near.append((len(members) == 1, apart, members[0][0], members))
                if not near:
                    clusters.append([site])
                    continue
                joined = min(near, key=lambda n: n[:3])[3]
                first = joined[0]
                joined.append(site)
            else:
                next(m for m in clusters if first in m).append(site)
    return {(z, m[0][0]): (len(m), sum(s[2] for s in m) / len(m), sum(s[1] for s in m) / len(m))
            for z, clusters in levels.items() for m in clusters}


def test_equals_plain_loop(spark):
    rng = random.Random(4)
    towns = [(39.0, -77.5), (39.02, -77.47), (33.4, -112.0), (-33.9, 151.2), (89.0, 179.99), (0.0, -180.0)]
    places = [(39.0, -77.5)] * 3
    for spread in (1e-5, 1e-4, 1e-3, 1e-2, 0.3, 5.0):
        places += [(min(90.0, lat + rng.uniform(-spread, spread)), lon + rng.uniform(-spread, spread))
                   for lat, lon in towns for _ in range(6)]
    sites = [(i, *rng.choice(places), rng.choice(["Operating", "Operating", "Proposed", None])) for i in range(700)]
    rng.shuffle(sites)
    got = marker_clusters(spark.createDataFrame(sites, "site_id long, lat double, long double, status string")).collect()
    for group, status in (("operating", "Operating"), ("emerging", "Proposed"), ("other", None)):
        expected = plain_clusters([s[:3] for s in sites if s[3] == status])
        found = {(r.zoom, r.first_site_id): (r.sites, r.mean_lon, r.mean_lat) for r in got if r.status_group == group}
        assert found.keys() == expected.keys()
        for key, (n, lon, lat) in expected.items():
            assert found[key][0] == n
            assert math.isclose(found[key][1], lon, abs_tol=1e-9) and math.isclose(found[key][2], lat, abs_tol=1e-9)


def test_no_sites_and_no_coordinates(spark):
    rows = [(1, None, 3.0, "Operating"), (2, 1.0, None, None)]
    assert marker_clusters(spark.createDataFrame(rows, "site_id long, lat double, long double, status string")).count() == 0
