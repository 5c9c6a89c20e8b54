"""Campuses and race composition against plain Python over all pairs."""

from __future__ import annotations

import math
from collections import defaultdict

from sitelens.operators.campuses import METRES_PER_MILE
from sitelens.operators.exposure import RACE_FIELDS
from sitelens.plans import queries


def _miles(a_lat, a_lon, b_lat, b_lon):
    p, q = math.radians(a_lat), math.radians(b_lat)
    h = (math.sin((q - p) / 2) ** 2
         + math.cos(p) * math.cos(q) * math.sin(math.radians(b_lon - a_lon) / 2) ** 2)
    return 2 * 3958.8 * math.asin(min(1.0, math.sqrt(h)))


def test_campuses_equal_links_over_all_pairs(spark, small_dir):
    sites = queries.clean_sites(spark, small_dir).select("site_id", "lat", "long", "mw_min").collect()
    root = {s.site_id: s.site_id for s in sites}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sites):
        for b in sites[:i]:
            if _miles(a.lat, a.long, b.lat, b.long) <= 800 / METRES_PER_MILE:
                low, high = sorted((find(a.site_id), find(b.site_id)))
                root[high] = low
    members = defaultdict(list)
    for s in sites:
        members[find(s.site_id)].append(s.mw_min or 0.0)
    want = {s.site_id: (find(s.site_id), len(members[find(s.site_id)]),
                        round(sum(members[find(s.site_id)]), 6)) for s in sites}
    got = {r.site_id: (r.campus_id, r.campus_sites, round(r.campus_mw, 6))
           for r in queries.site_campuses(spark, small_dir).collect()}
    assert got == want
    assert any(n > 1 for _, n, _ in want.values())


def test_composition_counts_each_zone_once(spark, small_dir):
    got = {(r.status_group, r.miles, r.field): r for r in queries.exposure_composition(spark, small_dir).collect()}
    assert len(got) == 4 * 4 * len(RACE_FIELDS)
    near = queries.population_near_any_site(spark, small_dir).collect()
    assert sum(got["any", 10, f].people for f in RACE_FIELDS) == sum(r.population_near_sites for r in near)
    assert abs(sum(got["any", 10, f].share_all for f in RACE_FIELDS) - 1) < 1e-9
    for (group, miles, field), r in got.items():
        assert r.people <= got["any", miles, field].people
        assert r.people <= got[group, 10, field].people
