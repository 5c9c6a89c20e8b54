"""Property tests: capacity parsing against a plain-Python reading of the rule."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from sitelens.operators import cleaning
from sitelens.sources.tables import SITES_RAW_SCHEMA

NUMERAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DASHES = "‐‑‒–—―−"


def numeral(piece):
    if piece is None:
        return None
    t = piece.strip(" ")
    if not NUMERAL.match(t):
        return None
    v = float(t)
    return None if math.isinf(v) or math.isnan(v) else v


def expected(mw):
    if mw is None:
        return None, None, "missing"
    s = mw.replace(",", "")
    for d in DASHES:
        s = s.replace(d, "-")
    if "-" in s:
        pieces = s.split("-")
        lo, hi = numeral(pieces[0]), numeral(pieces[1])
    else:
        lo = hi = numeral(s)
    if mw.replace(" ", "") == "":
        outcome = "missing"
    elif lo is None:
        outcome = "failure"
    else:
        outcome = "parsed"
    return lo, hi, outcome


texts = st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 ,.-+eE" + DASHES + "TBDa~",
                                               max_size=12)),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_parse_capacity_matches_rule(spark, values):
    cols = [f.name for f in SITES_RAW_SCHEMA.fields]
    rows = [tuple(i if c == "site_id" else ("x" if c == "facility_name" else (v if c == "mw" else None))
                  for c in cols) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, SITES_RAW_SCHEMA)
    got = {r.site_id: (r.mw_min, r.mw_max, r.outcome) for r in cleaning.parse_capacity(df).collect()}
    for i, v in enumerate(values):
        assert got[i] == expected(v), v


R_MILES = 3958.8


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * R_MILES * math.asin(min(1.0, math.sqrt(h)))


lats = st.floats(min_value=-90.0, max_value=90.0, allow_nan=False)
lons = st.floats(min_value=-180.0, max_value=180.0, allow_nan=False, exclude_max=True)
centre = st.tuples(lats, lons)


@settings(max_examples=8, deadline=None)
@given(centre, st.lists(st.tuples(st.floats(-0.3, 0.3), st.floats(-0.6, 0.6)), min_size=1,
                        max_size=12),
       st.lists(st.tuples(st.floats(-0.3, 0.3), st.floats(-0.6, 0.6), st.integers(0, 50)),
                min_size=1, max_size=30),
       st.sampled_from([1.0, 5.0, 10.0]), st.integers(1, 3))
def test_radius_join_matches_brute_force(spark, c, site_offsets, zone_offsets, radius, cells):
    from sitelens.operators import proximity

    def place(dlat, dlon):
        lat = max(-90.0, min(90.0, c[0] + dlat))
        lon = ((c[1] + dlon + 180.0) % 360.0) - 180.0
        return lat, lon

    sites = [(i, *place(a, b)) for i, (a, b) in enumerate(site_offsets)]
    zones = [(f"z{i}", place(a, b)[1], place(a, b)[0], p) for i, (a, b, p) in enumerate(zone_offsets)]
    s = spark.createDataFrame(sites, "site_id long, lat double, long double")
    z = spark.createDataFrame(zones, "GEOID string, centroid_lon double, centroid_lat double, "
                                     "population long")
    got = {(r.site_id, r.GEOID)
           for r in proximity.site_zone_pairs(s, z, radius, cells).collect()}
    expect = {(sid, gid) for sid, lat, lon in sites for gid, zlon, zlat, pop in zones
              if pop > 0 and haversine(lat, lon, zlat, zlon) <= radius}
    assert got == expect
