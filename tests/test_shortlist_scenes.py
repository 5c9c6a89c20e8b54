"""Shortlist rules, imaging geometry and the scene search against plain SQL."""

from __future__ import annotations

import os

import pytest
from conftest import duck, rows, sql_rows

from sitelens.operators import cleaning, scenes, shortlist
from sitelens.sources.tables import SITES_RAW_SCHEMA, read_scenes, read_sites_raw

COLS = [f.name for f in SITES_RAW_SCHEMA.fields]


def clean_df(spark, records):
    data = [tuple(r.get(c) for c in COLS) for r in records]
    return cleaning.clean_sites(spark.createDataFrame(data, SITES_RAW_SCHEMA))


def test_dedupe_keeps_first_listing_not_largest(spark):
    base = {"state": "VA", "status": "Operating", "location_confidence": "High",
            "lat": "39", "long": "-77.5"}
    c = clean_df(spark, [
        dict(base, site_id=1, facility_name="Park", property_size_acres="120"),
        dict(base, site_id=2, facility_name="Park", property_size_acres="900"),
        dict(base, site_id=3, facility_name="Park", state=None, property_size_acres="150"),
        dict(base, site_id=4, facility_name="Park", state=None, property_size_acres="1,500"),
        dict(base, site_id=5, facility_name="Other", property_size_acres="99"),
        dict(base, site_id=6, facility_name="Tiny", property_size_acres="NaN"),
    ])
    got = {r.site_id: r.dropped for r in shortlist.deduped_candidates(
        shortlist.eligible_sites(c)).collect()}
    assert got == {1: 1, 3: 1}
    top = shortlist.build_shortlist(c, n=1).collect()
    assert [(r.site_id, r.rank) for r in top] == [(3, 1)]


def test_aoi_buffer_golden_values(spark):
    acres = [1395, 1400, 1500, 2069, 3200, 3650, 19525, 195, None, -3]
    c = clean_df(spark, [{"site_id": i, "facility_name": "x", "lat": "1", "long": "1",
                          "property_size_acres": None if a is None else str(a)}
                         for i, a in enumerate(acres)])
    got = {r.site_id: r.buffer_m for r in shortlist.aoi_buffers(c).collect()}
    expect = [2138.3988068178487, 2142.227634963194, 2217.416266739288, 2604.2450355909295,
              3238.7437564586676, 3458.9798481633284, 8000.0, 800.0, 800.0, 800.0]
    for i, e in enumerate(expect):
        assert got[i] == pytest.approx(e, rel=1e-14)


def test_utm_zone_and_slug(spark):
    c = clean_df(spark, [
        {"site_id": 1, "facility_name": "North Site/Phase 2", "state": "PA",
         "lat": "39.47083", "long": "-119.40618"},
        {"site_id": 2, "facility_name": "x", "state": None, "lat": "-10", "long": "180"},
    ])
    z = {r.site_id: (r.utm_zone, r.epsg) for r in shortlist.utm_zones(c).collect()}
    assert z == {1: (11, "EPSG:32611"), 2: (60, "EPSG:32760")}
    s = {r.site_id: r.slug for r in shortlist.site_slugs(c).collect()}
    assert s == {1: "PA_North_Site-Phase_2", 2: None}


def test_usable_scenes_filters(spark, small_dir):
    got = rows(scenes.usable_scenes(read_scenes(spark, small_dir)))
    assert got == sql_rows(duck(small_dir), scenes.USABLE_SCENES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scene_matches_equal_theta_join(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} folder in the test data")
    clean = cleaning.clean_sites(read_sites_raw(spark, d))
    matches = scenes.scene_matches(scenes.site_requests(clean),
                                   scenes.usable_scenes(read_scenes(spark, d)))
    con = duck(d)
    sql = scenes.SCENE_MATCHES_SQL
    got = [(a, b, c, e, f) for a, b, c, _d, e, f in rows(matches)]
    expect = [(a, b, c, e, f) for a, b, c, _d, e, f in sql_rows(con, sql)]
    assert got == expect
    ranked = scenes.least_cloudy(matches)
    expect_ranked = sql_rows(con, scenes.LEAST_CLOUDY_SCENES_SQL)
    assert rows(ranked) == expect_ranked


def test_periods_include_end_day(spark):
    df = spark.createDataFrame([(1,)], "site_id long")
    got = {r.period: (r.window_start, r.window_end)
           for r in scenes.with_periods(df).selectExpr(
               "period", "unix_timestamp(window_start) AS window_start",
               "unix_timestamp(window_end) AS window_end").collect()}
    assert got["before"] == (1496275200, 1538352000)
    assert got["after"] == (1748736000, 1790812800)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shortlist_and_candidates_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} folder in the test data")
    clean = cleaning.clean_sites(read_sites_raw(spark, d))
    con = duck(d)
    top = shortlist.build_shortlist(clean)
    assert rows(top) == sql_rows(con, shortlist.BUILD_SHORTLIST_SQL)
    assert rows(shortlist.deduped_candidates(shortlist.eligible_sites(clean)).select(
        "site_id", "facility_name", "state", "property_size_acres_num", "dropped")) == sql_rows(
        con, shortlist.DEDUPED_CANDIDATES_SQL)
    requests = scenes.shortlisted_requests(top, clean)
    usable = scenes.usable_scenes(read_scenes(spark, d))
    cands = scenes.candidate_scenes(requests, scenes.least_cloudy(
        scenes.scene_matches(requests, usable)))
    assert rows(cands, 9) == sql_rows(con, scenes.CANDIDATE_SCENES_SQL, 9)


def test_hot_scene_cells_split_without_changing_matches(spark, small_dir):
    clean = cleaning.clean_sites(read_sites_raw(spark, small_dir))
    requests = scenes.site_requests(clean)
    usable = scenes.usable_scenes(read_scenes(spark, small_dir))
    plain = rows(scenes.scene_matches(requests, usable, key_scenes=1000))
    split = rows(scenes.scene_matches(requests, usable, key_scenes=2))
    assert split == plain and plain
