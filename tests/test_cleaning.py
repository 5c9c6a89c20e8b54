"""Cleaning: range parsing, coordinates, labels and the reconciling counters."""

from __future__ import annotations

import os

import pytest
from conftest import duck, rows, sql_rows

from sitelens.operators import cleaning
from sitelens.sources.tables import MissingColumnsError, SITES_RAW_SCHEMA, conform, read_sites_raw

COLS = [f.name for f in SITES_RAW_SCHEMA.fields]


def site(spark, records):
    """Raw rows from dicts; missing text columns are NULL."""
    data = [tuple(r.get(c) for c in COLS) for r in records]
    return spark.createDataFrame(data, SITES_RAW_SCHEMA)


RANGE_CASES = [
    ("960", 960.0, 960.0, "parsed"),
    ("99-200", 99.0, 200.0, "parsed"),
    ("1,000", 1000.0, 1000.0, "parsed"),
    ("12–20", 12.0, 20.0, "parsed"),
    ("5−7", 5.0, 7.0, "parsed"),
    ("100 - 300", 100.0, 300.0, "parsed"),
    ("1-2-3", 1.0, 2.0, "parsed"),
    ("99-", 99.0, None, "parsed"),
    ("-5", None, 5.0, "failure"),
    ("100+", None, None, "failure"),
    ("TBD", None, None, "failure"),
    ("NaN", None, None, "failure"),
    ("1d", None, None, "failure"),
    ("", None, None, "missing"),
    (" ", None, None, "missing"),
    (None, None, None, "missing"),
]


def test_parse_capacity_cases(spark):
    raw = site(spark, [{"site_id": i, "facility_name": "x", "mw": mw}
                       for i, (mw, *_rest) in enumerate(RANGE_CASES)])
    got = {r.site_id: (r.mw_min, r.mw_max, r.outcome) for r in cleaning.parse_capacity(raw).collect()}
    for i, (_mw, lo, hi, outcome) in enumerate(RANGE_CASES):
        assert got[i] == (lo, hi, outcome), RANGE_CASES[i]


def test_coordinates_and_counters(spark):
    raw = site(spark, [
        {"site_id": 1, "facility_name": "a", "lat": "0", "long": "0"},
        {"site_id": 2, "facility_name": "b", "lat": "0", "long": "-77"},
        {"site_id": 3, "facility_name": "c", "lat": "0", "long": None},
        {"site_id": 4, "facility_name": "d", "lat": "38", "long": None},
        {"site_id": 5, "facility_name": "e", "lat": "38.9 N", "long": "-77.1"},
        {"site_id": 6, "facility_name": "f", "lat": " 38.5 ", "long": "-77.5", "mw": "TBD"},
        {"site_id": 6, "facility_name": "f", "lat": " 38.5 ", "long": "-77.5", "mw": "TBD"},
        {"site_id": 7, "facility_name": "g", "lat": "39", "long": "-78", "mw": " "},
    ])
    clean = {r.site_id: r for r in cleaning.clean_sites(raw).collect()}
    assert set(clean) == {6, 7}
    assert clean[6].lat == 38.5 and clean[6].long == -77.5
    rejected = {r.site_id: r.reason for r in cleaning.rejected_sites(raw).collect()}
    assert rejected == {1: "zero_coordinate", 2: "zero_coordinate", 3: "zero_coordinate",
                        4: "missing_coordinate", 5: "missing_coordinate"}
    stats = cleaning.cleaning_stats(raw).first().asDict()
    assert stats == {"raw_count": 8, "duplicate_count": 1, "bad_coord_count": 3,
                     "null_coord_count": 2, "mw_null_count": 1, "mw_parse_failures": 1,
                     "clean_count": 2}


def test_labels_and_flag(spark):
    raw = site(spark, [
        {"site_id": 1, "facility_name": " N/A ", "lat": "1", "long": "1",
         "location_confidence": "  HIGH ", "community_pushback": "yes", "status": "Proposed"},
        {"site_id": 2, "facility_name": "b", "lat": "1", "long": "1",
         "location_confidence": "", "community_pushback": None, "status": None},
        {"site_id": 3, "facility_name": "c", "lat": "1", "long": "1",
         "location_confidence": "medium low", "status": "proposed"},
    ])
    got = {r.site_id: r for r in cleaning.clean_sites(raw).collect()}
    assert got[1].location_confidence == "High" and got[1].community_pushback == "Yes"
    assert got[1].facility_name == " N/A " and got[1].is_emerging is True
    assert got[2].location_confidence == "" and got[2].community_pushback is None
    assert got[2].is_emerging is None
    assert got[3].location_confidence == "Medium Low" and got[3].is_emerging is False


def test_required_columns_and_extras(spark):
    df = spark.createDataFrame([(1, "x")], "site_id long, facility_name string")
    with pytest.raises(MissingColumnsError):
        conform(df, "sites_raw")
    raw = site(spark, [{"site_id": 1, "facility_name": "x", "lat": "1", "long": "2"}])
    extra = raw.withColumn("source_sheet", raw.facility_name)
    assert cleaning.clean_sites(extra).columns[-1] == "source_sheet"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} folder in the test data")
    raw = read_sites_raw(spark, d)
    con = duck(d)
    clean = cleaning.clean_sites(raw)
    assert rows(clean) == sql_rows(con, cleaning.CLEAN_SITES_SQL)
    assert rows(cleaning.rejected_sites(raw)) == sql_rows(con, cleaning.REJECTED_SITES_SQL)
    assert rows(cleaning.cleaning_stats(raw)) == sql_rows(con, cleaning.CLEANING_STATS_SQL)
    assert rows(cleaning.parse_capacity(raw)) == sql_rows(con, cleaning.PARSE_CAPACITY_SQL)
    assert rows(cleaning.parse_acres(clean)) == sql_rows(con, cleaning.PARSE_ACRES_SQL)


def test_numeral_before_a_line_break_is_not_a_numeral(spark):
    from pyspark.sql import functions as F

    from sitelens.functions.text import parse_numeral

    df = spark.createDataFrame([("12\n",), (" 12 ",)], "t string")
    assert [r[0] for r in df.select(parse_numeral(F.col("t"))).collect()] == [None, 12.0]
