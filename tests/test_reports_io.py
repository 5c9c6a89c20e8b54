"""Published summaries, labels, JSON and CSV round trips."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from sitelens.operators import reports
from sitelens.sources import files
from sitelens.sources.tables import SITE_TEXT_COLUMNS


def test_round_one_decimal_follows_binary_value(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (0.45,), (1.25,), (2.675,), (0.0,)], "x double")
    got = [r.y for r in df.select(reports.round_one_decimal(F.col("x")).alias("y")).collect()]
    assert got == [round(v, 1) for v in (0.25, 0.35, 0.45, 1.25, 2.675, 0.0)]


def test_capacity_labels(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 99.0, None), (3, 1000.0, 1000.0),
                                (4, 12.5, 20.0), (5, None, None), (6, 1234.56789, 1234.56789)],
                               "site_id long, mw_min double, mw_max double")
    got = {r.site_id: r.mw_label for r in reports.capacity_labels(df).collect()}
    assert got == {1: "MW not disclosed", 2: "99-n/a MW", 3: "1,000 MW", 4: "12.5-20 MW",
                   5: "MW not disclosed", 6: "1,234.568 MW"}


def scored_rows(spark, records):
    cols = ["site_id", "state", "status", "is_emerging", "mw_min", "community_pushback",
            "location_confidence", "population_within_1mi", "population_within_3mi"]
    schema = ("site_id long, state string, status string, is_emerging boolean, mw_min double, "
              "community_pushback string, location_confidence string, "
              "population_within_1mi long, population_within_3mi long")
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in records], schema)


def test_state_summary_and_cohorts(spark):
    df = scored_rows(spark, [
        {"site_id": 1, "state": "VA", "status": "Operating", "is_emerging": False, "mw_min": 0.25,
         "community_pushback": "Yes", "population_within_1mi": 1, "population_within_3mi": 1},
        {"site_id": 2, "state": "VA", "status": "Proposed", "is_emerging": True,
         "community_pushback": "Unknown", "population_within_1mi": 2, "population_within_3mi": 2},
        {"site_id": 3, "state": "VA ", "status": "Cancelled", "is_emerging": False,
         "population_within_1mi": 5, "population_within_3mi": 5},
        {"site_id": 4, "state": None, "status": None, "population_within_1mi": 9,
         "population_within_3mi": 9, "location_confidence": ""},
    ])
    summary = [r.asDict() for r in reports.state_summary(df).orderBy("rank").collect()]
    assert summary[0] == {"rank": 1, "state": "VA", "total_facilities": 2, "emerging": 1,
                          "operating": 1, "cancelled": 0, "reported_mw": 0.2,
                          "median_pop_3mi": 1, "pushback_count": 1}
    assert summary[1]["state"] == "VA " and summary[1]["reported_mw"] == 0.0
    cohorts = {r.cohort: (r.sites, r.median_pop_1mi) for r in reports.pushback_medians(df).collect()}
    assert cohorts == {"Yes": (1, 1), "Unknown": (1, 2)}
    counts = {r.location_confidence: r.sites for r in reports.confidence_counts(df).collect()}
    assert counts == {"": 1}
    pct = reports.reported_pct(df).first()
    assert (pct.total_records, pct.mw_reported_pct) == (4, 25.0)


def test_map_clusters_sum_to_sites(spark):
    df = spark.createDataFrame([(1, -77.5, 39.0, "Operating"), (2, -77.49, 39.01, "Proposed"),
                                (3, -122.0, 37.0, None)],
                               "site_id long, lon double, lat double, status string")
    clusters = reports.map_clusters(df).collect()
    assert sum(r.sites for r in clusters) == 3
    assert {r.status_group for r in clusters} == {"operating", "emerging", "other"}


def test_json_document_rejects_nan(spark, tmp_path):
    df = spark.createDataFrame([(1, float("nan"))], "site_id long, x double")
    checked = files.reject_non_finite(df)
    with pytest.raises(Exception):
        checked.collect()
    good = spark.createDataFrame([(1, 1.5), (2, None)], "site_id long, x double")
    lines = good.select("site_id", F.to_json(F.struct("site_id", "x"),
                                             {"ignoreNullFields": "false"}).alias("json"))
    path = str(tmp_path / "doc")
    files.write_json_document(lines, path, "[", "]", "site_id", empty="[]")
    (part,) = glob.glob(os.path.join(path, "part-*"))
    assert json.load(open(part)) == [{"site_id": 1, "x": 1.5}, {"site_id": 2, "x": None}]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # made-up export rows with a quoted line break, doubled quotes and edge spaces
    cols = ["site_id"] + SITE_TEXT_COLUMNS
    values = [
        ["1", ' Café "North", Phase 2 ', None, "Ashburn", "VA ", "Operating", "39.0", "-77.5",
         " high", "Yes", "1–2", "1,500", None, "https://petition.invalid/x", "3/4/2024",
         'line one\nline "two", with comma'],
        ["2", "Plain", "Op", "", "va", None, "0", "0.0", "", None, "", " ", None, None, None, None],
    ]
    df = spark.createDataFrame(values, ", ".join(f"{c} string" for c in cols))
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, files.all_text_schema(cols))

    def norm(v):
        return None if v == "" else v

    assert sorted(tuple(r) for r in back.collect()) == sorted(
        tuple(norm(v) for v in row) for row in values)


def test_stac_items_flatten_to_scene_table(spark, tmp_path):
    from sitelens.operators import scenes
    from sitelens.sources.tables import read_stac_items

    # made-up catalog items with fictitious links
    items = [
        {"id": "S2A_X1", "collection": "sentinel-2-l2a", "bbox": [-77.6, 38.9, -77.4, 39.1],
         "properties": {"datetime": "2025-07-14T16:08:41.024Z", "eo:cloud_cover": 3.5,
                        "proj:epsg": 32618, "created": "2025-07-15T01:00:00Z"},
         "assets": {"B02": {"href": "https://imagery.invalid/1/B02"},
                    "B03": {"href": "https://imagery.invalid/1/B03"},
                    "B04": {"href": "https://imagery.invalid/1/B04"}}},
        {"id": "S2A_X2", "collection": "sentinel-2-l2a", "bbox": [-77.6, 38.9, -77.4, 39.1],
         "properties": {"datetime": "2025-08-01T00:00:00Z", "eo:cloud_cover": 40.0,
                        "proj:epsg": 32618, "created": "2025-08-01T05:00:00Z"},
         "assets": {}},
    ]
    path = tmp_path / "items.jsonl"
    path.write_text("\n".join(json.dumps(i) for i in items))
    table = read_stac_items(spark, str(path))
    usable = scenes.usable_scenes(table).collect()
    assert [(r.scene_id, r.cloud_cover, r.epsg, r.red_href) for r in usable] == [
        ("S2A_X1", 3.5, 32618, "https://imagery.invalid/1/B04")]
    first = table.where("scene_id = 'S2A_X1'").selectExpr("unix_timestamp(datetime) AS t").first()
    assert first.t == 1752509321


def test_site_labels_text(spark):
    schema = ("site_id long, name string, city string, state string, status string, "
              "mw_min double, mw_max double, acres string, pop_3mi long, "
              "community_pushback string, petition_url string")
    df = spark.createDataFrame([
        (1, "North Park", "Ashburn", "VA", "Operating", 1000.0, 1000.0, " 1500 ", 12345, "Yes",
         "https://petition.invalid/1"),
        (2, "South Park", "", None, None, None, None, "1,500", 0, "Yes", ""),
        (3, "East Park", None, "VA ", "Proposed", 12.5, 20.0, None, 7, "Unknown", "x"),
    ], schema)
    got = {r.site_id: r for r in reports.site_labels(df).collect()}
    assert got[1].place_line == "Ashburn, VA · Operating"
    assert got[1].capacity_line == "1,000 MW · 1,500 acres"
    assert got[1].population_line == "Population within 3mi: 12,345"
    assert got[1].pushback_line == "Documented community pushback"
    assert got[1].petition_link == "https://petition.invalid/1"
    assert got[2].place_line == "null · null"
    assert got[2].capacity_line == "MW not disclosed · NaN acres"
    assert got[2].petition_link is None
    assert got[3].place_line == "VA  · Proposed"
    assert got[3].capacity_line == "12.5-20 MW"
    assert got[3].pushback_line is None and got[3].petition_link is None


def test_pairs_and_export_counts(spark):
    manifest = spark.createDataFrame([
        (1, "VA_A", "A", "VA", "ok", "2017-10-11T12:05:54.158000Z", "ok_partial_nodata_12%",
         "2026-08-22T01:56:48.288000Z"),
        (2, "VA_B", "B", "VA", "ok", "2018-01-01T00:00:00.000000Z", "no_scene_found", None),
        (3, "VA_C", "C", "VA", "error: missing band B03", None, "ok", "2025-07-01T00:00:00.000000Z"),
    ], "site_id long, slug string, facility_name string, state string, before_status string, "
       "before_date string, after_status string, after_date string")
    pairs = reports.complete_pairs(manifest).collect()
    assert [(r.site_id, r.before_year, r.after_year) for r in pairs] == [(1, "2017", "2026")]
    scored = spark.createDataFrame([(1, "VA"), (2, "VA "), (3, None)], "site_id long, state string")
    counts = reports.export_counts(scored, manifest).first()
    assert (counts.facilities, counts.states, counts.pairs) == (3, 2, 2)


def test_failed_write_leaves_the_old_table(spark, tmp_path):
    import pytest
    from pyspark.sql import functions as F

    from sitelens.sources import files

    path = str(tmp_path / "table")
    files.write_table(spark.range(5), path)
    bad = spark.range(9).withColumn("id", F.when(F.col("id") > 7, F.raise_error(F.lit("x")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="x"):
        files.write_table(bad, path)
    assert spark.read.parquet(path).count() == 5
    files.write_table(spark.read.parquet(path).where("id > 2"), path)  # may read what it replaces
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [3, 4]
    assert {p.name for p in tmp_path.iterdir()} == {"table", "_replaced"}


def test_every_writer_replaces_only_when_done(spark, tmp_path, monkeypatch):
    import pytest
    from pyspark.sql import functions as F

    from sitelens.sources import files

    def document(df, path):
        files.write_json_document(df.select("id", F.to_json(F.struct("id")).alias("json")), path, "[", "]", "id", "[]")
    writers = {"table": files.write_table, "csv": files.write_csv, "lines": files.write_json_lines, "document": document,
               "text": lambda df, path: files.write_text(df.select(F.col("id").cast("string")), path)}
    content = lambda path: "".join(r.value for r in spark.read.text(path).orderBy("value").collect())
    fails = F.when(F.col("id") == 1, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id"))
    move = files._move
    for name, write in writers.items():
        path = str(tmp_path / name)
        write(spark.range(3), path)
        read = (lambda p: sorted(spark.read.parquet(p).collect())) if name == "table" else content
        before = read(path)
        with pytest.raises(Exception, match="stopped"):
            write(spark.range(9).withColumn("id", fails), path)
        assert read(path) == before

        def stuck(system, source, target):
            if target.getName() == name and "_staged" in source.toString():
                raise OSError("no room")
            move(system, source, target)
        monkeypatch.setattr(files, "_move", stuck)
        with pytest.raises(OSError, match="no room"):
            write(spark.range(7), path)
        assert read(path) == before
        monkeypatch.setattr(files, "_move", move)
        write(spark.range(2), path)
        assert read(path) != before
    assert not [p.name for p in tmp_path.iterdir() if p.name.startswith("_staged")]


def test_shortlist_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    from sitelens.plans import jobs
    from sitelens.sources import files

    rows = [(1, 1, "a", "VA", None, "", 1.0, "", None, 1.0, 2.0)]
    files.write_csv(spark.createDataFrame(rows, jobs.SHORTLIST_CSV_SCHEMA), str(tmp_path / "s"), jobs.SHORTLIST_NULL)
    assert [tuple(r) for r in jobs.read_shortlist_csv(spark, str(tmp_path / "s")).collect()] == rows
