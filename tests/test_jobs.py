"""Whole jobs: outputs written whole, reruns replace them, documents parse."""

from __future__ import annotations

import glob
import json
import os

from sitelens.plans import jobs


def snapshot(spark, out_dir):
    names = ["sites_clean", "sites_rejected", "cleaning_stats", "zones_flat", "zone_coverage",
             "sites_scored", "manifest", "export_counts"]
    return {n: sorted(map(repr, spark.read.parquet(os.path.join(out_dir, n)).collect()))
            for n in names}


def test_refresh_twice_gives_one_run_of_outputs(spark, tiny_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    first = jobs.refresh_all(spark, tiny_dir, out_dir, size=32)
    before = snapshot(spark, out_dir)
    second = jobs.refresh_all(spark, tiny_dir, out_dir, size=32)
    assert first == second
    assert snapshot(spark, out_dir) == before
    assert first["clean_count"] == spark.read.parquet(os.path.join(out_dir, "sites_clean")).count()
    assert first["shortlist_count"] <= 9
    docs = os.path.join(out_dir, "docs")
    (geo,) = glob.glob(os.path.join(docs, "facilities.geojson", "part-*"))
    collection = json.load(open(geo))
    assert collection["type"] == "FeatureCollection"
    assert len(collection["features"]) == first["scored_count"]
    (summary,) = glob.glob(os.path.join(docs, "state_summary.json", "part-*"))
    ranks = [row["rank"] for row in json.load(open(summary))]
    assert ranks == sorted(ranks)
    (report,) = glob.glob(os.path.join(docs, "quality_report.json", "part-*"))
    assert set(json.load(open(report))) == {"dataset", "census", "proximity_method",
                                            "pushback_finding"}
    chip_files = glob.glob(os.path.join(out_dir, "chips", "period=*", "part-*"))
    if chip_files:
        chips = spark.read.parquet(os.path.join(out_dir, "chips"))
        assert set(chips.columns) >= {"site_id", "period", "size", "epsg", "transform", "red",
                                      "nodata"}


def test_zones_job_fails_without_blocks(spark, tiny_dir, tmp_path):
    import pytest

    empty = tmp_path / "no_blocks"
    empty.mkdir()
    with pytest.raises(Exception):
        jobs.run_zones_job(spark, tiny_dir, str(tmp_path / "out"), blocks_path=str(empty))
