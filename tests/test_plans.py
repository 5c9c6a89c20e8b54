"""Physical plans: no nested-loop or cartesian joins, filters reach the scans."""

from __future__ import annotations

import pytest

from sitelens.plans import queries as q


def plan_text(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", ["site_zone_pairs", "scene_matches", "window_tiles",
                                  "zone_coverage", "score_proximity_plan"])
def test_no_nested_loop_or_cartesian(spark, small_dir, name):
    if name == "score_proximity_plan":
        df = q._scored(spark, small_dir)
    else:
        df = getattr(q, name)(spark, small_dir)
    text = plan_text(df)
    assert "CartesianProduct" not in text
    assert "NestedLoopJoin" not in text


def test_scene_filters_are_pushed_to_the_scan(spark, small_dir):
    text = plan_text(q.usable_scenes(spark, small_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(collection,sentinel-2-l2a)" in p and "LessThan(cloud_cover,40.0)" in p
               for p in pushed)


def test_grid_reads_no_pixels(spark, small_dir):
    from sitelens.operators import raster
    from sitelens.sources.tables import read_band_tiles

    tiles = read_band_tiles(spark, small_dir)
    grids = raster.scene_grids(tiles, tiles.select("scene_id").limit(3))
    schemas = [line for line in plan_text(grids).splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("pixels" in s for s in schemas)
