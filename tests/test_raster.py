"""Buffer ladder, resampling, chip scores and the settle/choose rankings."""

from __future__ import annotations

import numpy as np
import pytest

from sitelens.functions import resample
from sitelens.functions.geo import utm_project
from sitelens.operators import raster
from pyspark.sql import functions as F


def test_buffer_ladder_examples(spark):
    df = spark.createDataFrame([(1, 8000.0), (2, 800.0), (3, 500.0)], "site_id long, buffer_m double")
    got = {}
    for r in raster.buffer_ladder(df).orderBy("site_id", "step").collect():
        got.setdefault(r.site_id, []).append(r.buffer_m)
    assert got[1] == pytest.approx([8000, 4800, 2880, 1728, 1036.8, 622.08, 500])
    assert got[2] == [800.0, 500.0]
    assert got[3] == [500.0]


def test_utm_examples(spark):
    df = spark.createDataFrame([(-75.0, 45.0), (-72.0, 0.0)], "lon double, lat double")
    e, n = utm_project(F.col("lon"), F.col("lat"), F.lit(18), F.lit(False))
    got = df.select(e.alias("e"), n.alias("n")).collect()
    assert got[0].e == pytest.approx(500000.0, abs=1e-6)
    assert got[0].n == pytest.approx(4982950.400, abs=1e-3)
    assert got[1].e == pytest.approx(833978.557, abs=1e-3)
    assert got[1].n == pytest.approx(0.0, abs=1e-6)


def direct_bilinear(tiles, col_off, row_off, width, height, size):
    """The four-neighbour formula pixel by pixel, with 0 outside the tiles."""
    def pixel(r, c):
        for tr, tc, w, h, th, tw, px in tiles:
            if tr * th <= r < tr * th + h and tc * tw <= c < tc * tw + w:
                return px[(r - tr * th) * w + (c - tc * tw)]
        return 0
    out = np.zeros((size, size), dtype=np.int64)
    for i in range(size):
        v = row_off + (i + 0.5) * height / size - 0.5
        r0 = int(np.floor(v))
        t = v - r0
        for j in range(size):
            u = col_off + (j + 0.5) * width / size - 0.5
            c0 = int(np.floor(u))
            a = u - c0
            val = ((1 - a) * (1 - t) * pixel(r0, c0) + a * (1 - t) * pixel(r0, c0 + 1)
                   + (1 - a) * t * pixel(r0 + 1, c0) + a * t * pixel(r0 + 1, c0 + 1))
            out[i, j] = int(np.floor(val + 0.5))
    return out


@pytest.mark.parametrize("window", [(3.3, 5.1, 50.7, 41.2), (-10.0, -4.0, 80.0, 80.0),
                                    (60.2, 61.7, 9.0, 9.0), (0.0, 0.0, 64.0, 64.0)])
def test_resample_equals_direct_formula(window):
    rnd = np.random.default_rng(5)
    tiles = [(r, c, 32, 32, 32, 32, rnd.integers(1, 10000, 1024)) for r in range(2) for c in range(2)
             if (r, c) != (1, 0)]  # one tile missing: its pixels read as 0
    got = resample.resample_band(tiles, *window, 24)
    expect = direct_bilinear(tiles, *window, 24)
    assert np.abs(got - expect).max() <= 1
    assert (got != expect).mean() < 0.01


def test_chip_scores():
    z = np.zeros((4, 4), dtype=np.int32)
    ones = np.ones((4, 4), dtype=np.int32)
    red = z.copy()
    red[0, 0] = 7
    assert resample.nodata_fraction(red, z, z) == 15 / 16
    assert resample.nodata_fraction(ones, z, z) == 0.0
    band = np.array([0, 10] * 8)
    assert resample.population_std(band) == 5.0


def test_percentile_stretch_all_zero():
    z = np.zeros(9, dtype=np.int64)
    lo, hi, previews = resample.percentile_stretch(z, z, z)
    assert (lo, hi) == (0.0, 3000.0)
    assert all(int(p.max()) == 0 for p in previews)


def score_rows(spark, rows):
    schema = ("site_id long, period string, scene_rank int, step int, buffer_m double, "
              "nodata_fraction double, is_flat boolean, error string")
    return spark.createDataFrame(rows, schema)


def test_settle_and_choose(spark):
    rows = [
        # request 1: scene 1 settles at step 1 but is flat; scene 2 is fine at step 0
        (1, "before", 1, 0, 8000.0, 0.5, False, None),
        (1, "before", 1, 1, 4800.0, 0.01, True, None),
        (1, "before", 1, 2, 2880.0, 0.0, False, None),
        (1, "before", 2, 0, 8000.0, 0.0, False, None),
        # request 2: nothing passes; the last candidate is the fallback at its last step
        (2, "after", 1, 0, 800.0, 0.2, False, None),
        (2, "after", 1, 1, 500.0, 0.3, False, None),
        (2, "after", 2, 0, 800.0, 0.02, True, None),
        (2, "after", 2, 1, 500.0, 0.125, True, None),
        # request 3: an error is met before any choice
        (3, "before", 1, 0, 800.0, 0.5, False, None),
        (3, "before", 1, 1, 500.0, 0.6, False, None),
        (3, "before", 2, 0, None, None, None, "missing band B03"),
        (3, "before", 3, 0, 800.0, 0.0, False, None),
    ]
    settled = raster.settle_buffer(score_rows(spark, rows))
    s = {(r.site_id, r.scene_rank): r for r in settled.collect()}
    assert s[(1, 1)].settled_step == 1 and s[(1, 1)].is_flat is True
    assert s[(2, 1)].settled_step == 1 and s[(2, 1)].buffer_m == 500.0
    assert s[(3, 2)].error == "missing band B03" and s[(3, 2)].buffer_m is None
    candidates = spark.createDataFrame(
        [(sid, p, k, f"scene-{sid}-{k}") for sid, p, k, *_ in rows],
        "site_id long, period string, scene_rank int, scene_id string").distinct()
    chosen = {r.site_id: r for r in raster.choose_scene(settled, candidates).collect()}
    assert (chosen[1].scene_rank, chosen[1].is_fallback, chosen[1].used_buffer_m) == (2, False, 8000.0)
    assert (chosen[2].scene_rank, chosen[2].is_fallback, chosen[2].nodata_fraction) == (2, True, 0.125)
    assert chosen[3].error == "missing band B03" and chosen[3].scene_id is None
    requests = spark.createDataFrame([(1, "before"), (2, "after"), (3, "before"), (4, "after")],
                                     "site_id long, period string")
    status = {r.site_id: r.status for r in raster.chip_status(
        requests, raster.choose_scene(settled, candidates)).collect()}
    assert status == {1: "ok", 2: "ok_partial_nodata_12%", 3: "error: missing band B03",
                      4: "no_scene_found"}


def test_partial_status_rounds_half_to_even(spark):
    chosen = spark.createDataFrame(
        [(1, "before", "s", 0.02, None), (2, "before", "s", 0.125, None),
         (3, "before", "s", 0.135, None), (4, "before", "s", 0.0199, None)],
        "site_id long, period string, scene_id string, nodata_fraction double, error string")
    requests = chosen.select("site_id", "period")
    got = {r.site_id: r.status for r in raster.chip_status(requests, chosen).collect()}
    assert got == {1: "ok_partial_nodata_2%", 2: "ok_partial_nodata_12%",
                   3: "ok_partial_nodata_14%", 4: "ok"}


def test_selection_on_real_tiles(spark, small_dir):
    from sitelens.plans import queries as q

    scores = q._scores(spark, small_dir, size=32).collect()
    assert scores and all(r.error is not None or 0.0 <= r.nodata_fraction <= 1.0 for r in scores)
    chosen = q._chosen(spark, small_dir, size=32).collect()
    assert len({(r.site_id, r.period) for r in chosen}) == len(chosen)


def test_chips_are_never_the_small_side_of_a_join(spark):
    attempts = spark.createDataFrame(
        [(1, "after", 1, 0, "a", 0.0, 0.0, 2.0, 2.0, 2, 2, None), (1, "after", 2, 0, "b", 0.0, 0.0, 2.0, 2.0, 2, 2, "missing band B02")],
        "site_id long, period string, scene_rank int, step int, scene_id string, col_off double, row_off double, "
        "width double, height double, tile_w int, tile_h int, error string")
    tiles = spark.createDataFrame([("a", b, 0, 0, 2, 2, [n] * 4) for n, b in enumerate(raster.CHIP_BANDS, 5)],
                                  "scene_id string, band string, tile_row int, tile_col int, width int, height int, pixels array<int>")
    chips = raster.chip_pixels(attempts, tiles, 2)
    got = sorted(tuple(r) for r in chips.collect())
    assert got == [(1, "after", 1, 0, [5] * 4, [6] * 4, [7] * 4, None), (1, "after", 2, 0, None, None, None, "missing band B02")]
    above, _ = chips._jdf.queryExecution().optimizedPlan().toString().split("FlatMapGroupsInPandas")
    assert "Join" not in above


def full_tiles(values):
    """2 × 2 tiles of 32 × 32 holding the 64 × 64 array ``values``."""
    return [(r, c, 32, 32, 32, 32, values[r * 32:(r + 1) * 32, c * 32:(c + 1) * 32].ravel())
            for r in range(2) for c in range(2)]


def test_clipped_resample_matches_bilinear_inside():
    rnd = np.random.default_rng(3)
    tiles = full_tiles(rnd.integers(1, 10000, (64, 64)))
    window = (10.3, 12.7, 20.0, 18.0)
    clipped, bounds = resample.resample_band_clipped(tiles, *window, 40, 64, 64)
    plain = resample.resample_band(tiles, *window, 40)
    assert bounds == (10.3, 12.7, 30.3, 30.7)
    assert np.abs(clipped - plain).max() <= 1


def test_clipped_resample_edges_and_shrinking():
    tiles = full_tiles(np.full((64, 64), 700))
    # partly outside: only the inside part is resampled, so no zeros appear
    chip, bounds = resample.resample_band_clipped(tiles, -20.0, 50.0, 40.0, 40.0, 16, 64, 64)
    assert bounds == (0.0, 50.0, 20.0, 64.0) and int(chip.min()) == 700
    # shrinking 64 px to 8: the widened kernel averages, a constant stays constant
    small, _ = resample.resample_band_clipped(tiles, 0.0, 0.0, 64.0, 64.0, 8, 64, 64)
    assert int(small.min()) == 700 == int(small.max())
    outside, _ = resample.resample_band_clipped(tiles, 100.0, 100.0, 10.0, 10.0, 4, 64, 64)
    assert int(outside.max()) == 0
