"""Crop windows and chip pixels against values worked out by hand.

The site stands where the equator meets the central meridian of UTM zone 18, at (500000, 0).
The image's four tiles meet there, and its values rise evenly, so that any interpolated
value is known.
"""

import numpy as np
import pytest

from sitelens.operators import raster

TILE, PIXEL_M, SIZE = 32, 250.0, 16


def test_window_and_pixels_across_four_tiles(spark):
    candidates = spark.createDataFrame(
        [(1, "before", 1, "s", 32618, 800.0, 0.0, -75.0)],
        "site_id long, period string, scene_rank int, scene_id string, epsg int, buffer_m double, lat double, long double")
    row, col = np.mgrid[0:2 * TILE, 0:2 * TILE]
    image = {band: 1 + 100 * col + slope * row for band, slope in (("B04", 7), ("B03", 20), ("B02", 50))}
    tiles = [(
        "s", band, r, c, TILE, TILE,
        (500000.0 + (c - 1) * TILE * PIXEL_M, (1 - r) * TILE * PIXEL_M, PIXEL_M, -PIXEL_M),
        values[r * TILE:(r + 1) * TILE, c * TILE:(c + 1) * TILE].ravel().tolist())
        for band, values in image.items() for r in (0, 1) for c in (0, 1)]
    tiles = spark.createDataFrame(
        tiles, "scene_id string, band string, tile_row int, tile_col int, width int, height int, "
               "transform struct<x0: double, y0: double, dx: double, dy: double>, pixels array<int>")
    attempts = raster.crop_attempts(candidates, tiles, SIZE)
    windows = {r.step: r for r in attempts.collect()}
    assert sorted(w.buffer_m for w in windows.values()) == [500.0, 800.0]
    chips = {r.step: r for r in raster.chip_pixels(attempts, tiles, SIZE).collect()}
    for step, w in windows.items():
        side = 2 * w.buffer_m / PIXEL_M
        start = TILE - side / 2
        assert (w.col_off, w.row_off, w.width, w.height) == pytest.approx((start, start, side, side), abs=1e-6)
        assert (w.chip_x0, w.chip_y0) == pytest.approx((500000 - w.buffer_m, w.buffer_m), abs=1e-3)
        at = start + (np.arange(SIZE) + 0.5) * side / SIZE - 0.5
        for name, slope in (("red", 7), ("green", 20), ("blue", 50)):
            expected = 1 + 100 * at[None, :] + slope * at[:, None]
            assert np.abs(np.reshape(chips[step][name], (SIZE, SIZE)) - expected).max() <= 0.5 + 1e-3
