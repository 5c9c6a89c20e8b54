"""Bilinear chip resampling and chip statistics in NumPy.

Used inside grouped Arrow functions: one call receives the tiles under one
crop window (all three bands) and returns the chip or its scores.
"""

from __future__ import annotations

import numpy as np


def sample_grid(offset: float, extent: float, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Integer source index and fraction of each of ``size`` samples along one axis.

    Sample k sits at ``offset + (k + 0.5) * extent / size - 0.5`` in source pixels.
    """
    pos = offset + (np.arange(size, dtype=np.float64) + 0.5) * extent / size - 0.5
    base = np.floor(pos)
    return base.astype(np.int64), pos - base


def band_window(tiles: list, r_lo: int, r_hi: int, c_lo: int, c_hi: int) -> np.ndarray:
    """Source pixels of rows r_lo..r_hi and columns c_lo..c_hi, 0 where no tile holds them.

    ``tiles`` holds (tile_row, tile_col, width, height, tile_h, tile_w, pixels).
    """
    out = np.zeros((r_hi - r_lo + 1, c_hi - c_lo + 1), dtype=np.float64)
    for tile_row, tile_col, width, height, tile_h, tile_w, pixels in tiles:
        top, left = tile_row * tile_h, tile_col * tile_w
        block = np.asarray(pixels, dtype=np.float64).reshape(height, width)
        r0, r1 = max(top, r_lo), min(top + height - 1, r_hi)
        c0, c1 = max(left, c_lo), min(left + width - 1, c_hi)
        if r0 > r1 or c0 > c1:
            continue
        out[r0 - r_lo:r1 - r_lo + 1, c0 - c_lo:c1 - c_lo + 1] = \
            block[r0 - top:r1 - top + 1, c0 - left:c1 - left + 1]
    return out


def resample_band(tiles: list, col_off: float, row_off: float, width: float, height: float,
                  size: int) -> np.ndarray:
    """S × S chip of one band, bilinear at pixel centres, rounded half up (int32)."""
    r0, t = sample_grid(row_off, height, size)
    c0, a = sample_grid(col_off, width, size)
    r_lo, r_hi = int(r0.min()), int(r0.max()) + 1
    c_lo, c_hi = int(c0.min()), int(c0.max()) + 1
    win = band_window(tiles, r_lo, r_hi, c_lo, c_hi)
    # Separable form of the four-neighbour weights: mix columns first (on the
    # small window), then rows. Equal to the direct formula up to rounding.
    ci = c0 - c_lo
    cols = win[:, ci] * (1.0 - a) + win[:, ci + 1] * a
    ri = r0 - r_lo
    value = cols[ri, :] * (1.0 - t)[:, None] + cols[ri + 1, :] * t[:, None]
    return np.floor(value + 0.5).astype(np.int32)


def nodata_fraction(red: np.ndarray, green: np.ndarray, blue: np.ndarray) -> float:
    """Share of positions where all three bands are 0."""
    return float(np.mean((red == 0) & (green == 0) & (blue == 0)))


def population_std(band: np.ndarray) -> float:
    return float(np.std(band.astype(np.float64)))


def percentile_stretch(red: np.ndarray, green: np.ndarray, blue: np.ndarray,
                       lo: float = 2.0, hi: float = 98.0,
                       default=(0.0, 3000.0)):
    """(p_lo, p_hi, previews): percentiles of positive values pooled over the bands,
    then trunc(255 · clip((v - p_lo) / (p_hi - p_lo + 1e-6), 0, 1)) in single precision."""
    pooled = np.concatenate([red.ravel(), green.ravel(), blue.ravel()])
    positive = pooled[pooled > 0]
    if positive.size:
        p_lo, p_hi = (float(v) for v in np.percentile(positive, [lo, hi]))
    else:
        p_lo, p_hi = default
    scale = np.float32(p_hi - p_lo + 1e-6)
    previews = []
    for band in (red, green, blue):
        v = (band.astype(np.float32) - np.float32(p_lo)) / scale
        previews.append((np.clip(v, 0.0, 1.0) * np.float32(255.0)).astype(np.int16))
    return p_lo, p_hi, previews


def _axis_weights(lo: float, hi: float, size: int, limit: int) -> tuple[np.ndarray, int]:
    """Triangle-kernel weights (size × n) over source pixels first..first+n-1.

    The window [lo, hi) is sampled at ``size`` pixel centres; the kernel
    radius is one source pixel when enlarging and the scale factor when
    shrinking, so every source pixel under a shrunk output pixel contributes.
    Source pixels outside 0..limit-1 get no weight; rows are renormalized.
    """
    scale = (hi - lo) / size
    radius = max(1.0, scale)
    centres = lo + (np.arange(size) + 0.5) * scale - 0.5
    first = max(0, int(np.floor(centres.min() - radius)))
    last = min(limit - 1, int(np.ceil(centres.max() + radius)))
    src = np.arange(first, last + 1, dtype=np.float64)
    w = np.clip(1.0 - np.abs(centres[:, None] - src[None, :]) / radius, 0.0, None)
    total = w.sum(axis=1, keepdims=True)
    return np.divide(w, total, out=np.zeros_like(w), where=total > 0), first


def resample_band_clipped(tiles: list, col_off: float, row_off: float, width: float,
                          height: float, size: int, grid_w: int, grid_h: int):
    """Chip of one band with the window clipped to the image first.

    Returns (chip, (c0, r0, c1, r1)): the window is cut to the image extent,
    the remaining part is resampled to size × size with a triangle kernel that
    widens when shrinking, and the clipped window bounds are returned so the
    chip's georeferencing can follow them. A window wholly outside the image
    gives an all-zero chip.
    """
    c0, c1 = max(col_off, 0.0), min(col_off + width, float(grid_w))
    r0, r1 = max(row_off, 0.0), min(row_off + height, float(grid_h))
    if c1 <= c0 or r1 <= r0:
        return np.zeros((size, size), dtype=np.int32), (col_off, row_off, col_off + width,
                                                        row_off + height)
    wx, cx0 = _axis_weights(c0, c1, size, grid_w)
    wy, ry0 = _axis_weights(r0, r1, size, grid_h)
    win = band_window(tiles, ry0, ry0 + wy.shape[1] - 1, cx0, cx0 + wx.shape[1] - 1)
    value = wy @ win @ wx.T
    return np.floor(value + 0.5).astype(np.int32), (c0, r0, c1, r1)
