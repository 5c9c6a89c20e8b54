"""Crop attempts, chip resampling and quality-gated chip selection.

The imaging job tries, per request (site and period), up to five candidate
scenes, least cloudy first, and per scene a ladder of shrinking buffers until
the crop stops missing data. These nested loops are expressed as relations:

1. attempts = candidates × buffer ladder, each with its pixel window;
2. the tiles under each window are found by an equi-join on
   ``(scene_id, band, tile_row, tile_col)``, so only those pixels are read;
3. a grouped Arrow function per attempt resamples the three bands and returns
   scalar scores (missing-data share, band standard deviations);
4. two rankings over the scores pick the settled buffer per scene and the
   chosen scene per request (``min_by`` over bounded groups);
5. pixels are resampled again only for the chosen attempts.

Scores never carry pixel arrays, so no shuffle moves a chip that is not kept.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.functions import resample
from sitelens.functions.geo import epsg_zone, utm_project
from sitelens.operators.shortlist import AOI_BUFFERS_SQL, BUILD_SHORTLIST_SQL
from sitelens.session import ship_package

LADDER_FACTOR = 0.6
LADDER_FLOOR_M = 500.0
DEFAULT_CHIP_SIZE = 600
NODATA_LIMIT = 0.02
MIN_STD = 5.0
# Bands read for a chip, in red, green, blue order.
CHIP_BANDS = ("B04", "B03", "B02")
ATTEMPT_KEYS = ["site_id", "period", "scene_rank", "step"]
REQUEST_KEYS = ["site_id", "period"]
_LAST = 1 << 32  # ordering offset that puts undecided rows after decided ones


# --------------------------------------------------------------------------
# Buffer ladder, projected bounds and windows
# --------------------------------------------------------------------------

def buffer_ladder(sites: DataFrame, buffer_col: str = "buffer_m",
                  factor: float = LADDER_FACTOR, floor_m: float = LADDER_FLOOR_M) -> DataFrame:
    """(site_id, step, buffer_m): step 0 is the buffer; while above the floor the
    next is max(factor × current, floor); the ladder ends at the first value at
    or below the floor."""
    def grow(acc, _i):
        last = F.element_at(acc, -1)
        return F.when(last > floor_m, F.concat(acc, F.array(F.greatest(last * factor, F.lit(floor_m))))
                      ).otherwise(acc)

    # So many factors, and one more for rounding, take the buffer to the floor.
    steps = F.ceil(F.log(F.greatest(F.col(buffer_col) / floor_m, F.lit(1.0))) / -math.log(factor)) + 1
    ladder = F.aggregate(F.sequence(F.lit(1), F.coalesce(steps, F.lit(1)).cast("int")),
                         F.array(F.col(buffer_col).cast("double")), grow)
    return sites.select("site_id", F.posexplode(ladder).alias("step", "buffer_m"))


def with_site_utm(candidates: DataFrame) -> DataFrame:
    """Add (cx, cy): the site's position in the scene's own UTM zone.

    ``candidates`` carries lat, long and the scene's ``epsg`` (326zz north,
    327zz south), which overrides the zone of the site's own longitude.
    """
    zone, south = epsg_zone(F.col("epsg"))
    cx, cy = utm_project(F.col("long"), F.col("lat"), zone, south)
    return candidates.withColumn("cx", cx).withColumn("cy", cy)


def utm_site_bounds(candidates: DataFrame) -> DataFrame:
    """Crop bounds of each candidate at its request's initial buffer."""
    b = F.col("buffer_m")
    return with_site_utm(candidates).select(
        "site_id", "period", "scene_rank", "cx", "cy",
        (F.col("cx") - b).alias("minx"), (F.col("cy") - b).alias("miny"),
        (F.col("cx") + b).alias("maxx"), (F.col("cy") + b).alias("maxy"))


def scene_grids(tiles: DataFrame, scene_ids: DataFrame, broadcast_ids: bool = True) -> DataFrame:
    """Per scene: grid origin (smallest x0, largest y0), pixel size, tile size, bands.

    Only the scenes in ``scene_ids`` are read. For the imaging job that list
    comes from the candidate table, which is bounded by k scenes per request,
    so it is broadcast; other callers pass ``broadcast_ids=False``. The pixel
    column is never read here.
    """
    wanted = scene_ids.select("scene_id").distinct()
    if broadcast_ids:
        wanted = F.broadcast(wanted)
    return (tiles.join(wanted, "scene_id", "left_semi")
            .groupBy("scene_id")
            .agg(F.min("transform.x0").alias("grid_x0"),
                 F.max("transform.y0").alias("grid_y0"),
                 F.max("transform.dx").alias("px_dx"),
                 F.min("transform.dy").alias("px_dy"),
                 F.max("width").alias("tile_w"),
                 F.max("height").alias("tile_h"),
                 ((F.max("tile_col") + 1) * F.max("width")).alias("grid_w"),
                 ((F.max("tile_row") + 1) * F.max("height")).alias("grid_h"),
                 F.array_sort(F.collect_set("band")).alias("bands")))


def missing_bands_error(bands: Column) -> Column:
    """Error text naming the chip bands a scene lacks, else NULL."""
    wanted = F.array(*[F.lit(b) for b in CHIP_BANDS])
    missing = F.filter(wanted, lambda b: ~F.coalesce(F.array_contains(bands, b), F.lit(False)))
    return F.when(F.size(missing) > 0,
                  F.concat(F.lit("missing band "), F.array_join(missing, ", ")))


def crop_attempts(candidates: DataFrame, tiles: DataFrame,
                  size: int = DEFAULT_CHIP_SIZE) -> DataFrame:
    """Every candidate × ladder step with its pixel window and chip transform.

    ``candidates`` has site_id, period, scene_rank, scene_id, epsg, buffer_m,
    lat and long. The candidate table is bounded (k per request), so the joins
    here are between small relations.
    """
    positioned = with_site_utm(candidates)
    ladder = buffer_ladder(candidates.select("site_id", "buffer_m").distinct())
    grids = scene_grids(tiles, candidates)
    attempts = (positioned.drop("buffer_m")
                .join(ladder, "site_id")
                .join(grids, "scene_id", "left"))
    b = F.col("buffer_m")
    minx = F.col("cx") - b
    maxy = F.col("cy") + b
    return attempts.select(
        *ATTEMPT_KEYS, "scene_id", "epsg", "buffer_m",
        ((minx - F.col("grid_x0")) / F.col("px_dx")).alias("col_off"),
        ((F.col("grid_y0") - maxy) / -F.col("px_dy")).alias("row_off"),
        (2.0 * b / F.col("px_dx")).alias("width"),
        (2.0 * b / -F.col("px_dy")).alias("height"),
        minx.alias("chip_x0"), maxy.alias("chip_y0"),
        (2.0 * b / size).alias("chip_dx"), (-2.0 * b / size).alias("chip_dy"),
        "tile_w", "tile_h", "grid_w", "grid_h", "grid_x0", "grid_y0", "px_dx", "px_dy",
        missing_bands_error(F.col("bands")).alias("error"))


CROP_WINDOW_COLUMNS = ATTEMPT_KEYS + ["buffer_m", "col_off", "row_off", "width", "height",
                                      "chip_x0", "chip_y0", "chip_dx", "chip_dy"]


# --------------------------------------------------------------------------
# Tiles under windows
# --------------------------------------------------------------------------

def _touched_tiles(offset: Column, extent: Column, tile: Column, size: int) -> Column:
    """Distinct tile indices holding a neighbour of some sample along one axis."""
    def per_sample(k):
        base = F.floor(offset + (k + 0.5) * extent / size - 0.5)
        return F.array(F.floor(base / tile), F.floor((base + 1) / tile))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                                                  per_sample))).cast("array<int>")


def window_tile_keys(attempts: DataFrame, size: int = DEFAULT_CHIP_SIZE,
                     incomplete: bool = False) -> DataFrame:
    """(attempt keys, scene_id, band, tile_row, tile_col) of every tile index touched.

    Scenes that lack a chip band make no chip; ``incomplete`` includes them.
    """
    usable = attempts.where(F.col("row_off").isNotNull() if incomplete else F.col("error").isNull())
    rows = _touched_tiles(F.col("row_off"), F.col("height"), F.col("tile_h"), size)
    cols = _touched_tiles(F.col("col_off"), F.col("width"), F.col("tile_w"), size)
    return (usable
            .withColumn("band", F.explode(F.array(*[F.lit(b) for b in CHIP_BANDS])))
            .withColumn("tile_row", F.explode(rows))
            .withColumn("tile_col", F.explode(cols)))


def window_tiles(attempts: DataFrame, tiles: DataFrame, size: int = DEFAULT_CHIP_SIZE) -> DataFrame:
    """Stored tiles each attempt reads (chip bands only)."""
    keys = window_tile_keys(attempts, size, incomplete=True).select(
        *ATTEMPT_KEYS, "scene_id", "band", "tile_row", "tile_col")
    stored = tiles.select("scene_id", "band", "tile_row", "tile_col")
    return keys.join(stored, ["scene_id", "band", "tile_row", "tile_col"]).select(
        *ATTEMPT_KEYS, "band", "tile_row", "tile_col").distinct()


# --------------------------------------------------------------------------
# Resampling (grouped Arrow function per attempt)
# --------------------------------------------------------------------------

SCORE_FIELDS = [
    T.StructField("nodata_fraction", T.DoubleType()),
    T.StructField("red_std", T.DoubleType()),
    T.StructField("green_std", T.DoubleType()),
    T.StructField("blue_std", T.DoubleType()),
]
PIXEL_FIELDS = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("red", "green", "blue")]
KEY_FIELDS = [
    T.StructField("site_id", T.LongType()),
    T.StructField("period", T.StringType()),
    T.StructField("scene_rank", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
]


def _resample_group(size: int, with_pixels: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        chips = []
        for band in CHIP_BANDS:
            sub = pdf[(pdf["band"] == band) & pdf["pixels"].notna()]
            tiles = [(int(r.tile_row), int(r.tile_col), int(r.t_width), int(r.t_height),
                      int(first.tile_h), int(first.tile_w), r.pixels)
                     for r in sub.itertuples(index=False)]
            chips.append(resample.resample_band(tiles, float(first.col_off), float(first.row_off),
                                                float(first.width), float(first.height), size))
        red, green, blue = chips
        row = {k: first[k] for k in ATTEMPT_KEYS}
        row["nodata_fraction"] = resample.nodata_fraction(red, green, blue)
        row["red_std"] = resample.population_std(red)
        row["green_std"] = resample.population_std(green)
        row["blue_std"] = resample.population_std(blue)
        if with_pixels:
            row["red"] = red.ravel()
            row["green"] = green.ravel()
            row["blue"] = blue.ravel()
        return pd.DataFrame([row])

    return run


def resample_attempts(attempts: DataFrame, tiles: DataFrame, size: int = DEFAULT_CHIP_SIZE,
                      with_pixels: bool = False) -> DataFrame:
    """Scores (and optionally pixel arrays) of every attempt without an error.

    The tile keys under all windows are bounded by the candidate table (k
    scenes per request, a ladder per scene), so they are broadcast and the
    tile table is only streamed past them, never shuffled whole. The matched
    tiles are then grouped by attempt; a group holds only the tiles under one
    window. Attempts whose window meets no stored tile get an all-zero chip.
    """
    ship_package(attempts.sparkSession)
    keys = window_tile_keys(attempts, size).select(
        *ATTEMPT_KEYS, "scene_id", "band", "tile_row", "tile_col",
        "col_off", "row_off", "width", "height", "tile_w", "tile_h")
    stored = tiles.select("scene_id", "band", "tile_row", "tile_col",
                          F.col("width").alias("t_width"), F.col("height").alias("t_height"),
                          "pixels")
    matched = stored.join(F.broadcast(keys), ["scene_id", "band", "tile_row", "tile_col"])
    # One marker row per attempt (no pixels) makes every attempt a group, so a
    # window that meets no stored tile still yields its all-zero chip.
    markers = keys.dropDuplicates(ATTEMPT_KEYS).select(
        *ATTEMPT_KEYS, "scene_id", "col_off", "row_off", "width", "height", "tile_w", "tile_h")
    grouped_input = matched.unionByName(markers, allowMissingColumns=True)
    schema = T.StructType(KEY_FIELDS + SCORE_FIELDS + (PIXEL_FIELDS if with_pixels else []))
    # The input is small in bytes but costly to process, so adaptive execution
    # would merge it into very few tasks; an explicit hash partitioning by
    # attempt keeps the work spread, and the grouping reuses it.
    parts = resample_partitions(attempts)
    return (grouped_input.repartition(parts, *ATTEMPT_KEYS)
            .groupBy(*ATTEMPT_KEYS)
            .applyInPandas(_resample_group(size, with_pixels), schema))


def resample_partitions(attempts: DataFrame) -> int:
    """Task count of the resampling stage: four tasks per available core."""
    cores = attempts.sparkSession.sparkContext.defaultParallelism
    return max(1, 4 * cores)


def chip_pixels(attempts: DataFrame, tiles: DataFrame, size: int = DEFAULT_CHIP_SIZE) -> DataFrame:
    """S × S red, green and blue chips of every attempt; NULL arrays and an error
    when the scene lacks a band.

    Attempts with an error are added as rows: a join would have Spark guess the size
    of the chips, and it may send them all to the driver as its small side.
    """
    colours = [f.name for f in PIXEL_FIELDS]
    chips = resample_attempts(attempts, tiles, size, with_pixels=True).select(
        *ATTEMPT_KEYS, *colours, F.lit(None).cast("string").alias("error"))
    failed = attempts.where(F.col("error").isNotNull()).select(
        *ATTEMPT_KEYS, *(F.lit(None).cast("array<int>").alias(c) for c in colours), "error")
    return chips.unionByName(failed)


def attempt_scores(attempts: DataFrame, tiles: DataFrame, size: int = DEFAULT_CHIP_SIZE) -> DataFrame:
    """Attempts with nodata_fraction, band standard deviations, is_flat and error."""
    scores = resample_attempts(attempts, tiles, size, with_pixels=False)
    flat = ((F.col("red_std") < MIN_STD) | (F.col("green_std") < MIN_STD)
            | (F.col("blue_std") < MIN_STD))
    return (attempts.join(scores, ATTEMPT_KEYS, "left")
            .withColumn("is_flat", F.when(F.col("error").isNull(), flat)))


# --------------------------------------------------------------------------
# Settling and choosing
# --------------------------------------------------------------------------

def stops_here() -> Column:
    """An attempt ends its scene's ladder: it errs or misses < 2% of its pixels."""
    return F.col("error").isNotNull() | (F.col("nodata_fraction") < NODATA_LIMIT)


def later_attempts(attempts: DataFrame, first_scores: DataFrame) -> DataFrame:
    """Steps after 0 of the candidates whose step 0 did not settle.

    Scoring step 0 first and only these afterwards gives the same settled
    buffers as scoring every attempt, since a ladder stops at its first
    settling step; most candidates settle at step 0, so most of the pixel
    work is skipped.
    """
    unsettled = first_scores.where(~stops_here()).select("site_id", "period", "scene_rank")
    return (attempts.where(F.col("step") > 0)
            .join(F.broadcast(unsettled), ["site_id", "period", "scene_rank"], "left_semi"))


def settle_buffer(scores: DataFrame) -> DataFrame:
    """Per candidate scene: the first step that errs or has < 2% no-data, else the last."""
    stop = stops_here()
    key = F.when(stop, F.col("step")).otherwise(F.lit(_LAST) - F.col("step"))
    settled = F.min_by(F.struct("step", "buffer_m", "nodata_fraction", "is_flat", "error"), key)
    return (scores.groupBy("site_id", "period", "scene_rank")
            .agg(settled.alias("s"))
            .select("site_id", "period", "scene_rank",
                    F.col("s.step").alias("settled_step"),
                    F.when(F.col("s.error").isNull(), F.col("s.buffer_m")).alias("buffer_m"),
                    F.col("s.nodata_fraction").alias("nodata_fraction"),
                    F.col("s.is_flat").alias("is_flat"),
                    F.col("s.error").alias("error")))


def choose_scene(settled: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per request: the first settled scene that is complete and textured; else
    the last candidate as a fallback; an error met first fails the request."""
    ok = (F.col("error").isNull() & (F.col("nodata_fraction") < NODATA_LIMIT)
          & ~F.col("is_flat"))
    decided = F.col("error").isNotNull() | ok
    key = F.when(decided, F.col("scene_rank")).otherwise(F.lit(_LAST) - F.col("scene_rank"))
    picked = F.min_by(F.struct("scene_rank", "settled_step", "buffer_m", "nodata_fraction",
                               "is_flat", "error", ok.alias("ok")), key)
    agg = settled.groupBy(*REQUEST_KEYS).agg(picked.alias("c")).select(
        *REQUEST_KEYS, "c.*")
    named = agg.join(candidates.select(*REQUEST_KEYS, "scene_rank", "scene_id"),
                     REQUEST_KEYS + ["scene_rank"], "left")
    kept = F.col("error").isNull()

    def unless_failed(c: str) -> Column:
        return F.when(kept, F.col(c))

    return named.select(
        *REQUEST_KEYS,
        unless_failed("scene_rank").alias("scene_rank"),
        unless_failed("scene_id").alias("scene_id"),
        unless_failed("buffer_m").alias("used_buffer_m"),
        unless_failed("nodata_fraction").alias("nodata_fraction"),
        unless_failed("is_flat").alias("is_flat"),
        F.when(kept, ~F.col("ok")).alias("is_fallback"),
        F.col("error"),
        unless_failed("settled_step").alias("settled_step"))


CHOOSE_SCENE_COLUMNS = REQUEST_KEYS + ["scene_rank", "scene_id", "used_buffer_m",
                                       "nodata_fraction", "is_flat", "is_fallback", "error"]


def chip_status(requests: DataFrame, chosen: DataFrame) -> DataFrame:
    """Manifest status of every request: no_scene_found, error: ..., ok or
    ok_partial_nodata_N% (N rounded half to even)."""
    pct = F.bround(F.col("nodata_fraction") * 100.0, 0).cast("long").cast("string")
    status = (F.when(F.col("_has").isNull(), F.lit("no_scene_found"))
              .when(F.col("error").isNotNull(), F.concat(F.lit("error: "), F.col("error")))
              .when(F.col("nodata_fraction") < NODATA_LIMIT, F.lit("ok"))
              .otherwise(F.concat(F.lit("ok_partial_nodata_"), pct, F.lit("%"))))
    return (requests.select(*REQUEST_KEYS)
            .join(chosen.withColumn("_has", F.lit(True)), REQUEST_KEYS, "left")
            .select(*REQUEST_KEYS, status.alias("status")))


def chosen_attempts(chosen: DataFrame, attempts: DataFrame) -> DataFrame:
    """The attempt (settled step of the chosen scene) of every request with a scene."""
    picks = (chosen.where(F.col("scene_id").isNotNull())
             .select(*REQUEST_KEYS, "scene_rank", F.col("settled_step").alias("step")))
    return attempts.join(picks, ATTEMPT_KEYS, "left_semi")


def chosen_chips(chosen: DataFrame, attempts: DataFrame, tiles: DataFrame,
                 size: int = DEFAULT_CHIP_SIZE) -> DataFrame:
    """Georeferenced chip of each request with a chosen scene; no-data value 0.

    Pixels are resampled again for these attempts only (one per request).
    """
    picked = chosen_attempts(chosen, attempts)
    pixels = resample_attempts(picked, tiles, size, with_pixels=True)
    return F.broadcast(picked).join(pixels, ATTEMPT_KEYS).select(
        *REQUEST_KEYS,
        F.lit(size).alias("size"),
        "epsg",
        F.struct(F.col("chip_x0").alias("x0"), F.col("chip_y0").alias("y0"),
                 F.col("chip_dx").alias("dx"), F.col("chip_dy").alias("dy")).alias("transform"),
        "red", "green", "blue")


PREVIEW_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("period", T.StringType()),
    T.StructField("p_lo", T.DoubleType()),
    T.StructField("p_hi", T.DoubleType()),
    T.StructField("preview_red", T.ArrayType(T.ShortType())),
    T.StructField("preview_green", T.ArrayType(T.ShortType())),
    T.StructField("preview_blue", T.ArrayType(T.ShortType())),
])


def chip_previews(chips: DataFrame) -> DataFrame:
    """8-bit previews with a 2-98 percentile stretch pooled over the three bands."""
    ship_package(chips.sparkSession)

    def previews(frames):
        for pdf in frames:
            rows = []
            for r in pdf.itertuples(index=False):
                red, green, blue = (np.asarray(v, dtype=np.int64) for v in (r.red, r.green, r.blue))
                p_lo, p_hi, (pr, pg, pb) = resample.percentile_stretch(red, green, blue)
                rows.append({"site_id": r.site_id, "period": r.period, "p_lo": p_lo,
                             "p_hi": p_hi, "preview_red": pr, "preview_green": pg,
                             "preview_blue": pb})
            yield pd.DataFrame(rows, columns=[f.name for f in PREVIEW_SCHEMA.fields])

    return chips.select("site_id", "period", "red", "green", "blue").mapInPandas(
        previews, PREVIEW_SCHEMA)


BUFFER_LADDER_SQL = f"""
WITH RECURSIVE ladder(site_id, step, buffer_m) AS (
  SELECT b.site_id, CAST(0 AS INTEGER), b.buffer_m
  FROM ({AOI_BUFFERS_SQL}) b JOIN ({BUILD_SHORTLIST_SQL}) s USING (site_id)
  UNION ALL
  SELECT site_id, CAST(step + 1 AS INTEGER), greatest(buffer_m * 0.6, 500.0)
  FROM ladder WHERE buffer_m > 500)
SELECT site_id, step, buffer_m FROM ladder
"""


# --------------------------------------------------------------------------
# Clipped, kernel-widening resampling
# --------------------------------------------------------------------------

CLIPPED_CHIP_SCHEMA = T.StructType(KEY_FIELDS + [
    T.StructField("x0", T.DoubleType()), T.StructField("y0", T.DoubleType()),
    T.StructField("dx", T.DoubleType()), T.StructField("dy", T.DoubleType()),
] + PIXEL_FIELDS)


def _clipped_group(size: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        chips, bounds = [], None
        for band in CHIP_BANDS:
            sub = pdf[(pdf["band"] == band) & pdf["pixels"].notna()]
            tiles = [(int(r.tile_row), int(r.tile_col), int(r.t_width), int(r.t_height),
                      int(first.tile_h), int(first.tile_w), r.pixels)
                     for r in sub.itertuples(index=False)]
            chip, bounds = resample.resample_band_clipped(
                tiles, float(first.col_off), float(first.row_off), float(first.width),
                float(first.height), size, int(first.grid_w), int(first.grid_h))
            chips.append(chip.ravel())
        c0, r0, c1, r1 = bounds
        dx, dy = float(first.px_dx), float(first.px_dy)
        row = {k: first[k] for k in ATTEMPT_KEYS}
        row.update(x0=float(first.grid_x0) + c0 * dx, y0=float(first.grid_y0) + r0 * dy,
                   dx=(c1 - c0) * dx / size, dy=(r1 - r0) * dy / size,
                   red=chips[0], green=chips[1], blue=chips[2])
        return pd.DataFrame([row])

    return run


def clipped_chips(chosen: DataFrame, attempts: DataFrame, tiles: DataFrame,
                  size: int = DEFAULT_CHIP_SIZE) -> DataFrame:
    """Chosen chips resampled the way a windowed library read does: the window
    is clipped to the image, a triangle kernel widens when shrinking, and the
    chip transform follows the clipped window. Same grouping as the scores:
    one group per chosen attempt, holding only the tiles under its window."""
    ship_package(attempts.sparkSession)
    picked = chosen_attempts(chosen, attempts)
    keys = (picked.where(F.col("error").isNull())
            .withColumn("band", F.explode(F.array(*[F.lit(b) for b in CHIP_BANDS])))
            .withColumn("tile_row", F.explode(F.sequence(
                F.floor(F.greatest(F.col("row_off"), F.lit(0.0)) / F.col("tile_h")),
                F.floor(F.least(F.col("row_off") + F.col("height"), F.col("grid_h") - 1.0)
                        / F.col("tile_h"))).cast("array<int>")))
            .withColumn("tile_col", F.explode(F.sequence(
                F.floor(F.greatest(F.col("col_off"), F.lit(0.0)) / F.col("tile_w")),
                F.floor(F.least(F.col("col_off") + F.col("width"), F.col("grid_w") - 1.0)
                        / F.col("tile_w"))).cast("array<int>"))))
    stored = tiles.select("scene_id", "band", "tile_row", "tile_col",
                          F.col("width").alias("t_width"), F.col("height").alias("t_height"),
                          "pixels")
    grouped = keys.join(stored, ["scene_id", "band", "tile_row", "tile_col"], "left")
    chips = grouped.groupBy(*ATTEMPT_KEYS).applyInPandas(_clipped_group(size), CLIPPED_CHIP_SCHEMA)
    return F.broadcast(picked).join(chips, ATTEMPT_KEYS).select(
        *REQUEST_KEYS, F.lit(size).alias("size"), "epsg",
        F.struct("x0", "y0", "dx", "dy").alias("transform"), "red", "green", "blue")
