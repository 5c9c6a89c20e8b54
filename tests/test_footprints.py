"""Outline search equals a plain test of polygons against boxes."""

from __future__ import annotations

import cmath
import random

from pyspark.sql import functions as F

from sitelens.functions.geo import no_side_between
from sitelens.operators import footprints, scenes
from sitelens.operators.cleaning import clean_sites
from sitelens.sources.tables import read_scene_footprints, read_scenes, read_sites_raw


def meets(corners, box) -> bool:
    """Cut the polygon with each side of the box in turn; something must be left."""
    for axis, limit, sign in ((0, box[0], 1), (1, box[1], 1), (0, box[2], -1), (1, box[3], -1)):
        left = []
        for a, b in zip(corners, corners[1:] + corners[:1]):
            da, db = sign * (a[axis] - limit), sign * (b[axis] - limit)
            if da >= 0:
                left.append(a)
            if da * db < 0:
                t = da / (da - db)
                left.append((a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))
        corners = left
    return bool(corners)


def test_polygon_against_box(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        # Corners on a circle are convex; every other polygon runs clockwise and is closed.
        turns = sorted(rng.random() for _ in range(rng.randint(3, 5)))
        centre = complex(rng.uniform(-3, 3), rng.uniform(-3, 3))
        corners = [centre + cmath.rect(2, 2 * cmath.pi * t) for t in turns]
        corners = [(c.real, c.imag) for c in corners]
        if i % 2:
            corners = corners[::-1] + [corners[-1]]
        x, y = rng.uniform(-2, 2), rng.uniform(-2, 2)
        rows.append((i, corners, x, y, x + rng.uniform(0, 1), y + rng.uniform(0, 1)))
    df = spark.createDataFrame(rows, "i int, outline array<struct<x:double,y:double>>, x0 double, y0 double, x1 double, y1 double")
    bounds = ((F.array_min("outline.x") <= F.col("x1")) & (F.array_max("outline.x") >= F.col("x0"))
              & (F.array_min("outline.y") <= F.col("y1")) & (F.array_max("outline.y") >= F.col("y0")))
    got = {r.i for r in df.where(bounds & no_side_between(F.col("outline"), *map(F.col, ("x0", "y0", "x1", "y1")))).collect()}
    want = {i for i, corners, *box in rows if meets(corners, box)}
    assert got == want and 100 < len(want) < 500 and len(want) < df.where(bounds).count()


def test_sides_are_derived_before_scenes_meet_boxes(spark, tiny_dir):
    search = footprints.footprint_scene_search(
        scenes.site_requests(clean_sites(read_sites_raw(spark, tiny_dir))), scenes.usable_scenes(read_scenes(spark, tiny_dir)),
        read_scene_footprints(spark, tiny_dir))
    plan = search._jdf.queryExecution().optimizedPlan().toString().splitlines()
    tests = [line for line in plan if "forall(" in line]
    assert tests and not any("aggregate(" in line or "transform(" in line for line in tests)
