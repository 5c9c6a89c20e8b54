"""Scene search against the true outline of each catalog item.

An item's box in the catalog also covers the corners beside a tilted raster and the
side where a swath ends, and it cuts off the corners of a raster turned against it.
The search by boxes is therefore run on the bounds of the outlines, and a pair stays
only if the outline itself meets the site's search box. Pixels are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.geo import outline_sides
from sitelens.operators.scenes import scene_matches
from sitelens.sources.wkb import with_rings


def scene_outlines(footprints: DataFrame) -> DataFrame:
    """``scene_id``, the sides of its outline and its bounds.

    Footprints are convex polygons of one ring. An item listed twice keeps one outline.
    """
    rings = with_rings(footprints.where(F.col("geometry").isNotNull()).select("scene_id", "geometry"))
    ring = rings.select("scene_id", F.col("rings")[0].alias("ring")).dropDuplicates(["scene_id"])
    corners = F.arrays_zip(F.col("ring.lon").alias("x"), F.col("ring.lat").alias("y"))
    return ring.select(
        "scene_id", outline_sides(corners).alias("sides"),
        F.array_min("ring.lon").alias("min_lon"), F.array_min("ring.lat").alias("min_lat"),
        F.array_max("ring.lon").alias("max_lon"), F.array_max("ring.lat").alias("max_lat"))


def footprint_scene_search(requests: DataFrame, usable: DataFrame, footprints: DataFrame) -> DataFrame:
    """Request-scene pairs whose time fits and whose outline meets the search box.

    ``requests`` is site_requests, ``usable`` is usable_scenes and ``footprints`` has
    ``scene_id`` and ``geometry`` (WKB). The columns are those of scene_matches. Items
    without an outline match nothing.
    """
    placed = usable.drop("min_lon", "min_lat", "max_lon", "max_lat").join(scene_outlines(footprints), "scene_id")
    return scene_matches(requests, placed, sides="sides")
