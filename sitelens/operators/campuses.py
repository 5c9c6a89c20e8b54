"""Campuses: site listings that lie close together, such as phases of one project."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.geo import AOI_MIN_M, haversine_miles
from sitelens.operators.components import connected_components
from sitelens.operators.proximity import SphereGrid

METRES_PER_MILE = 1609.344


def site_campuses(sites: DataFrame, reach_m: float = AOI_MIN_M) -> DataFrame:
    """Campus of every clean site: least site_id, number of sites, reported capacity.

    Sites at most ``reach_m`` metres apart are linked, directly or through others.
    Grid cells are small enough that all sites of one cell are linked, so a cell is
    one node however many sites it holds; only distinct places of different cells
    are compared, to find which cells touch.
    """
    grid = SphereGrid(reach_m / METRES_PER_MILE, cells_per_radius=2)
    placed = sites.select("site_id", "lat", "long", "mw_min",
                          grid.point_cell(F.col("lat"), F.col("long")).alias("cell"))
    places = placed.select("cell", "lat", "long").distinct()
    caps = places.select(
        F.col("cell").alias("a"), F.col("lat").alias("a_lat"), F.col("long").alias("a_long"),
        F.explode(grid.cap_cells(F.col("lat"), F.col("long"))).alias("cell")).where("a < cell")
    near = haversine_miles(F.col("a_lat"), F.col("a_long"), F.col("lat"), F.col("long")) <= grid.radius
    touching = caps.join(places, "cell").where(near).select("a", F.col("cell").alias("b")).distinct()
    groups = connected_components(touching)
    grouped = placed.join(groups, placed["cell"] == groups["node"], "left").select(
        "site_id", "mw_min", F.coalesce("component", "cell").alias("campus"))
    campuses = grouped.groupBy("campus").agg(
        F.min("site_id").alias("campus_id"), F.count(F.lit(1)).alias("campus_sites"),
        F.sum(F.coalesce("mw_min", F.lit(0.0))).alias("campus_mw"))
    return grouped.join(campuses, "campus").select("site_id", "campus_id", "campus_sites", "campus_mw")
