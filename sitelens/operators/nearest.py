"""Nearest site of every zone, at any distance.

A fixed search radius either misses far sites or meets every site of a dense area.
Sites are therefore summed up in nested cells, from a few large ones to some 600 m.
Each zone starts with all large cells and goes down level by level. The distance to
one real site of a cell says how far the nearest site can be at most, the cell's
bounds how near it can be at least; cells that cannot hold the nearest site are
dropped before the next level. What remains for a zone is a handful of cells, however
many sites lie at a distance from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from sitelens.session import checkpointed

# Cells of the finest grid are 1/65536 of the circle of latitude; every level shifts
# that many bits away. The largest cells are an eighth of each axis.
GRID_BITS = 16
LEVEL_SHIFTS = (13, 10, 7, 4, 1)
# Cells of a level that are sent to every task at most, about 100 bytes each. The
# largest cells always are: there are 64 of them.
BROADCAST_CELLS = 100_000
# Miles added to the largest possible distance, so that rounding drops no cell.
_SLACK_MILES = 1e-6


def _axis_cell(degrees: Column, low: float, extent: float) -> Column:
    cells = 1 << GRID_BITS
    return F.greatest(F.lit(0), F.least(F.lit(cells - 1), F.floor((degrees - low) / extent * cells).cast("int")))


def _cell(shift: int) -> Column:
    """Number of the cell that holds a place at one level."""
    return F.shiftright("row", shift).cast("long") * (1 << GRID_BITS) + F.shiftright("col", shift)


def distinct_places(sites: DataFrame) -> DataFrame:
    """One row per coordinate pair: the smallest site_id there and its status."""
    at = sites.where(F.col("lat").isNotNull() & F.col("long").isNotNull() & ~F.isnan("lat") & ~F.isnan("long"))
    places = at.groupBy(F.col("lat").alias("site_lat"), F.col("long").alias("site_lon")).agg(
        F.min(F.struct("site_id", "status")).alias("site"))
    return (places.withColumn("row", _axis_cell(F.col("site_lat"), -90.0, 180.0))
            .withColumn("col", _axis_cell(F.col("site_lon"), -180.0, 360.0)))


def cell_levels(places: DataFrame) -> DataFrame:
    """Every cell that holds a place, at every level: its bounds, the cell around it, and one of its places."""
    levels = [F.struct(F.lit(i).alias("level"), (_cell(LEVEL_SHIFTS[i - 1]) if i else F.lit(0)).cast("long").alias("parent"),
                       _cell(shift).alias("cell")) for i, shift in enumerate(LEVEL_SHIFTS)]
    return (places.withColumn("at", F.explode(F.array(*levels))).groupBy("at.level", "at.parent", "at.cell").agg(
        F.min("site_lat").alias("south"), F.max("site_lat").alias("north"),
        F.min("site_lon").alias("west"), F.max("site_lon").alias("east"),
        F.min(F.struct("site_lat", "site_lon")).alias("one")))


def least_distance_miles(lat: Column, lon: Column, cell: dict[str, Column]) -> Column:
    """A distance that no place within the bounds of a cell falls below.

    The gap in latitude is one. The other is the distance to the meridian at the nearer
    side: a quarter turn away and beyond, the way over the pole is the shortest.
    """
    lon = F.pmod(lon + 180.0, F.lit(360.0)) - 180.0
    gap_lat = F.greatest(F.lit(0.0), cell["south"] - lat, lat - cell["north"])
    east_of = F.pmod(lon - cell["east"], F.lit(360.0))
    west_of = F.pmod(cell["west"] - lon, F.lit(360.0))
    inside = (lon >= cell["west"]) & (lon <= cell["east"])
    gap_lon = F.when(inside, 0.0).otherwise(F.least(east_of, west_of, F.lit(90.0)))
    to_meridian = F.asin(F.least(F.lit(1.0), F.cos(F.radians(lat)) * F.sin(F.radians(gap_lon))))
    return F.lit(EARTH_RADIUS_MILES) * F.greatest(F.radians(gap_lat), to_meridian)


def _still_possible(seen: DataFrame) -> DataFrame:
    """Drop cells whose nearest possible place is farther than a known one."""
    lat, lon = F.col("zone_lat"), F.col("zone_lon")
    least = least_distance_miles(lat, lon, {c: F.col(c) for c in ("south", "north", "west", "east")})
    known = haversine_miles(F.col("one.site_lat"), F.col("one.site_lon"), lat, lon)
    best = F.min("known").over(Window.partitionBy("GEOID"))
    return (seen.select("GEOID", "zone_lat", "zone_lon", "cell", least.alias("least"), known.alias("known"))
            .withColumn("best", best).where(F.col("least") <= F.col("best") + _SLACK_MILES)
            .select("GEOID", "zone_lat", "zone_lon", F.col("cell").alias("parent")))


def nearest_sites(zones: DataFrame, sites: DataFrame) -> DataFrame:
    """``site_id``, ``status`` and ``distance_miles`` of the site nearest to each populated zone.

    ``zones`` is the output of build_zones (one row per GEOID), ``sites`` has site_id,
    status, lat and long. Of sites at the same coordinates the smallest site_id counts;
    so does it between places at equal distance. Without any site, or for a zone
    without centroid, the three columns are null.

    The sites' cells are computed and counted once. Each level joins zones with the cells
    inside those they kept. Levels of at most ``BROADCAST_CELLS`` cells are broadcast, so
    that the zones stay where they are; finer ones are joined by cell, which spreads zones
    over many keys.
    """
    populated = zones.where(F.col("population") > 0).select("GEOID", "population", "centroid_lat", "centroid_lon")
    places = checkpointed(distinct_places(sites))
    cells = checkpointed(cell_levels(places))
    counts = dict(cells.groupBy("level").count().collect())
    left = populated.where(F.col("centroid_lat").isNotNull() & F.col("centroid_lon").isNotNull()).select(
        "GEOID", F.col("centroid_lat").alias("zone_lat"), F.col("centroid_lon").alias("zone_lon"),
        F.lit(0).cast("long").alias("parent")).repartition("GEOID")
    for level in range(len(LEVEL_SHIFTS)):
        inside = cells.where(F.col("level") == level).drop("level")
        few = counts.get(level, 0) <= BROADCAST_CELLS
        left = _still_possible(left.join(F.broadcast(inside) if few else inside, "parent"))
    last = places.select(_cell(LEVEL_SHIFTS[-1]).alias("parent"), "site_lat", "site_lon", "site")
    distance = haversine_miles(F.col("site_lat"), F.col("site_lon"), F.col("zone_lat"), F.col("zone_lon"))
    found = left.join(last, "parent").groupBy("GEOID").agg(
        F.min(F.struct(distance.alias("distance_miles"), "site")).alias("near"))
    return populated.join(found, "GEOID", "left").select(
        "GEOID", "population", "near.site.site_id", "near.site.status", "near.distance_miles")
