"""Radius join of sites and populated zones, and the per-site distance bands.

Spark has no spatial index, and a distance predicate alone plans as a nested
loop. The join is therefore an equi-join on grid cells: every zone point lies
in exactly one cell of a latitude/longitude grid (cells of half the radius
by default), every site lists the distinct cells its search cap touches, and
the exact haversine test runs on the candidate pairs. A pair can only meet in
the zone's own cell, so no pair repeats and no ``distinct`` is needed.

Cell counts per site are bounded (a few dozen away from the poles, one row of
cells near them), so the exploded site side grows linearly with the sites.
Dense areas make hot cells: only cells above a zone-count threshold are listed, and
their zones are spread over several join keys before anything is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.geo import EARTH_RADIUS_MILES, haversine_miles
from sitelens.operators.ranks import exact_medians

DISTANCE_BANDS_MILES = (1, 3, 5, 10)
# Extra degrees added to each search cap so that rounding never loses a pair
# lying exactly on the radius.
_CAP_MARGIN_DEG = 1e-9


class SphereGrid:
    """Latitude/longitude grid for a search radius.

    Cells are square in degrees with a side of at least radius /
    ``cells_per_radius``. Smaller cells make each site list more cells (about
    (2k + 1)² for k cells per radius) but test fewer far pairs and spread a
    dense area over more join keys.
    """

    def __init__(self, radius_miles: float, cells_per_radius: int = 2,
                 earth_radius: float = EARTH_RADIUS_MILES):
        if radius_miles <= 0:
            raise ValueError("radius must be positive")
        self.radius = float(radius_miles)
        self.delta_deg = math.degrees(self.radius / earth_radius)
        self.n_lon = max(1, int(math.floor(360.0 * cells_per_radius / self.delta_deg)))
        self.size = 360.0 / self.n_lon
        self.n_lat = int(math.floor(180.0 / self.size)) + 1

    def lat_cell(self, lat: Column) -> Column:
        return F.least(F.lit(self.n_lat - 1), F.greatest(
            F.lit(0), F.floor((lat + 90.0) / self.size).cast("int")))

    def lon_cell(self, lon: Column) -> Column:
        return F.pmod(F.floor((lon + 180.0) / self.size).cast("int"), F.lit(self.n_lon))

    def cell_id(self, lat_cell: Column, lon_cell: Column) -> Column:
        return lat_cell.cast("long") * self.n_lon + lon_cell.cast("long")

    def point_cell(self, lat: Column, lon: Column) -> Column:
        return self.cell_id(self.lat_cell(lat), self.lon_cell(lon))

    def cap_cells(self, lat: Column, lon: Column) -> Column:
        """Distinct cells touched by the spherical cap of the radius around a point."""
        d = self.delta_deg + _CAP_MARGIN_DEG
        lat_lo = self.lat_cell(lat - d)
        lat_hi = self.lat_cell(lat + d)
        polar = (F.abs(lat) + d) >= 90.0
        ratio = F.least(F.lit(1.0), F.lit(math.sin(math.radians(d)))
                        / F.cos(F.radians(lat)))
        half_width = F.degrees(F.asin(ratio)) + _CAP_MARGIN_DEG
        lon_lo = F.floor((lon - half_width + 180.0) / self.size).cast("int")
        lon_hi = F.floor((lon + half_width + 180.0) / self.size).cast("int")
        all_lon = polar | ((lon_hi - lon_lo + 1) >= self.n_lon)
        lon_cells = F.when(all_lon, F.sequence(F.lit(0), F.lit(self.n_lon - 1))).otherwise(
            F.array_distinct(F.transform(F.sequence(lon_lo, lon_hi),
                                         lambda c: F.pmod(c, F.lit(self.n_lon)))))
        lat_cells = F.sequence(lat_lo, lat_hi)
        return F.flatten(F.transform(lat_cells, lambda r: F.transform(
            lon_cells, lambda c: self.cell_id(r, c))))


def populated_zone_points(zones: DataFrame) -> DataFrame:
    """Zones with population > 0 as points (GEOID, lat, lon, population)."""
    return (zones.where(F.col("population") > 0)
            .select("GEOID", F.col("centroid_lat").alias("zone_lat"),
                    F.col("centroid_lon").alias("zone_lon"), "population"))


# Zone points that one join key of a cell holds on average at most.
DEFAULT_KEY_ZONES = 50_000


def split_cells(points: DataFrame, cell: list[str], spread_by: str, per_key: int) -> tuple[DataFrame, DataFrame]:
    """Points with a ``split`` number, and the number of splits of each crowded cell.

    A cell of more than ``per_key`` points has one split for every ``per_key`` of them;
    its points are spread over them by a hash. Only crowded cells are listed, at most one
    for every ``per_key`` points of the table. The list is therefore small enough to
    broadcast, and no cell is ever gathered whole.
    """
    crowded = F.broadcast(points.groupBy(*cell).agg(F.ceil(F.count("*") / per_key).cast("int").alias("splits"))
                          .where("splits > 1"))
    spread = points.join(crowded, cell, "left").withColumn(
        "split", F.coalesce(F.pmod(F.xxhash64(spread_by), F.col("splits")), F.lit(0)).cast("int")).drop("splits")
    return spread, crowded


def in_every_split(rows: DataFrame, crowded: DataFrame, cell: list[str]) -> DataFrame:
    """Rows repeated for every split of their cell."""
    return rows.join(crowded, cell, "left").withColumn(
        "split", F.explode(F.sequence(F.lit(0), F.coalesce("splits", F.lit(1)) - 1))).drop("splits")


def site_zone_pairs(sites: DataFrame, zones: DataFrame,
                    radius_miles: float = 10.0, cells_per_radius: int = 2,
                    key_zones: int = DEFAULT_KEY_ZONES) -> DataFrame:
    """Every (site, populated zone) pair within ``radius_miles``, boundary included.

    ``sites`` needs site_id, lat, long; ``zones`` is the output of build_zones.

    Each cell is dealt over one join key for every ``key_zones`` of its zones, and
    its sites are repeated for each key, so no task joins a whole dense county.
    Each zone has exactly one key, so no pair repeats.
    """
    grid = SphereGrid(radius_miles, cells_per_radius)
    points = populated_zone_points(zones).withColumn(
        "cell", grid.point_cell(F.col("zone_lat"), F.col("zone_lon")))
    caps = (sites.select("site_id", F.col("lat").alias("site_lat"),
                         F.col("long").alias("site_lon"))
            .where(F.col("site_lat").isNotNull() & F.col("site_lon").isNotNull())
            .withColumn("cell", F.explode(grid.cap_cells(F.col("site_lat"), F.col("site_lon")))))
    points, splits = split_cells(points, ["cell"], "GEOID", key_zones)
    caps = in_every_split(caps, splits, ["cell"])
    distance = haversine_miles(F.col("site_lat"), F.col("site_lon"),
                               F.col("zone_lat"), F.col("zone_lon"))
    return (caps.join(points, ["cell", "split"])
            .withColumn("distance_miles", distance)
            .where(F.col("distance_miles") <= radius_miles)
            .select("site_id", "GEOID", "distance_miles", "population"))


def band_sums(pairs: DataFrame, bands=DISTANCE_BANDS_MILES) -> DataFrame:
    """Per site: cumulative population within each band and the zone count of the widest."""
    widest = max(bands)
    aggs = [F.sum(F.when(F.col("distance_miles") <= b, F.col("population")).otherwise(0))
            .cast("long").alias(f"population_within_{b}mi") for b in bands]
    aggs.append(F.count_if(F.col("distance_miles") <= widest)
                .alias(f"block_groups_within_{widest}mi"))
    return pairs.groupBy("site_id").agg(*aggs)


def score_proximity(sites: DataFrame, zones: DataFrame,
                    bands=DISTANCE_BANDS_MILES) -> DataFrame:
    """Clean sites with their band sums; one join at the widest radius serves all bands.

    A site with no zone in range gets 0 everywhere. All site columns pass through.
    """
    widest = max(bands)
    sums = band_sums(site_zone_pairs(sites, zones, widest), bands)
    out_cols = [f"population_within_{b}mi" for b in bands] + [f"block_groups_within_{widest}mi"]
    scored = sites.join(sums, "site_id", "left")
    for c in out_cols:
        scored = scored.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return scored


def proximity_medians(scored: DataFrame, bands=DISTANCE_BANDS_MILES) -> DataFrame:
    """Number of scored sites and the exact median of each band, in one row."""
    one = F.lit(1).alias("_one")
    columns = {f"population_within_{b}mi": f"median_{b}mi" for b in bands}
    medians = exact_medians(scored.select(one, *columns), ["_one"], list(columns))
    sites = scored.agg(F.count(F.lit(1)).alias("sites")).select(one, "sites")
    return sites.join(medians, "_one", "left").select("sites", *(F.col(c).alias(name) for c, name in columns.items()))


def population_near_any_site(sites: DataFrame, zones: DataFrame,
                             radius_miles: float = 10.0) -> DataFrame:
    """Per zone state: people in zones within ``radius_miles`` of at least one site.

    Band sums count a zone once per nearby site; this counts each zone once,
    however many sites surround it. The pairs are reduced to distinct zone ids
    (a combinable aggregate), then summed per state with the zone count.
    """
    near = (site_zone_pairs(sites, zones, radius_miles)
            .groupBy("GEOID").agg(F.count(F.lit(1)).alias("nearby_sites")))
    populated = zones.where(F.col("population") > 0).select("GEOID", "STATEFP", "population")
    return (populated.join(near, "GEOID")
            .groupBy("STATEFP")
            .agg(F.count(F.lit(1)).alias("zones_near_sites"),
                 F.sum("population").cast("long").alias("population_near_sites"),
                 F.max("nearby_sites").alias("max_sites_near_one_zone")))
