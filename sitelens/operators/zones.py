"""Census rollup, zone geometry and equal-area centroids.

Block counts are summed by id prefix (the first 12 of 15 characters name the
zone), attached to zone polygons, and every zone gets the area centroid of its
polygon in the cylindrical equal-area plane. Geometry stays in-row and the
centroid is computed in the narrow pass that decodes it, so it needs no
shuffle; only the rollup and the population join do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.geo import equal_area_x, equal_area_y
from sitelens.sources.wkb import with_equal_area_centroids, with_rings

ZONE_ID_LENGTH = 12
ROLLUP_LEVELS = (2, 5, 11, 12)  # state, county, tract, zone


def block_rollup(blocks: DataFrame, n: int = ZONE_ID_LENGTH) -> DataFrame:
    """Sum population by the first ``n`` characters of the block id.

    Repeated rows count each time; NULL population counts as 0. The aggregate
    is combined map-side, so a county holding a large share of all blocks
    still ships one partial row per task.
    """
    if n not in ROLLUP_LEVELS:
        raise ValueError(f"prefix length must be one of {ROLLUP_LEVELS}")
    return (blocks
            .groupBy(F.substring("block_geoid", 1, n).alias("prefix"))
            .agg(F.sum(F.coalesce(F.col("P0010001"), F.lit(0))).cast("long").alias("population"),
                 F.count(F.lit(1)).alias("block_rows")))


def zone_population(zones: DataFrame, blocks: DataFrame) -> DataFrame:
    """Zones with ``population`` (0 when no block row matches) and ``has_blocks``."""
    totals = block_rollup(blocks, ZONE_ID_LENGTH).select(
        F.col("prefix").alias("GEOID"), "population")
    joined = zones.join(totals, "GEOID", "left")
    return (joined
            .withColumn("has_blocks", F.col("population").isNotNull())
            .withColumn("population", F.coalesce(F.col("population"), F.lit(0)).cast("long")))


def orphan_block_totals(blocks: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone-level block totals whose prefix names no zone polygon."""
    totals = block_rollup(blocks, ZONE_ID_LENGTH)
    return (totals.join(zones.select(F.col("GEOID").alias("prefix")), "prefix", "left_anti")
            .select(F.col("prefix").alias("zone_geoid"), "block_rows", "population"))


def zone_coverage(blocks: DataFrame, zones: DataFrame) -> DataFrame:
    """One row: zone_count, zones_without_blocks, total_population, unmatched_population.

    A single full outer join of zone ids with zone-level totals answers all
    four counters.
    """
    totals = block_rollup(blocks, ZONE_ID_LENGTH).select("prefix", "population")
    ids = zones.select(F.col("GEOID").alias("prefix"), F.lit(True).alias("is_zone"))
    both = ids.join(totals, "prefix", "full_outer")
    is_zone = F.coalesce(F.col("is_zone"), F.lit(False))
    pop = F.coalesce(F.col("population"), F.lit(0))
    return both.agg(
        F.count_if(is_zone).alias("zone_count"),
        F.count_if(is_zone & F.col("population").isNull()).alias("zones_without_blocks"),
        F.coalesce(F.sum(F.when(is_zone, pop)), F.lit(0)).cast("long").alias("total_population"),
        F.coalesce(F.sum(F.when(~is_zone, pop)), F.lit(0)).cast("long").alias("unmatched_population"),
    )


# --------------------------------------------------------------------------
# Rings, areas and centroids
# --------------------------------------------------------------------------

def _cyclic_sums(xs, ys):
    """Shoelace sums over a ring given as arrays: (2*signed area, cx sum, cy sum).

    The pair (last, first) is included, which adds nothing for a closed ring.
    """
    n = F.size(xs)

    def step(acc, i):
        j = (i + 1) % n
        xi, yi, xj, yj = xs[i], ys[i], xs[j], ys[j]
        cross = xi * yj - xj * yi
        return F.struct(
            (acc["a2"] + cross).alias("a2"),
            (acc["cx"] + (xi + xj) * cross).alias("cx"),
            (acc["cy"] + (yi + yj) * cross).alias("cy"),
        )

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    return F.when(n > 0, F.aggregate(F.sequence(F.lit(0), n - 1), zero, step)).otherwise(zero)


def zone_rings(zones: DataFrame) -> DataFrame:
    """One row per ring: vertex count, bounds and signed shoelace area in degrees²."""
    rings = with_rings(zones.select("GEOID", "geometry")).select(
        "GEOID", F.inline("rings"))
    lon0 = F.col("lon")[0]
    lat0 = F.col("lat")[0]
    xs = F.transform("lon", lambda v: v - lon0)
    ys = F.transform("lat", lambda v: v - lat0)
    return (rings
            .withColumn("sums", _cyclic_sums(xs, ys))
            .select(
                "GEOID", "part_index", "ring_index",
                F.size("lon").alias("vertex_count"),
                F.array_min("lon").alias("min_lon"),
                F.array_min("lat").alias("min_lat"),
                F.array_max("lon").alias("max_lon"),
                F.array_max("lat").alias("max_lat"),
                (F.col("sums.a2") / 2.0).alias("signed_area")))


def equal_area_vertices(zones: DataFrame) -> DataFrame:
    """Every stored vertex projected to the equal-area plane."""
    rings = with_rings(zones.select("GEOID", "geometry")).select("GEOID", F.inline("rings"))
    return (rings
            .select("GEOID", "part_index", "ring_index",
                    F.posexplode(F.arrays_zip("lon", "lat")).alias("vertex_index", "v"))
            .select("GEOID", "part_index", "ring_index", "vertex_index",
                    equal_area_x(F.col("v.lon")).alias("x"),
                    equal_area_y(F.col("v.lat")).alias("y")))


def zone_centroids(zones: DataFrame, unwrap: bool = False) -> DataFrame:
    """GEOID, centroid_lon, centroid_lat and projected area of every zone.

    Computed in the same Arrow pass that decodes the WKB (see
    ``sitelens.functions.polygon``); build_zones uses the same function, so
    both give identical values.
    """
    return with_equal_area_centroids(zones.select("GEOID", "geometry"), unwrap=unwrap).select(
        "GEOID", "centroid_lon", "centroid_lat", "projected_area")


ZONE_COLUMNS = ["GEOID", "STATEFP", "ALAND", "AWATER", "geometry", "population",
                "centroid_lon", "centroid_lat"]


def build_zones(zones: DataFrame, blocks: DataFrame, unwrap: bool = False) -> DataFrame:
    """Zones with their block population and equal-area centroid.

    The centroid is computed before the join, in the same narrow stage as the
    WKB decode, and only the zone-level totals meet the polygons in the join.
    Longitudes are used as stored unless ``unwrap`` joins antimeridian shapes.
    """
    with_centroid = with_equal_area_centroids(zones, unwrap=unwrap).drop("projected_area")
    return zone_population(with_centroid, blocks).select(*ZONE_COLUMNS)


BLOCK_ROLLUP_TEMPLATE_SQL = """
SELECT substr(block_geoid, 1, {n}) AS prefix,
       CAST(sum(coalesce(P0010001, 0)) AS BIGINT) AS population,
       count(*) AS block_rows
FROM census_blocks GROUP BY 1
"""

ZONE_BLOCK_ROLLUP_SQL = BLOCK_ROLLUP_TEMPLATE_SQL.format(n=ZONE_ID_LENGTH)

ORPHAN_BLOCK_TOTALS_SQL = """
SELECT substr(block_geoid, 1, 12) AS zone_geoid, count(*) AS block_rows,
       CAST(sum(coalesce(P0010001, 0)) AS BIGINT) AS population
FROM census_blocks
WHERE substr(block_geoid, 1, 12) NOT IN (SELECT GEOID FROM zone_boundaries)
GROUP BY 1
"""

ZONE_COVERAGE_SQL = """
WITH t AS (SELECT substr(block_geoid, 1, 12) AS prefix, sum(coalesce(P0010001, 0)) AS pop
           FROM census_blocks GROUP BY 1)
SELECT (SELECT count(*) FROM zone_boundaries) AS zone_count,
       (SELECT count(*) FROM zone_boundaries z
         WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.prefix = z.GEOID)) AS zones_without_blocks,
       CAST(coalesce((SELECT sum(pop) FROM t WHERE prefix IN (SELECT GEOID FROM zone_boundaries)), 0)
            AS BIGINT) AS total_population,
       CAST(coalesce((SELECT sum(pop) FROM t WHERE prefix NOT IN (SELECT GEOID FROM zone_boundaries)), 0)
            AS BIGINT) AS unmatched_population
"""
