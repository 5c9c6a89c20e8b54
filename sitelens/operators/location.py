"""The census zone each site stands in, and whether its typed-in state agrees.

Zones are listed by the grid cells that their parts' bounds touch; a site lies in one
cell. Corners are joined only for parts whose bounds hold the site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.sources.wkb import with_rings

CELL_DEGREES = 0.25
# Postal abbreviation of each federal state code.
STATE_CODES = dict(pair.split() for pair in """
01 AL, 02 AK, 04 AZ, 05 AR, 06 CA, 08 CO, 09 CT, 10 DE, 11 DC, 12 FL, 13 GA, 15 HI, 16 ID, 17 IL, 18 IN, 19 IA, 20 KS,
21 KY, 22 LA, 23 ME, 24 MD, 25 MA, 26 MI, 27 MN, 28 MS, 29 MO, 30 MT, 31 NE, 32 NV, 33 NH, 34 NJ, 35 NM, 36 NY, 37 NC,
38 ND, 39 OH, 40 OK, 41 OR, 42 PA, 44 RI, 45 SC, 46 SD, 47 TN, 48 TX, 49 UT, 50 VT, 51 VA, 53 WA, 54 WV, 55 WI, 56 WY,
60 AS, 66 GU, 69 MP, 72 PR, 78 VI""".split(","))


def inside_ring(ring: Column, lon: Column, lat: Column) -> Column:
    """Whether a ray from the point to the east crosses the ring an odd number of times."""
    size = F.size(ring["lon"])

    def crossed(i: Column) -> Column:
        j = (i + 1) % size
        x, y, x2, y2 = (F.get(ring[c], k) for k in (i, j) for c in ("lon", "lat"))
        return ((y > lat) != (y2 > lat)) & (lon < x + (lat - y) * (x2 - x) / F.nullif(y2 - y, F.lit(0.0)))
    return F.size(F.filter(F.sequence(F.lit(0), size - 1), crossed)) % 2 == 1


def zone_parts(zones: DataFrame) -> DataFrame:
    """One row per part of each zone: its outer ring, its holes and its bounds."""
    rings = with_rings(zones.where(F.col("geometry").isNotNull()).select("GEOID", "geometry")).select("GEOID", "rings")
    outer = rings.select("GEOID", "rings", F.explode(F.filter("rings", lambda r: (r.ring_index == 0) & (F.size(r.lon) > 0))).alias("outer"))
    holes = F.filter("rings", lambda r: (r.ring_index > 0) & (r.part_index == F.col("outer.part_index")) & (F.size(r.lon) > 0))
    return outer.select("GEOID", F.col("outer.part_index").alias("part"), "outer", holes.alias("holes"),
                        *(f(f"outer.{c}").alias(f"{name}_{c}") for c in ("lon", "lat")
                          for name, f in (("min", F.array_min), ("max", F.array_max))))


def _cells(low: str, high: str) -> Column:
    cell = lambda c: F.floor(F.col(c) / CELL_DEGREES)
    return F.explode(F.sequence(cell(low), cell(high)))


def locate_sites(sites: DataFrame, zones: DataFrame) -> DataFrame:
    """``GEOID``, ``stated_state``, ``actual_state`` and ``state_agrees`` of every site.

    ``sites`` has site_id, state, lat and long, ``zones`` GEOID, STATEFP and geometry (WKB).
    A zone holds what lies inside the outer ring of a part and in none of its holes;
    where zones overlap, the smallest GEOID is taken. Sites in no zone have none. Whether
    the state agrees is unknown (null) without zone or without stated state.
    """
    parts = zone_parts(zones)
    bounds = (parts.drop("outer", "holes").withColumn("row", _cells("min_lat", "max_lat"))
              .withColumn("col", _cells("min_lon", "max_lon")))
    points = sites.select("site_id", F.col("long").alias("x"), F.col("lat").alias("y"),
                          F.floor(F.col("lat") / CELL_DEGREES).alias("row"), F.floor(F.col("long") / CELL_DEGREES).alias("col"))
    near = points.join(bounds, ["row", "col"]).where("x between min_lon and max_lon and y between min_lat and max_lat")
    held = near.select("site_id", "x", "y", "GEOID", "part").join(parts.select("GEOID", "part", "outer", "holes"), ["GEOID", "part"])
    x, y = F.col("x"), F.col("y")
    held = held.where(inside_ring(F.col("outer"), x, y) & ~F.exists("holes", lambda hole: inside_ring(hole, x, y)))
    zone = held.groupBy("site_id").agg(F.min("GEOID").alias("GEOID")).join(zones.select("GEOID", "STATEFP"), "GEOID")
    codes = F.create_map(*(F.lit(v) for pair in STATE_CODES.items() for v in pair))
    stated = F.nullif(F.upper(F.trim("state")), F.lit(""))
    return sites.select("site_id", "state").join(zone, "site_id", "left").withColumn("actual_state", codes[F.col("STATEFP")]).select(
        "site_id", "GEOID", F.col("state").alias("stated_state"), "actual_state", (stated == F.col("actual_state")).alias("state_agrees"))
