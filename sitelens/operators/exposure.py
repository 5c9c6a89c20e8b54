"""Race composition of the people who live near sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.proximity import DISTANCE_BANDS_MILES, site_zone_pairs
from sitelens.operators.reports import status_group
from sitelens.operators.zones import ZONE_ID_LENGTH

# Census counts that split the population by race.
RACE_FIELDS = tuple(f"P00100{i:02d}" for i in range(3, 10))
EXPOSURE_GROUPS = ("any", "emerging", "operating", "other")


def zone_fields(zones: DataFrame, blocks: DataFrame, fields=RACE_FIELDS) -> DataFrame:
    """Zones with the sums of their blocks' counts; ``population`` is the sum of them all."""
    totals = blocks.groupBy(F.substring("block_geoid", 1, ZONE_ID_LENGTH).alias("GEOID")).agg(
        *[F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in fields])
    return (zones.select("GEOID", "centroid_lat", "centroid_lon").join(totals, "GEOID")
            .withColumn("population", sum((F.col(f) for f in fields[1:]), F.col(fields[0]))))


def exposure_composition(sites: DataFrame, zones: DataFrame,
                         bands=DISTANCE_BANDS_MILES) -> DataFrame:
    """People by race within each distance of any site of a status group.

    ``zones`` is the output of ``zone_fields``. A zone counts once, at its distance
    to the nearest site of the group; ``share_all`` is the share over all zones.
    All combinations of group, distance and field appear.
    """
    pairs = site_zone_pairs(sites, zones, max(bands)).join(
        sites.select("site_id", status_group(F.col("status")).alias("status_group")), "site_id")
    in_group = {g: F.lit(True) if g == "any" else F.col("status_group") == g for g in EXPOSURE_GROUPS}
    nearest = pairs.groupBy("GEOID").agg(
        *[F.min(F.when(in_group[g], F.col("distance_miles"))).alias(g) for g in EXPOSURE_GROUPS])
    rows = zones.join(nearest, "GEOID", "left")

    def people(near, field):
        return F.coalesce(F.sum(F.when(near, F.col(field))), F.lit(0))

    def counts(near):
        return F.struct(*[people(near, f).alias(f) for f in RACE_FIELDS])

    sums = rows.agg(counts(F.lit(True)).alias("all"), F.array(*[
        F.struct(F.lit(g).alias("status_group"), F.lit(b).alias("miles"), counts(F.col(g) <= b).alias("near"))
        for g in EXPOSURE_GROUPS for b in bands]).alias("groups"))

    def total(counts_of):
        return sum((F.col(f"{counts_of}.{f}") for f in RACE_FIELDS[1:]), F.col(f"{counts_of}.{RACE_FIELDS[0]}"))

    def share(counts_of, field):
        return F.try_divide(F.col(f"{counts_of}.{field}").cast("double"), total(counts_of).cast("double"))

    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"near.{f}").alias("people"),
                                share("near", f).alias("share"), share("all", f).alias("share_all"))
                       for f in RACE_FIELDS])
    return (sums.select("all", F.inline("groups"))
            .select("status_group", "miles", F.inline(fields)))
