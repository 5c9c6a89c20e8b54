"""Shortlist of sites for before/after imagery.

Eligible sites are built or building, located with high confidence and at
least 100 acres. Repeated listings of one (name, state) keep the first in file
order; the largest survivors by acreage are shortlisted. The top-n is a
``orderBy().limit()``, which Spark plans as a per-partition top-n followed by a
merge of n rows per partition, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.geo import aoi_buffer_m, utm_epsg_code, utm_zone
from sitelens.functions.text import site_slug
from sitelens.operators.cleaning import CLEAN_SITES_SQL, CLEAN_WITH_ACRES_SQL, with_acres

# Statuses of built or building sites.
ELIGIBLE_STATUSES = ["Operating", "Approved/Permitted/Under construction", "Expanding"]
DEFAULT_CONFIDENCE = "High"
DEFAULT_MIN_ACRES = 100.0
DEFAULT_TOP_N = 9


def eligible_sites(clean: DataFrame, min_acres: float = DEFAULT_MIN_ACRES,
                   confidence: str = DEFAULT_CONFIDENCE,
                   statuses=tuple(ELIGIBLE_STATUSES)) -> DataFrame:
    """Clean sites meeting status, confidence and acreage; NULL acreage fails."""
    return (with_acres(clean)
            .where(F.col("status").isin(list(statuses))
                   & (F.col("location_confidence") == confidence)
                   & (F.col("property_size_acres_num") >= min_acres)))


def deduped_candidates(eligible: DataFrame) -> DataFrame:
    """First row in file order (smallest site_id) per (facility_name, state).

    The pair is compared exactly, null states being equal. Each task reduces its rows to
    one for each pair before they are shuffled.
    """
    first = eligible.groupBy("facility_name", "state").agg(
        F.min_by(F.struct("*"), "site_id").alias("first"), (F.count(F.lit(1)) - 1).alias("dropped"))
    return first.select("first.*", "dropped")


def top_sites(candidates: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n largest by acreage, ties on site_id, with ``rank`` from 1.

    ``limit`` bounds the result, so the ranked rows are at most n; the rank
    window then runs over those n rows only.
    """
    top = candidates.orderBy(F.col("property_size_acres_num").desc(), F.col("site_id")).limit(n)
    w = Window.orderBy(F.col("property_size_acres_num").desc(), F.col("site_id"))
    return top.withColumn("rank", F.row_number().over(w))


SHORTLIST_COLUMNS = ["site_id", "rank", "facility_name", "state", "city", "status",
                     "property_size_acres_num", "mw", "date_updated", "lat", "long"]


def build_shortlist(clean: DataFrame, n: int = DEFAULT_TOP_N, **eligibility) -> DataFrame:
    return (top_sites(deduped_candidates(eligible_sites(clean, **eligibility)), n)
            .select(*SHORTLIST_COLUMNS))


def aoi_buffers(clean: DataFrame) -> DataFrame:
    return with_acres(clean).select(
        "site_id", "property_size_acres_num",
        aoi_buffer_m(F.col("property_size_acres_num")).alias("buffer_m"))


def utm_zones(clean: DataFrame) -> DataFrame:
    return clean.select("site_id", utm_zone(F.col("long")).alias("utm_zone"),
                        utm_epsg_code(F.col("long"), F.col("lat")).alias("epsg"))


def site_slugs(clean: DataFrame) -> DataFrame:
    return clean.select("site_id", site_slug(F.col("state"), F.col("facility_name")).alias("slug"))


# DuckDB statements of the same rules, used by the tests as independent readings.
ELIGIBLE_SITES_SQL = f"""
SELECT site_id, facility_name, state, status, location_confidence, property_size_acres_num
FROM ({CLEAN_WITH_ACRES_SQL})
WHERE status IN ('Operating', 'Approved/Permitted/Under construction', 'Expanding')
  AND location_confidence = 'High' AND property_size_acres_num >= 100
"""

DEDUPED_CANDIDATES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY facility_name, state ORDER BY site_id) AS rn,
                  count(*) OVER (PARTITION BY facility_name, state) - 1 AS dropped
           FROM ({ELIGIBLE_SITES_SQL}))
SELECT site_id, facility_name, state, property_size_acres_num, dropped FROM r WHERE rn = 1
"""

BUILD_SHORTLIST_SQL = f"""
WITH d AS ({DEDUPED_CANDIDATES_SQL}),
t AS (SELECT site_id, CAST(row_number() OVER (ORDER BY property_size_acres_num DESC, site_id)
                           AS INTEGER) AS rank FROM d)
SELECT c.site_id, t.rank, c.facility_name, c.state, c.city, c.status,
       c.property_size_acres_num, c.mw, c.date_updated, c.lat, c.long
FROM t JOIN ({CLEAN_WITH_ACRES_SQL}) c USING (site_id) WHERE t.rank <= 9
"""

AOI_BUFFERS_SQL = f"""
SELECT site_id, property_size_acres_num,
       CASE WHEN property_size_acres_num IS NULL OR property_size_acres_num <= 0 THEN 800.0
            ELSE least(8000.0, greatest(800.0, 0.9 * sqrt(4046.86 * property_size_acres_num)))
       END AS buffer_m
FROM ({CLEAN_WITH_ACRES_SQL})
"""

UTM_ZONES_SQL = f"""
SELECT site_id, CAST(least(60, floor((long + 180) / 6) + 1) AS INTEGER) AS utm_zone,
       CASE WHEN lat >= 0 THEN 'EPSG:326' ELSE 'EPSG:327' END
         || lpad(CAST(CAST(least(60, floor((long + 180) / 6) + 1) AS INTEGER) AS VARCHAR), 2, '0')
         AS epsg
FROM ({CLEAN_SITES_SQL})
"""

SITE_SLUGS_SQL = f"""
SELECT site_id, replace(replace(state || '_' || facility_name, ' ', '_'), '/', '-') AS slug
FROM ({CLEAN_SITES_SQL})
"""
