"""Published summaries: map features, state ranking, quality report and labels.

All of these are aggregates or projections over the scored sites. Medians are
exact (see ``ranks``). Rounding to one
decimal follows the binary value with ties to even, which ``format_number``
with a decimal pattern does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.text import EMERGING_STATUSES, grouped_number, parse_numeral
from sitelens.operators.cleaning import CLEAN_SITES_SQL
from sitelens.operators.ranks import exact_medians

STATUS_GROUPS = ("emerging", "operating", "other")
PUSHBACK_COHORTS = ("Yes", "Unknown")
MAP_TILE_PIXELS = 256
DEFAULT_ZOOM = 4
DEFAULT_BIN_PIXELS = 80


def round_one_decimal(x: Column) -> Column:
    """Nearest multiple of 0.1 to the binary value, ties to even."""
    return F.call_function("format_number", x, F.lit("0.0")).cast("double")


def status_group(status: Column) -> Column:
    return (F.when(status.isin(EMERGING_STATUSES), F.lit("emerging"))
            .when(status == "Operating", F.lit("operating"))
            .otherwise(F.lit("other")))


FEATURE_PROPERTIES = ["name", "state", "city", "status", "is_emerging", "location_confidence",
                      "operator", "mw_min", "mw_max", "acres", "community_pushback",
                      "resistance_status", "petition_url", "pop_1mi", "pop_3mi", "pop_5mi",
                      "pop_10mi"]


def _null_nan(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def facilities_features(scored: DataFrame) -> DataFrame:
    """One flat row per scored site: point and the 17 published properties."""
    return scored.select(
        "site_id",
        _null_nan(F.col("long")).alias("lon"),
        _null_nan(F.col("lat")).alias("lat"),
        F.col("facility_name").alias("name"),
        "state", "city", "status",
        F.coalesce(F.col("is_emerging"), F.lit(False)).alias("is_emerging"),
        "location_confidence",
        F.col("operator_name").alias("operator"),
        _null_nan(F.col("mw_min")).alias("mw_min"),
        _null_nan(F.col("mw_max")).alias("mw_max"),
        F.col("property_size_acres").alias("acres"),
        "community_pushback", "resistance_status", "petition_url",
        F.col("population_within_1mi").alias("pop_1mi"),
        F.col("population_within_3mi").alias("pop_3mi"),
        F.col("population_within_5mi").alias("pop_5mi"),
        F.col("population_within_10mi").alias("pop_10mi"))


def feature_json(features: DataFrame) -> DataFrame:
    """(site_id, json): each feature serialized as GeoJSON with null properties kept."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"),
                 F.array(F.col("lon"), F.col("lat")).alias("coordinates")).alias("geometry"),
        F.struct(*[F.col(p) for p in FEATURE_PROPERTIES]).alias("properties"))
    return features.select("site_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("json"))


def state_summary(scored: DataFrame) -> DataFrame:
    """Per non-NULL state text (untrimmed, case-sensitive), ranked by site count."""
    agg = (scored.where(F.col("state").isNotNull())
           .groupBy("state")
           .agg(F.count(F.lit(1)).alias("total_facilities"),
                F.count_if(F.col("is_emerging")).alias("emerging"),
                F.count_if(F.col("status") == "Operating").alias("operating"),
                F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
                round_one_decimal(F.coalesce(F.sum("mw_min"), F.lit(0.0))).alias("reported_mw"),
                F.count_if(F.col("community_pushback") == "Yes").alias("pushback_count")))
    medians = exact_medians(scored.where(F.col("state").isNotNull()), ["state"], ["population_within_3mi"])
    agg = agg.join(medians.select("state", F.col("population_within_3mi").cast("long").alias("median_pop_3mi")), "state", "left")
    # One row per distinct state text: a small relation, ranked in one task.
    w = Window.orderBy(F.col("total_facilities").desc(), F.col("state"))
    return agg.withColumn("rank", F.row_number().over(w)).select(
        "rank", "state", "total_facilities", "emerging", "operating", "cancelled",
        "reported_mw", "median_pop_3mi", "pushback_count")


def confidence_counts(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("location_confidence").isNotNull())
            .groupBy("location_confidence").agg(F.count(F.lit(1)).alias("sites")))


def reported_pct(scored: DataFrame) -> DataFrame:
    total = F.count(F.lit(1))
    pct = F.when(total > 0, round_one_decimal(F.lit(100.0) * F.count("mw_min") / total))
    return scored.agg(total.alias("total_records"), pct.alias("mw_reported_pct"))


def pushback_medians(scored: DataFrame, cohorts=PUSHBACK_COHORTS) -> DataFrame:
    known = scored.where(F.col("community_pushback").isin(list(cohorts))).withColumnRenamed("community_pushback", "cohort")
    near = ["population_within_1mi", "population_within_3mi"]
    medians = exact_medians(known, ["cohort"], near)
    return (known.groupBy("cohort").agg(F.count(F.lit(1)).alias("sites")).join(medians, "cohort", "left")
            .select("cohort", "sites", *(F.col(c).cast("long").alias(f"median_pop_{miles}mi") for c, miles in zip(near, (1, 3)))))


def quality_report(scored: DataFrame, coverage: DataFrame) -> DataFrame:
    """One row: record count, confidence counts, capacity coverage, census total
    and pushback medians. Each part is a one-row aggregate; they are combined
    with one-row joins on a constant key."""
    one = F.lit(1).alias("_k")
    counts = (confidence_counts(scored)
              .agg(F.map_from_entries(F.collect_list(F.struct("location_confidence", "sites")))
                   .alias("location_confidence_counts"))
              .select(one, "location_confidence_counts"))
    pct = reported_pct(scored).select(one, "total_records", "mw_reported_pct")
    census = coverage.select(one, F.col("total_population").alias("total_population_verified"))
    push = (pushback_medians(scored)
            .agg(F.map_from_entries(F.collect_list(F.struct("cohort", "median_pop_1mi")))
                 .alias("median_pop_1mi_by_pushback"),
                 F.map_from_entries(F.collect_list(F.struct("cohort", "median_pop_3mi")))
                 .alias("median_pop_3mi_by_pushback"))
            .select(one, "median_pop_1mi_by_pushback", "median_pop_3mi_by_pushback"))
    joined = pct.join(counts, "_k").join(census, "_k").join(push, "_k")
    return joined.select("total_records", "location_confidence_counts", "mw_reported_pct",
                         "total_population_verified", "median_pop_1mi_by_pushback",
                         "median_pop_3mi_by_pushback")


# Fixed explanatory notes of the written quality document.
QUALITY_NOTES = {
    "dataset_source": "Tracker export of data-center sites, cleaned: one row per site "
                      "with a usable position.",
    "census_source": "Census block population rolled up to block groups.",
    "census_note": "Total computed from the block counts that reached a zone polygon.",
    "proximity_note": "A zone counts wholly when its equal-area centroid lies within the "
                      "great-circle distance of the site (sphere of radius 3958.8 miles).",
    "pushback_note": "Median nearby population of sites with documented community pushback "
                     "versus sites whose pushback is unknown.",
}


def quality_document(report: DataFrame) -> DataFrame:
    """The quality report nested into sections dataset, census, proximity_method and
    pushback_finding, with the fixed notes."""
    n = QUALITY_NOTES
    return report.select(
        F.struct(F.lit(n["dataset_source"]).alias("source"), "total_records",
                 "location_confidence_counts", "mw_reported_pct").alias("dataset"),
        F.struct(F.lit(n["census_source"]).alias("source"), "total_population_verified",
                 F.lit(n["census_note"]).alias("note")).alias("census"),
        F.struct(F.lit(n["proximity_note"]).alias("note")).alias("proximity_method"),
        F.struct(F.lit(n["pushback_note"]).alias("note"), "median_pop_1mi_by_pushback",
                 "median_pop_3mi_by_pushback").alias("pushback_finding"))


def headline_counts(features: DataFrame) -> DataFrame:
    group = status_group(F.col("status"))
    return features.agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count_if(group == "emerging").alias("emerging"),
        F.count_if(group == "operating").alias("operating"),
        F.count_distinct("state").alias("states"))


def status_groups(features: DataFrame, keep=STATUS_GROUPS) -> DataFrame:
    return (features.select("site_id", status_group(F.col("status")).alias("status_group"))
            .where(F.col("status_group").isin(list(keep))))


def capacity_label(mw_min: Column, mw_max: Column) -> Column:
    """'MW not disclosed', 'N MW' or 'A-B MW' with grouped digits."""
    return (F.when(mw_min.isNull() | (mw_min == 0), F.lit("MW not disclosed"))
            .when(mw_max == mw_min, F.concat(grouped_number(mw_min), F.lit(" MW")))
            .otherwise(F.concat(grouped_number(mw_min), F.lit("-"), grouped_number(mw_max),
                                F.lit(" MW"))))


def capacity_labels(clean: DataFrame) -> DataFrame:
    return clean.select("site_id", capacity_label(F.col("mw_min"), F.col("mw_max")).alias("mw_label"))


def _text_or_null(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def site_labels(features: DataFrame) -> DataFrame:
    """Plain-text pop-up lines of each mapped site."""
    has_city = F.col("city").isNotNull() & (F.col("city") != "")
    place = F.concat(F.when(has_city, F.concat(F.col("city"), F.lit(", "))).otherwise(F.lit("")),
                     _text_or_null(F.col("state")), F.lit(" · "), _text_or_null(F.col("status")))
    acres_num = parse_numeral(F.col("acres"))
    acres_text = F.when(acres_num.isNull(), F.lit("NaN")).otherwise(grouped_number(acres_num))
    has_acres = F.col("acres").isNotNull() & (F.col("acres") != "")
    capacity = F.concat(capacity_label(F.col("mw_min"), F.col("mw_max")),
                        F.when(has_acres, F.concat(F.lit(" · "), acres_text, F.lit(" acres")))
                        .otherwise(F.lit("")))
    yes = F.col("community_pushback") == "Yes"
    return features.select(
        "site_id",
        F.col("name").alias("title"),
        place.alias("place_line"),
        capacity.alias("capacity_line"),
        F.concat(F.lit("Population within 3mi: "), grouped_number(F.col("pop_3mi").cast("double")))
        .alias("population_line"),
        F.when(yes, F.lit("Documented community pushback")).alias("pushback_line"),
        F.when(yes & F.col("petition_url").isNotNull() & (F.col("petition_url") != ""),
               F.col("petition_url")).alias("petition_link"))


def map_clusters(features: DataFrame, zoom: int = DEFAULT_ZOOM,
                 bin_pixels: int = DEFAULT_BIN_PIXELS) -> DataFrame:
    """Square screen-space bins of the Web Mercator map per status group."""
    world = float(MAP_TILE_PIXELS * (2 ** zoom))
    phi = F.radians(F.col("lat"))
    px = (F.col("lon") + 180.0) / 360.0 * world
    py = (F.lit(1.0) - F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi)) / math.pi) / 2.0 * world
    return (features
            .select(status_group(F.col("status")).alias("status_group"), "lon", "lat",
                    F.floor(px / bin_pixels).alias("cell_x"), F.floor(py / bin_pixels).alias("cell_y"))
            .groupBy("status_group", "cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("sites"), F.avg("lon").alias("mean_lon"),
                 F.avg("lat").alias("mean_lat")))


def export_counts(scored: DataFrame, manifest: DataFrame) -> DataFrame:
    """Sites, distinct state texts and manifest rows whose before image is ok."""
    sites = scored.agg(F.count(F.lit(1)).alias("facilities"),
                       F.count_distinct("state").alias("states")).withColumn("_k", F.lit(1))
    pairs = manifest.agg(F.count_if(F.col("before_status").startswith("ok")).alias("pairs")
                         ).withColumn("_k", F.lit(1))
    return sites.join(pairs, "_k").select("facilities", "states", "pairs")


def complete_pairs(manifest: DataFrame) -> DataFrame:
    both = F.col("before_status").startswith("ok") & F.col("after_status").startswith("ok")
    return manifest.where(both).select(
        "site_id", "slug", "facility_name", "state",
        F.substring(F.coalesce(F.col("before_date"), F.lit("")), 1, 4).alias("before_year"),
        F.substring(F.coalesce(F.col("after_date"), F.lit("")), 1, 4).alias("after_year"))


# DuckDB statements of the same rules over the clean sites (scoring keeps every
# clean site, so these counts need no distances), used by the tests as
# independent readings.
_GROUP_SQL = """CASE WHEN status IN ('Proposed', 'Pre-proposal',
                     'Approved/Permitted/Under construction', 'Expanding') THEN 'emerging'
                WHEN status = 'Operating' THEN 'operating' ELSE 'other' END"""

STATUS_GROUPS_SQL = f"SELECT site_id, {_GROUP_SQL} AS status_group FROM ({CLEAN_SITES_SQL})"

CONFIDENCE_COUNTS_SQL = f"""
SELECT location_confidence, count(*) AS sites FROM ({CLEAN_SITES_SQL})
WHERE location_confidence IS NOT NULL GROUP BY 1
"""

HEADLINE_COUNTS_SQL = f"""
SELECT count(*) AS facilities,
       count(*) FILTER (WHERE {_GROUP_SQL} = 'emerging') AS emerging,
       count(*) FILTER (WHERE {_GROUP_SQL} = 'operating') AS operating,
       count(DISTINCT state) AS states
FROM ({CLEAN_SITES_SQL})
"""

MAP_CLUSTERS_SQL = f"""
WITH p AS (SELECT {_GROUP_SQL} AS status_group, long AS lon, lat,
                  (long + 180) / 360 * 4096 AS px,
                  (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 4096 AS py
           FROM ({CLEAN_SITES_SQL}))
SELECT status_group, CAST(floor(px / 80) AS BIGINT) AS cell_x, CAST(floor(py / 80) AS BIGINT) AS cell_y,
       count(*) AS sites, avg(lon) AS mean_lon, avg(lat) AS mean_lat
FROM p GROUP BY 1, 2, 3
"""
