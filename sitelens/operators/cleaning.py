"""Cleaning of the raw site export.

The raw export holds one text row per listed site, with about 1% of rows
repeated. Cleaning keeps one row per ``site_id``, parses coordinates and the
capacity range, normalizes two label columns and drops sites without a usable
position. All counters of the job come from the same per-site aggregate, so
the export is scanned and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.text import (
    emerging_flag,
    is_blank,
    normalize_label,
    parse_number_without_commas,
    parse_numeral,
    parse_range,
)
from sitelens.sources.tables import SITE_TEXT_COLUMNS

CLEAN_COLUMNS = ["site_id"] + SITE_TEXT_COLUMNS + ["mw_min", "mw_max", "is_emerging"]


def distinct_sites(raw: DataFrame) -> DataFrame:
    """One row per site_id with ``copies``, the number of raw rows it had.

    Repeated rows are identical, so any copy is kept. The aggregate combines
    map-side, so the shuffle carries about one row per site.
    """
    others = [c for c in raw.columns if c != "site_id"]
    return raw.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in others],
    )


def classify_sites(raw: DataFrame) -> DataFrame:
    """Per distinct site: parsed coordinates and the reason it is dropped, if any.

    ``reason`` is 'zero_coordinate' when either parsed coordinate is 0,
    'missing_coordinate' when neither is 0 but one is NULL, else NULL (kept).
    """
    sites = distinct_sites(raw)
    lat = parse_numeral(F.col("lat"))
    lon = parse_numeral(F.col("long"))
    sites = sites.withColumn("lat_num", lat).withColumn("long_num", lon)
    zero = (F.col("lat_num") == 0) | (F.col("long_num") == 0)
    missing = F.col("lat_num").isNull() | F.col("long_num").isNull()
    reason = (F.when(F.coalesce(zero, F.lit(False)), F.lit("zero_coordinate"))
              .when(missing, F.lit("missing_coordinate")))
    return sites.withColumn("reason", reason)


def clean_from_classified(classified: DataFrame, trim_state: bool = False) -> DataFrame:
    """The kept sites with their clean columns; unknown extra columns follow.

    State text passes through as exported ('VA ' and 'VA' stay apart) unless
    ``trim_state`` is set.
    """
    mw_min, mw_max = parse_range(F.col("mw"))
    known = set(CLEAN_COLUMNS) | {"copies", "lat_num", "long_num", "reason"}
    extras = [c for c in classified.columns if c not in known]
    kept = classified.where(F.col("reason").isNull())
    cols = []
    for c in ["site_id"] + SITE_TEXT_COLUMNS:
        if c == "lat":
            cols.append(F.col("lat_num").alias("lat"))
        elif c == "long":
            cols.append(F.col("long_num").alias("long"))
        elif c in ("location_confidence", "community_pushback"):
            cols.append(normalize_label(F.col(c)).alias(c))
        elif c == "state" and trim_state:
            cols.append(F.trim(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    cols += [mw_min.alias("mw_min"), mw_max.alias("mw_max"),
             emerging_flag(F.col("status")).alias("is_emerging")]
    return kept.select(*cols, *extras)


def rejected_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "site_id",
        F.col("lat").alias("lat_text"),
        F.col("long").alias("long_text"),
        "reason",
    )


def stats_from_classified(classified: DataFrame) -> DataFrame:
    """One row of reconciling counters over the per-site aggregate."""
    kept = F.col("reason").isNull()
    mw_min, _ = parse_range(F.col("mw"))
    blank = is_blank(F.col("mw"))
    return classified.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("raw_count"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("duplicate_count"),
        F.count_if(F.col("reason") == "zero_coordinate").alias("bad_coord_count"),
        F.count_if(F.col("reason") == "missing_coordinate").alias("null_coord_count"),
        F.count_if(kept & blank).alias("mw_null_count"),
        F.count_if(kept & ~blank & mw_min.isNull()).alias("mw_parse_failures"),
        F.count_if(kept).alias("clean_count"),
    )


def clean_sites(raw: DataFrame, trim_state: bool = False) -> DataFrame:
    """Raw export to one clean row per site (see module docstring)."""
    return clean_from_classified(classify_sites(raw), trim_state)


def rejected_sites(raw: DataFrame) -> DataFrame:
    """Sites the cleaning drops, with their raw coordinate texts and the reason."""
    return rejected_from_classified(classify_sites(raw))


def cleaning_stats(raw: DataFrame) -> DataFrame:
    """raw_count, duplicate_count, bad/null coordinate counts, capacity counters
    and clean_count; raw - duplicates = bad + null + clean."""
    return stats_from_classified(classify_sites(raw))


def parse_capacity(raw: DataFrame) -> DataFrame:
    """Capacity range of every distinct site, with outcome parsed/missing/failure."""
    sites = raw.select("site_id", "mw").dropDuplicates(["site_id"])
    mw_min, mw_max = parse_range(F.col("mw"))
    outcome = (F.when(is_blank(F.col("mw")), F.lit("missing"))
               .when(mw_min.isNull(), F.lit("failure"))
               .otherwise(F.lit("parsed")))
    return sites.select("site_id", "mw", mw_min.alias("mw_min"), mw_max.alias("mw_max"),
                        outcome.alias("outcome"))


def with_acres(clean: DataFrame) -> DataFrame:
    """Adds ``property_size_acres_num``: commas removed, trimmed, read as a numeral."""
    return clean.withColumn("property_size_acres_num",
                            parse_number_without_commas(F.col("property_size_acres")))


def parse_acres(clean: DataFrame) -> DataFrame:
    return with_acres(clean).select("site_id", "property_size_acres",
                                    "property_size_acres_num")


# DuckDB statement of the clean table, used by the tests as an independent
# reading of the rules (initcap is spelled out since DuckDB lacks it).
NUMERAL_SQL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num_sql(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return (f"(CASE WHEN regexp_full_match({t}, {NUMERAL_SQL}) "
            f"AND NOT isinf(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def _initcap_sql(expr: str) -> str:
    return (f"(CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"string_split(lower(trim({expr}, ' ')), ' '), "
            f"lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END)")


def _range_sql(expr: str) -> tuple[str, str]:
    s = f"translate(replace({expr}, ',', ''), '‐‑‒–—―−', '-------')"
    lo = (f"(CASE WHEN strpos({s}, '-') > 0 THEN {_num_sql(f'split_part({s}, chr(45), 1)')} "
          f"ELSE {_num_sql(s)} END)")
    hi = (f"(CASE WHEN strpos({s}, '-') > 0 THEN {_num_sql(f'split_part({s}, chr(45), 2)')} "
          f"ELSE {_num_sql(s)} END)")
    return lo, hi


_LO, _HI = _range_sql("mw")

CLASSIFIED_SITES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM sites_raw),
p AS (SELECT *, {_num_sql('lat')} AS lat_num, {_num_sql('long')} AS long_num FROM d)
SELECT *, CASE WHEN coalesce(lat_num = 0 OR long_num = 0, false) THEN 'zero_coordinate'
               WHEN lat_num IS NULL OR long_num IS NULL THEN 'missing_coordinate' END AS reason
FROM p
"""

CLEAN_SITES_SQL = f"""
WITH c AS ({CLASSIFIED_SITES_SQL})
SELECT site_id, facility_name, operator_name, city, state, status,
       lat_num AS lat, long_num AS long,
       {_initcap_sql('location_confidence')} AS location_confidence,
       {_initcap_sql('community_pushback')} AS community_pushback,
       mw, property_size_acres, resistance_status, petition_url, date_updated, notes,
       {_LO} AS mw_min, {_HI} AS mw_max,
       CASE WHEN status IS NULL THEN NULL
            ELSE status IN ('Proposed', 'Pre-proposal',
                            'Approved/Permitted/Under construction', 'Expanding') END
         AS is_emerging
FROM c WHERE reason IS NULL
"""

REJECTED_SITES_SQL = f"""
SELECT site_id, lat AS lat_text, long AS long_text, reason
FROM ({CLASSIFIED_SITES_SQL}) WHERE reason IS NOT NULL
"""

CLEANING_STATS_SQL = f"""
WITH c AS ({CLASSIFIED_SITES_SQL})
SELECT (SELECT count(*) FROM sites_raw) AS raw_count,
       (SELECT count(*) FROM sites_raw) - count(*) AS duplicate_count,
       count(*) FILTER (WHERE reason = 'zero_coordinate') AS bad_coord_count,
       count(*) FILTER (WHERE reason = 'missing_coordinate') AS null_coord_count,
       count(*) FILTER (WHERE reason IS NULL
                        AND coalesce(replace(mw, ' ', ''), '') = '') AS mw_null_count,
       count(*) FILTER (WHERE reason IS NULL AND coalesce(replace(mw, ' ', ''), '') <> ''
                        AND {_LO} IS NULL) AS mw_parse_failures,
       count(*) FILTER (WHERE reason IS NULL) AS clean_count
FROM c
"""

PARSE_CAPACITY_SQL = f"""
SELECT site_id, mw, {_LO} AS mw_min, {_HI} AS mw_max,
       CASE WHEN coalesce(replace(mw, ' ', ''), '') = '' THEN 'missing'
            WHEN {_LO} IS NULL THEN 'failure' ELSE 'parsed' END AS outcome
FROM (SELECT DISTINCT site_id, mw FROM sites_raw)
"""

PARSE_ACRES_SQL = f"""
SELECT site_id, property_size_acres,
       {_num_sql("replace(property_size_acres, ',', '')")} AS property_size_acres_num
FROM ({CLEAN_SITES_SQL})
"""

CLEAN_WITH_ACRES_SQL = f"""
SELECT *, {_num_sql("replace(property_size_acres, ',', '')")} AS property_size_acres_num
FROM ({CLEAN_SITES_SQL})
"""

SITES_BY_STATUS_SQL = f"""
SELECT status, count(*) AS sites FROM ({CLEAN_SITES_SQL}) GROUP BY status
"""
