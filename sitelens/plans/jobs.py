"""Whole jobs: each reads its inputs, writes its outputs whole and reports counters.

Stage order (each stage reads what the previous ones wrote):

    clean sites ─┐
                 ├─> proximity ─> shortlist ─> imagery ─> publish
    zones ───────┘

Every output is complete before it takes the place of an earlier one, so a failed
stage leaves the earlier outputs as they were and a rerun replaces them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import areal, cleaning, history, mosaic, proximity, raster, reports, scenes, shortlist, zones
from sitelens.sources import files
from sitelens.sources.tables import (
    read_band_tiles,
    read_block_parts,
    read_census_blocks,
    read_scenes,
    read_sites_csv,
    read_sites_raw,
    read_zone_boundaries,
)

# Output table names under a job's output folder.
SITES_CLEAN = "sites_clean"
SITES_REJECTED = "sites_rejected"
CLEANING_STATS = "cleaning_stats"
ZONES = "zones"
ZONES_FLAT = "zones_flat"
ZONE_COVERAGE = "zone_coverage"
SITES_SCORED = "sites_scored"
SITES_AREAL = "sites_areal"
SITE_HISTORY = "site_history"
PROXIMITY_MEDIANS = "proximity_medians"

# Delivered census parts: their file names, and the column an unnamed index is stored in.
PARTS_PATTERN = "part.*.parquet"
PARTS_ID_COLUMN = "__index_level_0__"
SHORTLIST_CSV = "shortlist_csv"


def out(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


@dataclass
class CleanResult:
    clean_path: str
    rejected_path: str
    stats: dict


def run_clean_job(spark: SparkSession, data_dir: str, out_dir: str,
                  sites_csv: str | None = None) -> CleanResult:
    """Raw export to the clean and rejected site tables plus cleaning counters.

    The export is read from ``sites_csv`` if given, else from the data folder.

    The per-site aggregate is computed once and kept (memory, then disk) for
    the three outputs; if an executor is lost, Spark recomputes the lost
    blocks from the Parquet input.
    """
    raw = read_sites_csv(spark, sites_csv) if sites_csv else read_sites_raw(spark, data_dir)
    classified = cleaning.classify_sites(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files.write_table(cleaning.clean_from_classified(classified), out(out_dir, SITES_CLEAN))
        files.write_table(cleaning.rejected_from_classified(classified),
                          out(out_dir, SITES_REJECTED))
        stats_df = cleaning.stats_from_classified(classified)
        files.write_table(stats_df.coalesce(1), out(out_dir, CLEANING_STATS))
    finally:
        classified.unpersist()
    stats = spark.read.schema(stats_df.schema).parquet(out(out_dir, CLEANING_STATS)).first().asDict()
    return CleanResult(out(out_dir, SITES_CLEAN), out(out_dir, SITES_REJECTED), stats)


@dataclass
class ZonesResult:
    zones_path: str
    flat_path: str
    coverage: dict


def run_zones_job(spark: SparkSession, data_dir: str, out_dir: str,
                  blocks_path: str | None = None) -> ZonesResult:
    """Block counts and zone polygons to zones with population and centroid.

    Blocks come from the parts in the folder ``blocks_path`` if given (see
    ``read_block_parts``), else from the data folder.

    Writes the zones with geometry, then a geometry-free copy read back from
    it, and the coverage counters. Fails when there is no block input.
    """
    if blocks_path is not None:
        blocks = read_block_parts(spark, blocks_path, PARTS_ID_COLUMN, pattern=PARTS_PATTERN)
    else:
        blocks = read_census_blocks(spark, data_dir)
    if blocks.isEmpty():
        raise FileNotFoundError("no census block input")
    boundaries = read_zone_boundaries(spark, data_dir)
    files.write_table(zones.build_zones(boundaries, blocks), out(out_dir, ZONES))
    written = spark.read.parquet(out(out_dir, ZONES))
    files.write_table(written.drop("geometry"), out(out_dir, ZONES_FLAT))
    files.write_table(zones.zone_coverage(blocks, boundaries).coalesce(1),
                      out(out_dir, ZONE_COVERAGE))
    coverage = spark.read.parquet(out(out_dir, ZONE_COVERAGE)).first().asDict()
    return ZonesResult(out(out_dir, ZONES), out(out_dir, ZONES_FLAT), coverage)


@dataclass
class ProximityResult:
    scored_path: str
    medians: dict


def run_proximity_job(spark: SparkSession, clean_path: str, zones_path: str,
                      out_dir: str) -> ProximityResult:
    """Clean sites and zones to scored sites, and the band medians it reports."""
    clean = spark.read.parquet(clean_path)
    zone_table = spark.read.parquet(zones_path).drop("geometry")
    files.write_table(proximity.score_proximity(clean, zone_table), out(out_dir, SITES_SCORED))
    scored = spark.read.parquet(out(out_dir, SITES_SCORED))
    files.write_table(proximity.proximity_medians(scored).coalesce(1),
                      out(out_dir, PROXIMITY_MEDIANS))
    medians = spark.read.parquet(out(out_dir, PROXIMITY_MEDIANS)).first().asDict()
    return ProximityResult(out(out_dir, SITES_SCORED), medians)


def run_areal_job(spark: SparkSession, clean_path: str, zones_path: str, out_dir: str) -> str:
    """Clean sites and zones with geometry to populations by share of area; returns the table's path."""
    zone_table = spark.read.parquet(zones_path).select("GEOID", "population", "geometry")
    files.write_table(areal.areal_proximity(spark.read.parquet(clean_path), zone_table), out(out_dir, SITES_AREAL))
    return out(out_dir, SITES_AREAL)


def merge_site_export(spark: SparkSession, raw: DataFrame, number: int, out_dir: str) -> DataFrame:
    """Clean one tracker export and merge it into the stored site history; returns all runs.

    Exports are merged in the order of their ``number``. One that was merged already, or
    comes after a later one, changes nothing. The new history is complete before it takes
    the place of the stored one, so a merge that fails leaves that whole.
    """
    path = out(out_dir, SITE_HISTORY)
    stored = files.exists(spark, path)
    reader = spark.read.schema(history.HISTORY_SCHEMA)
    runs = reader.parquet(path) if stored else spark.createDataFrame([], history.HISTORY_SCHEMA)
    last = runs.agg(F.max("merged_export")).first()[0]
    if last is None or number > last:
        files.write_table(history.merge_export(runs, cleaning.clean_sites(raw), number), path)
    return history.site_runs(reader.parquet(path))


def score_delivered_files(spark: SparkSession, sites_csv: str, blocks_path: str, data_dir: str,
                          out_dir: str) -> ProximityResult:
    """A CSV export and a folder of census parts to scored sites.

    Only the zone boundaries are read from ``data_dir``. Fails if the CSV lacks a
    required column or the folder holds no part.
    """
    clean = run_clean_job(spark, data_dir, out_dir, sites_csv)
    built = run_zones_job(spark, data_dir, out_dir, blocks_path)
    return run_proximity_job(spark, clean.clean_path, built.zones_path, out_dir)


# Marks NULL in the shortlist's CSV, so that an empty text stays one.
SHORTLIST_NULL = "\\N"
SHORTLIST_CSV_SCHEMA = (
    "site_id long, rank int, facility_name string, state string, city string, "
    "status string, property_size_acres_num double, mw string, date_updated string, "
    "lat double, long double")


def run_shortlist_job(spark: SparkSession, clean_path: str, out_dir: str,
                      n: int = shortlist.DEFAULT_TOP_N) -> str:
    """Shortlist written as one CSV in rank order; returns its folder.

    The shortlist has at most n rows, so writing it through one task is safe.
    """
    clean = spark.read.parquet(clean_path)
    top = shortlist.build_shortlist(clean, n).orderBy("rank").coalesce(1)
    files.write_csv(top, out(out_dir, SHORTLIST_CSV), SHORTLIST_NULL)
    return out(out_dir, SHORTLIST_CSV)


def read_shortlist_csv(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(SHORTLIST_CSV_SCHEMA).options(**files.CSV_READ_OPTIONS)
            .option("nullValue", SHORTLIST_NULL).csv(path))


def sites_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the raw export as CSV and read it back with an all-text schema."""
    raw = read_sites_raw(spark, data_dir)
    text = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    path = out(out_dir, "sites_raw_csv")
    files.write_csv(text, path)
    return files.read_csv(spark, path, files.all_text_schema(text.columns))


# --------------------------------------------------------------------------
# Imagery
# --------------------------------------------------------------------------

IMAGERY_CANDIDATES = "imagery_candidates"
CROP_ATTEMPTS = "crop_attempts"
ATTEMPT_SCORES = "attempt_scores"
CHOSEN_SCENES = "chosen_scenes"
CHIPS = "chips"
MOSAICS = "mosaics"
MOSAIC_SCENES = "mosaic_scenes"
PREVIEWS = "previews"
MANIFEST = "manifest"
MANIFEST_JSON = "manifest_json"

MANIFEST_COLUMNS = ["site_id", "facility_name", "state", "slug", "lat", "lon", "buffer_m"] + [
    f"{p}_{c}" for p in ("before", "after") for c in ("status", "item_id", "date", "cloud_cover")]

MANIFEST_SCHEMA = (
    "site_id long, facility_name string, state string, slug string, lat double, lon double, "
    "buffer_m double, before_status string, before_item_id string, before_date string, "
    "before_cloud_cover double, after_status string, after_item_id string, after_date string, "
    "after_cloud_cover double")

ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def iso_utc(ts, spark: SparkSession):
    """ISO-8601 UTC text of a timestamp, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return F.date_format(F.to_utc_timestamp(ts, tz), ISO_UTC_FORMAT)


def build_manifest(spark: SparkSession, shortlist_df: DataFrame, requests: DataFrame,
                   chosen: DataFrame, status: DataFrame, usable: DataFrame) -> DataFrame:
    """One row per shortlisted site with before_* and after_* outcome fields."""
    scene_info = usable.select("scene_id", "datetime", "cloud_cover")
    per_request = (status.join(chosen.select("site_id", "period", "scene_id"),
                               ["site_id", "period"], "left")
                   .join(scene_info, "scene_id", "left")
                   .select("site_id", "period", "status",
                           F.col("scene_id").alias("item_id"),
                           iso_utc(F.col("datetime"), spark).alias("date"),
                           "cloud_cover"))
    fields = []
    for period in ("before", "after"):
        for c in ("status", "item_id", "date", "cloud_cover"):
            fields.append(F.max(F.when(F.col("period") == period, F.col(c))).alias(f"{period}_{c}"))
    pivoted = per_request.groupBy("site_id").agg(*fields)
    sites = (requests.select("site_id", "slug", "buffer_m").dropDuplicates(["site_id"])
             .join(shortlist_df.select("site_id", "rank", "facility_name", "state", "lat",
                                       F.col("long").alias("lon")), "site_id"))
    return sites.join(pivoted, "site_id", "left").orderBy("rank").select(*MANIFEST_COLUMNS)


def write_chips(chips: DataFrame, path: str) -> DataFrame:
    """Chips by period, with their no-data value; returned as written."""
    return files.write_and_read(chips.withColumn("nodata", F.lit(0)), path, partition_by=["period"])


@dataclass
class ImageryResult:
    manifest_path: str
    chips_path: str
    previews_path: str


def run_imagery_job(spark: SparkSession, data_dir: str, clean_path: str, shortlist_path: str,
                    out_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> ImageryResult:
    """Shortlist to quality-checked chips, previews and the manifest.

    Small intermediate relations (candidates, attempts, scores, choices) are
    written once and read back, which cuts the lineage before the pixel work
    and lets later steps reuse them without recomputing the scene search.
    """
    clean = spark.read.parquet(clean_path)
    top = read_shortlist_csv(spark, shortlist_path)
    tiles = read_band_tiles(spark, data_dir)
    usable = scenes.usable_scenes(read_scenes(spark, data_dir))
    requests = scenes.shortlisted_requests(top, clean)
    ranked = scenes.least_cloudy(scenes.scene_matches(requests, usable))
    candidates = (scenes.candidate_scenes(requests, ranked)
                  .join(requests.select("site_id", "period", "lat", "long"), ["site_id", "period"]))
    candidates = files.write_and_read(candidates, out(out_dir, IMAGERY_CANDIDATES))
    attempts = files.write_and_read(raster.crop_attempts(candidates, tiles, size),
                                    out(out_dir, CROP_ATTEMPTS))
    # Score step 0 of every candidate, then only the later steps of those that
    # did not settle there (see raster.later_attempts).
    first = files.write_and_read(
        raster.attempt_scores(attempts.where(F.col("step") == 0), tiles, size),
        out(out_dir, ATTEMPT_SCORES + "/round=0"))
    later = files.write_and_read(
        raster.attempt_scores(raster.later_attempts(attempts, first), tiles, size),
        out(out_dir, ATTEMPT_SCORES + "/round=1"))
    scores = first.unionByName(later)
    chosen = files.write_and_read(raster.choose_scene(raster.settle_buffer(scores), candidates),
                                  out(out_dir, CHOSEN_SCENES))

    chips = write_chips(raster.chosen_chips(chosen, attempts, tiles, size), out(out_dir, CHIPS))
    files.write_table(raster.chip_previews(chips), out(out_dir, PREVIEWS))

    status = raster.chip_status(requests, chosen)
    manifest = build_manifest(spark, top, requests, chosen, status, usable)
    written = files.write_and_read(manifest.coalesce(1), out(out_dir, MANIFEST))
    # The manifest has at most n rows; absent fields are left out of the JSON.
    files.write_json_lines(written.coalesce(1), out(out_dir, MANIFEST_JSON), keep_nulls=False)
    return ImageryResult(out(out_dir, MANIFEST), out(out_dir, CHIPS), out(out_dir, PREVIEWS))


def run_mosaic_job(spark: SparkSession, data_dir: str, clean_path: str, shortlist_path: str, out_dir: str,
                   size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    """Shortlist to one image per site and period from all matching scenes; returns the table."""
    requests = scenes.shortlisted_requests(read_shortlist_csv(spark, shortlist_path), spark.read.parquet(clean_path))
    matches = files.write_and_read(scenes.scene_matches(requests, scenes.usable_scenes(read_scenes(spark, data_dir))),
                                   out(out_dir, MOSAIC_SCENES))
    return write_chips(mosaic.build_mosaics(requests, matches, read_band_tiles(spark, data_dir), size), out(out_dir, MOSAICS))


# --------------------------------------------------------------------------
# Publishing
# --------------------------------------------------------------------------

DOCS = "docs"
FEATURE_COLLECTION_OPEN = '{"type":"FeatureCollection","features":['
FEATURE_COLLECTION_CLOSE = "]}"


@dataclass
class PublishResult:
    docs_path: str
    counts: dict


def write_features(features: DataFrame, docs: str) -> None:
    """One GeoJSON FeatureCollection, and the same features one per line."""
    lines = reports.feature_json(files.reject_non_finite(features))
    files.write_json_document(lines, out(docs, "facilities.geojson"),
                              FEATURE_COLLECTION_OPEN, FEATURE_COLLECTION_CLOSE, "site_id",
                              empty=FEATURE_COLLECTION_OPEN + FEATURE_COLLECTION_CLOSE)
    files.write_text(lines.select(F.col("json").alias("value")), out(docs, "facilities.geojsonl"))


def write_state_summary(summary: DataFrame, docs: str) -> None:
    """A JSON array of the states in rank order."""
    summary = files.reject_non_finite(summary)
    lines = summary.select("rank", F.to_json(F.struct(*summary.columns),
                                             {"ignoreNullFields": "false"}).alias("json"))
    files.write_json_document(lines, out(docs, "state_summary.json"), "[", "]", "rank", empty="[]")


def write_quality_report(report: DataFrame, docs: str) -> None:
    """One JSON object with the sections of the report."""
    document = reports.quality_document(files.reject_non_finite(report))
    files.write_text(document.select(F.to_json(F.struct(*document.columns), {"ignoreNullFields": "false"})
                                     .alias("value")).coalesce(1), out(docs, "quality_report.json"))


def run_publish_job(spark: SparkSession, scored_path: str, coverage_path: str,
                    manifest_path: str, previews_path: str, out_dir: str) -> PublishResult:
    """GeoJSON, state summary, quality report and copies of manifest and previews."""
    docs = out(out_dir, DOCS)
    scored = spark.read.parquet(scored_path)
    write_features(reports.facilities_features(scored), docs)
    write_state_summary(reports.state_summary(scored), docs)
    write_quality_report(reports.quality_report(scored, spark.read.parquet(coverage_path)), docs)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
    files.write_json_lines(manifest.coalesce(1), out(docs, "manifest.json"), keep_nulls=False)
    files.write_table(spark.read.schema(raster.PREVIEW_SCHEMA).parquet(previews_path),
                      out(docs, "previews"))
    counts_df = reports.export_counts(scored, manifest)
    files.write_table(counts_df.coalesce(1), out(out_dir, "export_counts"))
    counts = spark.read.parquet(out(out_dir, "export_counts")).first().asDict()
    return PublishResult(docs, counts)


# --------------------------------------------------------------------------
# Whole refresh
# --------------------------------------------------------------------------

def refresh_all(spark: SparkSession, data_dir: str, out_dir: str,
                size: int = raster.DEFAULT_CHIP_SIZE) -> dict:
    """Run every stage in dependency order, replacing each output whole.

    A rerun after a stop at any point rewrites every output from its inputs,
    so the folder ends with exactly the outputs of one complete run.
    """
    clean = run_clean_job(spark, data_dir, out_dir)
    zone_result = run_zones_job(spark, data_dir, out_dir)
    prox = run_proximity_job(spark, clean.clean_path, zone_result.zones_path, out_dir)
    shortlist_path = run_shortlist_job(spark, clean.clean_path, out_dir)
    imagery = run_imagery_job(spark, data_dir, clean.clean_path, shortlist_path, out_dir, size)
    published = run_publish_job(spark, prox.scored_path, out(out_dir, ZONE_COVERAGE),
                                imagery.manifest_path, imagery.previews_path, out_dir)
    return {
        "clean_count": clean.stats["clean_count"],
        "zone_count": spark.read.parquet(zone_result.zones_path).count(),
        "scored_count": spark.read.parquet(prox.scored_path).count(),
        "shortlist_count": read_shortlist_csv(spark, shortlist_path).count(),
        "manifest_count": spark.read.schema(MANIFEST_SCHEMA).parquet(imagery.manifest_path).count(),
        "pairs": published.counts["pairs"],
    }
