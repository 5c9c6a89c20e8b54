"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the ``.parquet``
inputs and returns a DataFrame. Queries named after a whole job run that job
(writing its outputs under a fresh folder of the shared work area) and return
the table it wrote; the others are lazy plans over the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import (
    campuses,
    cleaning,
    exposure,
    footprints,
    location,
    markers,
    nearest,
    proximity,
    ranks,
    raster,
    reports,
    scenes,
    shortlist,
    zones,
)
from sitelens.plans import jobs
from sitelens.session import work_dir
from sitelens.sources import files
from sitelens.sources.tables import (
    read_band_tiles,
    read_census_blocks,
    read_scene_footprints,
    read_scenes,
    read_sites_raw,
    read_zone_boundaries,
)

# --------------------------------------------------------------------------
# Shared lazy building blocks
# --------------------------------------------------------------------------


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the work area and read it back.

    Cuts the lineage: later steps plan against a table, not against the
    expressions that produced it, and an executor loss replays from here.
    """
    return files.write_and_read(df, jobs.out(work_dir(spark, name), name))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sites(read_sites_raw(spark, data_dir))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones with population and centroid (no geometry), written once and read back."""
    built = zones.build_zones(read_zone_boundaries(spark, data_dir),
                              read_census_blocks(spark, data_dir)).drop("geometry")
    return _written(spark, built, "zones")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored sites, written once and read back: reports read them several times."""
    return _written(spark, proximity.score_proximity(_clean(spark, data_dir), _zones(spark, data_dir)), "scored")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imaging requests of the shortlist, with their search boxes."""
    clean = _clean(spark, data_dir)
    return scenes.shortlisted_requests(shortlist.build_shortlist(clean), clean)


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    usable = scenes.usable_scenes(read_scenes(spark, data_dir))
    return scenes.candidate_scenes(requests, scenes.least_cloudy(
        scenes.scene_matches(requests, usable)))


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = scenes.site_requests(_clean(spark, data_dir))
    return scenes.scene_matches(requests, scenes.usable_scenes(read_scenes(spark, data_dir)))


# --------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------


def parse_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_capacity(read_sites_raw(spark, data_dir))


def parse_acres(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_acres(_clean(spark, data_dir))


def clean_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the cleaning job and returns the clean table it wrote."""
    result = jobs.run_clean_job(spark, data_dir, work_dir(spark, "clean"))
    return spark.read.parquet(result.clean_path)


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_stats(read_sites_raw(spark, data_dir))


def rejected_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the cleaning job and returns the rejected rows it wrote beside the clean table."""
    result = jobs.run_clean_job(spark, data_dir, work_dir(spark, "clean"))
    return spark.read.parquet(result.rejected_path)


def sites_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.sites_csv_roundtrip(spark, data_dir, work_dir(spark, "csv"))


def register_sites_table(spark: SparkSession, data_dir: str,
                         table_name: str = "sites_clean") -> DataFrame:
    """Register the clean sites under ``table_name`` and count sites per status in SQL."""
    _clean(spark, data_dir).createOrReplaceTempView(table_name)
    return spark.sql(f"SELECT status, count(*) AS sites FROM {table_name} GROUP BY status")


# --------------------------------------------------------------------------
# Census and zones
# --------------------------------------------------------------------------


def block_rollup(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    return zones.block_rollup(read_census_blocks(spark, data_dir), n)


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_coverage(read_census_blocks(spark, data_dir),
                               read_zone_boundaries(spark, data_dir))


def orphan_block_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.orphan_block_totals(read_census_blocks(spark, data_dir),
                                     read_zone_boundaries(spark, data_dir))


def zone_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_rings(read_zone_boundaries(spark, data_dir))


def equal_area_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.equal_area_vertices(read_zone_boundaries(spark, data_dir))


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.zone_centroids(read_zone_boundaries(spark, data_dir))


def build_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the census job and returns the zones it wrote (with geometry)."""
    result = jobs.run_zones_job(spark, data_dir, work_dir(spark, "zones"))
    return spark.read.parquet(result.zones_path)


# --------------------------------------------------------------------------
# Proximity
# --------------------------------------------------------------------------


def site_zone_pairs(spark: SparkSession, data_dir: str, radius: float = 10.0) -> DataFrame:
    return proximity.site_zone_pairs(_clean(spark, data_dir),
                                     _zones(spark, data_dir).drop("geometry"), radius)


def score_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs cleaning, census and proximity jobs and returns the scored sites."""
    root = work_dir(spark, "proximity")
    clean = jobs.run_clean_job(spark, data_dir, root)
    zone_result = jobs.run_zones_job(spark, data_dir, root)
    result = jobs.run_proximity_job(spark, clean.clean_path, zone_result.zones_path, root)
    return spark.read.parquet(result.scored_path)


def areal_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs cleaning, census and areal jobs and returns the table that the last one wrote."""
    root = work_dir(spark, "areal")
    clean = jobs.run_clean_job(spark, data_dir, root)
    zone_result = jobs.run_zones_job(spark, data_dir, root)
    return spark.read.parquet(jobs.run_areal_job(spark, clean.clean_path, zone_result.zones_path, root))


def proximity_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return proximity.proximity_medians(_scored(spark, data_dir))


# --------------------------------------------------------------------------
# Shortlist
# --------------------------------------------------------------------------


def eligible_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlist.eligible_sites(_clean(spark, data_dir)).select(
        "site_id", "facility_name", "state", "status", "location_confidence",
        "property_size_acres_num")


def deduped_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlist.deduped_candidates(shortlist.eligible_sites(_clean(spark, data_dir))).select(
        "site_id", "facility_name", "state", "property_size_acres_num", "dropped")


def build_shortlist(spark: SparkSession, data_dir: str, n: int = shortlist.DEFAULT_TOP_N) -> DataFrame:
    """Runs cleaning and shortlist jobs; returns the shortlist read back from its CSV."""
    root = work_dir(spark, "shortlist")
    clean = jobs.run_clean_job(spark, data_dir, root)
    path = jobs.run_shortlist_job(spark, clean.clean_path, root, n)
    return jobs.read_shortlist_csv(spark, path)


def aoi_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlist.aoi_buffers(_clean(spark, data_dir))


def utm_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlist.utm_zones(_clean(spark, data_dir))


def search_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenes.search_boxes(_clean(spark, data_dir))


def site_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortlist.site_slugs(_clean(spark, data_dir))


# --------------------------------------------------------------------------
# Scenes
# --------------------------------------------------------------------------


def imaging_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _requests(spark, data_dir).select(
        "site_id", "period", "window_start", "window_end", "buffer_m", "slug", "lat", "long")


def usable_scenes(spark: SparkSession, data_dir: str, max_cloud: float = 40.0) -> DataFrame:
    return scenes.usable_scenes(read_scenes(spark, data_dir), max_cloud)


def scene_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _matches(spark, data_dir)


def least_cloudy_scenes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return scenes.least_cloudy(_matches(spark, data_dir), k)


def request_scene_summary(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    clean = _clean(spark, data_dir)
    requests = scenes.site_requests(clean)
    matches = scenes.scene_matches(requests, scenes.usable_scenes(read_scenes(spark, data_dir)))
    own = shortlist.utm_zones(clean).select(
        "site_id", scenes.epsg_of_code(F.col("epsg")).alias("own_epsg"))
    return scenes.request_scene_summary(requests, matches, own, k)


def candidate_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _candidates(spark, data_dir)


# --------------------------------------------------------------------------
# Raster: attempts, chips and selection
# --------------------------------------------------------------------------


def _candidate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate scenes with the request's site position (lat, long), written once."""
    requests = _requests(spark, data_dir)
    usable = scenes.usable_scenes(read_scenes(spark, data_dir))
    ranked = scenes.least_cloudy(scenes.scene_matches(requests, usable))
    candidates = (scenes.candidate_scenes(requests, ranked)
                  .join(requests.select("site_id", "period", "lat", "long"), ["site_id", "period"]))
    return _written(spark, candidates, "candidates")


def _imaging_inputs(spark: SparkSession, data_dir: str, size: int):
    """(candidates, tiles, attempts), the first and last written once."""
    candidates = _candidate_inputs(spark, data_dir)
    tiles = read_band_tiles(spark, data_dir)
    attempts = _written(spark, raster.crop_attempts(candidates, tiles, size), "attempts")
    return candidates, tiles, attempts


def _attempts(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    return _imaging_inputs(spark, data_dir, size)[2]


def _scores(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    """Scores of every attempt (all ladder steps), written once."""
    _candidates_, tiles, attempts = _imaging_inputs(spark, data_dir, size)
    return _written(spark, raster.attempt_scores(attempts, tiles, size), "scores")


def _chosen_with_inputs(spark: SparkSession, data_dir: str, size: int):
    """Chosen scenes plus the inputs they came from; steps after 0 are scored
    only for candidates that did not settle at step 0."""
    candidates, tiles, attempts = _imaging_inputs(spark, data_dir, size)
    first = _written(spark, raster.attempt_scores(attempts.where(F.col("step") == 0), tiles, size),
                     "scores0")
    later = _written(spark, raster.attempt_scores(raster.later_attempts(attempts, first), tiles,
                                                  size), "scores1")
    settled = raster.settle_buffer(first.unionByName(later))
    chosen = _written(spark, raster.choose_scene(settled, candidates), "chosen")
    return chosen, attempts, tiles


def _chosen(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    return _chosen_with_inputs(spark, data_dir, size)[0]


def utm_site_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return raster.utm_site_bounds(_candidate_inputs(spark, data_dir))


def buffer_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    top = F.broadcast(shortlist.build_shortlist(clean).select("site_id"))
    return raster.buffer_ladder(shortlist.aoi_buffers(clean).join(top, "site_id", "left_semi"))


def crop_windows(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    return _attempts(spark, data_dir, size).select(*raster.CROP_WINDOW_COLUMNS)


def window_tiles(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    _candidates_, tiles, attempts = _imaging_inputs(spark, data_dir, size)
    return raster.window_tiles(attempts, tiles, size)


def chip_pixels(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    _candidates_, tiles, attempts = _imaging_inputs(spark, data_dir, size)
    return raster.chip_pixels(attempts, tiles, size)


def chip_nodata_fraction(spark: SparkSession, data_dir: str,
                         size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    return (_scores(spark, data_dir, size).where(F.col("error").isNull())
            .select(*raster.ATTEMPT_KEYS, "nodata_fraction"))


def chip_flat_bands(spark: SparkSession, data_dir: str,
                    size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    return (_scores(spark, data_dir, size).where(F.col("error").isNull())
            .select(*raster.ATTEMPT_KEYS, "red_std", "green_std", "blue_std", "is_flat"))


def settle_buffer(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    return raster.settle_buffer(_scores(spark, data_dir, size))


def choose_scene(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    return _chosen(spark, data_dir, size).select(*raster.CHOOSE_SCENE_COLUMNS)


def chip_status(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    return raster.chip_status(_requests(spark, data_dir), _chosen(spark, data_dir, size))


def chosen_chips(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    chosen, attempts, tiles = _chosen_with_inputs(spark, data_dir, size)
    return jobs.write_chips(raster.chosen_chips(chosen, attempts, tiles, size),
                            jobs.out(work_dir(spark, "chips"), jobs.CHIPS)).drop("nodata")


def chip_previews(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    return _written(spark, raster.chip_previews(chosen_chips(spark, data_dir, size)), jobs.PREVIEWS)


# --------------------------------------------------------------------------
# Imagery job and publishing
# --------------------------------------------------------------------------


def _imagery_run(spark: SparkSession, data_dir: str, size: int):
    root = work_dir(spark, "imagery")
    clean = jobs.run_clean_job(spark, data_dir, root)
    shortlist_path = jobs.run_shortlist_job(spark, clean.clean_path, root)
    return jobs.run_imagery_job(spark, data_dir, clean.clean_path, shortlist_path, root, size)


def select_imagery(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    """Runs cleaning, shortlist and imagery jobs; returns the manifest it wrote."""
    return spark.read.schema(jobs.MANIFEST_SCHEMA).parquet(
        _imagery_run(spark, data_dir, size).manifest_path)


def build_mosaics(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    """Runs cleaning, shortlist and mosaic jobs and returns the images they wrote."""
    root = work_dir(spark, "mosaics")
    clean = jobs.run_clean_job(spark, data_dir, root)
    shortlist_path = jobs.run_shortlist_job(spark, clean.clean_path, root)
    written = jobs.run_mosaic_job(spark, data_dir, clean.clean_path, shortlist_path, root, size).drop("nodata")
    return written.select("site_id", "period", *(c for c in written.columns if c not in ("site_id", "period")))


def complete_pairs(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    return reports.complete_pairs(select_imagery(spark, data_dir, size))


def publish_docs(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    """Runs every stage up to publishing; returns the export counts."""
    root = work_dir(spark, "publish")
    jobs.refresh_all(spark, data_dir, root, size)
    return spark.read.parquet(jobs.out(root, "export_counts"))


def refresh_all(spark: SparkSession, data_dir: str, size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    """Runs every stage in order into a fresh folder; returns the stage counts."""
    counts = jobs.refresh_all(spark, data_dir, work_dir(spark, "refresh"), size)
    columns = ["clean_count", "zone_count", "scored_count", "shortlist_count", "manifest_count",
               "pairs"]
    return spark.createDataFrame([tuple(int(counts[c]) for c in columns)],
                                 ", ".join(f"{c} long" for c in columns))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.facilities_features(_scored(spark, data_dir))


def facilities_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the feature collection and returns its features."""
    features = _written(spark, _features(spark, data_dir), "features")
    jobs.write_features(features, work_dir(spark, "docs"))
    return features


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the summary as a JSON array in rank order and returns its rows."""
    summary = _written(spark, reports.state_summary(_scored(spark, data_dir)), "summary")
    jobs.write_state_summary(summary, work_dir(spark, "docs"))
    return summary


def confidence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.confidence_counts(_clean(spark, data_dir))


def reported_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reported_pct(_clean(spark, data_dir))


def pushback_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pushback_medians(_scored(spark, data_dir))


def pushback_finding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether sites with documented pushback have fewer neighbours, overall and within states."""
    return ranks.pushback_finding_check(_scored(spark, data_dir), proximity.DISTANCE_BANDS_MILES)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    coverage = zones.zone_coverage(read_census_blocks(spark, data_dir),
                                   read_zone_boundaries(spark, data_dir))
    report = _written(spark, reports.quality_report(_scored(spark, data_dir), coverage), "report")
    jobs.write_quality_report(report, work_dir(spark, "docs"))
    return report


def headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.headline_counts(_clean(spark, data_dir))


def status_groups(spark: SparkSession, data_dir: str,
                  keep=reports.STATUS_GROUPS) -> DataFrame:
    return reports.status_groups(_clean(spark, data_dir), keep)


def capacity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.capacity_labels(_clean(spark, data_dir))


def site_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.site_labels(_features(spark, data_dir))


def map_clusters(spark: SparkSession, data_dir: str, zoom: int = reports.DEFAULT_ZOOM) -> DataFrame:
    return reports.map_clusters(_clean(spark, data_dir).withColumn("lon", F.col("long")), zoom)


def marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clusters and single markers that the map shows at each of its zoom levels."""
    return markers.marker_clusters(_clean(spark, data_dir))


def population_near_any_site(spark: SparkSession, data_dir: str, radius: float = 10.0) -> DataFrame:
    return proximity.population_near_any_site(_clean(spark, data_dir),
                                              _zones(spark, data_dir).drop("geometry"), radius)


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned or running site that comes closest to each populated zone."""
    sites = _clean(spark, data_dir).where(reports.status_group(F.col("status")).isin("emerging", "operating"))
    return nearest.nearest_sites(_zones(spark, data_dir), sites)


def locate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone every clean site stands in, and whether its typed-in state agrees."""
    return location.locate_sites(_clean(spark, data_dir), read_zone_boundaries(spark, data_dir))


def site_campuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites within 800 m of each other, joined into campuses."""
    return campuses.site_campuses(_written(spark, _clean(spark, data_dir), "clean"))


def exposure_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who lives near sites, by race, status group and distance."""
    fields = exposure.zone_fields(zones.zone_centroids(read_zone_boundaries(spark, data_dir)),
                                  read_census_blocks(spark, data_dir))
    return exposure.exposure_composition(_clean(spark, data_dir), _written(spark, fields, "zone_fields"))


def footprint_scene_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes of every clean site and period whose true outline meets the site's search box."""
    return footprints.footprint_scene_search(
        scenes.site_requests(_clean(spark, data_dir)), scenes.usable_scenes(read_scenes(spark, data_dir)),
        read_scene_footprints(spark, data_dir))


def reference_resampled_chips(spark: SparkSession, data_dir: str,
                              size: int = raster.DEFAULT_CHIP_SIZE) -> DataFrame:
    """Chosen chips read as a windowed library read does (clipped window, widening kernel)."""
    chosen, attempts, tiles = _chosen_with_inputs(spark, data_dir, size)
    return raster.clipped_chips(chosen, attempts, tiles, size)
