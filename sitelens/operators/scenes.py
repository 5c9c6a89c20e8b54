"""Scene catalog, imaging requests and the space-time scene search.

A request is a site and one of two comparison periods. A scene matches when
its footprint box meets the site's search box (closed intervals) and its
acquisition time lies in the period's window ``[start, end)``.

The search is an equi-join on ``(period, grid cell)``: each usable scene is
tagged with the one period its time falls in and with the cells its box
touches, each request with the cells of its box. A pair of boxes can share
several cells, so a pair is kept only in the cell holding the lower-left
corner of the boxes' overlap; that removes repeats without a ``distinct``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.geo import METRES_PER_DEGREE, aoi_buffer_m, box_reaches_sides
from sitelens.functions.text import site_slug
from sitelens.operators.cleaning import CLEAN_SITES_SQL, with_acres
from sitelens.operators.proximity import in_every_split, split_cells
from sitelens.operators.shortlist import AOI_BUFFERS_SQL, BUILD_SHORTLIST_SQL, UTM_ZONES_SQL

SENTINEL_COLLECTION = "sentinel-2-l2a"
DEFAULT_MAX_CLOUD = 40.0
DEFAULT_SCENES_PER_REQUEST = 5
# Red, green and blue bands of the true-colour chip.
TRUE_COLOUR_BANDS = {"red": "B04", "green": "B03", "blue": "B02"}

# Comparison periods; each end day is included, so the window end is the next
# midnight, UTC.
PERIODS = (
    ("before", _dt.datetime(2017, 6, 1, tzinfo=_dt.timezone.utc),
     _dt.datetime(2018, 10, 1, tzinfo=_dt.timezone.utc)),
    ("after", _dt.datetime(2025, 6, 1, tzinfo=_dt.timezone.utc),
     _dt.datetime(2026, 10, 1, tzinfo=_dt.timezone.utc)),
)

# Side of the search grid in degrees; about the size of one scene footprint.
SEARCH_CELL_DEG = 0.25


def periods_column(periods=PERIODS) -> Column:
    """A literal array of (period, window_start, window_end) structs."""
    return F.array(*[
        F.struct(F.lit(name).alias("period"),
                 F.timestamp_seconds(F.lit(int(start.timestamp()))).alias("window_start"),
                 F.timestamp_seconds(F.lit(int(end.timestamp()))).alias("window_end"))
        for name, start, end in periods])


def with_periods(df: DataFrame, periods=PERIODS) -> DataFrame:
    """Each row once per period, with its window; no join involved."""
    return df.withColumn("_p", F.explode(periods_column(periods))).select(
        "*", "_p.period", "_p.window_start", "_p.window_end").drop("_p")


def usable_scenes(scenes: DataFrame, max_cloud: float = DEFAULT_MAX_CLOUD) -> DataFrame:
    """Distinct Sentinel-2 items strictly under the cloud limit, flattened.

    Both filters are plain column predicates, so they reach the Parquet scan.
    """
    filtered = scenes.where((F.col("collection") == SENTINEL_COLLECTION)
                            & (F.col("cloud_cover") < max_cloud))
    return (filtered.dropDuplicates(["scene_id"])
            .select("scene_id", "datetime", "cloud_cover", "min_lon", "min_lat",
                    "max_lon", "max_lat", "epsg",
                    F.col("assets")[TRUE_COLOUR_BANDS["red"]].alias("red_href"),
                    F.col("assets")[TRUE_COLOUR_BANDS["green"]].alias("green_href"),
                    F.col("assets")[TRUE_COLOUR_BANDS["blue"]].alias("blue_href")))


def search_boxes(clean: DataFrame) -> DataFrame:
    """Box of ± buffer_m / 111000 degrees around each site, no latitude correction."""
    buffered = with_acres(clean).withColumn(
        "buffer_m", aoi_buffer_m(F.col("property_size_acres_num")))
    h = F.col("buffer_m") / METRES_PER_DEGREE
    return buffered.select(
        "site_id", (F.col("long") - h).alias("min_lon"), (F.col("lat") - h).alias("min_lat"),
        (F.col("long") + h).alias("max_lon"), (F.col("lat") + h).alias("max_lat"))


def site_requests(clean: DataFrame, periods=PERIODS) -> DataFrame:
    """Every site times every period, with window, buffer, slug and search box."""
    buffered = with_acres(clean).withColumn(
        "buffer_m", aoi_buffer_m(F.col("property_size_acres_num")))
    h = F.col("buffer_m") / METRES_PER_DEGREE
    base = buffered.select(
        "site_id", "buffer_m", site_slug(F.col("state"), F.col("facility_name")).alias("slug"),
        "lat", "long",
        (F.col("long") - h).alias("min_lon"), (F.col("lat") - h).alias("min_lat"),
        (F.col("long") + h).alias("max_lon"), (F.col("lat") + h).alias("max_lat"))
    return with_periods(base, periods)


def shortlisted_requests(shortlist: DataFrame, clean: DataFrame, periods=PERIODS) -> DataFrame:
    """Requests (with search boxes) of the shortlisted sites only.

    The shortlist is a top-n result (at most n rows), so it is broadcast as a
    side of known, small size; restricting to it before the scene search keeps
    the costly work proportional to the shortlist.
    """
    ids = F.broadcast(shortlist.select("site_id"))
    return site_requests(clean, periods).join(ids, "site_id", "left_semi")


def imaging_requests(shortlist: DataFrame, clean: DataFrame, periods=PERIODS) -> DataFrame:
    """Two requests per shortlisted site, with window, buffer, slug and position."""
    return shortlisted_requests(shortlist, clean, periods).select(
        "site_id", "period", "window_start", "window_end", "buffer_m", "slug", "lat", "long")


def _box_cells(min_lon: Column, min_lat: Column, max_lon: Column, max_lat: Column,
               size: float) -> Column:
    lon_cells = F.sequence(F.floor(min_lon / size).cast("long"), F.floor(max_lon / size).cast("long"))
    lat_cells = F.sequence(F.floor(min_lat / size).cast("long"), F.floor(max_lat / size).cast("long"))
    return F.flatten(F.transform(lat_cells, lambda r: F.transform(
        lon_cells, lambda c: F.struct(r.alias("cy"), c.alias("cx")))))


# Scenes that one join key of a (period, cell) holds on average at most.
DEFAULT_KEY_SCENES = 50_000


def scene_matches(requests: DataFrame, scenes: DataFrame,
                  cell_deg: float = SEARCH_CELL_DEG, periods=PERIODS,
                  key_scenes: int = DEFAULT_KEY_SCENES, sides: str | None = None) -> DataFrame:
    """Request-scene pairs whose boxes overlap and whose time is in the window.

    ``sides`` names a column of ``scenes`` with the sides (``outline_sides``) of a convex
    polygon that must meet the request's box, too.

    ``requests`` carries site_id, period, window_start, window_end and the box;
    ``scenes`` is usable_scenes. Scenes outside every window never enter the join.
    A (period, cell) is dealt over one join key for every ``key_scenes`` of its
    scenes, with its requests repeated for each key.
    """
    sc = (with_periods(scenes.select("scene_id", "datetime", "cloud_cover", "epsg", *([sides] if sides else []),
                                     F.col("min_lon").alias("s_min_lon"),
                                     F.col("min_lat").alias("s_min_lat"),
                                     F.col("max_lon").alias("s_max_lon"),
                                     F.col("max_lat").alias("s_max_lat")), periods)
          .where((F.col("datetime") >= F.col("window_start"))
                 & (F.col("datetime") < F.col("window_end")))
          .drop("window_start", "window_end")
          .withColumn("cell", F.explode(_box_cells(F.col("s_min_lon"), F.col("s_min_lat"),
                                                   F.col("s_max_lon"), F.col("s_max_lat"),
                                                   cell_deg))))
    rq = (requests.select("site_id", "period", "min_lon", "min_lat", "max_lon", "max_lat")
          .withColumn("cell", F.explode(_box_cells(F.col("min_lon"), F.col("min_lat"),
                                                   F.col("max_lon"), F.col("max_lat"),
                                                   cell_deg))))
    sc, splits = split_cells(sc, ["period", "cell"], "scene_id", key_scenes)
    rq = in_every_split(rq, splits, ["period", "cell"])
    overlap = ((F.col("s_min_lon") <= F.col("max_lon")) & (F.col("min_lon") <= F.col("s_max_lon"))
               & (F.col("s_min_lat") <= F.col("max_lat")) & (F.col("min_lat") <= F.col("s_max_lat")))
    corner_lon = F.greatest(F.col("s_min_lon"), F.col("min_lon"))
    corner_lat = F.greatest(F.col("s_min_lat"), F.col("min_lat"))
    own_cell = ((F.floor(corner_lon / cell_deg).cast("long") == F.col("cell.cx"))
                & (F.floor(corner_lat / cell_deg).cast("long") == F.col("cell.cy")))
    if sides:
        overlap &= box_reaches_sides(F.col(sides), *(F.col(c) for c in ("min_lon", "min_lat", "max_lon", "max_lat")))
    return (rq.join(sc, ["period", "cell", "split"])
            .where(overlap & own_cell)
            .select("site_id", "period", "scene_id", "datetime", "cloud_cover", "epsg"))


def least_cloudy(matches: DataFrame, k: int = DEFAULT_SCENES_PER_REQUEST) -> DataFrame:
    """The k least cloudy matches per request, ties on scene_id; ``scene_rank`` from 1.

    A rank filter over a window is planned with a per-group limit before the
    shuffle (WindowGroupLimit), so at most k rows per request and task move.
    """
    w = Window.partitionBy("site_id", "period").orderBy("cloud_cover", "scene_id")
    return (matches.withColumn("scene_rank", F.row_number().over(w))
            .where(F.col("scene_rank") <= k)
            .select("site_id", "period", "scene_rank", "scene_id", "cloud_cover", "epsg"))


def request_scene_summary(requests: DataFrame, matches: DataFrame, site_epsg: DataFrame,
                          k: int = DEFAULT_SCENES_PER_REQUEST) -> DataFrame:
    """Per period: requests, with no scene, with more than k, with another-zone candidate.

    ``site_epsg`` holds site_id and the site's own code as an integer
    (``own_epsg``). Match counts are a combinable aggregate and the zone check
    looks only at the k ranked candidates, so a request matching a large share
    of the catalog never has its matches gathered in one task.
    """
    counts = matches.groupBy("site_id", "period").agg(F.count(F.lit(1)).alias("n_matches"))
    other = (least_cloudy(matches, k).join(site_epsg, "site_id")
             .where(F.col("epsg") != F.col("own_epsg"))
             .select("site_id", "period").distinct()
             .withColumn("other", F.lit(True)))
    joined = (requests.select("site_id", "period")
              .join(counts, ["site_id", "period"], "left")
              .join(other, ["site_id", "period"], "left"))
    return (joined.groupBy("period")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("n_matches").isNull()).alias("with_no_scene"),
                 F.count_if(F.col("n_matches") > k).alias("with_more_than_k"),
                 F.count_if(F.coalesce(F.col("other"), F.lit(False))).alias("other_zone")))


def candidate_scenes(requests: DataFrame, ranked: DataFrame) -> DataFrame:
    """Ranked scenes of the given requests, with the request's buffer."""
    return (ranked.join(requests.select("site_id", "period", "buffer_m"),
                        ["site_id", "period"])
            .select("site_id", "period", "scene_rank", "scene_id", "cloud_cover", "epsg",
                    "buffer_m"))


def epsg_of_code(code: Column) -> Column:
    """Integer EPSG number of an 'EPSG:nnnnn' text."""
    return F.regexp_extract(code, r"^EPSG:(\d+)$", 1).cast("int")


# DuckDB statements of the same rules, used by the tests as independent readings:
# the scene search is the plain theta join, with no grid.
USABLE_SCENES_SQL = """
SELECT DISTINCT scene_id, datetime, cloud_cover, min_lon, min_lat, max_lon, max_lat, epsg,
       assets['B04'] AS red_href, assets['B03'] AS green_href, assets['B02'] AS blue_href
FROM scenes WHERE collection = 'sentinel-2-l2a' AND cloud_cover < 40
"""

SEARCH_BOXES_SQL = f"""
SELECT site_id, long - buffer_m / 111000 AS min_lon, lat - buffer_m / 111000 AS min_lat,
       long + buffer_m / 111000 AS max_lon, lat + buffer_m / 111000 AS max_lat
FROM ({AOI_BUFFERS_SQL}) JOIN ({CLEAN_SITES_SQL}) USING (site_id)
"""

_PERIODS_SQL = """
SELECT * FROM (VALUES
  ('before', TIMESTAMPTZ '2017-06-01 00:00:00+00', TIMESTAMPTZ '2018-10-01 00:00:00+00'),
  ('after', TIMESTAMPTZ '2025-06-01 00:00:00+00', TIMESTAMPTZ '2026-10-01 00:00:00+00'))
  t(period, ws, we)
"""

SCENE_MATCHES_SQL = f"""
SELECT s.site_id, p.period, u.scene_id, u.datetime, u.cloud_cover, u.epsg
FROM ({SEARCH_BOXES_SQL}) s, ({_PERIODS_SQL}) p, ({USABLE_SCENES_SQL}) u
WHERE u.min_lon <= s.max_lon AND s.min_lon <= u.max_lon
  AND u.min_lat <= s.max_lat AND s.min_lat <= u.max_lat
  AND u.datetime >= p.ws AND u.datetime < p.we
"""

LEAST_CLOUDY_SCENES_SQL = f"""
SELECT site_id, period, scene_rank, scene_id, cloud_cover, epsg FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY site_id, period ORDER BY cloud_cover, scene_id)
                 AS INTEGER) AS scene_rank
  FROM ({SCENE_MATCHES_SQL})) WHERE scene_rank <= 5
"""

CANDIDATE_SCENES_SQL = f"""
SELECT l.site_id, l.period, l.scene_rank, l.scene_id, l.cloud_cover, l.epsg, b.buffer_m
FROM ({LEAST_CLOUDY_SCENES_SQL}) l
JOIN ({BUILD_SHORTLIST_SQL}) s USING (site_id)
JOIN ({AOI_BUFFERS_SQL}) b USING (site_id)
"""

REQUEST_SCENE_SUMMARY_SQL = f"""
WITH r AS (SELECT c.site_id, p.period FROM ({CLEAN_SITES_SQL}) c, ({_PERIODS_SQL}) p),
m AS (SELECT site_id, period, count(*) AS n FROM ({SCENE_MATCHES_SQL}) GROUP BY 1, 2),
o AS (SELECT DISTINCT l.site_id, l.period FROM ({LEAST_CLOUDY_SCENES_SQL}) l
      JOIN ({UTM_ZONES_SQL}) z USING (site_id)
      WHERE l.epsg <> CAST(substr(z.epsg, 6) AS INTEGER))
SELECT r.period, count(*) AS requests, count(*) FILTER (WHERE m.n IS NULL) AS with_no_scene,
       count(*) FILTER (WHERE m.n > 5) AS with_more_than_k,
       count(*) FILTER (WHERE o.site_id IS NOT NULL) AS other_zone
FROM r LEFT JOIN m USING (site_id, period) LEFT JOIN o USING (site_id, period)
GROUP BY r.period
"""

IMAGING_REQUESTS_SQL = f"""
SELECT s.site_id, p.period, p.ws AS window_start, p.we AS window_end, b.buffer_m,
       replace(replace(c.state || '_' || c.facility_name, ' ', '_'), '/', '-') AS slug,
       c.lat, c.long
FROM ({BUILD_SHORTLIST_SQL}) s JOIN ({CLEAN_SITES_SQL}) c USING (site_id)
JOIN ({AOI_BUFFERS_SQL}) b USING (site_id), ({_PERIODS_SQL}) p
"""
