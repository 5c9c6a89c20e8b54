"""Declared schemas and readers of the five raw inputs.

Each reader checks that the required columns are present, casts them to the
declared types and passes unknown extra columns through unchanged. Readers
take a folder holding ``<table>.parquet`` datasets (a file or a directory of
parts) or an explicit path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.sources.files import CSV_READ_OPTIONS

SITE_TEXT_COLUMNS = [
    "facility_name", "operator_name", "city", "state", "status", "lat", "long",
    "location_confidence", "community_pushback", "mw", "property_size_acres",
    "resistance_status", "petition_url", "date_updated", "notes",
]

SITES_RAW_SCHEMA = T.StructType(
    [T.StructField("site_id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in SITE_TEXT_COLUMNS]
)

CENSUS_BLOCKS_SCHEMA = T.StructType(
    [T.StructField("block_geoid", T.StringType(), False)]
    + [T.StructField(f"P00100{i:02d}", T.LongType(), True) for i in range(1, 10)]
)

ZONE_BOUNDARIES_SCHEMA = T.StructType([
    T.StructField("GEOID", T.StringType(), False),
    T.StructField("STATEFP", T.StringType(), False),
    T.StructField("ALAND", T.LongType(), False),
    T.StructField("AWATER", T.LongType(), False),
    T.StructField("geometry", T.BinaryType(), False),
])

SCENES_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType(), False),
    T.StructField("collection", T.StringType(), False),
    T.StructField("datetime", T.TimestampType(), False),
    T.StructField("cloud_cover", T.DoubleType(), True),
    T.StructField("min_lon", T.DoubleType(), False),
    T.StructField("min_lat", T.DoubleType(), False),
    T.StructField("max_lon", T.DoubleType(), False),
    T.StructField("max_lat", T.DoubleType(), False),
    T.StructField("epsg", T.IntegerType(), False),
    T.StructField("assets", T.MapType(T.StringType(), T.StringType()), False),
    T.StructField("published", T.TimestampType(), False),
])

TRANSFORM_TYPE = T.StructType([
    T.StructField("x0", T.DoubleType()),
    T.StructField("y0", T.DoubleType()),
    T.StructField("dx", T.DoubleType()),
    T.StructField("dy", T.DoubleType()),
])

BAND_TILES_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType(), False),
    T.StructField("band", T.StringType(), False),
    T.StructField("tile_row", T.IntegerType(), False),
    T.StructField("tile_col", T.IntegerType(), False),
    T.StructField("width", T.IntegerType(), False),
    T.StructField("height", T.IntegerType(), False),
    T.StructField("transform", TRANSFORM_TYPE, False),
    T.StructField("pixels", T.ArrayType(T.IntegerType()), False),
])

SCENE_FOOTPRINTS_SCHEMA = T.StructType([
    T.StructField("scene_id", T.StringType(), False),
    T.StructField("geometry", T.BinaryType(), False),
])

SCHEMAS = {
    "sites_raw": SITES_RAW_SCHEMA,
    "census_blocks": CENSUS_BLOCKS_SCHEMA,
    "zone_boundaries": ZONE_BOUNDARIES_SCHEMA,
    "scenes": SCENES_SCHEMA,
    "band_tiles": BAND_TILES_SCHEMA,
    "scene_footprints": SCENE_FOOTPRINTS_SCHEMA,
}

# Columns a table must carry; the rest of a declared schema is optional.
REQUIRED = {
    "sites_raw": ["site_id", "facility_name", "state", "status", "lat", "long",
                  "location_confidence", "community_pushback", "mw",
                  "property_size_acres"],
    "census_blocks": ["block_geoid", "P0010001"],
    "zone_boundaries": ["GEOID", "STATEFP", "ALAND", "AWATER", "geometry"],
    "scenes": ["scene_id", "collection", "datetime", "cloud_cover", "min_lon",
               "min_lat", "max_lon", "max_lat", "epsg", "assets"],
    "band_tiles": ["scene_id", "band", "tile_row", "tile_col", "width", "height",
                   "transform", "pixels"],
    "scene_footprints": ["scene_id", "geometry"],
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks a required column."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check required columns, cast declared ones and keep extras at the end."""
    schema = SCHEMAS[name]
    missing = [c for c in REQUIRED[name] if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{name} lacks required column(s): {', '.join(missing)}")
    declared = []
    for field in schema.fields:
        if field.name in df.columns:
            declared.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
    known = {f.name for f in schema.fields}
    extras = [F.col(c) for c in df.columns if c not in known]
    return df.select(*declared, *extras)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input as Parquet and conform it to its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def read_sites_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites_raw")


def read_sites_csv(spark: SparkSession, path: str) -> DataFrame:
    """The site export as CSV with a header, its columns in any order; empty text is NULL."""
    text = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    return conform(text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in text.columns]),
                   "sites_raw")


def read_census_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block counts; the path may be a folder of parts, which are unioned as is."""
    return read_table(spark, data_dir, "census_blocks")


def read_zone_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_boundaries")


def read_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenes")


def read_scene_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scene_footprints")


def read_band_tiles(spark: SparkSession, data_dir: str, bands=None) -> DataFrame:
    """Pixel tiles, optionally of the given bands only (a filter pushed to the scan)."""
    tiles = read_table(spark, data_dir, "band_tiles")
    return tiles.where(F.col("band").isin(list(bands))) if bands else tiles


def read_block_parts(spark: SparkSession, path: str, id_col: str = "block_geoid",
                     value_col: str = "P0010001", pattern: str | None = None) -> DataFrame:
    """Read block counts from a folder of Parquet parts; fail if there is none.

    The parts are unioned with their repeats kept. ``id_col`` names the block
    id column (an unnamed pandas index is stored as ``__index_level_0__``);
    ``pattern`` keeps only matching file names, e.g. ``part.*.parquet``.
    """
    reader = spark.read.option("pathGlobFilter", pattern) if pattern else spark.read
    df = reader.parquet(path)
    if id_col not in df.columns or value_col not in df.columns:
        raise MissingColumnsError(f"block input lacks {id_col} or {value_col}")
    if df.isEmpty():
        raise FileNotFoundError(f"no block count parts under {path}")
    return df.select(F.col(id_col).cast("string").alias("block_geoid"),
                     F.col(value_col).cast("long").alias("P0010001"))


# A catalog item as a STAC JSON document (one per line): id, collection, bbox,
# properties with datetime, eo:cloud_cover, proj:epsg and created, and assets
# holding an href per band.
STAC_ITEM_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
    T.StructField("properties", T.StructType([
        T.StructField("datetime", T.StringType()),
        T.StructField("eo:cloud_cover", T.DoubleType()),
        T.StructField("proj:epsg", T.IntegerType()),
        T.StructField("created", T.StringType()),
    ])),
    T.StructField("assets", T.MapType(T.StringType(), T.StructType([
        T.StructField("href", T.StringType())]))),
])


def read_stac_items(spark: SparkSession, path: str) -> DataFrame:
    """STAC items (JSON lines) flattened to the scene table's schema.

    Times are ISO-8601 texts with their zone; ``created`` serves as the
    publication time. Only the columns the scene table needs are parsed.
    """
    items = spark.read.schema(STAC_ITEM_SCHEMA).json(path)
    props = F.col("properties")
    flat = items.select(
        F.col("id").alias("scene_id"),
        "collection",
        F.to_timestamp(props["datetime"]).alias("datetime"),
        props.getField("eo:cloud_cover").alias("cloud_cover"),
        F.col("bbox")[0].alias("min_lon"), F.col("bbox")[1].alias("min_lat"),
        F.col("bbox")[2].alias("max_lon"), F.col("bbox")[3].alias("max_lat"),
        props.getField("proj:epsg").alias("epsg"),
        F.transform_values("assets", lambda _k, v: v["href"]).alias("assets"),
        F.to_timestamp(props["created"]).alias("published"))
    return conform(flat, "scenes")
