"""Keep the usable-scene table current as catalog items arrive.

Catalog items land as Parquet files in a folder, in the order they are
published. A Structured Streaming query filters them to usable Sentinel-2
items, drops repeated items and appends the flattened rows to a Parquet table.

Deduplication keys on scene_id and keeps every key seen in the state store
(use the RocksDB state store provider for large catalogs), so an item is
never lost, whatever order files land in, and items published long after
their acquisition are kept like any other. When files are known to land in
publication order, ``dedupe_window`` bounds the state instead: repeats are
identical rows and share ``published``, so keying on (scene_id, published)
with a watermark on ``published`` drops every repeat while state expires.
The checkpoint folder records progress and state, and the Parquet sink's
commit log makes the output exactly-once, so a restart at any point resumes
without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitelens.operators.scenes import DEFAULT_MAX_CLOUD, SENTINEL_COLLECTION, TRUE_COLOUR_BANDS
from sitelens.sources.tables import SCENES_SCHEMA

USABLE_COLUMNS = ["scene_id", "datetime", "cloud_cover", "min_lon", "min_lat", "max_lon",
                  "max_lat", "epsg", "red_href", "green_href", "blue_href"]


def usable_scene_stream(spark: SparkSession, landing_dir: str,
                        max_cloud: float = DEFAULT_MAX_CLOUD,
                        dedupe_window: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of usable, deduplicated scenes from a landing folder."""
    reader = spark.readStream.schema(SCENES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    items = reader.parquet(landing_dir)
    usable = items.where((F.col("collection") == SENTINEL_COLLECTION)
                         & (F.col("cloud_cover") < max_cloud))
    if dedupe_window:
        deduped = (usable.withWatermark("published", dedupe_window)
                   .dropDuplicates(["scene_id", "published"]))
    else:
        deduped = usable.dropDuplicates(["scene_id"])
    return deduped.select(
        "scene_id", "datetime", "cloud_cover", "min_lon", "min_lat", "max_lon", "max_lat", "epsg",
        F.col("assets")[TRUE_COLOUR_BANDS["red"]].alias("red_href"),
        F.col("assets")[TRUE_COLOUR_BANDS["green"]].alias("green_href"),
        F.col("assets")[TRUE_COLOUR_BANDS["blue"]].alias("blue_href"))


def start_usable_scene_table(spark: SparkSession, landing_dir: str, table_dir: str,
                             checkpoint_dir: str, available_now: bool = True,
                             processing_time: str | None = None,
                             **stream_options) -> StreamingQuery:
    """Start the query appending to ``table_dir``.

    With ``available_now`` the query processes every file present and stops,
    which suits a scheduled refresh; otherwise it runs continuously with the
    given processing-time trigger.
    """
    writer = (usable_scene_stream(spark, landing_dir, **stream_options).writeStream
              .format("parquet")
              .option("path", table_dir)
              .option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_usable_scene_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained table; only committed files are read."""
    return spark.read.parquet(table_dir).select(*USABLE_COLUMNS)
