"""The streaming usable-scene table equals the batch table across a restart."""

from __future__ import annotations

import datetime as dt

from sitelens.operators import scenes
from sitelens.sources.tables import SCENES_SCHEMA
from sitelens.streaming.scene_catalog import read_usable_scene_table, start_usable_scene_table


def item(i, collection="sentinel-2-l2a", cloud=10.0, late_days=0):
    # made-up catalog item with fictitious links
    taken = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=i)
    published = taken + dt.timedelta(hours=5, days=late_days)
    assets = {"B02": f"https://imagery.invalid/{i}/B02", "B03": f"https://imagery.invalid/{i}/B03",
              "B04": f"https://imagery.invalid/{i}/B04"}
    return (f"S{i:03d}", collection, taken, cloud, -77.6, 38.9, -77.4, 39.1, 32618, assets, published)


def test_restart_keeps_each_item_once(spark, tmp_path):
    first = [item(0), item(1, cloud=40.0), item(2, cloud=None), item(3, late_days=300)]
    second = [item(4), item(4), item(5, collection="landsat-c2-l2"), item(6), item(0)]
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "table", "ckpt"))
    spark.createDataFrame(first, SCENES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_usable_scene_table(spark, landing, table, ckpt).awaitTermination()
    spark.createDataFrame(second, SCENES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_usable_scene_table(spark, landing, table, ckpt).awaitTermination()
    start_usable_scene_table(spark, landing, table, ckpt).awaitTermination()
    got = sorted(r.scene_id for r in read_usable_scene_table(spark, table).collect())
    batch = scenes.usable_scenes(spark.createDataFrame(first + second, SCENES_SCHEMA))
    assert got == sorted(r.scene_id for r in batch.collect())
    assert got == ["S000", "S003", "S004", "S006"]
