"""Status history of sites over successive exports, as runs of equal status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_SCHEMA = "site_id long, first_export int, last_export int, status string, merged_export int"


def merge_export(history: DataFrame, clean: DataFrame, number: int) -> DataFrame:
    """The history after one more export of clean sites.

    ``history`` has the columns of ``HISTORY_SCHEMA``: one row for each site and unbroken
    run of exports that list it with one status (null is a status, too), and in every row
    the number of the last export merged. Numbers ascend but may leave gaps; what counts
    as unbroken are the exports merged. ``clean`` has one row per site_id.

    A run goes on if it reached the last merged export and the site still has its status.
    Runs that ended before are kept as they are and take no part in the join.
    """
    reached = F.col("last_export") == F.col("merged_export")
    export = clean.select(F.col("site_id").alias("_site"), F.col("status").alias("_status"))
    both = history.where(reached).join(export, F.col("site_id") == F.col("_site"), "full_outer")
    listed, known = F.col("_site").isNotNull(), F.col("site_id").isNotNull()
    same = listed & known & F.col("status").eqNullSafe(F.col("_status"))
    now = F.lit(number)

    def run(keep, site, first, last, status):
        fields = F.struct(F.col(site).alias("site_id"), first.cast("int").alias("first_export"),
                          last.cast("int").alias("last_export"), F.col(status).alias("status"))
        return F.when(keep, fields)
    runs = F.array(run(same, "site_id", F.col("first_export"), now, "status"),
                   run(known & ~same, "site_id", F.col("first_export"), F.col("last_export"), "status"),
                   run(listed & ~same, "_site", now, now, "_status"))
    merged = both.select(F.explode(F.filter(runs, lambda r: r.isNotNull())).alias("run")).select("run.*")
    ended = history.where(~reached).drop("merged_export")
    return merged.unionByName(ended).withColumn("merged_export", now.cast("int"))


def site_runs(history: DataFrame) -> DataFrame:
    """The runs of a history, with ``is_current`` for those that the last export is part of."""
    return history.select("site_id", "first_export", "last_export", "status",
                          (F.col("last_export") == F.col("merged_export")).alias("is_current"))
