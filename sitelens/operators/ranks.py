"""Exact ranks and medians from counts of values, without one task for all values.

Spark's own median keeps every distinct value of a group in one place. Here values are
counted, and running totals are taken in two steps: over ranges of values, of which
there are few, and then within each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values that one task puts in order at most; so many whole numbers make a range.
RANGE_VALUES = 4096


def with_totals_below(counts: DataFrame, groups: list[str], totals: list[str]) -> DataFrame:
    """Add ``{c}_below`` for each column c of ``totals``: its sum over smaller values.

    ``counts`` has one row for each value, a whole number in the column ``value``, of each
    group; group columns are not null.
    """
    within = [*groups, "_range"]
    placed = counts.withColumn("_range", F.floor(F.col("value") / RANGE_VALUES))
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*within).agg(*(F.sum(c).alias(c) for c in totals))
    ranges = ranges.select(*within, *(F.coalesce(F.sum(c).over(earlier(groups, "_range")), F.lit(0)).alias(f"_{c}") for c in totals))
    inside = {f"{c}_below": F.coalesce(F.sum(c).over(earlier(within, "value")), F.lit(0)) + F.col(f"_{c}") for c in totals}
    return placed.join(ranges, within).withColumns(inside).drop("_range", *(f"_{c}" for c in totals))


def exact_medians(rows: DataFrame, groups: list[str], columns: list[str]) -> DataFrame:
    """One row for each group with the median of each column of whole numbers, as a double.

    Nulls do not count, and of an even number of values the middle two are averaged. A
    group whose columns are all null is left out; group columns are not null.
    """
    named = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("value")) for c in columns))
    counts = (rows.select(*groups, F.explode(named).alias("v")).select(*groups, "v.*").where("value is not null")
              .groupBy(*groups, "column", "value").agg(F.count("*").alias("n")))
    keys = [*groups, "column"]
    sizes = counts.groupBy(*keys).agg(F.sum("n").alias("all"))
    ranked = with_totals_below(counts, keys, ["n"]).join(sizes, keys)
    holds = lambda rank: (F.col("n_below") < rank) & (rank <= F.col("n_below") + F.col("n"))
    middle = ranked.where(holds(F.floor((F.col("all") + 1) / 2)) | holds(F.floor(F.col("all") / 2) + 1))
    return middle.groupBy(*groups).agg(*(F.avg(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in columns))


def pushback_finding_check(scored: DataFrame, bands: tuple, cohorts: tuple = ("Yes", "Unknown")) -> DataFrame:
    """Do sites with documented pushback have fewer neighbours than those where it is unknown?

    Every site of one cohort is held against every site of the other, over all states and
    within each (``scope``), for each distance in ``bands``: ``fewer``, ``equal`` and
    ``more`` count the pairs by how the first site's population compares. A
    ``fewer_share`` above one half supports the finding. Pairs are counted from running
    totals, never formed.
    """
    yes = F.col("community_pushback") == cohorts[0]
    scopes = F.array(F.struct(F.lit("all").alias("scope"), F.lit("").alias("part")),
                     F.struct(F.lit("same_state").alias("scope"), F.col("state").alias("part")))
    values = F.array(*(F.struct(F.lit(b).alias("miles"), F.col(f"population_within_{b}mi").alias("value")) for b in bands))
    counts = (scored.where(F.col("community_pushback").isin(list(cohorts)))
              .select(yes.alias("yes"), F.explode(scopes).alias("s"), values.alias("values"))
              .where("s.part is not null").select("yes", "s.*", F.explode("values").alias("v")).select("yes", "scope", "part", "v.*")
              .groupBy("scope", "part", "miles", "value")
              .agg(F.count_if("yes").alias("first"), F.count_if(~F.col("yes")).alias("second")))
    below = with_totals_below(counts, ["scope", "part", "miles"], ["first", "second"])
    sums = below.groupBy("scope", "miles").agg(
        F.sum(F.col("second") * F.col("first_below")).alias("fewer"), F.sum(F.col("first") * F.col("second")).alias("equal"),
        F.sum(F.col("first") * F.col("second_below")).alias("more"))
    every = scored.sparkSession.createDataFrame([(s, b) for s in ("all", "same_state") for b in bands], "scope string, miles int")
    pairs = F.col("fewer") + F.col("equal") + F.col("more")
    return every.join(sums, ["scope", "miles"], "left").na.fill(0, ["fewer", "equal", "more"]).select(
        "scope", "miles", pairs.alias("pairs"), "fewer", "equal", "more",
        ((F.col("fewer") + F.col("equal") / 2) / F.nullif(pairs, F.lit(0))).alias("fewer_share"))
