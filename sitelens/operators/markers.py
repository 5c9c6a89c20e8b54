"""Site clusters of a zoomable map, from street level to the whole world.

Sites enter one after another. At every zoom level, from the closest to the widest, a
site joins what already lies within 80 pixels, a cluster rather than a single marker;
where nothing does, it stands there itself. What stands at a level is thus more than 80
pixels apart, which the work on Spark rests on:

* Of the sites at one place only the first two can change what stands where. All later
  ones join a cluster at the closest level, and are looked up in parallel.
* At the closer levels, parts of the map that do not touch have nothing to do with each
  other. Each part is one group.
* What still stands at the last of these levels is limited by the size of the map, and
  enters the wider levels as one group for each status.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.operators.components import connected_components
from sitelens.operators.reports import MAP_TILE_PIXELS, STATUS_GROUPS, status_group
from sitelens.session import checkpointed, ship_package

REACH_PIXELS = 80
#: 80 pixels are some 12 km at the last of the closer levels.
CLOSER_ZOOMS = tuple(range(19, 9, -1))
WIDER_ZOOMS = tuple(range(9, 2, -1))
MAX_LATITUDE = 85.0511287798
_SALTS = 16
_STANDING = "status_group string, site_id long, x double, y double, holders array<long>, first_grown long, grown long"


class MarkerMap:
    """What stands at each zoom level while sites enter in order of their ids."""

    def __init__(self, zooms: tuple[int, ...]):
        self.zooms = zooms
        self.cells = {z: defaultdict(list) for z in zooms}
        self.joined: dict[int, tuple[int, int]] = {}  # site: the zoom where it joined, and what
        self.grown: dict[int, dict[int, int]] = {z: {} for z in zooms}  # by zoom, marker: who made it a cluster

    def holder(self, site: int, zoom: int) -> int:
        """The first site of what holds ``site`` at a zoom level."""
        while site in self.joined and self.joined[site][0] >= zoom:
            site = self.joined[site][1]
        return site

    def grow(self, site: int, zoom: int, newcomer: int) -> None:
        """What holds ``site`` is a cluster from this zoom level on."""
        for z in self.zooms:
            if z <= zoom:
                site = self.holder(site, z)
                if site in self.grown[z]:
                    return
                self.grown[z][site] = newcomer

    def enter(self, site: int, x: float, y: float) -> None:
        for z in self.zooms:
            px, py = x * 2 ** z, y * 2 ** z
            col, row = px // REACH_PIXELS, py // REACH_PIXELS
            around = [(other not in self.grown[z], (px - ox) ** 2 + (py - oy) ** 2, other)
                      for c in (col - 1, col, col + 1) for r in (row - 1, row, row + 1)
                      for other, ox, oy in self.cells[z].get((c, r), ())]
            near = min((a for a in around if a[1] <= REACH_PIXELS ** 2), default=None)
            if near:
                self.joined[site] = z, near[2]
                self.grow(near[2], z, site)
                return
            self.cells[z][col, row].append((site, px, py))


def _entering(zooms: tuple[int, ...]):
    """Let the sites of a group enter; those with ``grown`` are clusters once that site has come."""
    def run(table: pa.Table) -> pa.Table:
        drawn = MarkerMap(zooms)
        rows = table.to_pylist()
        events = [(r["site_id"], r["site_id"], r["x"], r["y"]) for r in rows]
        events += [(r["grown"], r["site_id"], None, None) for r in rows if r["grown"] is not None]
        for time, site, x, y in sorted(events, key=lambda e: e[0]):
            if x is None:
                drawn.grow(site, zooms[0], time)
            else:
                drawn.enter(site, x, y)
        out = [{**r, "holders": [drawn.holder(r["site_id"], z) for z in zooms],
                "first_grown": drawn.grown[zooms[0]].get(r["site_id"]),
                "grown": drawn.grown[zooms[-1]].get(r["site_id"])} for r in rows]
        return pa.Table.from_pylist(out, pa.schema([
            ("status_group", pa.string()), ("site_id", pa.int64()), ("x", pa.float64()), ("y", pa.float64()),
            ("holders", pa.list_(pa.int64())), ("first_grown", pa.int64()), ("grown", pa.int64())]))
    return run


def _map_cell(zoom: int) -> list[Column]:
    """Column and row of the map square, as wide as the reach, that holds a place."""
    return [F.floor(F.col(c) * float(2 ** zoom) / REACH_PIXELS) for c in ("x", "y")]


def _cell_number(group: Column, col: Column, row: Column) -> Column:
    return F.shiftleft(group, 40) + F.shiftleft(col + (1 << 19), 20) + row + (1 << 19)


def _with_part(sites: DataFrame, zoom: int) -> DataFrame:
    """Add ``part``: sites within reach of each other at this zoom level have the same."""
    group = F.array_position(F.array(*[F.lit(g) for g in STATUS_GROUPS]), F.col("status_group")).cast("long")
    col, row = _map_cell(zoom)
    placed = sites.withColumn("cell", _cell_number(group, col, row))
    cells = placed.select("cell").distinct()
    steps = F.array(*[F.lit(step).cast("long") for step in (1, (1 << 20) - 1, 1 << 20, (1 << 20) + 1)])
    beside = cells.select(F.col("cell").alias("a"), F.explode(steps).alias("step")).select(
        "a", (F.col("a") + F.col("step")).alias("cell"))
    parts = connected_components(beside.join(cells, "cell").select("a", F.col("cell").alias("b")))
    return placed.join(parts, placed["cell"] == parts["node"], "left").withColumn(
        "part", F.coalesce("component", "cell")).drop("cell", "node", "component")


def _later_at_place(placed: DataFrame, first: DataFrame, standing: DataFrame) -> DataFrame:
    """The cluster that each site after the first two of its place joins at the closest level.

    Clusters near a place are few, since they stand apart. They are repeated for every
    salt, so a place with most of the sites is spread over several keys.
    """
    zoom, place = CLOSER_ZOOMS[0], ["status_group", "x", "y"]
    col, row = _map_cell(zoom)
    crowded = placed.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).where("n > 2").select(
        *place, col.alias("col"), row.alias("row"))
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    clusters = standing.where("first_grown is not null").select(
        "status_group", F.col("x").alias("cx"), F.col("y").alias("cy"), F.col("site_id").alias("cluster"),
        "first_grown", col.alias("c"), row.alias("r")).withColumn("i", F.explode(offsets)).withColumn(
        "j", F.explode(offsets)).select("status_group", "cx", "cy", "cluster", "first_grown",
                                        (F.col("c") + F.col("i")).alias("col"), (F.col("r") + F.col("j")).alias("row"))
    scale = float(2 ** zoom)
    dx, dy = (F.col("x") - F.col("cx")) * scale, (F.col("y") - F.col("cy")) * scale
    near = (crowded.join(clusters, ["status_group", "col", "row"]).withColumn("apart", dx * dx + dy * dy)
            .where(F.col("apart") <= REACH_PIXELS ** 2).groupBy(*place)
            .agg(F.collect_list(F.struct("apart", "cluster", "first_grown")).alias("near"))
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))))
    later = placed.join(first.select("site_id"), "site_id", "left_anti").withColumn(
        "salt", F.pmod(F.xxhash64("site_id"), F.lit(_SALTS)).cast("int"))
    joined = F.array_min(F.filter("near", lambda c: c["first_grown"] < F.col("site_id")))["cluster"]
    return later.join(near, [*place, "salt"]).select("lon", "lat", joined.alias("holder"))


def _summed(rows: DataFrame, zooms: tuple[int, ...]) -> DataFrame:
    """Totals of everything that holds the given rows, at each zoom level."""
    return (rows.select("status_group", "sites", "lon", "lat", F.posexplode("holders").alias("at", "first_site_id"))
            .groupBy("status_group", (F.lit(zooms[0]) - F.col("at")).alias("zoom"), "first_site_id")
            .agg(*[F.sum(c).alias(c) for c in ("sites", "lon", "lat")]))


def marker_clusters(sites: DataFrame) -> DataFrame:
    """Clusters and single markers of every status group at the zoom levels 19 to 3.

    ``sites`` has site_id (unique), status, lat and long. Each row has the smallest
    site_id of a cluster, its number of sites and their mean position. At every level
    the sites add up to all sites of the group, and sites that share a cluster share one
    at all wider levels. A site without coordinates is on no map.
    """
    ship_package(sites.sparkSession)
    phi = F.radians(F.greatest(F.lit(-MAX_LATITUDE), F.least(F.lit(MAX_LATITUDE), F.col("lat"))))
    placed = checkpointed(sites.where("lat is not null and long is not null").select(
        status_group(F.col("status")).alias("status_group"), "site_id", F.col("long").alias("lon"), "lat",
        ((F.col("long") + 180.0) / 360.0 * MAP_TILE_PIXELS).alias("x"),
        ((1.0 - F.log(F.tan(phi) + 1.0 / F.cos(phi)) / math.pi) / 2.0 * MAP_TILE_PIXELS).alias("y")))
    at_place = Window.partitionBy("status_group", "x", "y").orderBy("site_id")
    first = placed.withColumn("n", F.row_number().over(at_place)).where("n <= 2").drop("n")
    entering = _with_part(first.select("status_group", "site_id", "x", "y"), CLOSER_ZOOMS[-1]).withColumn(
        "grown", F.lit(None).cast("long"))
    closer = checkpointed(entering.groupBy("status_group", "part").applyInArrow(
        lambda t: _entering(CLOSER_ZOOMS)(t.drop_columns("part")), _STANDING))
    left = closer.where(F.element_at("holders", -1) == F.col("site_id")).select(
        "status_group", "site_id", "x", "y", "grown")
    wider = left.groupBy("status_group").applyInArrow(_entering(WIDER_ZOOMS), _STANDING)

    own = first.join(closer.select("site_id", F.col("holders")[0].alias("holder")), "site_id")
    held = own.select("lon", "lat", "holder").unionByName(_later_at_place(placed, first, closer))
    held = held.groupBy("holder").agg(F.count(F.lit(1)).alias("sites"), F.sum("lon").alias("lon"), F.sum("lat").alias("lat"))
    near = checkpointed(_summed(held.join(closer, held["holder"] == closer["site_id"]).select(
        "status_group", "sites", "lon", "lat", "holders"), CLOSER_ZOOMS))
    last = near.where(F.col("zoom") == CLOSER_ZOOMS[-1]).drop("status_group")
    far = _summed(last.join(wider, last["first_site_id"] == wider["site_id"]), WIDER_ZOOMS)
    return near.unionByName(far).select(
        "status_group", F.col("zoom").cast("int").alias("zoom"), "first_site_id", "sites",
        (F.col("lon") / F.col("sites")).alias("mean_lon"), (F.col("lat") / F.col("sites")).alias("mean_lat"))
