"""Census rollup, coverage laws, ring decoding and equal-area centroids."""

from __future__ import annotations

import math
import os
import struct

import numpy as np
import pytest
from conftest import duck, rows, sql_rows

from sitelens.functions.polygon import equal_area_xy
from sitelens.operators import zones
from sitelens.sources.tables import read_census_blocks, read_zone_boundaries


def polygon_wkb(rings, order="<"):
    flag = 1 if order == "<" else 0
    out = struct.pack("B", flag) + struct.pack(order + "II", 3, len(rings))
    for ring in rings:
        out += struct.pack(order + "I", len(ring))
        for x, y in ring:
            out += struct.pack(order + "dd", x, y)
    return out


def multipolygon_wkb(polygons):
    out = struct.pack("<BII", 1, 6, len(polygons))
    for rings in polygons:
        out += polygon_wkb(rings)
    return out


def box(x0, y0, x1, y1, clockwise=False):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return ring[::-1] if clockwise else ring


def zone_df(spark, shapes):
    return spark.createDataFrame(
        [(gid, "01", 1, 0, bytearray(wkb)) for gid, wkb in shapes],
        "GEOID string, STATEFP string, ALAND long, AWATER long, geometry binary")


def test_box_centroid_is_equal_area_not_planar(spark):
    z = zone_df(spark, [("a", polygon_wkb([box(-100, 40, -99, 42)]))])
    r = zones.zone_centroids(z).first()
    assert r.centroid_lon == pytest.approx(-99.5, abs=1e-12)
    assert round(r.centroid_lat, 6) == 40.992531


def test_symmetric_shapes_and_ring_direction(spark):
    # a square with a centred hole, a clockwise copy, and a two-part shape
    # symmetric about (-90, 35) in longitude
    outer = box(-91, 34, -89, 36)
    hole = box(-90.5, 34.5, -89.5, 35.5, clockwise=True)
    z = zone_df(spark, [
        ("hole", polygon_wkb([outer, hole])),
        ("cw", polygon_wkb([box(-91, 34, -89, 36, clockwise=True), box(-90.5, 34.5, -89.5, 35.5)])),
        ("big-endian", polygon_wkb([outer, hole], order=">")),
        ("multi", multipolygon_wkb([[box(-92, 34, -91, 36)], [box(-89, 34, -88, 36)]])),
    ])
    got = {r.GEOID: r for r in zones.zone_centroids(z).collect()}
    for key in ("hole", "cw", "big-endian", "multi"):
        assert got[key].centroid_lon == pytest.approx(-90.0, abs=1e-9)
    assert got["hole"].centroid_lat == pytest.approx(got["cw"].centroid_lat, abs=1e-12)
    assert got["hole"].projected_area == pytest.approx(got["cw"].projected_area, rel=1e-12)
    x, y = equal_area_xy(np.array([-91.0, -89.0]), np.array([34.0, 36.0]))
    full = (x[1] - x[0]) * (y[1] - y[0])
    assert got["hole"].projected_area < full


def test_equal_area_vertex_example(spark):
    z = zone_df(spark, [("p", polygon_wkb([[(180, 90), (179, 89), (178, 90), (180, 90)]]))])
    first = zones.equal_area_vertices(z).where("vertex_index = 0").first()
    assert round(first.x, 3) == 17367530.445
    assert round(first.y, 3) == 7342230.136


def test_rings_of_real_zones(spark, small_dir):
    z = read_zone_boundaries(spark, small_dir)
    rings = zones.zone_rings(z)
    per_zone = rings.groupBy("GEOID").count()
    assert per_zone.count() == z.count()
    outer = rings.where("ring_index = 0").collect()
    assert all(r.vertex_count >= 4 and r.min_lon <= r.max_lon for r in outer)


@pytest.mark.parametrize("n", [2, 5, 11, 12])
def test_rollup_matches_sql_and_keeps_total(spark, small_dir, n):
    blocks = read_census_blocks(spark, small_dir)
    got = rows(zones.block_rollup(blocks, n))
    assert got == sql_rows(duck(small_dir), zones.BLOCK_ROLLUP_TEMPLATE_SQL.format(n=n))
    total = sum(r[1] for r in got)
    assert total == sql_rows(duck(small_dir), "SELECT CAST(sum(coalesce(P0010001,0)) AS BIGINT) FROM census_blocks")[0][0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_and_orphans(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} folder in the test data")
    blocks, zb = read_census_blocks(spark, d), read_zone_boundaries(spark, d)
    con = duck(d)
    assert rows(zones.zone_coverage(blocks, zb)) == sql_rows(con, zones.ZONE_COVERAGE_SQL)
    assert rows(zones.orphan_block_totals(blocks, zb)) == sql_rows(con, zones.ORPHAN_BLOCK_TOTALS_SQL)
    built = zones.build_zones(zb, blocks)
    cov = zones.zone_coverage(blocks, zb).first()
    assert built.count() == cov.zone_count
    assert built.agg({"population": "sum"}).first()[0] == cov.total_population


def test_unwrap_joins_antimeridian_parts(spark):
    split = multipolygon_wkb([[box(179.0, 51.0, 180.0, 52.0)], [box(-180.0, 51.0, -179.0, 52.0)]])
    z = zone_df(spark, [("am", split)])
    stored = zones.zone_centroids(z).first()
    joined = zones.zone_centroids(z, unwrap=True).first()
    assert abs(stored.centroid_lon) < 1e-6          # planar: lands near longitude 0
    assert abs(abs(joined.centroid_lon) - 180.0) < 1e-6
    assert joined.projected_area == pytest.approx(stored.projected_area, rel=1e-12)


def test_block_parts_reader_fails_without_parts(spark, tmp_path):
    from sitelens.sources.tables import read_block_parts

    import pyarrow as pa
    import pyarrow.parquet as pq

    parts = tmp_path / "parts"
    parts.mkdir()
    pq.write_table(pa.table({"GEOID15": ["010010000001001", "010010000001002"],
                             "P0010001": [5, None]}), parts / "part.0.parquet")
    pq.write_table(pa.table({"GEOID15": ["010010000001001"], "P0010001": [5]}),
                   parts / "part.1.parquet")
    pq.write_table(pa.table({"GEOID15": ["999990000001001"], "P0010001": [7]}),
                   parts / "other.parquet")
    parts = str(parts)
    blocks = read_block_parts(spark, parts, id_col="GEOID15", pattern="part.*.parquet")
    got = zones.block_rollup(blocks, 12).collect()
    assert [(r.prefix, r.population, r.block_rows) for r in got] == [("010010000001", 10, 3)]
    (tmp_path / "empty").mkdir()
    with pytest.raises(Exception):
        read_block_parts(spark, str(tmp_path / "empty"))
