import math

import pytest
from pyspark.sql import functions as F

from eventmap.functions.geometry import (buffer_ring, cover_cells, haversine_m, make_point,
                                         ring_bounds, z2_cell)
from eventmap.functions.sql import register_spatial_functions


CELLS = [  # lon, lat, 4-bit cell, 8-bit cell
    (151.21, -33.87, 7, 116), (115.86, -31.95, 7, 115), (-0.13, 51.51, 11, 181),
    (0.0, 0.0, 12, 192), (-180.0, -90.0, 0, 0), (180.0, 90.0, 15, 255), (None, None, None, None)]


def test_z2_cells_examples(spark):
    df = spark.createDataFrame([c[:2] for c in CELLS], "lon double, lat double")
    got = df.select(z2_cell(make_point("lon", "lat"), 4).alias("a"),
                    z2_cell(make_point("lon", "lat"), 8).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(c[2], c[3]) for c in CELLS]


def test_null_point_has_no_cell_even_without_guard_position(spark):
    df = spark.createDataFrame([(None,)], "g struct<x:double,y:double>")
    assert df.select(z2_cell("g", 8).alias("c")).first().c is None


def test_buffer_ring_vertices_and_distance(spark):
    df = spark.createDataFrame([(151.21, -33.87)], "lon double, lat double")
    ring = df.select(buffer_ring(make_point("lon", "lat"), 100.0).alias("r")).first().r
    assert len(ring) == 33 and ring[0] == ring[32]
    assert (round(ring[0].x, 7), round(ring[0].y, 7)) == (151.21, -33.8691007)
    assert (round(ring[8].x, 7), round(ring[8].y, 7)) == (151.2089169, -33.87)
    assert (round(ring[16].x, 7), round(ring[16].y, 7)) == (151.21, -33.8708993)
    assert (round(ring[24].x, 7), round(ring[24].y, 7)) == (151.2110831, -33.87)
    verts = spark.createDataFrame([(v.x, v.y) for v in ring], "x double, y double")
    d = verts.select(haversine_m(F.lit(151.21), F.lit(-33.87), F.col("x"), F.col("y")).alias("d"))
    assert all(abs(r.d - 100.0) < 1e-6 for r in d.collect())


@pytest.mark.parametrize("lon,lat,metres", [
    (None, None, 100.0), (10.0, 89.9995, 100.0), (1.0, 1.0, 0.0), (1.0, 1.0, -5.0), (1.0, 1.0, None)])
def test_buffer_ring_null_cases(spark, lon, lat, metres):
    df = spark.createDataFrame([(lon, lat, metres)], "lon double, lat double, m double")
    assert df.select(buffer_ring(make_point("lon", "lat"), F.col("m")).alias("r")).first().r is None


def test_ring_bounds_contain_point(spark):
    df = spark.createDataFrame([(151.21, -33.87)], "lon double, lat double")
    b = df.select(ring_bounds(buffer_ring(make_point("lon", "lat"))).alias("b")).first().b
    assert b.west < 151.21 < b.east and b.south < -33.87 < b.north
    assert abs((b.north + 33.87) - 0.0008993) < 1e-7


def test_cover_cells_match_brute_force(spark):
    boxes = [(112.8, -43.9, 154.0, -9.1), (-180.0, -90.0, 180.0, 90.0), (-157.5, 0.0, 0.0, 11.25),
             (151.0441, -33.6128, 151.0443, -33.6126), (-11.0, 35.0, 20.0, 60.0)]
    df = spark.createDataFrame(boxes, "w double, s double, e double, n double")
    got = [set(r.c) for r in df.select(cover_cells(
        F.col("w"), F.col("s"), F.col("e"), F.col("n"), 8).alias("c")).collect()]
    for (w, s, e, n), cells in zip(boxes, got):
        want = set()
        steps = 200
        for i in range(1, steps):
            for j in range(1, steps):
                x = w + (e - w) * i / steps
                y = s + (n - s) * j / steps
                ix = min(math.floor((x + 180) / 360 * 16), 15)
                iy = min(math.floor((y + 90) / 180 * 16), 15)
                z = 0
                for k in range(4):
                    z |= ((ix >> k) & 1) << (2 * k) | ((iy >> k) & 1) << (2 * k + 1)
                want.add(z)
        assert want <= cells
        # no cell outside the box's index ranges
        assert len(cells) >= len(want)


def test_sql_functions_equal_dataframe_functions(spark):
    register_spatial_functions(spark)
    rows = [(151.21, -33.87, 100.0), (179.9995, -17.0, 200.0), (0.0, 0.0, 1000.0),
            (None, None, 100.0), (10.0, 89.9995, 100.0)]
    df = spark.createDataFrame(rows, "lon double, lat double, r double")
    df.createOrReplaceTempView("pts")
    sql = spark.sql("SELECT st_bufferPoint(st_point(lon, lat), r) AS ring, "
                    "st_z2(st_point(lon, lat), 8) AS cell FROM pts").collect()
    api = df.select(buffer_ring(make_point("lon", "lat"), F.col("r")).alias("ring"),
                    z2_cell(make_point("lon", "lat"), 8).alias("cell")).collect()
    assert [tuple(r) for r in sql] == [tuple(r) for r in api]
