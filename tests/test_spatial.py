import math
import random

from pyspark.sql import functions as F

from eventmap.operators.rebalance import rebalance_cells
from eventmap.operators.spatial import join_points_boxes, join_points_within, nearest_k
from eventmap.schema import EARTH_RADIUS_M


def _hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))


def _points(spark, n=600, seed=7):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        if i % 5 == 0:
            x, y = 151.2100, -33.8700          # a crowded repeated position
        elif i % 5 == 1:
            x, y = rnd.uniform(-180, 180), rnd.uniform(-90, 90)
        else:
            x, y = rnd.uniform(112, 155), rnd.uniform(-44, -9)
        pts.append((f"f{i:04d}", x, y))
    pts += [("edge", 112.8, -30.0), ("dl", -179.9999, -17.0), ("nopos", None, None)]
    df = spark.createDataFrame(pts, "fid string, x double, y double")
    return pts, df.select("fid", F.when(F.col("x").isNotNull(),
                                        F.struct(F.col("x").alias("x"), F.col("y").alias("y"))).alias("geom"))


def test_points_in_boxes_match_brute_force(spark):
    pts, df = _points(spark)
    boxes = [(1, 112.8, -43.9, 154.0, -9.1), (2, 150.5, -34.2, 151.4, -33.5), (3, -180.0, -90.0, 180.0, 90.0),
             (4, 170.0, -50.0, -170.0, -10.0), (5, 151.0, -34.0, 151.21, -33.0), (6, 120.0, -35.0, None, -20.0)]
    bdf = spark.createDataFrame(boxes, "area_id long, west double, south double, east double, north double")
    got = sorted((r.area_id, r.fid) for r in join_points_boxes(df, bdf).collect())
    want = sorted((a, f) for a, w, s, e, n in boxes if None not in (w, s, e, n) and w < e and s < n
                  for f, x, y in pts if x is not None and w < x < e and s < y < n)
    assert got == want


def test_points_within_radius_match_brute_force(spark):
    pts, df = _points(spark)
    sites = [(1, 151.21, -33.87, 100.0), (2, 140.0, -25.0, 500000.0), (3, 179.9999, -17.0, 200.0),
             (4, 10.0, 89.9995, 100.0), (5, 0.0, 0.0, 0.0), (6, None, None, 100.0)]
    sdf = spark.createDataFrame(sites, "site_id long, lon double, lat double, radius_m double")
    got = sorted((r.site_id, r.fid) for r in join_points_within(df, sdf).collect())
    want = sorted((s, f) for s, lo, la, r in sites if lo is not None and r > 0
                  for f, x, y in pts if x is not None and _hav(lo, la, x, y) <= r)
    assert got == want


def test_nearest_k_matches_brute_force(spark):
    pts, df = _points(spark, n=300)
    sites = [(1, 151.21, -33.87), (2, -0.41, 50.93), (3, 0.0, 0.0), (4, None, None)]
    sdf = spark.createDataFrame(sites, "site_id long, lon double, lat double")
    got = sorted((r.site_id, r["rank"], r.fid) for r in nearest_k(df, sdf, k=5).collect())
    want = []
    for s, lo, la in sites:
        if lo is None:
            continue
        ranked = sorted((_hav(lo, la, x, y), f) for f, x, y in pts if x is not None)[:5]
        want += [(s, i + 1, f) for i, (_, f) in enumerate(ranked)]
    assert got == sorted(want)


def test_nearest_k_reaches_far_sites_and_breaks_ties_by_key(spark):
    # All points in one small cluster; site 2 is on the far side of the globe,
    # so its nearest points lie half a globe away.  Two pairs of points are
    # at equal distance from site 1 and are ranked by fid.
    pts = [("b", 151.0, -33.0), ("a", 151.0, -33.0), ("d", 151.02, -33.0), ("c", 150.98, -33.0),
           ("e", 151.5, -33.5), ("f", 152.0, -32.0)]
    df = spark.createDataFrame(pts, "fid string, x double, y double").select(
        "fid", F.struct(F.col("x").alias("x"), F.col("y").alias("y")).alias("geom"))
    sites = [(1, 151.0, -33.0), (2, -29.0, 33.0)]
    sdf = spark.createDataFrame(sites, "site_id long, lon double, lat double")
    for k in (3, 10):
        got = sorted((r.site_id, r["rank"], r.fid) for r in nearest_k(df, sdf, k=k).collect())
        want = []
        for s, lo, la in sites:
            ranked = sorted((_hav(lo, la, x, y), f) for f, x, y in pts)[:k]
            want += [(s, i + 1, f) for i, (_, f) in enumerate(ranked)]
        assert got == sorted(want)


def test_nearest_k_across_the_date_line_and_the_poles(spark):
    rnd = random.Random(3)
    pts = [(f"f{i:04d}", rnd.choice([-180.0, 180.0, rnd.uniform(-180, 180)]), rnd.choice([-90.0, 90.0, rnd.uniform(-90, 90)]))
           for i in range(400)]
    pts += [(f"g{i:04d}", 10.0, 89.99) for i in range(50)]  # a crowd at one place
    df = spark.createDataFrame(pts, "fid string, x double, y double").select("fid", F.struct("x", "y").alias("geom"))
    sites = [(i, rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for i in range(40)]
    sites += [(50, 180.0, 0.0), (51, -180.0, 0.0), (52, 0.0, 90.0), (53, 77.0, -90.0), (54, 10.0, 89.99)]
    got = sorted((r.site_id, r["rank"], r.distance_m) for r in
                 nearest_k(df, spark.createDataFrame(sites, "site_id long, lon double, lat double"), k=7).collect())
    want = [(s, i + 1, d) for s, lo, la in sites
            for i, d in enumerate(sorted(_hav(lo, la, x, y) for _, x, y in pts)[:7])]
    assert [g[:2] for g in got] == [w[:2] for w in sorted(want)]
    assert all(math.isclose(g[2], w[2], abs_tol=0.01) for g, w in zip(got, sorted(want)))


def test_rebalance_cells_respect_cap(spark):
    pts, df = _points(spark, n=1000)
    out = rebalance_cells(df, cap_fraction=0.05).collect()
    n = len(pts)
    assert sum(r.points for r in out) == n - 1
    assert all(r.points <= n * 0.05 or r.bits == 30 for r in out)
