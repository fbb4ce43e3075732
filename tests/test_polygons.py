import math
import random

from eventmap.operators.polygons import join_points_polygons


def plain_inside(x, y, ring):
    """By the winding angle, unlike the library."""
    turns = 0.0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        turns += math.remainder(math.atan2(y2 - y, x2 - x) - math.atan2(y1 - y, x1 - x), 2 * math.pi)
    return abs(turns) > math.pi


def star(x, y, out, into, corners):
    ring = [(x + r * math.sin(2 * math.pi * i / corners), y + r * math.cos(2 * math.pi * i / corners))
            for i, r in zip(range(corners), [out, into] * corners)]
    return ring + ring[:1]


def test_points_in_polygons_equal_all_pairs(spark):
    rng = random.Random(3)
    rings = {1: star(10, 10, 8, 2, 12), 2: star(179, -5, 6, 3, 8), 3: star(-178, 40, 5, 1, 20), 4: star(0, 0, 0.01, 0.004, 6),
             5: [(-180.0, -90.0), (180.0, -90.0), (180.0, -80.0), (0.0, -60.0), (-180.0, -80.0), (-180.0, -90.0)],
             6: [(20.0, 20.0), (60.0, 20.0), (60.0, 60.0), (40.0, 21.0), (20.0, 60.0), (20.0, 20.0)]}
    points = [(x + rng.uniform(-9, 9), y + rng.uniform(-9, 9)) for x, y in ((10, 10), (171, -5), (-171, 40), (-171, -5), (40, 30)) for _ in range(300)]
    points += [(rng.uniform(-0.01, 0.01), rng.uniform(-0.01, 0.01)) for _ in range(100)]
    points += [(rng.uniform(-180, 180), rng.uniform(-90, -60)) for _ in range(100)] + [(180.0, -5.0), (-180.0, -5.0)]
    expected = {(n, i) for n, ring in rings.items() for i, (x, y) in enumerate(points)
                if any(plain_inside(x + turn, y, ring) for turn in (-360, 0, 360))}
    table = spark.createDataFrame([(i, p) for i, p in enumerate(points)] + [(-1, None)], "i int, geom struct<x: double, y: double>")
    polygons = spark.createDataFrame([*rings.items(), (7, None)], "n int, ring array<struct<x: double, y: double>>")
    got = [(r.n, r.i) for r in join_points_polygons(table, polygons).select("n", "i").collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert {n for n, _ in expected} == set(rings) and {(2, len(points) - 1), (2, len(points) - 2)} <= expected
