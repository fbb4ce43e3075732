import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventmap.functions.sphere_grid import cells_within, sphere_cell
from eventmap.operators import encounters as E
from eventmap.schema import EARTH_RADIUS_M

START = datetime(2024, 3, 31, tzinfo=timezone.utc)


def metres(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def around(rng, centre, km):
    """A point near another, across the date line where it is beyond it."""
    y = max(-90.0, min(90.0, centre[1] + rng.uniform(-km, km) / 111.2))
    x = centre[0] + rng.uniform(-km, km) / 111.2 / max(0.02, math.cos(math.radians(y)))
    return (x + 180) % 360 - 180, y


CENTRES = [(0.0, 0.0), (179.999, 10.0), (151.2, -33.9), (20.0, 89.995), (-180.0, -60.0), (180.0, 70.0)]


@pytest.mark.parametrize("radius,size", [(1_000, 2_000), (50_000, 34_000), (3_000_000, 900_000)])
def test_near_cells_hold_every_near_point(spark, radius, size):
    rng = random.Random(radius)
    pairs = [(*around(rng, c, 0), *around(rng, c, 1.5 * radius / 1000)) for c in CENTRES for _ in range(60)]
    points = spark.createDataFrame(pairs, "x1 double, y1 double, x2 double, y2 double")
    a, b = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")), F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    rows = points.select("*", cells_within(a, radius, size).alias("cells"), sphere_cell(b, size).alias("cell")).collect()
    assert sum(metres(r[0:2], r[2:4]) <= radius for r in rows) > 100
    for r in rows:
        assert len(r.cells) == len(set(r.cells))
        assert r.cell in r.cells or metres(r[0:2], r[2:4]) > radius


@pytest.mark.parametrize("crowd", [2_000, 7])
def test_encounters_equal_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(E, "CROWD", crowd)
    rng = random.Random(crowd)
    rows = [(rng.choice("abcdefgh"), START + timedelta(seconds=rng.choice([0, 600, 601, rng.randrange(9_000)])),
             around(rng, centre, 2)) for centre in CENTRES for _ in range(40)]
    rows += rows[:30] + [(None, START, (0.0, 0.0)), ("a", None, (0.0, 0.0)), ("b", START, None)]
    expected = {}
    whole = [r for r in rows if None not in r]
    for f, t, p in whole:
        for g, u, q in whole:
            if f < g and abs(t - u) <= timedelta(minutes=10) and metres(p, q) <= 1_000:
                first, least = expected.get((f, g), (max(t, u), 1e9))
                expected[f, g] = min(first, max(t, u)), min(least, metres(p, q))
    positions = spark.createDataFrame(rows, "fid string, timestamp timestamp, geom struct<x: double, y: double>")
    got = E.encounters(positions).collect()
    assert {(r.fid_a, r.fid_b): r.first_at.astimezone(timezone.utc) for r in got} == {k: v[0] for k, v in expected.items()}
    assert len(got) == len(expected) > 15
    assert all(abs(r.min_distance_m - expected[r.fid_a, r.fid_b][1]) < 1e-6 for r in got)
