import random
from datetime import date

import pytest

from eventmap.operators.components import connected_components
from eventmap.operators.hotspots import hotspots
from tests.test_encounters import CENTRES, around, metres


def plain_components(edges):
    least = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_equal_a_plain_scan(spark):
    rng = random.Random(2)
    path = list(range(40))
    rng.shuffle(path)
    edges = list(zip(path, path[1:])) + [(i, i + 1) for i in range(100, 130)] + [(200, 200 + i) for i in range(20)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] + [(500, 500), (502, 501), (501, 502)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == plain_components(edges)


def plain_hotspots(rows, reach, at_least):
    out = set()
    for day in {r[0] for r in rows}:
        points = {f: p for d, f, p in rows if d == day}
        near = {f: [g for g, q in points.items() if metres(p, q) <= reach] for f, p in points.items()}
        cores = {f for f in points if len(near[f]) >= at_least}
        least = plain_components([(f, g) for f in cores for g in near[f] if g in cores])
        for f, p in points.items():
            choice = [(0 if f == g else metres(p, points[g]), g) for g in ([f] if f in cores else near[f]) if g in cores]
            if choice:
                out.add((day, f, least[min(choice)[1]], f in cores))
    return out


@pytest.mark.parametrize("reach,at_least,spread", [(50_000, 4, 150), (50_000, 2, 400), (5_000, 6, 15)])
def test_hotspots_equal_all_pairs(spark, reach, at_least, spread):
    rng = random.Random(spread)
    rows = []
    for day in (date(2024, 1, 1), date(2024, 1, 2)):
        places = [around(rng, c, spread) for c in CENTRES for _ in range(25)]
        places += [places[0]] * 6 + [(10.0 + 0.4 * i, 50.0) for i in range(12) for _ in range(at_least)]
        rows += [(day, f"{rng.randrange(10 ** 9):09d}", p) for p in places]
    expected = plain_hotspots(rows, reach, at_least)
    table = spark.createDataFrame(rows + rows[:50] + [(None, "x", (0.0, 0.0)), (date(2024, 1, 1), "y", None)],
                                  "day date, fid string, geom struct<x: double, y: double>")
    got = hotspots(table, reach, at_least).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert {core for *_, core in expected} == ({True, False} if at_least > 2 else {True})


def test_no_features_and_no_cores(spark):
    table = spark.createDataFrame([(date(2024, 1, 1), "a", (0.0, 0.0))], "day date, fid string, geom struct<x: double, y: double>")
    assert hotspots(table).count() == hotspots(table.limit(0)).count() == 0
