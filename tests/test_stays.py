import random
from datetime import datetime, timedelta, timezone

import pytest

from eventmap.operators.stays import stays
from tests.test_encounters import CENTRES, around, metres

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def plain_groups(rows):
    """Per feature, its positions in order, cut into groups."""
    out = {}
    for fid in {r[0] for r in rows}:
        groups = out[fid] = []
        for at, x, y in sorted({(t, *p) for f, t, p in rows if f == fid}):
            if not groups or metres(groups[-1][0][1:], (x, y)) > 1_000:
                groups.append([])
            groups[-1].append((at, x, y))
    return out


def is_stay(group):
    return group[-1][0] - group[0][0] >= timedelta(minutes=30)


def plain_stays(rows):
    return sorted((fid, g[0][0], g[-1][0], len(g), *g[0][1:])
                  for fid, groups in plain_groups(rows).items() for g in groups if is_stay(g))


def moving_features():
    rng, rows = random.Random(4), []
    for fid, n in (("busy", 900), ("still", 300), *((f"f{i}", 30) for i in range(12))):
        at, place = START, rng.choice(CENTRES)
        for _ in range(n):
            at += timedelta(minutes=rng.choice([0, 1, 5, 15]))
            place = place if fid == "still" or rng.random() < 0.7 else around(rng, place, 1.2)
            rows.append((fid, at, place))
    return rows


def with_odd_rows(spark, rows):
    """The rows in another order, some of them twice, and two with nulls."""
    return spark.createDataFrame(rows[::-1] + rows[:200] + [(None, START, (0.0, 0.0)), ("f1", START, None)],
                                 "fid string, timestamp timestamp, geom struct<x: double, y: double>")


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_stays_equal_a_plain_scan(spark, coalesce):
    rows = moving_features()
    expected = plain_stays(rows)
    positions = with_odd_rows(spark, rows)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, coalesce)  # without it, busy features have several chunks
    try:
        got = stays(positions).collect()
    finally:
        spark.conf.unset(key)
    assert len(expected) > 20
    assert sorted((r.fid, r.start_at.astimezone(timezone.utc), r.end_at.astimezone(timezone.utc), *r[3:]) for r in got) == expected
    assert stays(positions.limit(0)).count() == 0
