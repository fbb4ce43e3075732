from datetime import timezone

import pytest

from eventmap.operators.trips import trips
from tests.test_encounters import metres
from tests.test_stays import START, is_stay, moving_features, plain_groups, with_odd_rows


def plain_trips(rows):
    out = {}
    for fid, groups in plain_groups(rows).items():
        found, line = [], []
        for group in groups:
            if is_stay(group):
                found.append([*line, group[0]])
                line = [group[-1]]
            else:
                line += group
        for trip in [*found, line]:
            if len(trip) > 1:
                length = sum(metres(a[1:], b[1:]) for a, b in zip(trip, trip[1:]))
                out[fid, trip[0][0]] = (trip[-1][0], [p[1:] for p in trip], length)
    return out


def test_trips_equal_a_plain_scan(spark):
    rows = moving_features() + [("once", START, (1.0, 1.0))]
    found = trips(with_odd_rows(spark, rows)).collect()
    got = {(r.fid, r.departed_at.astimezone(timezone.utc)): r for r in found}
    expected = plain_trips(rows)
    assert len(expected) > 20 and len(got) == len(found) and got.keys() == expected.keys()
    for key, (arrived, line, length) in expected.items():
        row = got[key]
        assert (row.arrived_at.astimezone(timezone.utc), [tuple(p) for p in row.line]) == (arrived, line)
        assert row.positions == len(line) and row.distance_m == pytest.approx(length, abs=0.01)


def test_no_positions_make_no_trips(spark):
    assert trips(with_odd_rows(spark, moving_features()).limit(0)).count() == 0
