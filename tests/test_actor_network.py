import random

import numpy as np
import pytest

from eventmap.operators.actor_network import actor_ranks


def _solved(events):
    """The ranks as the solution of the linear equations."""
    events = [(a, b) for a, b in events if a is not None and b is not None and a != b]
    actors = sorted({a for pair in events for a in pair})
    at, n = {a: i for i, a in enumerate(actors)}, len(actors)
    passed = np.zeros((n, n))
    for a, b in events:
        passed[at[b], at[a]] += 1
    acted = passed.sum(axis=0)
    passed = np.where(acted > 0, passed / np.maximum(acted, 1), 1 / n)
    return dict(zip(actors, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def test_ranks_solve_the_equations(spark):
    rnd = random.Random(5)
    codes = [f"A{i}" for i in range(30)] + [None, ""]
    events = [(rnd.choice(codes), rnd.choice(codes[:rnd.randint(1, 32)])) for _ in range(400)]
    events += [("hub", "A1")] * 50 + [("A2", "sink")] * 9 + [("loop1", "loop2"), ("loop2", "loop1"), ("self", "self")]
    got = {r.actor: r["rank"] for r in actor_ranks(
        spark.createDataFrame(events, "actor1Code string, actor2Code string")).collect()}
    assert got == pytest.approx(_solved(events), rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0)


def test_no_events_give_no_ranks(spark):
    none = spark.createDataFrame([("A", "A"), (None, "B")], "actor1Code string, actor2Code string")
    assert actor_ranks(none).collect() == []
