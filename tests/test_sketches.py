import random
from collections import Counter
from datetime import datetime, timedelta

from eventmap.operators.words import frequent_words
from eventmap.sources.summaries import rolling_distinct_events, summarise_loads


def test_frequent_words_keep_their_bounds(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice([f"common{int(rng.paretovariate(0.6))}", f"rare{rng.randrange(10 ** 9)}", ""])
                      for _ in range(60)) for _ in range(2000)]
    exact = Counter(w for t in texts for w in t.split())
    n = sum(exact.values())
    records = spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate(texts)],
                                    "partition int, offset long, value binary").repartition(8)
    for share in (0.005, 0.05):
        got = {r.word: r["count"] for r in frequent_words(records, share).collect()}
        assert {w for w, c in exact.items() if c > share * n} <= set(got)
        assert all(exact[w] >= share / 2 * n and abs(c - exact[w]) <= share / 2 * n for w, c in got.items())
    assert frequent_words(records.limit(0)).count() == 0


def test_replaced_loads_take_their_events_along(spark, scratch):
    start, path = datetime(2024, 1, 1), f"{scratch}/summaries"

    def features(*loads):
        rows = [(load, start + timedelta(days=day), None if i % 10 == 0 else f"{i}")
                for load, day, first, last in loads for i in range(first, last)]
        return spark.createDataFrame(rows * 2 + [("1", None, "no date")], "load_id string, dtg timestamp_ntz, globalEventId string")

    def counts():
        return {(r.day - start.date()).days: (round(r.events_7d), round(r.events_30d))
                for r in rolling_distinct_events(spark, path).collect()}

    one, two = ("1", 0, 0, 20), ("2", 3, 11, 31)
    summarise_loads(features(one, two, ("1", 29, 40, 41), ("2", 30, 1, 6)), path)
    assert counts() == {0: (18, 18), 3: (27, 27), 29: (0, 27), 30: (5, 23)}
    summarise_loads(features(one, ("2", 9, 1, 3)), path, ["2"])
    assert counts() == {0: (18, 18), 9: (2, 18), 29: (0, 18)}
    summarise_loads(features(one), path, ["2", "3"])
    assert counts() == {0: (18, 18), 29: (0, 18)}
