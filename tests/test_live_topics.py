"""Stateful jobs over live topics: crossings of areas, and messages out of time order."""

import json
import random
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from eventmap.plans import stream_queries
from eventmap.sources import topics
from eventmap.streaming import features, geofence, lateness
from eventmap.streaming.runner import run_available

AREAS = [(1, 0.0, 0.0, 10.0, 10.0), (2, 5.0, 5.0, 15.0, 15.0), (3, 100.0, -20.0, 170.0, 20.0), (4, 9.0, 0.0, 1.0, 9.0)]
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def made_up_messages(n, seed):
    """Messages made up for the test: moves, deletions, missing points and broken JSON."""
    rng, rows = random.Random(seed), []
    for offset in range(n):
        fid = rng.choice(["a", "b", "c", "busy", "busy", "busy"])
        point = rng.choice([None, {"x": rng.choice([1, 5, 7, 10, 12, 150, -3]), "y": rng.choice([1, 6, 10, 12])}])
        value = json.dumps({"dtg": "2024-01-01T00:00:00", "geom": point})
        value = rng.choice([value] * 6 + [None, value + "]", value + "] x", value + ', "a": 1', "{"])
        at = START + timedelta(minutes=offset + rng.choice([0, 0, 0, -7, 3]), microseconds=rng.randrange(3))
        rows.append((fid.encode(), value and value.encode(), "live", 2, 3 * offset, at, 0))
    return rows


def in_batches(spark, folder, rows, sizes):
    """A topic folder with one file for each size, of consecutive offsets in mixed order."""
    for number, size in enumerate(sizes):
        some, rows = rows[:size], rows[size:]
        random.Random(number).shuffle(some)
        spark.createDataFrame(some, topics.TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/seq={number:07d}")


def plain_crossings(rows):
    inside, out = {}, []
    for key, value, _, partition, offset, at, _ in rows:
        try:
            point = json.loads(value)["geom"] if value else None
        except ValueError:
            continue
        now = {a for a, w, s, e, n in AREAS if point and w < point["x"] < e and s < point["y"] < n}
        before = inside.get(key, set())
        out += [(a, partition, offset, key.decode(), at, "enter" if a in now else "exit") for a in before ^ now]
        inside[key] = now
    return sorted(out)


def test_crossings_do_not_depend_on_batches_or_restarts(spark, scratch):
    rows = made_up_messages(150, 1)
    areas = spark.createDataFrame(AREAS, "area_id long, west double, south double, east double, north double")
    for name, sizes in (("one", [150]), ("many", [40, 1, 60, 49])):
        source, out = f"{scratch}/{name}", f"{scratch}/{name}-out"
        for last in range(1, len(sizes) + 1):  # one more file arrives before each restart
            start = sum(sizes[:last - 1])
            some = spark.createDataFrame(rows[start:start + sizes[last - 1]][::-1], topics.TOPIC_SCHEMA)
            some.coalesce(1).write.parquet(f"{source}/seq={last:07d}")
            stream = geofence.crossings(topics.read_topic_stream(spark, source), areas)
            run_available(stream, f"{scratch}/{name}-state", sink_path=out)
        got = spark.read.schema(stream.schema).parquet(out).collect()
        assert sorted((*r[:4], r.timestamp.astimezone(timezone.utc), r.crossing) for r in got) == plain_crossings(rows)


def test_text_after_an_object_is_not_valid(spark):
    texts = ['{"dtg": 1}', ' {"dtg": 1} ', '{"dtg": 1}]', '{"dtg": 1}] x', '{"dtg": 1}] {}', '{"dtg": 1},"x":2', "{} {}",
             "[]", "1", "", "{'a': 1}", '{"a": 1}}', '{"a": {"b": [1]}}']
    records = spark.createDataFrame([(b"k", t.encode(), "t", 0, i, START, 0) for i, t in enumerate(texts)],
                                    topics.TOPIC_SCHEMA)
    bad = {r.offset for r in features.quarantine_rows(records).where("reason = 'bad_json'").collect()}
    assert [t for i, t in enumerate(texts) if i not in bad] == [texts[0], texts[1], texts[-1]]


@pytest.mark.parametrize("sizes", [[150], [50, 1, 99]])
def test_late_messages_equal_a_plain_scan(spark, scratch, sizes):
    rows = made_up_messages(150, 2)
    in_batches(spark, f"{scratch}/t", rows, sizes)
    got = lateness.run_late_messages(topics.read_topic_stream(spark, f"{scratch}/t", max_files_per_trigger=1),
                                     f"{scratch}/changes", f"{scratch}/state").collect()
    expected = {}
    for key, *_, at, _ in rows:
        n, late, most, top = expected.get(key.decode(), (0, 0, 0, at))
        behind = (top - at) // timedelta(microseconds=1)
        expected[key.decode()] = n + 1, late + (behind > 0), max(most, behind), max(top, at)
    assert {r.fid: (r.messages, r.late_messages, r.max_late_us) for r in got} == {k: v[:3] for k, v in expected.items()}
    assert {r.topic for r in got} == {"live"}


def test_enters_less_exits_are_the_live_features(spark, tables_dir):
    rows = stream_queries.geofence_crossings(spark, tables_dir).collect()
    live = {r.area_id: r.live_features for r in stream_queries.live_features_per_area(spark, tables_dir).collect()}
    assert len(rows) > 100 and len({(r.area_id, r.partition, r.offset) for r in rows}) == len(rows)
    assert live == {a: sum(1 if r.crossing == "enter" else -1 for r in rows if r.area_id == a) for a in live}


def test_every_feature_has_its_messages_counted(spark, tables_dir):
    got = stream_queries.feature_stream_late_positions(spark, tables_dir)
    messages = sum(spark.read.parquet(f"{tables_dir}/{t}.parquet").count() for t in ("feature_messages", "position_messages"))
    assert got.selectExpr("sum(messages)", "count(*) - count(distinct topic, fid)").first()[:] == (messages, 0)
    assert got.where("late_messages > 0").count() and got.where("(late_messages = 0) <> (max_late_us = 0)").count() == 0


def test_offsets_go_on_after_small_and_empty_publishes(spark, scratch):
    for seq, values in enumerate([["a"], ["b"], [], ["c"], ["d", "e"], ["f"]]):
        rows = spark.createDataFrame([(None, v.encode()) for v in values], "key binary, value binary")
        topics.publish(rows, f"{scratch}/t", seq, "t")
    topics.publish(spark.createDataFrame([(None, b"b again")], "key binary, value binary"), f"{scratch}/t", 1, "t")
    got = {r.offset: r.value.decode() for r in topics.read_topic(spark, f"{scratch}/t").collect()}
    assert {o: v for o, v in got.items() if o not in (3, 4)} == {0: "a", 1: "b again", 2: "c", 5: "f"}
    assert {got[3], got[4]} == {"d", "e"}


def test_a_topic_may_be_a_file_or_a_folder_of_files(spark, scratch):
    table = spark.createDataFrame(made_up_messages(60, 3), topics.TOPIC_SCHEMA)
    for name in ("feature_messages", "position_messages", "line_records"):
        table.repartition(3).write.parquet(f"{scratch}/folder/{name}.parquet")
        table.coalesce(1).write.parquet(f"{scratch}/{name}")
        part, = Path(f"{scratch}/{name}").glob("part-*")
        Path(f"{scratch}/file").mkdir(exist_ok=True)
        shutil.copy(part, f"{scratch}/file/{name}.parquet")
    for query in (stream_queries.changelog_latest_counts, stream_queries.feature_stream_archive,
                  stream_queries.feature_stream_cell_counts, stream_queries.feature_stream_current_state,
                  stream_queries.feature_stream_late_positions, stream_queries.stream_word_count,
                  stream_queries.stream_word_count_updates, stream_queries.word_count_changelog):
        one, many = (query(spark, f"{scratch}/{kind}") for kind in ("file", "folder"))
        assert one.count() and one.exceptAll(many).count() == many.exceptAll(one).count() == 0, query.__name__
